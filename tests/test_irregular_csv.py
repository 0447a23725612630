"""Tests for CSV files with irregular headers, multiline quoted fields and ragged records. All files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from fundloom.cli import main
from fundloom.plans import etl
from fundloom.schemas import columns
from fundloom.session import settings_unless_set
from fundloom.sources import csv_records
from fundloom.sources.csv_files import CsvFiles, column_names
from fundloom.sources.nav_files import read_nav_files
from tests.support import read_csv_lines, day, make_df, rows

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4000"}


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (",date,nav", ["unnamed_1", "date", "nav"]),
        ("date,nav, ,", ["date", "nav", "unnamed_3", "unnamed_4"]),
        ("note,Note,note_2,note", ["note", "Note_3", "note_2", "note_4"]),
        (',unnamed_1,"a,b",_file', ["unnamed_1_2", "unnamed_1", "a,b", "_file_2"]),
    ],
)
def test_every_column_gets_a_unique_name(header, names):
    assert column_names(header) == names


def test_field_parsing_matches_python_csv_reader(spark):
    rng = random.Random(0)
    texts = sorted(
        {"".join(rng.choices('"",,a ', k=rng.randint(1, 10))) for _ in range(4000)}
    )
    texts.append('"' + 'long ""quoted"", ' * 5000 + '",b')
    text = F.col("text")
    parsed_cols = (
        csv_records.split_fields(text),
        csv_records.field_count(text),
        csv_records.ends_inside_quotes(text),
    )
    actual = (
        make_df(spark, "text string", [(text,) for text in texts])
        .select(*parsed_cols)
        .collect()
    )
    expected = [
        (
            parse_csv_records(text)[0],
            len(parse_csv_records(text)[0]),
            len(parse_csv_records(f"{text}\nnext")) == 1,
        )
        for text in texts
    ]
    assert list(map(tuple, actual)) == expected


def test_files_with_unnamed_and_duplicate_columns_load_together(spark, tmp_path):
    csv_by_code = {
        "A": ",date,nav\n0,2024-01-01,1\n",
        "B": "date,nav,,\n2024-01-01,2,x,y\n",
        "C": "date,NAV,nav,note,note\n2024-01-01,3,9,a,b\n2024-01-02\n",
        "D": "date,nav\n2024-01-01,1,004.5\n",
    }
    for code, text in csv_by_code.items():
        (tmp_path / f"nav_history_{code}.csv").write_text(text)
    assert rows(read_nav_files(spark, str(tmp_path))) == [
        (1, "A", day(1), 1.0),
        (2, "B", day(1), 2.0),
        (3, "C", day(1), 3.0),
        (4, "C", day(2), None),
        (5, "D", None, None),
    ]


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    values = [
        "a",
        "",
        '5" disk',
        'ends"',
        '"two\nlines"',
        '"\n\n""\r\n,"',
        '"x,y"',
        '"""\n"""',
        '"\r"',
        " निधि ",
    ]
    lines = [
        ",".join([str(n), *rng.choices(values, k=rng.choice([1, 2, 2, 2, 3]))])
        for n in range(1200)
    ]
    lines[600] = '600,"' + "a value longer than a split,\n" * 400 + '",b'
    text = 'id,"first\nnote",other\r\n' + "".join(
        line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines
    )
    (tmp_path / "big.csv").write_bytes(f'{text}1200,"cut\noff'.encode())

    partition_counts = []
    original_whole_records = csv_records.whole_records

    def spy_whole_records(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_whole_records(lines_df)

    monkeypatch.setattr(csv_records, "whole_records", spy_whole_records)
    with settings_unless_set(spark, SMALL_SPLITS_CONF):
        csv_files = CsvFiles(spark, f"{tmp_path}/big.csv")
    assert partition_counts[0] > 8

    records = parse_csv_records(text)[1:]
    valid_records = [
        [value or None for value in (*record, "")[:3]]
        for record in records
        if len(record) <= 3
    ]
    typed_df = csv_files.typed(columns("seq bigint"))
    assert typed_df.columns == ["id", "first\nnote", "other", "seq"]
    assert list(map(list, typed_df.orderBy("seq").collect())) == [
        [*record, n] for n, record in enumerate(valid_records, 1)
    ]
    defects = [("surplus_fields", record) for record in records if len(record) > 3]
    assert rows(csv_files.defects(), "defect", "fields") == [
        *sorted(defects),
        ("unclosed_quote", ["1200", "cut\noff"]),
    ]
    assert (csv_files.record_count, csv_files.defect_count) == (1201, len(defects) + 1)


def test_ingestion_quarantines_records_with_extra_fields(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/nav_history.csv").write_text(
        "seq,amfi_code,date,nav\n1,A,2024-01-01,999\n2,A,2024-01-02,1,001\n"
    )
    (tmp_path / "raw/nav_history_B.csv").write_text(
        "seq,date,nav\n1,2024-01-01,2,000\n"
    )
    (tmp_path / "raw/notes.csv").write_text(",note\n0,kept\n1,one,too many\n")
    assert rows(
        etl.ingest_directory(spark, f"{tmp_path}/raw", f"{tmp_path}/processed")
    ) == [
        ("nav_history", "cleaned", 3, 1, 2),
        ("notes", "copied", 2, 1, 1),
    ]
    assert read_csv_lines(tmp_path / "processed/nav_history.csv")[1:] == [
        "A,2024-01-01,999.0,main"
    ]
    assert read_csv_lines(tmp_path / "processed/notes.csv") == [
        "unnamed_1,note",
        "0,kept",
    ]
    quarantined = rows(
        spark.read.parquet(f"{tmp_path}/processed/quarantine").selectExpr(
            "dataset", "size(fields)"
        )
    )
    assert quarantined == [("nav_history", 5), ("notes", 3), ("scheme_nav_files", 4)]
    assert CsvFiles(spark, f"{tmp_path}/raw/notes.csv").as_text().count() == 1


@pytest.mark.parametrize("block_bytes", [1, 40])
def test_records_are_reassembled_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", block_bytes)
    text = "".join(random.Random(2).choices('""",,aab\n\n\r', k=6000)) + "a"
    (tmp_path / "noise.csv").write_bytes(text.encode())
    position_col = csv_records.place(F.lit(0), F.monotonically_increasing_id())
    lines_df = spark.read.text(f"{tmp_path}/noise.csv", lineSep="\n").select(
        F.lit("noise"), position_col, "value"
    )
    records = csv_records.whole_records(
        lines_df.toDF("file", "place", "text")
    ).collect()
    assert [parse_csv_records(record.text) for record in sorted(records)] == [
        [fields] for fields in parse_csv_records(text)
    ]
