"""Tests for CSV files, feed payloads and persisted tables. The malformed inputs are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundloom.plans.nav_feed import reconcile_nav_files
from fundloom.schemas import columns
from fundloom.sources import payloads
from fundloom.sources.batch_tables import BatchTable, KeyedTable
from fundloom.sources.csv_files import (
    CsvFiles,
    count_csv_rows,
    read_csv,
    write_csv,
    write_partitioned_csv,
)
from fundloom.sources.extracts import read_table
from fundloom.sources.nav_files import read_nav_files
from tests.support import read_csv_lines, day, extract, make_df, prices, rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema_ddl = "text string, number double, date date, seq bigint"
    texts = [
        None,
        "",
        " ",
        "\t pad ",
        'a,"b"',
        '"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "निधि",
        "null",
    ]
    numbers = [None, math.inf, -math.inf, 1e-300, 0.1 + 0.2]
    records = [
        (text, numbers[n % 5], day(n) if n % 2 else None, n)
        for n, text in enumerate(texts)
    ] + [(None,) * 4]
    write_csv(make_df(spark, schema_ddl, records), f"{tmp_path}/table.csv")
    result_df = read_csv(spark, f"{tmp_path}/table.csv", columns(schema_ddl))
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        records, key=repr
    )
    assert (
        count_csv_rows(spark, f"{tmp_path}/table.csv")
        == result_df.count()
        == len(records)
    )


def test_empty_result_overwrites_output_and_keeps_header(spark, tmp_path):
    df = make_df(spark, "a int, b int", [(1, 2)])
    write_csv(df, f"{tmp_path}/out")
    write_csv(df.where("a > 1"), f"{tmp_path}/out")
    assert read_csv_lines(tmp_path / "out") == ["a,b"]


def test_missing_seq_is_assigned_in_file_order(spark, tmp_path, like_a_cluster):
    lines = "".join(f"{n},2024-01-01,00{n}\r\n" for n in range(1, 201))
    (tmp_path / "02_nav_history.csv").write_text(
        "\ufeffnav,date,amfi_code\r\n" + lines, encoding="utf-8"
    )
    expected = [(n, f"00{n}", "2024-01-01", str(n)) for n in range(1, 201)]
    assert rows(read_table(spark, str(tmp_path), "nav_history")) == expected


def test_seq_follows_file_order_across_input_splits(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "line\n" + "".join(f"{n}\n" for n in range(1, 3001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        result_df = read_csv(
            spark, f"{tmp_path}/big.csv", columns("seq bigint, line bigint")
        )
        assert (
            CsvFiles(spark, f"{tmp_path}/big.csv").as_text().rdd.getNumPartitions() > 5
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(result_df) == [(n, n) for n in range(1, 3001)]


def test_column_aliases_are_resolved_in_csv_and_parquet(spark, tmp_path):
    (tmp_path / "monthly_sip_inflows.csv").write_text(
        "month,sip_inflow_cr\n2024-01,7\n"
    )
    pq.write_table(
        pa.table({"month": ["2024-01"], "net_inflow_cr": [8.0]}),
        tmp_path / "category_inflows.parquet",
    )
    assert rows(
        read_table(spark, str(tmp_path), "monthly_sip_inflows"), "sip_inflow_crore"
    ) == [(7.0,)]
    assert rows(read_table(spark, str(tmp_path), "category_inflows")) == [
        ("2024-01", None, 8.0)
    ]
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "fund_master")


FUND_CODES = ["12", "12 (1)", "[1,2]", "a+b%20c", "x.csv"]
NON_MATCHING_FILE_NAMES = [
    "nav_history_12.csv.bak",
    "nav_history_.csv",
    "NAV_history_1.csv",
    "old_nav_history_1.csv",
]


def test_fund_code_is_parsed_from_file_name(spark, tmp_path):
    for name in [
        f"nav_history_{code}.csv" for code in FUND_CODES
    ] + NON_MATCHING_FILE_NAMES:
        (tmp_path / name).write_text('date,nav\n02-01-2024,"1,000.5"\nnever,N.A.\n')
    expected = [
        row
        for code in FUND_CODES
        for row in [(code, None, None), (code, day(2), 1000.5)]
    ]
    assert (
        rows(read_nav_files(spark, str(tmp_path)), "amfi_code", "date", "nav")
        == expected
    )


def test_fund_code_is_parsed_from_spark_output_folder_name(spark, tmp_path):
    codes = FUND_CODES + ["a/b:c=[d]"]
    file_names = [
        (name,)
        for name in [f"nav_history_{code}.csv" for code in codes]
        + NON_MATCHING_FILE_NAMES
        + [None]
    ]
    write_partitioned_csv(
        extract(spark, "scheme_nav_files", "file_name", file_names),
        str(tmp_path),
        "file_name",
    )
    assert rows(read_nav_files(spark, str(tmp_path)), "seq", "amfi_code") == list(
        enumerate(codes, 1)
    )


def test_folder_without_nav_files_returns_empty_df(spark, tmp_path):
    assert rows(read_nav_files(spark, str(tmp_path))) == []


def test_accepts_only_well_formed_json_objects_with_data_array(spark):
    valid = [
        '{"data": []}',
        ' {"status": "ok",\n "data": [{"nav": "1"}], "meta": {"data": 1}}\n',
    ]
    missing_array = [
        "{}",
        '{"data": null}',
        '{"data": "[]"}',
        '{"data": {"nav": "1"}}',
        '{"Data": []}',
        '[{"data": []}]',
    ]
    malformed = [
        None,
        "",
        "<html>",
        '{"data": [{"nav": "1"}]',
        '{"data": [], "status": "o',
        "{'data': []}",
        '{"data": [1,]}',
    ]
    trailing_content = [
        '{"data": []} x',
        '{"data": []}}',
        '{"data": []}]',
        '{"data": []},{}',
        '{"data": []}{"data": []}',
    ]
    trailing_content.append('{"data": [{"nav": "1"}]},{"end_of_payload":true}] junk')
    records = [
        ("A", body) for body in valid + missing_array + malformed + trailing_content
    ] + [(None, valid[0])]
    validated_df = payloads.validate_payloads(
        extract(spark, "nav_payloads", "amfi_code payload", records)
    )
    assert rows(payloads.get_rejected_payloads(validated_df), "seq") == [
        (seq,) for seq in range(3, len(records) + 1)
    ]


def test_flatten_payloads_emits_one_row_per_array_element(spark):
    body = """{"data": [{"nav": "1,234.5", "date": "02-01-2024", "remark": "x"}, 7, null, "", [1],
        {"date": "2024-01-03", "nav": -2.5}, {"date": 45321, "nav": "inf"}, "{\\"nav\\": \\"5\\"}"]}"""
    validated_df = payloads.validate_payloads(
        extract(spark, "nav_payloads", "amfi_code payload", [("A", body)])
    )
    null_rows = [(position, None, None) for position in (1, 2, 3, 4)]
    expected = [
        (0, day(2), 1234.5),
        *null_rows,
        (5, day(3), -2.5),
        (6, None, None),
        (7, None, None),
    ]
    assert (
        rows(payloads.flatten_payloads(validated_df), "position", "date", "nav")
        == expected
    )


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), columns("value int"))
    for batch_id, value in [(0, 1), (1, 2), (1, 2), (2, 3)]:
        table.write(batch_id, make_df(spark, "value int", [(value,)]))
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert rows(table.read()) == [(1,), (2,)]


def test_upserts_survive_compaction_and_earlier_snapshots_stay_readable(
    spark, tmp_path
):
    schema_ddl = "key string, value int"
    table = KeyedTable(
        spark, str(tmp_path), columns(schema_ddl), ["key"], compact_after=3
    )
    for batch_id, keys in enumerate(["ab", "bc", "a", "cd", "d"]):
        assert table.next_batch() == batch_id
        table.upsert(
            batch_id, make_df(spark, schema_ddl, [(key, batch_id) for key in keys])
        )
    assert [folder.name for folder in sorted(tmp_path.glob("green/batch=*"))] == [
        "batch=3",
        "batch=4",
    ]
    assert rows(table.read()) == [("a", 2), ("b", 1), ("c", 3), ("d", 4)]
    assert rows(table.read(before=2)) == [("a", 0), ("b", 1), ("c", 1)]
    assert rows(
        table.read(matching=make_df(spark, "key string", [("b",), ("d",)]))
    ) == [("b", 1), ("d", 4)]


def test_upserts_are_idempotent_and_keep_folder_count_bounded(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), columns("key int, value int"), ["key"], compact_after=2
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8]:
        table.upsert(
            batch_id, make_df(spark, "key int, value int", [(batch_id % 4, batch_id)])
        )
        assert len(list(tmp_path.glob("*/batch=*"))) <= 5
    assert rows(table.read()) == [(0, 8), (1, 5), (2, 6), (3, 7)]
    assert rows(table.read(before=8)) == [(0, 4), (1, 5), (2, 6), (3, 7)]


def test_files_with_different_schemas_are_loaded_and_reconciled(spark, tmp_path):
    csv_by_code = {
        "A": "date,nav\n01-01-2024,10.0\n02-01-2024,15\n02-01-2024,18\n09-01-2024,1\nnever,1\n01-01-2024,0\n",
        "B": 'nav,remark,date\n5,"two\nlines",2024-01-01\n',
        "C": "seq,date,nav\n40,2024-01-01,N.A.\n",
        "D": "nav,date\n",
    }
    for code, text in csv_by_code.items():
        (tmp_path / f"nav_history_{code}.csv").write_text(text)
    records = rows(read_nav_files(spark, str(tmp_path)))
    assert [records[0], records[1], records[-1]] == [
        (40, "C", day(1), None),
        (41, "A", day(1), 10.0),
        (47, "B", day(1), 5.0),
    ]
    assert rows(
        reconcile_nav_files(str(tmp_path), prices(spark, A=[10.0, 20.0], B=[5.0])).drop(
            "file_name"
        )
    ) == [
        ("A", "date,nav", 6, 2, 1, 1, 2, 25.0),
        ("B", "nav,remark,date", 1, 0, 0, 1, 0, None),
        ("C", "seq,date,nav", 1, 1, 0, 0, 0, None),
        ("D", "nav,date", 0, 0, 0, 0, 0, None),
    ]
