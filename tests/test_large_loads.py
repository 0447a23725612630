"""Tests for the shuffles and output files produced when loading large extracts."""

import gzip
import re

import pyarrow.parquet as pq

from fundloom.operators import cleaning, star_schema
from fundloom.plans import etl
from fundloom.plans.fact_store import FactStore
from fundloom.plans.inputs import ProcessedInputs
from fundloom.schemas import columns
from fundloom.session import stored
from fundloom.sources.batch_tables import BatchTable
from fundloom.sources.extracts import read_table
from tests.support import (
    day,
    extract,
    make_df,
    master,
    get_physical_plan,
    rows,
    save_extract,
    transactions,
)


def test_load_shuffles_prices_once_unless_fund_is_skewed(
    spark, tmp_path, large_files, monkeypatch
):
    records = [
        (f"F{fund}", str(day(n)), str(n)) for n in range(1, 101) for fund in range(3)
    ]
    save_extract(
        tmp_path / "nav_history.parquet", "nav_history", "amfi_code date nav", records
    )
    raw_tables = {"nav_history": read_table(spark, str(tmp_path), "nav_history")}
    expected = [
        (f"F{fund}", day(n), n, "main") for fund in range(3) for n in range(1, 101)
    ]
    for skew_threshold, expected_shuffles in [(100, 1), (99, 2)]:
        monkeypatch.setattr(cleaning, "CROWDED_ROWS", skew_threshold)
        prices_df = etl._build_cleaning_plans(spark, raw_tables)["nav_history"]
        assert (
            get_physical_plan(prices_df).count("hashpartitioning") == expected_shuffles
        )
        assert rows(prices_df) == expected


def test_fact_parquet_files_are_compact(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), columns("id bigint, year int"), ("year",))
    table.write(
        0, spark.range(50_000, numPartitions=1).selectExpr("id", "2024 AS year")
    )
    (part_file,) = tmp_path.rglob("*.parquet")
    assert part_file.stat().st_size < 5000 and pq.ParquetFile(part_file).read()[
        "id"
    ].to_pylist() == list(range(50_000))


def test_large_datasets_are_written_as_gzipped_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(etl, "PART_RECORDS", 1)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/nav_history.csv").write_text(
        'seq,amfi_code,date,nav\n1,A,2024-01-01,1\n2,"B\nC",2024-01-02,2\n'
    )
    summary_df = etl.ingest_directory(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert rows(summary_df) == [("nav_history", "cleaned", 2, 2, 0)]
    part_files = list((tmp_path / "out/nav_history.csv").glob("part-*"))
    assert {
        gzip.decompress(path.read_bytes()).splitlines()[0] for path in part_files
    } == {b"amfi_code,date,nav,source"}
    assert rows(ProcessedInputs(spark, f"{tmp_path}/out").prices) == [
        ("A", day(1), 1.0),
        ("B\nC", day(2), 2.0),
    ]


def test_new_investors_get_surrogate_keys_in_first_record_order(spark):
    transactions_df = transactions(
        spark,
        [(code, 1, "A", "SIP", 1.0, str(n)) for n, code in enumerate("cabca")],
        "city",
    )
    new_investors_df = star_schema.get_first_investor_records(transactions_df).where(
        "investor_id != 'a'"
    )
    keyed_df = star_schema.assign_investor_keys(new_investors_df)
    assert rows(keyed_df, "investor_id", "investor_code", "city") == [
        (1, "c", "0"),
        (2, "b", "2"),
    ]


def test_monthly_summary_counts_distinct_keys_without_expand(
    spark, tmp_path, monkeypatch
):
    records = [
        (day(n), key % 2, key, 1.0)
        for n in (1, 2)
        for key in (1, 32_768, 32_769, 65_537)
    ] + [(day(32), 1, 1, 1.0)]
    facts_df = make_df(
        spark,
        "date date, fund_id bigint, investor_id bigint, amount_inr double",
        records,
    )
    monkeypatch.setattr(
        FactStore,
        "tables",
        lambda _: {"fact_nav": facts_df.limit(0), "fact_transactions": facts_df},
    )
    summary_df = FactStore(spark, str(tmp_path)).monthly_account()
    assert "Expand" not in get_physical_plan(summary_df)
    assert rows(summary_df) == [
        ("fact_transactions", "2024-01", 8, 2, 4, day(1), day(2), 8.0),
        ("fact_transactions", "2024-02", 1, 1, 1, day(32), day(32), 1.0),
    ]


def get_compression_codecs(df):
    file_metadata = [
        pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
    ]
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }


def test_load_uses_zstd_for_facts_and_snappy_for_lookup_tables(spark):
    transactions_df = transactions(spark, [("x", 1, "A", "SIP", 1.0)])
    cleaned = etl.materialize_cleaned(
        {"fund_master": master(spark, "A"), "investor_transactions": transactions_df}
    )
    assert [
        (get_compression_codecs(table.rows), table.loadable)
        for table in cleaned.values()
    ] == [({"SNAPPY"}, 1), ({"ZSTD"}, 1)]
