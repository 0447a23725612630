"""Tests for bucketed loads of transactions spanning several file splits, using small files treated as large."""

import re

import pytest

from fundloom.operators import cleaning, dashboard, joins, sizing, star_schema
from fundloom.operators.reports import warehouse_views
from fundloom.plans import etl
from fundloom.schemas import WAREHOUSE_SCHEMAS, empty_table
from fundloom.sources.extracts import read_table
from tests.support import (
    read_csv_lines,
    day,
    make_df,
    master,
    get_physical_plan,
    rows,
    save_extract,
    list_scratch_entries,
)


@pytest.fixture
def delivered(spark, tmp_path, large_files, monkeypatch):
    """Return cleaned transactions skewed towards one pooled account.

    The account has half of the rows, each with a different city. Some rows have a null investor or an unknown fund.
    """
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    investor_ids = [
        "pool" if n % 2 else f"I{n % 14}" if n % 10 else None for n in range(400)
    ]
    trades = [
        (investor_id, "ABZ"[n % 3], str(day(1 + n % 9)), n + 1.0, f"City {n}")
        for n, investor_id in enumerate(investor_ids)
    ]
    path = tmp_path / "investor_transactions.parquet"
    fields = "investor_id amfi_code transaction_date amount_inr city"
    save_extract(path, "investor_transactions", fields, trades, transaction_type="SIP")
    return cleaning.clean_transactions(
        read_table(spark, str(tmp_path), "investor_transactions")
    )


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_physical_plan(df), re.M
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_investor_join_does_not_shuffle_bucketed_transactions(spark, delivered):
    cleaned = etl.materialize_cleaned(
        {"fund_master": master(spark, "A", "B"), "investor_transactions": delivered}
    )
    materialized = cleaned["investor_transactions"]
    dates_df = star_schema.dim_date(etl.observed_dates(cleaned))
    assert (
        len(
            get_shuffled_columns(
                star_schema.get_first_investor_records(materialized.rows)
            )
        )
        == 1
    )
    investors_df = star_schema.dim_investor(materialized.rows)
    funds_df = star_schema.dim_fund(master(spark, "A", "B"))
    assert rows(investors_df) == rows(star_schema.dim_investor(delivered))

    facts_df = star_schema.fact_transactions(
        materialized.rows, investors_df, funds_df, dates_df
    ).drop("transaction_id")
    assert "ShuffledHashJoin" in get_physical_plan(facts_df)
    assert not any(
        "amount_inr" in columns for columns in get_shuffled_columns(facts_df)
    )
    unbucketed_df = star_schema.fact_transactions(
        star_schema.materialize_transactions_with_ids(delivered),
        investors_df,
        funds_df,
        dates_df,
    )
    assert (
        rows(facts_df) == rows(unbucketed_df.drop("transaction_id"))
        and facts_df.count() == materialized.loadable == 240
    )
    assert (
        materialized.rows.where("investor_id = 'pool'")
        .select(joins.BUCKET_SALT)
        .distinct()
        .count()
        == 10
    )


def test_bucketing_applies_only_to_multi_split_input_within_bucket_limit(
    spark, delivered, monkeypatch
):
    assert (
        sizing.bucket_count(delivered) > 1
        and sizing.bucket_count(master(spark, "A")) == 0
    )
    monkeypatch.setattr(sizing, "MAX_BUCKETS", 2)
    assert sizing.bucket_count(delivered) == 0


def test_handles_large_input_with_no_valid_rows(spark, delivered):
    inputs = {
        "fund_master": master(spark, "A"),
        "investor_transactions": delivered.where("amount_inr > 1000"),
    }
    materialized = etl.materialize_cleaned(inputs)["investor_transactions"]
    assert (
        materialized.loadable,
        materialized.dates,
        rows(star_schema.dim_investor(materialized.rows)),
    ) == (0, frozenset(), [])


def test_full_refresh_drops_salt_column_and_temporary_bucketed_tables(
    spark, tmp_path, large_files
):
    header = "seq,investor_id,transaction_date,amfi_code,transaction_type,amount_inr,Desk no."
    lines = [f"{n},I{n % 7},2024-01-01,A,SIP,5,x" for n in range(200)]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/investor_transactions.csv").write_text("\n".join([header, *lines]))
    (tmp_path / "raw/fund_master.csv").write_text(
        "amfi_code,fund_house,scheme_name\nA,House,Fund\n"
    )
    scratch_before = list_scratch_entries(spark)
    counts = dict(
        rows(
            etl.full_refresh(
                spark, f"{tmp_path}/raw", f"{tmp_path}/out", f"{tmp_path}/warehouse"
            )
        )
    )
    assert (counts["fact_transactions"], counts["dim_investor"]) == (200, 7)
    output_lines = read_csv_lines(tmp_path / "out/investor_transactions.csv")
    assert (
        len(output_lines) == 201
        and "Desk no." in output_lines[0]
        and joins.BUCKET_SALT not in output_lines[0]
    )
    assert (
        list_scratch_entries(spark) <= scratch_before
        and spark.sql("SHOW TABLES LIKE 'fundloom_*'").isEmpty()
    )


def test_fund_overview_does_not_shuffle_per_investor_aggregates(spark):
    tables = {
        name: empty_table(spark, schema) for name, schema in WAREHOUSE_SCHEMAS.items()
    }
    trades = [(1, 1, "SIP", 5.0), (1, 1, "SIP", 7.0), (1, 2, "Redemption", 2.0)]
    schema = (
        "fund_id bigint, investor_id bigint, transaction_type string, amount_inr double"
    )
    tables["fact_transactions"] = make_df(spark, schema, trades)
    tables["dim_fund"] = star_schema.dim_fund(master(spark, "A", "B"))
    overview_df = dashboard.fund_overview(warehouse_views(tables))
    assert [
        columns
        for columns in get_shuffled_columns(overview_df)
        if "investor_id" in columns
    ] == [{"fund_key", "investor_id"}]
    metrics = rows(
        overview_df, "amfi_code", "investor_count", "transaction_count", "net_flow_inr"
    )
    assert metrics == [("A", 2, 3, 10.0), ("B", 0, 0, 0.0)]
