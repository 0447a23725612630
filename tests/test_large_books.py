"""Tests for query plans on large NAV and transaction tables, using small files that are treated as large."""

import random
import re

import duckdb
import pytest

from fundloom.queries import funds, investors, preparation
from fundloom.queries.statements import get_statement_sql
from tests.support import assert_tables_equal, day, get_physical_plan, save_extract


@pytest.fixture
def books(tmp_path, large_files, like_a_cluster):
    rng, codes = random.Random(0), ["A", "B", "C"]

    def random_date():
        return str(day(rng.randrange(1, 800, 13)))

    nav_records = [
        (rng.choice(codes), random_date(), str(rng.randint(10, 30))) for _ in range(200)
    ]
    save_extract(
        tmp_path / "nav_history.parquet",
        "nav_history",
        "amfi_code date nav",
        nav_records,
    )
    txn_types = ["SIP", "Lumpsum", "Redemption"]
    trades = [
        (
            f"I{n % 4}",
            rng.choice(codes),
            random_date(),
            rng.choice(txn_types),
            n + 100.0,
        )
        for n in range(400)
    ]
    fields = "investor_id amfi_code transaction_date transaction_type amount_inr"
    save_extract(
        tmp_path / "investor_transactions.parquet",
        "investor_transactions",
        fields,
        trades,
    )
    master_records = [("A", "House", 1.5), ("B", "House", None)]
    save_extract(
        tmp_path / "fund_master.parquet",
        "fund_master",
        "amfi_code fund_house expense_ratio_pct",
        master_records,
    )
    return tmp_path


def verify_query_and_get_plan(spark, query, folder):
    """Assert that the query result matches its reference SQL in DuckDB, and return the physical plan."""
    result_df = query(spark, str(folder))
    plan = get_physical_plan(result_df)
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        assert_tables_equal(
            result_df.toArrow(),
            connection.execute(get_statement_sql(query.__name__)).to_arrow_table(),
        )
    return plan


def test_fee_statement_avoids_shuffle_by_investor(spark, books):
    plan = verify_query_and_get_plan(spark, investors.investor_fee_statement, books)
    assert not [
        line
        for line in plan.splitlines()
        if "hashpartitioning" in line and "investor_id" in line
    ]


def test_rolling_returns_repartition_by_input_size(spark, books):
    plan = verify_query_and_get_plan(spark, funds.rolling_returns, books)
    assert plan.count("hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2


def test_personalized_fund_picks_repartition_by_input_size(spark, books):
    purchases = [(f"I{n}", "AB"[n % 2], str(day(1))) for n in range(50)] + [
        ("late", "A", str(day(400)))
    ]
    fields = "investor_id amfi_code transaction_date"
    constant_values = {"transaction_type": "SIP", "amount_inr": 1.0}
    save_extract(
        books / "investor_transactions.parquet",
        "investor_transactions",
        fields,
        purchases,
        **constant_values,
    )
    picks_df = investors.personalized_fund_picks(spark, str(books))
    assert re.search(
        r"hashpartitioning\(investor_id\S+ amfi_code.*REPARTITION_BY_NUM",
        get_physical_plan(picks_df),
    )
    assert sorted(row[:3] for row in picks_df.collect()) == sorted(
        (f"I{n}", 1, "BA"[n % 2]) for n in range(50)
    )


def test_restatement_detection_repartitions_by_input_size(spark, books):
    plan = verify_query_and_get_plan(spark, preparation.dedupe_nav_keep_last, books)
    assert plan.count("hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 1
    verify_query_and_get_plan(spark, investors.nav_restatement_impact, books)


def test_nav_deduplication_partition_count_scales_with_input_size(
    spark, tmp_path, large_files
):
    def get_partition_count(row_count):
        nav_records = [(f"F{n}", str(day(1)), str(n + 1)) for n in range(row_count)]
        save_extract(
            tmp_path / f"{row_count}/nav_history.parquet",
            "nav_history",
            "amfi_code date nav",
            nav_records,
        )
        plan = get_physical_plan(
            preparation.dedupe_nav_keep_last(spark, f"{tmp_path}/{row_count}")
        )
        plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
        assert plan_nodes.index("Exchange") < plan_nodes.index("HashAggregate")
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    base_row_count = 500 * spark.sparkContext.defaultParallelism
    assert get_partition_count(4 * base_row_count) > 3 * get_partition_count(
        base_row_count
    )
