"""Compare queries that have a SQL equivalent against DuckDB on the sample extracts, and check their physical plans."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from fundloom.queries import funds, investors, preparation
from fundloom.queries.catalog import named_queries
from fundloom.queries.statements import list_statement_names
from fundloom.schemas import EXTRACT_SCHEMAS
from tests.support import get_physical_plan, rows, get_sample_folder

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
OPEN_KEY = "transaction_id"
QUERIES_WITH_SQL = sorted(set(list_statement_names()) & set(named_queries()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    """Return the folder of regular samples or, if available, edge-case samples with unusual nulls and duplicates."""
    if request.param == "odd" and not Path(get_sample_folder("odd")).is_dir():
        pytest.skip("The odd samples are optional.")
    return get_sample_folder(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, folder, request):
    """Yield a future for the result of each selected query, keyed by query name.

    Queries run concurrently because a single query leaves most cores idle. The physical plan of every result,
    and of every intermediate table that is checkpointed or written, is checked for operators that do not scale.
    """

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plan = get_physical_plan(get_df(instance))
            assert [node for node in UNSCALABLE_NODES if node in plan] == []
            return action(instance, *args, **kwargs)

        return wrapper

    selected_tests = {item.name for item in request.session.items}
    query_names = [
        name
        for name in QUERIES_WITH_SQL
        if f"test_query_matches_its_statement[{Path(folder).name}-{name}]"
        in selected_tests
    ]
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for action in ("checkpoint", "toArrow"):
            patch.setattr(
                df_class,
                action,
                with_plan_check(getattr(df_class, action), lambda df: df),
            )
        patch.setattr(
            df_class,
            "write",
            property(with_plan_check(df_class.write.fget, lambda df: df)),
        )
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), named_queries()[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


def test_profiles_match_pandas(spark):
    folder, expected = get_sample_folder("sf0.01"), []
    for name in EXTRACT_SCHEMAS.keys() - {"nav_payloads"}:
        table = pd.read_parquet(f"{folder}/{name}.parquet").drop(
            columns="seq", errors="ignore"
        )
        for column, values in table.items():
            counts = (
                len(table),
                values.isna().sum(),
                values.isin([math.inf, -math.inf]).sum(),
                table.duplicated().sum(),
            )
            expected.append((name, column, EXTRACT_SCHEMAS[name][column], *counts))
    assert rows(preparation.profile_tables(spark, folder)) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_nav,
        preparation.combine_nav_sources,
        funds.sharpe_sortino,
        funds.max_drawdown,
    ],
)
def test_cleaning_and_per_fund_metrics_are_lazy_and_scan_once(
    spark, spans_splits, query
):
    """All downstream steps reuse one shuffle by fund. Large inputs need another to pre-aggregate by day."""
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    jobs_before = set(get_job_ids())
    plan = get_physical_plan(query(spark, get_sample_folder("sf0.001")))
    assert set(get_job_ids()) <= jobs_before
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == (
        2 if spans_splits else 1
    )
    assert plan.count("nav_history.parquet") == 1


def test_cleaning_transactions_needs_no_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        preparation.clean_transactions(spark, get_sample_folder("sf0.001"))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(
        investors.sip_by_state(spark, get_sample_folder("sf0.001"))
    )
    assert "GreaterThan(amount_inr,0.0)" in plan and "IsNotNull(state)" in plan
    assert (
        "ReadSchema: struct<transaction_date:string,transaction_type:string,amount_inr:double,state:string>"
        in plan
    )
