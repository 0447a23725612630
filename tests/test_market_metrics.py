"""Tests for the pass that materializes only per-fund metrics, and the large-input plans of the jobs that use it."""

import pytest

from fundloom.operators import cleaning, performance
from fundloom.queries import funds
from tests.support import (
    day,
    extract,
    get_physical_plan,
    rows,
    get_sample_folder,
    list_scratch_entries,
)

# Day 367 is a year after day 1.
NAV_ROWS = [
    ("A", 1, "100"),
    ("A", 2, "50"),
    ("A", 367, "120"),
    ("B", 1, "10"),
    ("B", 3, "N.A."),
    ("B", 9, "11"),
]


def make_nav_history_df(spark, records):
    return extract(
        spark,
        "nav_history",
        "amfi_code date nav",
        [(code, day(n).isoformat(), nav) for code, n, nav in records],
    )


def closes(spark):
    index_closes = [(day(n), 1000.0 + n * n % 17) for n in range(1, 370)]
    return extract(
        spark,
        "benchmark_indices",
        "date close_value",
        index_closes,
        index_name="NIFTY100",
    )


@pytest.mark.parametrize(
    ("expected_end", "passes"), [(day(367), 1), (day(368), 2), (day(9), 2), (None, 2)]
)
def test_expected_end_date_only_affects_number_of_passes(spark, expected_end, passes):
    prices_df = cleaning.clean_nav(make_nav_history_df(spark, NAV_ROWS))
    entries_before = list_scratch_entries(spark)
    metrics_df, end_date = performance.market_metrics(
        prices_df, closes(spark), expected_end
    )
    assert [
        spark.read.parquet(path).count()
        for path in list_scratch_entries(spark) - entries_before
    ] == [2] * passes
    assert end_date == day(367) and rows(metrics_df, "amfi_code", "cagr_1yr") == [
        ("A", 0.2),
        ("B", 0.1),
    ]
    assert rows(metrics_df) == rows(
        performance.fund_metrics(
            performance.materialize_daily_features(prices_df, closes(spark))
        )
    )


def test_end_date_ignores_rows_dropped_by_cleaning(spark):
    raw_df = make_nav_history_df(spark, [*NAV_ROWS, ("A", 368, "0"), (None, 400, "5")])
    assert cleaning.get_latest_raw_nav_date(raw_df) == day(368)
    metrics_df, end_date = performance.market_metrics(
        cleaning.clean_nav(raw_df), closes(spark), day(368)
    )
    assert end_date == day(367) and rows(metrics_df, "amfi_code", "cagr_1yr") == [
        ("A", 0.2),
        ("B", 0.1),
    ]


@pytest.mark.parametrize("deliveries", [[], [("A", 1, "-1")]])
def test_no_valid_prices_returns_empty_metrics_and_no_end_date(spark, deliveries):
    raw_df = make_nav_history_df(spark, deliveries)
    metrics_df, end_date = performance.market_metrics(
        cleaning.clean_nav(raw_df),
        closes(spark),
        cleaning.get_latest_raw_nav_date(raw_df),
    )
    assert (rows(metrics_df), end_date) == ([], None)


def test_cumulative_returns_rescans_prices_for_top_funds_only(spark):
    plan = get_physical_plan(
        funds.cumulative_returns(spark, get_sample_folder("sf0.001"))
    )
    assert plan.count("nav_history.parquet") == 1 and "In(amfi_code" in plan
