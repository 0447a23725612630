"""Tests for fund track records, capture ratios and investor lifecycle analytics against hand-computed results."""

from datetime import date

import pytest

from fundloom.operators import benchmarks, investor_lifecycle, returns, track_record
from tests.support import day, extract, make_df, prices, rows, transactions


def make_dated_prices_df(spark, *data):
    return make_df(spark, "amfi_code string, date date, nav double", data)


def test_drawdown_episodes_use_latest_peak_and_earliest_trough(spark):
    result = track_record.drawdown_episodes(
        prices(spark, A=[10.0, 10.0, 5.0, None, 5.0, 10.0, 9.0], B=[1.0, 2.0])
    )
    assert rows(result) == [
        ("A", day(2), 10.0, day(3), 5.0, -50.0, day(6), 1, 3),
        ("A", day(6), 10.0, day(7), 9.0, -10.0, None, 1, None),
    ]


def test_rolling_returns_end_on_last_known_price_within_history(spark):
    navs = {
        date(2020, 2, 29): 10.0,
        date(2020, 6, 1): 20.0,
        date(2021, 3, 1): 15.0,
        date(2022, 3, 1): 30.0,
    }
    result = track_record.rolling_returns(
        make_dated_prices_df(spark, *(("A", *price) for price in navs.items()))
    )
    assert rows(
        result,
        "years",
        "window_count",
        "min_return",
        "p25",
        "p50",
        "max_return",
        "positive_pct",
    ) == [
        (1, 3, -0.25, 0.375, 1.0, 1.0, pytest.approx(200 / 3)),
        (3, 0, None, None, None, None, None),
    ]


def test_var_breach_requires_return_strictly_below_trailing_percentile(spark):
    prices_df = prices(
        spark,
        A=[8.0, 16.0, 8.0, None, 2.0],
        flat=[1.0] * 6,
        young=[None, None, None, 1.0],
    )
    assert rows(track_record.var_backtest(prices_df, window_days=2)) == [
        ("A", 2, 1, 50.0, -45.0, -75.0),
        ("flat", 3, 0, 0.0, 0.0, None),
        ("young", 0, 0, None, None, None),
    ]


def test_cohort_retention_includes_inactive_years_and_returning_investors(spark):
    activity = [("x", 1), ("x", 2), ("y", 3), ("x", 740), ("z", 750), (None, 2000)]
    result = investor_lifecycle.cohort_retention(
        transactions(spark, [(*row, "A", "SIP", 1.0) for row in activity])
    )
    assert rows(result) == [
        (2024, 2024, 0, 2, 2, 100.0),
        (2024, 2025, 1, 2, 0, 0.0),
        (2024, 2026, 2, 2, 1, 50.0),
        (2026, 2026, 0, 1, 1, 100.0),
    ]


def test_investor_history_forward_fills_attributes_and_versions_each_change(spark):
    updates = [(1, None, "?"), (2, "Goa", "Verified"), (3, None, "?"), (5, "Goa", None)]
    updates += [(4, "Goa", None), (4, "Assam", None)]
    dated_rows = [(day(number).isoformat(), *rest) for number, *rest in updates]
    defaults = {"investor_id": "x", "transaction_type": "SIP", "amount_inr": 1.0}
    raw_df = extract(
        spark,
        "investor_transactions",
        "transaction_date state kyc_status",
        dated_rows,
        **defaults
    )
    assert rows(
        investor_lifecycle.investor_history(raw_df).drop(
            "investor_id", "city", "city_tier"
        )
    ) == [
        (1, day(1), day(2), None, None, 1),
        (2, day(2), day(4), "Goa", "Verified", 2),
        (3, day(4), day(5), "Assam", "Verified", 2),
        (4, day(5), None, "Goa", "Verified", 1),
    ]


def test_capture_ratios_split_days_by_index_direction(spark):
    index_levels = [
        (day(number), close)
        for number, close in enumerate([100.0, 100.0, 110.0, 99.0, 99.0], 1)
    ]
    benchmark_df = extract(
        spark,
        "benchmark_indices",
        "date close_value",
        index_levels,
        index_name="NIFTY50",
    )
    prices_df = prices(
        spark, A=[10.0, 10.0, 12.0, 11.4, 20.0], flat=[5.0] * 5, young=[1.0]
    )
    assert rows(
        benchmarks.capture_ratios(
            returns.daily_returns(prices_df), benchmark_df, ["NIFTY50"]
        )
    ) == [
        ("A", "NIFTY50", 1, 200.0, 1, 50.0, 4.0),
        ("flat", "NIFTY50", 1, 0.0, 1, 0.0, None),
        ("young", "NIFTY50", 0, None, 0, None, None),
    ]


def test_sip_backtest_buys_at_first_price_of_each_month_with_prices(spark):
    navs = {1: 10.0, 2: 99.0, 70: 5.0, 71: 20.0}
    prices_df = make_dated_prices_df(
        spark, ("B", day(3), 4.0), *(("A", day(n), nav) for n, nav in navs.items())
    )
    assert rows(track_record.sip_backtest(prices_df, instalment=100)) == [
        ("A", day(1), day(71), 2, 200.0, 30.0, 600.0, 200.0, 100.0),
        ("B", day(3), day(3), 1, 100.0, 25.0, 100.0, 0.0, 0.0),
    ]


def test_switch_flows_are_netted_and_capped_by_outflow_and_inflow(spark):
    funds_df = extract(
        spark,
        "fund_master",
        "amfi_code sub_category",
        [*zip("ABCD", "abcd"), ("E", None)],
    )
    trades = [
        ("shared", 1, "A", "Redemption", 300.0),
        ("shared", 2, "B", "Redemption", 100.0),
        ("shared", 3, "C", "Lumpsum", 200.0),
        ("tied", 1, "A", "Redemption", 30.0),
        ("tied", 1, "A", "SIP", 20.0),
        ("tied", 2, "D", "SIP", 50.0),
        ("tied", 2, "C", "SIP", 50.0),
        ("late", 31, "A", "Redemption", 5.0),
        ("late", 31, "E", "SIP", 5.0),
        ("late", 32, "B", "SIP", 5.0),
        (None, 1, "A", "Redemption", 5.0),
        (None, 1, "B", "SIP", 5.0),
    ]
    assert rows(
        investor_lifecycle.switch_flows(transactions(spark, trades), funds_df)
    ) == [
        ("2024-01", "a", "c", 2, 160.0),
        ("2024-01", "b", "c", 1, 50.0),
    ]
