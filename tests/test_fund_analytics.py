"""Tests for returns, performance, the scorecard, risk and recommendations against hand-computed values."""

import dataclasses
import math
from datetime import date

import pytest

from fundloom.operators import benchmarks, performance, returns
from fundloom.operators.cleaning import clean_performance
from tests.support import day, extract, make_df, master, prices, rows

NAVS = [100.0, 110.0, 99.0, 108.9, 87.12, 108.9]
CLOSES = [1000.0, 1000.0, 950.0, 997.5, None, 1097.25]


def approx(*values):
    return pytest.approx(values, abs=1e-6)


def collect_series(df, column):
    return tuple(value for _, value in rows(df, "date", column))


def index(spark, closes):
    """Build a NIFTY100 extract in which each close is preceded by a superseded value and followed by an invalid one."""
    records = [
        (day(n), value)
        for n, close in enumerate(closes, 1)
        if close
        for value in (close + 1, close, 0.0)
    ]
    return extract(
        spark,
        "benchmark_indices",
        "date close_value",
        [*records, (None, 5.0)],
        index_name="NIFTY100",
    )


@pytest.fixture
def daily(spark):
    return returns.daily_returns(prices(spark, A=NAVS))


def test_daily_returns_are_normalized_by_calendar_days(spark, daily):
    assert collect_series(daily, "daily_return") == approx(
        None, 0.1, -0.1, 0.1, -0.2, 0.25
    )
    weekend_gap_df = prices(spark, A=[100.0, None, None, 133.1])
    assert collect_series(
        returns.daily_returns(weekend_gap_df), "daily_return"
    ) == approx(None, 0.1)
    assert collect_series(
        returns.aligned_returns(weekend_gap_df), "simple_return"
    ) == approx(0.331)


def test_aligned_returns_start_when_every_fund_has_a_price(spark):
    nav_df = prices(spark, A=[10.0, 11.0, 22.0, 11.0], B=[None, 5.0, None, 6.0, 3.0])
    expected_a = [("A", day(3), 1.0), ("A", day(4), -0.5), ("A", day(5), 0.0)]
    assert rows(returns.aligned_returns(nav_df)) == expected_a + [
        ("B", day(3), 0.0),
        ("B", day(4), 0.2),
        ("B", day(5), -0.5),
    ]
    assert rows(returns.aligned_returns(nav_df, funds=master(spark, "A"))) == expected_a
    assert (
        rows(returns.aligned_returns(prices(spark, A=[1.0, 2.0], B=[None, 1.0]))) == []
    )


def test_aligned_returns_can_skip_forward_fill_or_average_duplicates(spark):
    nav_df = prices(spark, A=[1.0, 2.0, 4.0, 2.0], B=[1.0, None, 1.0, 3.0])
    assert rows(returns.aligned_returns(nav_df, fill=False)) == [
        ("A", day(4), -0.5),
        ("B", day(4), 2.0),
    ]
    duplicate_dates_df = prices(spark, A=[10.0, 10.0]).union(
        prices(spark, A=[None, 20.0])
    )
    assert rows(returns.aligned_returns(duplicate_dates_df, average_repeats=True)) == [
        ("A", day(2), 0.5)
    ]


def test_as_of_and_month_end_navs_use_last_known_price(spark):
    nav_df = prices(spark, A=[1.0, 2.0], B=[None] * 59 + [5.0, 6.0])
    assert rows(returns.nav_as_of(nav_df, day(30))) == [("A", day(2), 2.0)]
    assert rows(
        returns.month_end_navs(nav_df), "amfi_code", "target_date", "nav", "age_days"
    ) == [
        ("A", date(2024, 1, 31), 2.0, 29),
        ("A", date(2024, 2, 29), 2.0, 58),
        ("A", date(2024, 3, 31), 2.0, 89),
        ("B", date(2024, 2, 29), 5.0, 0),
        ("B", date(2024, 3, 31), 6.0, 30),
    ]


def test_rolling_mean_window_counts_rows_not_days(spark):
    rolling_df = returns.rolling_nav_mean(
        prices(spark, A=[1.0, None, 3.0, 8.0]), window=2
    )
    assert collect_series(rolling_df, "rolling_mean_nav") == (None, 2.0, 5.5)


@pytest.mark.parametrize("window", [1, 11, 30])
def test_rolling_mean_is_numerically_stable_after_extreme_outlier(spark, window):
    navs = [1e200, *(math.sqrt(n) for n in range(1, 45))]
    expected_means = [
        pytest.approx(sum(navs[end - window : end]) / window, rel=1e-9)
        for end in range(window, 46)
    ]
    rolling_df = returns.rolling_nav_mean(prices(spark, A=navs), window)
    assert collect_series(rolling_df, "rolling_mean_nav") == (
        *[None] * (window - 1),
        *expected_means,
    )


def test_rolling_mean_uses_shared_calendar_of_filtered_schemes(spark):
    nav_df = prices(spark, C=[1.0] * 5, A=[1.0, None, 3.0, None, 8.0], B=[None, 2.0])
    rolling_df = returns.rolling_nav_mean(
        nav_df.where("amfi_code < 'C'"), window=2, shared_calendar=True
    )
    assert collect_series(rolling_df, "rolling_mean_nav") == (None, None, None, 5.5)


def test_cagr_uses_nominal_years_and_global_end_date(spark):
    records = [
        ("A", date(2021, 12, 30), 100.0),
        ("A", date(2023, 12, 29), 121.0),
        ("A", date(2024, 12, 31), 133.1),
    ]
    nav_df = make_df(
        spark,
        "amfi_code string, date date, nav double",
        records + [("closed", date(2022, 5, 5), 7.0)],
    )
    assert rows(performance.cagr(nav_df)) == [
        ("A", 0.1, 0.1, None),
        ("closed", 0.0, None, None),
    ]
    assert rows(performance.cagr(nav_df, date(2023, 12, 31), years=[2])) == [
        ("A", 0.1),
        ("closed", None),
    ]


def test_sharpe_and_sortino_require_nonzero_volatility(spark):
    nav_df = prices(
        spark, A=NAVS, flat=[5.0] * 3, new=[5.0], one_loss=[10.0, 11.0, 9.9]
    )
    volatile, flat, new, one_loss = (
        row[1:]
        for row in rows(performance.sharpe_sortino(returns.daily_returns(nav_df)))
    )
    assert volatile == approx(0.03, 0.16, 2.950879, 9.442812, 0.05)
    assert flat == (0.0, 0.0, None, None, None)
    assert new == (None,) * 5
    assert one_loss[3:] == (None, 0.0)


def test_align_benchmark_uses_last_known_close(spark, daily):
    assert collect_series(
        benchmarks.align_benchmark(daily, index(spark, CLOSES)), "bench_return"
    ) == approx(-0.05, 0.05, 0, 0.1)
    short_index_df = index(spark, [None, None, 100.0, 110.0])
    assert collect_series(
        benchmarks.align_benchmark(daily, short_index_df), "bench_return"
    ) == approx(0.1, 0.0, 0.0)


def test_alpha_beta_handles_regular_and_degenerate_cases(spark):
    nav_df = prices(spark, A=NAVS, flat=[5.0] * 6, new=[5.0, 6.0], two_pairs=NAVS[:4])
    regression_df = performance.alpha_beta(
        returns.daily_returns(nav_df), index(spark, CLOSES)
    )
    volatile, flat, new, two_pairs = (row[1:] for row in rows(regression_df))
    assert volatile == approx(-0.055, -13.86, 2.7, 0.864692, 4, 0.135308, 1.109054)
    assert flat == (0.0, 0.0, 0.0, 0.0, 4, 1.0, 0.0)
    assert new == (None, None, None, None, 0, None, None)
    assert two_pairs == approx(0.0, 0.0, 2.0, 1.0, 2, None, None)


def test_alpha_beta_is_null_for_constant_index(spark, daily):
    assert rows(performance.alpha_beta(daily, index(spark, [9.0] * 6))) == [
        ("A", None, None, None, None, 4, None, None)
    ]


def test_tracking_error_returns_row_for_index_without_closes(spark, daily):
    with_closes, without_closes = rows(
        benchmarks.tracking_error(daily, index(spark, CLOSES)),
        "index_name",
        "tracking_error",
        "n_obs",
    )
    assert with_closes == approx("NIFTY100", 2.052590, 4)
    assert without_closes == ("NIFTY50", None, 0)


def test_cumulative_returns(spark, daily):
    cumulative_df = benchmarks.cumulative_returns(daily, index(spark, CLOSES), ["A"])
    assert collect_series(cumulative_df.where("kind = 'fund'"), "cum_return") == approx(
        None, 0.1, -0.01, 0.089, -0.1288, 0.089
    )
    assert collect_series(
        cumulative_df.where("kind = 'index'"), "cum_return"
    ) == approx(None, 0.0, -0.05, -0.0025, 0.09725)


def test_max_drawdown_uses_earliest_trough_and_latest_preceding_peak(spark):
    nav_df = prices(spark, A=[10.0, 12.0, 12.0, 9.0, 12.0, 9.0], rising=[1.0, 2.0])
    expected = [
        ("A", -0.25, -25.0, day(3), day(4)),
        ("rising", 0.0, 0.0, day(1), day(1)),
    ]
    assert rows(performance.max_drawdown(nav_df)) == expected


METRICS_SCHEMA = "amfi_code string, cagr_3yr_pct double, sharpe_ratio double, alpha_ann double, max_drawdown_pct double"


def make_performance_df(spark, fields, records):
    return clean_performance(
        extract(spark, "scheme_performance", f"amfi_code {fields}", records)
    )
