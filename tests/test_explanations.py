"""Tests for price alerts, investor statements, attribution and style analysis.

Expected values are computed by hand or by brute force.
"""

import itertools
from datetime import date

import numpy as np
import pytest

from fundloom.functions.kernels import min_norm_point_weights
from fundloom.operators import attribution, investor_statements
from fundloom.operators.backtest import scorecard_backtest
from fundloom.operators.cleaning import dedupe_nav_keep_last
from fundloom.operators.performance import materialize_daily_features
from fundloom.operators.price_alerts import price_alerts
from fundloom.operators.returns import daily_returns
from fundloom.queries import funds
from fundloom.queries.statements import prepend_dependency_ctes
from tests.support import (
    day,
    run_duckdb_query,
    extract,
    master,
    prices,
    rows,
    get_sample_folder,
    transactions,
)


def test_each_alert_type_triggers_at_its_threshold(spark):
    navs_with_jump = list(100 * np.cumprod([1, 1.01, 0.99, 1.01, 0.99, 1.2, 1.01]))
    nav_df = prices(
        spark,
        gaps=[1.0, *[None] * 6, 2.0, *[None] * 7, 3.0],
        still=[1.0] * 4 + [2.0] * 5,
        jumps=[None, *navs_with_jump],
    )
    assert rows(price_alerts(daily_returns(nav_df), window=4)) == [
        ("gaps", "gap", day(8), day(16), 8.0),
        ("jumps", "jump", day(6), day(7), 20.0),
        ("jumps", "stopped", day(8), day(16), 8.0),
        ("still", "frozen", day(5), day(9), 5.0),
    ]


def test_restated_nav_affects_transactions_until_superseded(spark):
    nav_records = [(1, "10"), (1, "8"), (40, "20"), (40, "20"), (50, "20"), (50, "25")]
    raw_df = extract(
        spark,
        "nav_history",
        "date nav",
        [(str(day(n)), nav) for n, nav in nav_records],
        amfi_code="A",
    )
    trades = [
        (0, "SIP"),
        (39, "SIP"),
        (39, "Redemption"),
        (40, "SIP"),
        (900, "Lumpsum"),
    ]
    transactions_df = transactions(
        spark,
        [
            (investor_id, n, "A", txn_type, 400.0)
            for n, txn_type in trades
            for investor_id in ("x", None)
        ],
    )
    impact_df = investor_statements.restatement_impact(
        transactions_df, dedupe_nav_keep_last(raw_df)
    )
    assert rows(impact_df) == [("x", "A", 3, 1200.0, 10.0, 14.0, 250.0, 350.0)]


def test_fees_accrue_daily_and_split_by_calendar_year(spark):
    nav_df = prices(spark, A=[10.0, *[None] * 364, 20.0], B=[5.0])
    trades = [
        ("x", 365, "A", "SIP", 100.0),
        ("x", 369, "A", "Redemption", 400.0),
        ("x", 370, "A", "SIP", 200.0),
    ]
    trades += [
        ("x", 372, "A", "SIP", 60.0),
        ("y", 0, "B", "SIP", 7.0),
        ("y", 371, "B", "SIP", 5.0),
    ]
    master_df = master(spark, "A", expense_ratio_pct=3.65)
    assert rows(
        investor_statements.fee_statement(
            transactions(spark, trades), nav_df, master_df
        )
    ) == [
        ("x", "A", 2024, 2, 150.0, 0.03),
        ("x", "A", 2025, 3, round(460 / 3, 9), 0.046),
        ("y", "B", 2025, 2, 5.0, None),
    ]


def test_attribution_effects_sum_to_excess_return_over_average_fund(spark):
    march, june = date(2024, 3, 31), date(2024, 6, 30)
    march_holdings = [
        ("A", "up", "Tech", 30.0),
        ("A", "flat", None, 30.0),
        ("B", "down", "Tech", 9.0),
        ("B", "gone", "Oil", 5.0),
    ]
    june_holdings = [
        ("A", stock, None, 1.0, june, price)
        for stock, price in [("up", 11.0), ("up", 15.0), ("flat", 10.0)]
    ]
    records = (
        [(*holding, march, 10.0) for holding in march_holdings]
        + june_holdings
        + [("C", "down", None, 1.0, june, 7.0)]
    )
    fields = "amfi_code stock_symbol sector weight_pct portfolio_date current_price_inr"
    assert rows(
        attribution.sector_attribution(
            extract(spark, "portfolio_holdings", fields, records)
        )
    ) == [
        ("A", march, june, "Tech", 0.5, 0.3, 0.75, -0.1, 0.00625, 0.2),
        ("A", march, june, "Unknown", 0.5, 0.0, 0.25, 0.0, 0.01875, 0.0),
        ("B", march, june, "Tech", 1.0, -0.3, 0.75, -0.1, -0.00625, -0.2),
        ("B", march, june, "Unknown", 0.0, None, 0.25, 0.0, -0.01875, 0.0),
    ]


def test_min_norm_point_matches_brute_force_subset_search():
    rng = np.random.default_rng(0)
    for _ in range(150):
        points = (
            rng.normal(size=(5, rng.integers(1, 7))) + rng.normal()
        ) * 10.0 ** rng.integers(-1, 3, (5, 1))
        points[4] = points[rng.integers(5)]
        min_squared_norm = np.inf
        for subset in (
            np.array(combination)
            for size in range(1, 6)
            for combination in itertools.combinations(points, size)
        ):
            coefficients = np.linalg.lstsq(
                (subset[1:] - subset[0]).T, -subset[0], rcond=None
            )[0]
            if (coefficients >= 0).all() and coefficients.sum() <= 1:
                min_squared_norm = min(
                    min_squared_norm,
                    np.square(
                        subset[0] + coefficients @ (subset[1:] - subset[0])
                    ).sum(),
                )
        weights = min_norm_point_weights(points @ points.T)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert np.square(weights @ points).sum() == pytest.approx(
            min_squared_norm, rel=1e-9, abs=1e-8
        )


def test_style_weights_are_optimal_on_sample_extracts(spark):
    folder = get_sample_folder("sf0.01")
    sql = prepend_dependency_ctes(
        "SELECT r.*, sub_category FROM aligned_returns r LEFT JOIN fund_master USING (amfi_code)"
    )
    returns_pdf = run_duckdb_query(sql, folder).to_pandas()
    fund_returns, style_returns = (
        returns_pdf.pivot_table("simple_return", "date", name)
        for name in ("amfi_code", "sub_category")
    )
    declared_styles = dict(zip(returns_pdf.amfi_code, returns_pdf.sub_category))
    result_pdf = funds.fund_style_analysis(spark, folder).toPandas()
    assert set(result_pdf.amfi_code) == set(
        fund_returns.columns[fund_returns.nunique() > 1]
    )
    for code, exposures in result_pdf.sort_values("style").groupby("amfi_code"):
        assert list(exposures["style"]) == list(style_returns) and list(
            exposures.is_declared
        ) == [name == declared_styles[code] for name in style_returns]
        weights = exposures.weight.to_numpy()
        variance = fund_returns[code].var(ddof=0)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        half_gradient = (
            np.cov(style_returns.sub(fund_returns[code], axis=0).T, ddof=0)
            @ weights
            / variance
        )
        assert np.allclose(
            exposures.r_squared, 1 - weights @ half_gradient
        ) and np.allclose(exposures.fund_variance / variance, 1)
        # The loss is convex, so twice this value is an upper bound on the optimality gap.
        assert weights @ half_gradient - half_gradient.min() < 1e-6


def test_empty_inputs_return_no_rows(spark):
    empty_nav_df = prices(spark)
    empty_master_df = master(spark)
    results = [
        price_alerts(daily_returns(empty_nav_df)),
        attribution.style_analysis(empty_nav_df, empty_master_df),
        scorecard_backtest(
            materialize_daily_features(
                empty_nav_df, extract(spark, "benchmark_indices", "", [])
            ),
            empty_master_df,
        ),
    ]
    assert [rows(result) for result in results] == [[]] * 3
