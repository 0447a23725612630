"""End-to-end query tests on a small synthetic dataset with hand-computed expected results."""

import math
from datetime import date

import pytest

from fundloom.operators import quality
from fundloom.queries.catalog import named_queries
from tests.support import day, make_df, rows, save_extract

# From day 3 onward, fund A's daily return is twice the index return: +20%, -50%, +20%.
NAVS = ["100", "100", "120", "60", "72"]
CLOSES = [1000.0, 1000.0, 1100.0, 825.0, 907.5]
LUMP_SUM_DAYS = (1, 11, 21, 31, 41, 51)


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")

    def write_table(name, fields, records, **constant_cols):
        save_extract(folder / f"{name}.parquet", name, fields, records, **constant_cols)

    funds = [
        ("A", "Alpha", "Equity"),
        ("B", "Beta", "Equity"),
        ("C", "Gamma", "Hybrid"),
    ]
    write_table(
        "fund_master", "amfi_code scheme_name category", funds, fund_house="House"
    )
    navs = [("A", day(number).isoformat(), nav) for number, nav in enumerate(NAVS, 1)]
    navs += [("A", "01-01-2024", "0"), ("Z", "2024-01-01", "1"), (None, "", "")]
    write_table("nav_history", "amfi_code date nav", navs)
    closes = [(day(number), close) for number, close in enumerate(CLOSES, 1)]
    write_table("benchmark_indices", "date close_value", closes, index_name="NIFTY100")
    write_table(
        "scheme_performance",
        "amfi_code sharpe_ratio",
        [("A", "1.5"), ("B", "0.5"), ("Y", "9")],
    )
    payments = [
        ("x", day(number).isoformat(), "A", "Lumpsum", 10.0, "Goa")
        for number in LUMP_SUM_DAYS
    ]
    payments += [
        ("y", "2023-12-31", "B", "SIP", 30.0, "Goa"),
        ("y", "2024-01-31", "Z", "SIP", 50.0, "Assam"),
    ]
    fields = "investor_id transaction_date amfi_code transaction_type amount_inr state"
    write_table(
        "investor_transactions",
        fields,
        [*payments, (None, "2020-01-01", "A", "SIP", -1.0, "Goa")],
        age_group="26-35",
    )
    holdings = [
        ("A", "a", "Banks", 75.0),
        ("A", "b", "Power", 25.0),
        ("C", "a", "Banks", 9.0),
    ]
    holdings += [("B", f"s{number}", "Power", 10.0) for number in range(10)]
    write_table(
        "portfolio_holdings",
        "amfi_code stock_symbol sector weight_pct",
        holdings,
        portfolio_date=day(1),
    )
    folio_counts = [
        ("2021-12", 1.0),
        ("2022-03", 2.0),
        ("2023-01", None),
        ("2025-12", 4.0),
        ("2025-13", 5.0),
    ]
    write_table("industry_folio_count", "month total_folios_crore", folio_counts)
    return lambda name: named_queries()[name](spark, str(folder))


def test_performance_table(query):
    sharpe = (-0.025 - 0.065 / 252) / math.sqrt(0.33 / 4 - 0.025**2) * math.sqrt(252)
    expected = ("A", None, None, None, sharpe, None, 0.0, 2.0, -50.0, day(3), day(4))
    assert rows(query("performance_table")) == [
        pytest.approx(expected),
        ("Z", *[None] * 7, 0.0, day(1), day(1)),
    ]


def test_alpha_beta_report(query):
    result = rows(
        query("alpha_beta_report"),
        "amfi_code",
        "scheme_name",
        "beta",
        "r_value",
        "p_value",
        "n_obs",
    )
    assert result == [
        ("A", "Alpha", 2.0, 1.0, 0.0, 3),
        ("Z", None, None, None, None, 0),
    ]


def test_nav_trend_and_riskiest_funds(query):
    assert rows(query("nav_trend")) == [
        ("A", "Alpha", day(number), float(nav)) for number, nav in enumerate(NAVS, 1)
    ]
    result = rows(
        query("riskiest_funds"),
        "rank",
        "amfi_code",
        "var_95_pct",
        "cvar_95_pct",
        "sharpe_ratio",
    )
    assert result == [(1, "A", -42.5, -50.0, 1.5), (2, "Z", 0.0, 0.0, None)]


def test_concentration_reports(query):
    assert rows(
        query("concentration_extremes"), "side", "rank", "amfi_code", "hhi_index"
    ) == [
        ("most_concentrated", 1, "A", 0.625),
        ("most_concentrated", 2, "B", 0.1),
        ("most_diversified", 1, "B", 0.1),
        ("most_diversified", 2, "A", 0.625),
    ]
    assert rows(query("concentration_summary")) == [
        ("High (Concentrated)", 2, 1, 0.625, 1.5, 1.0),
        ("Low (Diversified)", 1, 1, 0.1, 0.5, 1.0),
        ("Moderate", 0, 0, None, None, 1.0),
    ]
    sectors = rows(query("top_sector_frequency"), "rank", "sector", "fund_count")
    assert sectors == [(1, "Banks", 1), (1, "Banks", 2), (2, "Power", 1)]


def test_fund_code_consistency(query):
    assert rows(query("fund_code_consistency")) == [
        ("A", "ok", 6, 7, 1, 2),
        ("B", "no_nav", 0, 1, 1, 10),
        ("C", "no_nav", 0, 0, 0, 1),
        ("Y", "not_in_master", 0, 0, 1, 0),
        ("Z", "not_in_master", 1, 1, 0, 0),
    ]


def test_check_constraints(query):
    assert rows(
        query("check_constraints").where("raw_violations + clean_violations > 0")
    ) == [
        ("investor_transactions", "fund_key", 1, 1),
        ("investor_transactions", "not_null", 1, 0),
        ("investor_transactions", "positive", 1, 0),
        ("nav_history", "fund_key", 1, 1),
        ("nav_history", "not_null", 1, 0),
        ("nav_history", "positive", 1, 0),
        ("nav_history", "unique", 1, 0),
        ("scheme_performance", "fund_key", 1, 1),
    ]


def test_folio_growth(query):
    assert rows(query("folio_growth")) == [
        (date(2022, 3, 1), 2.0, True, False),
        (date(2023, 1, 1), None, False, False),
        (date(2025, 12, 1), 4.0, False, True),
    ]


def test_sip_by_state_and_cohorts(query):
    assert rows(query("sip_by_state")) == [(1, "Assam", 50.0), (2, "Goa", 30.0)]
    assert (
        rows(query("assign_cohorts"), "investor_id", "cohort_year")
        == [("x", 2024)] * 6 + [("y", 2023)] * 2
    )


def test_metric_histograms(query):
    non_empty_bins_df = query("metric_histograms").where("value_count > 0")
    assert rows(non_empty_bins_df, "metric", "bin", "value_count") == [
        ("avg_gap_days", 16, 1),
        ("daily_return", 1, 1),
        ("daily_return", 86, 1),
        ("daily_return", 120, 2),
        ("equity_hhi", 1, 1),
        ("equity_hhi", 20, 1),
    ]


def test_approx_quantiles(query):
    assert rows(query("approx_quantiles").where("percentile IN (1, 99)")) == [
        ("avg_gap_days", "All", 1, 1, 10.0),
        ("avg_gap_days", "All", 99, 1, 10.0),
        ("daily_return", "All", 1, 4, -0.5),
        ("daily_return", "All", 99, 4, 0.2),
        ("sip_amount", "26-35", 1, 2, 30.0),
        ("sip_amount", "26-35", 99, 2, 50.0),
    ]


def test_profile_distinguishes_null_from_nan_when_counting_duplicates(spark):
    df = make_df(
        spark,
        "a double, b double",
        [(None, math.nan), (math.nan, None), (None, 1.0), (math.nan, 1.0)],
    )
    assert rows(quality.profile_table(df), "null_count", "duplicate_rows") == [
        (2, 0),
        (4, 0),
    ]
