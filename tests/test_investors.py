"""Tests for investor cohorts, payment gaps, demographics, positions and money-weighted returns."""

import random

import pytest

from fundloom.operators import investors
from fundloom.queries import investors as queries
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


def test_cohorts_use_first_transaction_of_any_type_but_aggregate_only_lump_sums(spark):
    investor_x_trades = [
        ("x", -5, "A", "SIP", 1.0),
        ("x", 5, "B", "Lumpsum", 10.0),
        ("x", 6, "A", "Lumpsum", 10.25),
    ]
    other_trades = [
        ("y", 5, None, "Lumpsum", 20.25),
        ("z", 400, "A", "SIP", 1.0),
        (None, 5, "A", "Lumpsum", 99.0),
    ]
    cohorts_df = investors.cohort_summary(
        transactions(spark, investor_x_trades + other_trades), master(spark, "A", "B")
    )
    assert rows(cohorts_df) == [
        (2023, 1, 10.12, 20.25, 2, "A", "Fund A"),
        (2024, 1, 20.25, 20.25, 1, "N/A", "N/A"),
    ]
    assert rows(investors.cohort_highlights(cohorts_df)) == [
        (2023, 20.25, 2023, 1, 20.25, 2, "Fund A")
    ]
    assert rows(investors.cohort_highlights(cohorts_df.limit(0))) == [
        (None, None, None, None, None, 0, None)
    ]


def test_investor_is_at_risk_only_when_payment_gap_exceeds_35_days(spark):
    days_by_investor = {
        "edge": [0, 30, 60, 95, 125, 155],
        "late": [0, 0, 60, 96, 126, 155],
        "few": [0, 99, 200, 300, 400],
        "same": [3] * 6,
    }
    trades = [
        (investor_id, n, "A", "Lumpsum", 1.0)
        for investor_id, days in days_by_investor.items()
        for n in reversed(days)
    ]
    continuity_df = investors.investment_continuity(transactions(spark, trades))
    assert rows(continuity_df) == [
        ("edge", 6, 31.0, 35, 30, "NO", 6.0),
        ("late", 6, 31.0, 60, 0, "YES", 6.0),
        ("same", 6, 0.0, 0, 0, "NO", 6.0),
    ]
    assert rows(investors.top_at_risk_investors(continuity_df)) == [
        (1, "late", 6, 60, 6.0)
    ]
    summary = rows(investors.continuity_summary(continuity_df))
    assert summary == [
        pytest.approx((3, 1, 2, 100 / 3, 62 / 3, 31.0, 31.0, 6.0, "Moderate"))
    ]
    assert rows(investors.continuity_summary(continuity_df.limit(0))) == [
        (0, 0, 0, 0.0, None, None, None, 0.0, "Low")
    ]


def test_demographic_split_groups_nulls_as_unknown_but_drops_null_ages(spark):
    demographics = [("18-24", "F"), (None, None), (None, "Unknown"), ("60+", "f")]
    split_df = investors.demographic_split(
        transactions(
            spark,
            [("x", 1, "A", "SIP", 1.0, *attrs) for attrs in demographics],
            "age_group gender",
        )
    )
    assert rows(split_df) == [
        ("age_group", "18-24", 1, 50.0),
        ("age_group", "60+", 1, 50.0),
        ("city_tier", "Unknown", 4, 100.0),
        ("gender", "F", 1, 25.0),
        ("gender", "Unknown", 2, 50.0),
        ("gender", "f", 1, 25.0),
    ]


def test_box_plot_whiskers_stay_between_quartiles_and_iqr_fences(spark):
    amounts_by_group = {
        "spread": [1.0, 2.0, 3.0, 4.0, 7.0],
        "lopsided": [1.0, 1.0, 1.0, 101.0],
    }
    trades = [
        ("x", 1, "A", "SIP", amount, group)
        for group, amounts in amounts_by_group.items()
        for amount in amounts
    ]
    assert rows(
        investors.sip_amount_by_age(transactions(spark, trades, "age_group"))
    ) == [
        ("lopsided", 4, 1.0, 1.0, 26.0, 1.0, 26.0, 1),
        ("spread", 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
    ]


def test_approx_unique_investors_is_within_tolerance_at_every_cube_level(spark):
    folder = get_sample_folder("sf0.01")
    exact_sql = prepend_dependency_ctes(
        """SELECT ['house_year', 'house', 'year', 'total'][1 + grouping(fund_house, y)], coalesce(fund_house, 'All'),
            coalesce(y, 'All'), count(*), count(DISTINCT investor_id)
        FROM (SELECT *, year(transaction_date)::VARCHAR AS y FROM listed_transactions) GROUP BY CUBE (fund_house, y)"""
    )
    expected = sorted(
        tuple(row.values()) for row in run_duckdb_query(exact_sql, folder).to_pylist()
    )
    actual = rows(queries.approx_unique_investors(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.03, abs=1
    )
