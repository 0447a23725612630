"""Tests for the fitted models: holdout accuracy, data leakage and degenerate inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundloom.models.forecast import fund_performance_forecast
from fundloom.models.lapse import sip_lapse_prediction
from fundloom.models.picks import personalized_fund_picks
from fundloom.models.segments import investor_segments
from fundloom.plans.inputs import Inputs
from fundloom.queries.statements import get_statement_sql
from tests.support import (
    run_duckdb_query,
    master,
    rows,
    get_sample_folder,
    transactions,
)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, get_sample_folder("sf0.01"))


def run_reference_sql(name):
    return run_duckdb_query(
        get_statement_sql(name), get_sample_folder("sf0.01")
    ).to_pandas(date_as_object=False)


def days(count):
    return pd.Timedelta(days=count)


def test_forecast_ranks_volatility_without_holdout_leakage(inputs):
    result = (
        fund_performance_forecast(inputs.returns)
        .toPandas()
        .set_index("amfi_code")
        .sort_index()
    )
    returns = run_reference_sql("daily_returns")
    cutoff = returns.date.max() - days(90)
    train, holdout = (
        returns[mask].groupby("amfi_code").daily_return
        for mask in (returns.date <= cutoff, returns.date > cutoff)
    )
    is_eligible = (train.count() >= 252) & (holdout.count() >= 20)
    assert list(result.index) == list(is_eligible[is_eligible].index)
    assert list(result.actual_volatility) == pytest.approx(
        list(holdout.std(ddof=0)[result.index])
    )
    assert list(result.actual_mean_return) == pytest.approx(
        list(holdout.mean()[result.index])
    )
    assert (
        result.predicted_volatility.rank().corr(result.actual_volatility.rank()) >= 0.8
    )
    assert (
        0.5 <= result.predicted_volatility.sum() / result.actual_volatility.sum() <= 2
    )

    perturbed_return = F.col("daily_return") * F.when(
        F.col("date") > F.lit(cutoff.date()), -9
    ).otherwise(1)
    perturbed_result = fund_performance_forecast(
        inputs.returns.withColumn("daily_return", perturbed_return)
    ).toPandas()
    prediction_cols = ["predicted_mean_return", "predicted_volatility"]
    pd.testing.assert_frame_equal(
        perturbed_result.set_index("amfi_code").sort_index()[prediction_cols],
        result[prediction_cols],
    )


def test_lapse_scores_separate_classes_without_holdout_leakage(inputs):
    sip_keys = ["investor_id", "amfi_code"]
    result = (
        sip_lapse_prediction(inputs.transactions)
        .toPandas()
        .set_index(sip_keys)
        .sort_index()
    )
    payments = (
        run_reference_sql("clean_transactions")
        .query("transaction_type == 'SIP'")
        .dropna(subset=sip_keys)
    )
    end_date = payments.transaction_date.max()
    cutoff = end_date - days(180)
    active_sips = (
        payments[payments.transaction_date.between(cutoff - days(34), cutoff)]
        .groupby(sip_keys)
        .size()
        .index
    )
    assert (
        result.lapsed.to_dict()
        == (payments.groupby(sip_keys).transaction_date.max() < end_date - days(59))[
            active_sips
        ].to_dict()
    )
    lapsed_scores, retained_scores = (
        result.lapse_probability[mask].to_numpy()
        for mask in (result.lapsed, ~result.lapsed)
    )
    assert result.lapse_probability.between(0, 1).all()
    assert (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.7

    date_col = F.col("transaction_date")
    rescored_df = sip_lapse_prediction(
        inputs.transactions.where(
            (date_col <= F.lit(cutoff.date())) | (date_col == F.lit(end_date.date()))
        )
    )
    assert list(
        rescored_df.toPandas().sort_values(sip_keys).lapse_probability
    ) == pytest.approx(list(result.lapse_probability))


def test_lapse_scores_without_any_history(spark):
    payments_df = transactions(
        spark,
        [
            ("x", 1, "A", "SIP", 1.0),
            ("y", 1, "A", "SIP", 1.0),
            ("y", 181, "A", "SIP", 1.0),
        ],
    )
    assert rows(sip_lapse_prediction(payments_df)) == [
        ("x", "A", True, 0.5),
        ("y", "A", False, 0.5),
    ]


def test_segments_are_compact_and_match_nearest_centroid(inputs):
    result = (
        investor_segments(inputs.transactions).toPandas().sort_values("investor_id")
    )
    assert list(result.transaction_count) == list(
        run_reference_sql("clean_transactions").groupby("investor_id").size()
    )
    features = np.column_stack(
        [
            np.log(result[["transaction_count", "avg_amount_inr"]]),
            result[["sip_share", "redemption_share"]],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_few_distinct_investor_profiles_each_get_a_segment(spark, different):
    amounts = [1.0] * 200 + [1.0 + n / 100 for n in range(1, different)]
    result_df = investor_segments(
        transactions(
            spark,
            [(f"i{n}", 1, "A", "SIP", amount) for n, amount in enumerate(amounts)],
        )
    )
    assert [
        segment
        for _, segment in rows(result_df.select("avg_amount_inr", "segment").distinct())
    ] == [*range(1, different + 1)]


def test_recommendations_exclude_held_funds_and_beat_popularity_baseline(inputs):
    result = (
        personalized_fund_picks(inputs.transactions, inputs.master)
        .toPandas()
        .sort_values("rank")
    )
    purchases = run_reference_sql("listed_transactions").query(
        "transaction_type != 'Redemption'"
    )
    is_train = purchases.transaction_date <= purchases.transaction_date.max() - days(
        180
    )
    train_funds, holdout_funds = (
        purchases[mask].groupby("investor_id").amfi_code.agg(set).to_dict()
        for mask in (is_train, ~is_train)
    )
    buyer_counts = purchases[is_train].groupby("amfi_code").investor_id.nunique()
    funds_by_popularity = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )
    recommendations = result.groupby("investor_id").amfi_code.agg(set).to_dict()
    assert (
        recommendations.keys() <= train_funds.keys()
        and result.groupby("investor_id").score.is_monotonic_decreasing.all()
    )
    hits = baseline_hits = 0
    for investor, held_funds in train_funds.items():
        eligible = [code for code in funds_by_popularity if code not in held_funds]
        recommended = recommendations.get(investor, set())
        assert recommended <= set(eligible) and len(recommended) == min(
            3, len(eligible)
        )
        hits += bool(recommended & holdout_funds.get(investor, set()))
        baseline_hits += bool(set(eligible[:3]) & holdout_funds.get(investor, set()))
    assert hits > baseline_hits


def test_recommendations_capture_fund_house_affinity_despite_universally_held_fund(
    spark,
):
    codes = [f"{house}{number}" for house in "abcdefgh" for number in range(3)]
    master_df = master(spark, "universal", *codes).withColumn(
        "fund_house", F.substring("amfi_code", 1, 1)
    )
    holdings = {
        f"lacks {missing}": [
            "universal",
            *(c for c in codes if c[0] == missing[0] and c != missing),
        ]
        for missing in codes
    }
    holdings |= {f"newcomer {n}": ["universal"] for n in range(100)}
    payments = [
        (investor, 1, fund, "SIP", 1.0)
        for investor, funds in holdings.items()
        for fund in funds
    ]
    result_df = personalized_fund_picks(
        transactions(spark, payments), master_df, k=1, held_out_days=0
    )
    assert rows(result_df, "investor_id", "amfi_code")[: len(codes)] == [
        (f"lacks {code}", code) for code in codes
    ]


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    holdings = {"all": "ABCDE", "most": "ABCD", "one": "E"}
    train = [
        (investor, 1, fund, "SIP", 1.0)
        for investor, funds in holdings.items()
        for fund in funds
    ]
    holdout = [("one", 181, "F", "SIP", 1.0), ("newcomer", 181, "D", "SIP", 1.0)]
    result_df = personalized_fund_picks(
        transactions(spark, train + holdout), master(spark, *"ABCDEF")
    )
    assert rows(result_df, "investor_id", "rank", "amfi_code") == [
        ("most", 1, "E"),
        ("one", 1, "A"),
        ("one", 2, "B"),
        ("one", 3, "C"),
    ]
