"""Tests for distributed ranking, skewed joins, percentiles and connected components against naive equivalents."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundloom import session
from fundloom.models import picks
from fundloom.operators import distributions, joins, ranking, star_schema
from fundloom.operators.components import connected_components
from tests.support import day, make_df, get_physical_plan, rows, transactions


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return 400 rows as tuples and as a DataFrame. About half share one value and some are null."""
    rng = random.Random(0)
    data = [
        (n, rng.choice([7, 7, 7, None, rng.randrange(50), rng.randrange(50)]))
        for n in range(400)
    ]
    return data, make_df(spark, "id int, value int", data)


def test_row_numbers_span_partitions(skewed):
    data, df = skewed
    numbered_df = ranking.with_row_number(df, [F.desc("value"), "id"], "number")
    sorted_rows = sorted(data, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert rows(numbered_df, "number", "id") == [
        (number, row[0]) for number, row in enumerate(sorted_rows, 1)
    ]
    assert rows(ranking.with_row_number(df.limit(0), ["id"], "number")) == []


def test_ties_share_lowest_rank(skewed):
    data, df = skewed
    keys = [99 if value is None else value for _, value in data]
    expected = [
        (n, 1 + sum(other < key for other in keys)) for n, key in enumerate(keys)
    ]
    assert (
        rows(ranking.with_rank(df, ["value"], "id", "rank"), "id", "rank") == expected
    )


def test_ranks_small_table_without_shuffle(spark):
    df = make_df(spark, "id int, value int", enumerate([7, None, 3, 7, 9, None]))
    ranked_df = ranking.with_rank(df, ["value"], "id", "n")
    assert (
        "Exchange" not in get_physical_plan(ranked_df)
        and dict(ranked_df.dtypes)["n"] == "bigint"
    )
    assert rows(ranked_df, "id", "n") == list(enumerate([2, 5, 1, 2, 4, 5]))


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_group_aggregates_spread_hot_key_across_partitions(skewed):
    data, df = skewed
    group_sizes = Counter(value for _, value in data)
    result = joins.with_group_aggregates(
        df, ["value"], "id", F.count("*").alias("size")
    )
    assert rows(result) == [(n, value, group_sizes[value]) for n, value in data]
    assert get_max_partition_size(result) < group_sizes[7] / 2


def test_salted_join_matches_regular_join_and_spreads_hot_key(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 5)
    data, df = skewed
    lookup_df = make_df(
        spark, "value int, name string", [(value, f"v{value}") for value in range(40)]
    )
    joined_df = joins.salted_join(df, lookup_df, "value", "id")
    assert rows(joined_df) == rows(df.join(lookup_df, "value"))
    assert get_max_partition_size(joined_df) < sum(value == 7 for _, value in data) / 2


def test_hot_fund_and_market_joins_avoid_skew_without_broadcast_or_aqe_skew_join(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 5)
    ids_df = spark.range(400)
    with session.settings_unless_set(
        spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        transactions_df = transactions(
            spark, [(f"i{number}", 1, "A", "SIP", 1.0) for number in range(400)]
        )
        investors_df = ids_df.selectExpr(
            "concat('i', id) AS investor_code", "id AS investor_id"
        )
        funds_df = make_df(spark, "amfi_code string, fund_id bigint", [("A", 1)])
        dates_df = star_schema.dim_date(make_df(spark, "date date", [(day(1),)]))
        facts_df = star_schema.fact_transactions(
            star_schema.materialize_transactions_with_ids(transactions_df),
            investors_df,
            funds_df,
            dates_df,
        )
        assert facts_df.count() == 400 and get_max_partition_size(facts_df) < 150

        holdings_df = ids_df.selectExpr(
            "string(id) AS investor_id", "string(NULL) AS fund_house", "0L AS count"
        )
        market_df = make_df(
            spark, "fund_house string, place bigint, amfi_code string", [(None, 0, "A")]
        )
        candidates_df = picks._get_top_candidates(holdings_df, market_df, k=1)
        assert (
            candidates_df.count() == 400 and get_max_partition_size(candidates_df) < 150
        )


def test_tiled_join_emits_each_pair_once_and_bounds_tile_size(skewed):
    _, df = skewed
    subset_df = df.where("id < 150")
    left_df, right_df = joins.tile_join_inputs(
        df, subset_df, "value", "id", block_rows=20
    )
    joined_df = left_df.join(
        right_df.withColumnRenamed("id", "other"), ["value", *joins.TILE_COLUMNS]
    )
    assert rows(joined_df, "id", "other") == rows(
        df.join(subset_df.withColumnRenamed("id", "other"), "value"), "id", "other"
    )
    assert (
        joined_df.groupBy("value", *joins.TILE_COLUMNS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40 * 40
    )


QUANTILES = {"lowest": 0.0, "p05": 0.05, "median": 0.5, "p99": 0.99, "highest": 1.0}
CLOSE_FLOATS_STRATEGY = st.integers(0, 50).map(lambda steps: 1 + steps * 2.0**-40)
FLOATS_STRATEGY = (
    st.floats(-1e150, 1e150)
    | st.sampled_from([0.0, -0.0, 5e-324, 1.0])
    | CLOSE_FLOATS_STRATEGY
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FLOATS_STRATEGY, min_size=1, max_size=60), min_size=8, max_size=12
    )
)
def test_exact_percentiles_match_numpy(spark, groups):
    df = make_df(
        spark,
        "key int, value double",
        [(key, value) for key, values in enumerate(groups) for value in values],
    )
    actual = sorted(
        distributions.exact_percentiles(df, "value", QUANTILES, keys=["key"]).collect()
    )
    assert len(actual) == len(groups)
    for (_, *percentiles), values in zip(actual, groups):
        assert percentiles == pytest.approx(
            np.quantile(values, list(QUANTILES.values())), rel=1e-13, abs=1e-300
        )


def test_exact_percentiles_handle_weights_and_all_null_input(spark):
    df = make_df(spark, "value double, times bigint", [(1.0, 3), (5.0, 3), (None, 9)])
    assert rows(
        distributions.exact_percentiles(
            df, "value", {"p25": 0.25, "p50": 0.5}, weight="times"
        )
    ) == [(1.0, 3.0)]
    assert rows(
        distributions.return_distribution(
            make_df(spark, "daily_return double", [(None,)])
        )
    ) == [(0, *[None] * 11)]


def test_approximate_percentiles_stay_within_rank_error_bound(spark):
    values = np.concatenate(
        [np.random.default_rng(0).lognormal(size=60_000), np.ones(30_000)]
    )
    df = make_df(
        spark,
        "key string, value double",
        [("many", value) for value in values] + [("one", 4.0), ("none", None)],
    )
    actual = distributions.approximate_percentiles(df, "value", ["key"]).collect()
    assert Counter((row.key, row.value_count) for row in actual) == {
        ("many", 90_000): 7,
        ("one", 1): 7,
    }
    for row in actual:
        group = values if row.key == "many" else np.array([4.0])
        assert (
            (group < row.estimate).mean() - 0.001
            <= row.percentile / 100
            <= (group <= row.estimate).mean() + 0.001
        )


@pytest.mark.parametrize(
    ("values", "bins", "expected"),
    [
        ([0.0, 5.0, 10.0, None], 2, [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]),
        ([0.0, 3.0], 3, [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 0), (3, 2.0, 3.0, 1)]),
        ([2.0, 2.0], 2, [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 2)]),
        ([None], 2, []),
    ],
)
def test_histogram(spark, values, bins, expected):
    assert (
        rows(
            distributions.histogram(
                make_df(spark, "x double", [(x,) for x in values]), "x", bins
            )
        )
        == expected
    )


def test_connected_components_handle_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = (
        list(zip(chain, chain[1:]))
        + [(150, spoke) for spoke in range(100, 130)]
        + [(200, 201), (201, 200), (5, 5)]
    )
    expected = (
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 130), 150]]
        + [(201, 200)]
    )
    assert (
        rows(connected_components(make_df(spark, "a int, b int", edges), "a", "b"))
        == expected
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(session.CHECKPOINT_DIR_KEY) in session.new_scratch_path(
        spark, "label"
    )


def test_local_temp_dir_fallback_raises_on_cluster():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session._create_local_temp_dir("yarn")
