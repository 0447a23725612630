"""Tests for warehouse summaries and buckets, intermediate table cleanup, and metrics observed during writes."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundloom import session
from fundloom.operators import quality, ranking
from fundloom.plans import etl
from tests.support import (
    day,
    make_df,
    master,
    get_physical_plan,
    prices,
    rows,
    list_scratch_entries,
)


def test_lazy_row_number_triggers_no_jobs_and_spreads_ties_across_partitions(
    spark, like_a_cluster
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    jobs_before = set(get_job_ids())
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 11) AS value")
    numbered_df = ranking.with_lazy_row_number(df, F.struct("value", "id"), "number")
    assert set(get_job_ids()) <= jobs_before and not re.search(
        "ExistingRDD|Coalesce", get_physical_plan(numbered_df)
    )
    result = rows(
        numbered_df.withColumn("task", F.spark_partition_id()),
        "value",
        "id",
        "number",
        "task",
    )
    assert [row[2] for row in result] == list(range(1, 3001))
    assert len({row[3] for row in result if row[0] == 0}) > 4


def test_duplicate_key_counts_are_exact(spark):
    seq_values = [-(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 2**63 - 1, None, None]
    df = make_df(
        spark,
        "code string, seq bigint",
        [("A", seq) for seq in seq_values] + [("B", 0)],
    )
    results = [
        quality.find_duplicate_keys(df, key_cols).collect()
        for key_cols in (["seq"], ["code", "seq"], ["code"])
    ]
    assert [sum(row.repeats for row in duplicates) for duplicates in results] == [
        4,
        3,
        12,
    ]


def test_materialize_cleaned_counts_constraint_violations(spark):
    with session.scratch_scope(spark):
        prices_df = prices(spark, A=[1.0, -1.0], unlisted=[None, None, 2.0])
        cleaned = etl.materialize_cleaned(
            {"fund_master": master(spark, "A"), "nav_history": prices_df}
        )
        result = cleaned["nav_history"]
        assert result[1:] == (
            2,
            {"not_null": 0, "positive": 1},
            {date(2024, 1, number) for number in (1, 2, 3)},
        )
        assert rows(result.rows) == rows(prices_df)
        with pytest.raises(etl.LoadError, match="nav_history breaks positive in 1 row"):
            etl.enforce_constraints(cleaned)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    df = spark.range(3, numPartitions=1)
    outer_df = session.stored(df)
    entries_before = list_scratch_entries(spark)
    with pytest.raises(ZeroDivisionError), session.scratch_scope(spark):
        session.run_concurrently(
            spark,
            lambda materialize_fn: materialize_fn(df),
            [session.stored, session.materialize],
        )
        result_df = session.materialize_with_cleanup(
            spark, lambda: session.stored(session.materialize(df))
        )
        assert (
            len(list_scratch_entries(spark) - entries_before) == 3
            and result_df.count() == 3
        )
        raise ZeroDivisionError
    assert list_scratch_entries(spark) <= entries_before and outer_df.count() == 3
