"""Choose partitioning and query plans from input size estimates, which Spark provides without running a job."""

import math

from pyspark.sql import DataFrame

# Rows use many times more memory during a sort or aggregation than they occupy in compressed files.
PARTITIONS_PER_SPLIT = 16

# Writing a file split to more buckets than this creates small files whose cost outweighs the avoided shuffle.
MAX_BUCKETS = 256


def _estimate_input_bytes(df: DataFrame, files_only: bool = False) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    included_sources = (
        source
        for source in sources
        if not files_only or source.nodeName() == "LogicalRelation"
    )
    return sum(int(str(source.stats().sizeInBytes())) for source in included_sources)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is within Spark's minimum file split (4 MB) and the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_input_bytes(df) <= min(
        sql_conf.filesOpenCostInBytes(), sql_conf.autoBroadcastJoinThreshold()
    )


def may_overload_task(df: DataFrame) -> bool:
    """Return whether ``df`` reads more than the maximum file split (128 MB), so a skewed key could overload a task."""
    return (
        _estimate_input_bytes(df)
        > df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def bucket_count(df: DataFrame) -> int:
    """Return the bucket count for ``df``: one per input file split and at least one per core, up to ``MAX_BUCKETS``.

    Returns 0 if the input has at most one split or more than ``MAX_BUCKETS`` splits.
    """
    spark = df.sparkSession
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_splits = math.ceil(_estimate_input_bytes(df, files_only=True) / max_split_bytes)
    return (
        min(max(num_splits, spark.sparkContext.defaultParallelism), MAX_BUCKETS)
        if 1 < num_splits <= MAX_BUCKETS
        else 0
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition if it ``fits_one_task``, so later aggregations and sorts need no shuffle."""
    return df.coalesce(1) if fits_one_task(df) else df


def repartition_by_input_size(
    df: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys``, with one partition per 8 MB of its input files (or those of ``like``).

    Inputs of 8 MB or less are returned unchanged. After repartitioning, sorts and aggregations on these keys need no
    further shuffle, and their task size doesn't grow with the input.
    """
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    target_partition_bytes = max(
        sql_conf.filesMaxPartitionBytes() / PARTITIONS_PER_SPLIT,
        sql_conf.filesOpenCostInBytes(),
    )
    num_partitions = math.ceil(
        _estimate_input_bytes(df if like is None else like, files_only=True)
        / target_partition_bytes
    )
    return (
        df.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), *keys
        )
        if num_partitions > 1
        else df
    )
