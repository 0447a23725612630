"""Global row numbering and ranking without moving a large table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.sizing import fits_one_task
from fundloom.session import materialize

Order = Sequence[Column | str]

RANGES_PER_PARTITION = 8


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` as the first column. Each task applies the limit before numbering."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned, numbered within each partition and offset by the row counts of earlier partitions.
    The sorted data is checkpointed because the range boundaries are sampled and must not change between actions.
    """
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_id, _), start in zip(
        partition_stats,
        accumulate((row_count for _, _, row_count in partition_stats), initial=1),
    ):
        offsets[partition_id] = start - first_id
    return sorted_df.withColumn(
        output_col, F.col("_id") + F.get(F.lit(offsets), F.col("_range"))
    ).drop(*helper_cols)


def with_lazy_row_number(df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
    """Add a global row number from 1, ascending by a unique ``sort_key``, without running a job or materializing data.

    The keys with the lowest hashes are the range boundaries. They are deterministic, so the plan branch that counts
    each range and the one that numbers its rows agree, even after a task retry. ``df`` is scanned three times. If it
    ``fits_one_task``, it is treated as a single range and scanned once.
    """
    if fits_one_task(df):
        return df.coalesce(1).withColumn(
            output_col, F.row_number().over(Window.orderBy(sort_key)).cast("bigint")
        )
    num_ranges = RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed_df = df.withColumn("_key", sort_key)
    sampled_keys_df = (
        keyed_df.select("_key")
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(num_ranges - 1)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get("_bounds", index + step - 1) <= F.col("_key"), index + step
        ).otherwise(index)

    steps = F.lit([1 << power for power in reversed(range(num_ranges.bit_length()))])
    with_bounds_df = keyed_df.withColumn(
        "_bounds", sampled_keys_df.agg(F.sort_array(F.collect_list("_key"))).scalar()
    )
    with_range_df = with_bounds_df.withColumn(
        "_range", F.aggregate(steps, F.lit(0), binary_search_step)
    ).drop("_bounds")
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = F.broadcast(
        with_range_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_before"))
    )
    numbered_df = with_range_df.withColumn(
        "_within", F.row_number().over(Window.partitionBy("_range").orderBy("_key"))
    )
    return numbered_df.join(offsets_df, "_range").select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(output_col)
    )


def with_rank(
    df: DataFrame, rank_cols: Sequence[str], key_col: str, output_col: str
) -> DataFrame:
    """Add a global rank by ascending ``rank_cols``, nulls last. As in SQL ``RANK``, ties share a rank and leave a gap.

    Rows are ranked within range partitions and offset by the row counts of earlier partitions. ``key_col``
    distinguishes tied rows so that they can span partitions, which avoids skew. ``rank_cols`` must not contain NaN.
    A table that ``fits_one_task`` is ranked in a single partition, with no sampling, checkpoint or count.
    """
    order_by = [F.asc_nulls_last(column) for column in rank_cols]
    rank_value = F.struct(*rank_cols)
    if fits_one_task(df):
        return df.coalesce(1).withColumn(
            output_col, F.rank().over(Window.orderBy(*order_by)).cast("bigint")
        )
    partitioned_df = df.repartitionByRange(*order_by, key_col).withColumn(
        "_range", F.spark_partition_id()
    )
    ranked_df = materialize(
        partitioned_df.withColumn(
            "_within", F.rank().over(Window.partitionBy("_range").orderBy(*order_by))
        )
    )
    aggregates = (
        F.count("*"),
        F.min_by(rank_value, "_within"),
        F.max_by(rank_value, "_within"),
        F.max("_within"),
    )
    partition_stats = sorted(ranked_df.groupBy("_range").agg(*aggregates).collect())

    # If a tie spans partitions, the first value of a partition inherits the last rank of the previous one.
    offsets, first_ranks = (
        [0] * (partition_stats[-1][0] + 1 if partition_stats else 1) for _ in range(2)
    )
    rows_seen, prev_value, prev_rank = 0, None, 0
    for (
        partition_id,
        row_count,
        first_value,
        last_value,
        max_local_rank,
    ) in partition_stats:
        offsets[partition_id], first_ranks[partition_id] = rows_seen, (
            prev_rank if first_value == prev_value else rows_seen + 1
        )
        prev_rank = (
            first_ranks[partition_id]
            if max_local_rank == 1
            else rows_seen + max_local_rank
        )
        rows_seen = rows_seen + row_count
        prev_value = last_value
    offset, first_rank = (
        F.lit(values).cast("array<bigint>")[F.col("_range")]
        for values in (offsets, first_ranks)
    )
    rank = F.when(F.col("_within") == 1, first_rank).otherwise(
        offset + F.col("_within")
    )
    return ranked_df.withColumn(output_col, rank).drop("_range", "_within")
