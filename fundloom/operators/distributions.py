"""Percentiles and histograms of columns that are too large for a single task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import interpolate, percentile_position, round_half_even
from fundloom.session import materialize, stored

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets per unit of natural log. All doubles fit in under 2^20 coarse buckets, a coarse bucket spans 2^22 fine ones,
# and a fine bucket holds about 2^23 distinct doubles.
_COARSE, _FINE = 2.0**8, 2.0**30
_LOG_OF_SMALLEST_DOUBLE = -745.0


def _quantize(value: Column, resolution: float) -> Column:
    """Map a number to a log-scale bucket. The mapping is monotonically non-decreasing."""
    magnitude = F.rint((F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * resolution)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def _overlaps_rank_range(first_rank: Column, last_rank: Column) -> Column:
    return (F.col("_before") <= last_rank) & (
        first_rank < F.col("_before") + F.col("_size")
    )


def _select_percentile_buckets(
    df: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Count rows per bucket (``_cell``) and keep the buckets that contain a rank adjacent to a requested percentile.

    ``_before`` is the number of the group's values below the row's parent bucket in the input, and below the
    returned bucket in the output.
    """
    buckets = df.groupBy(*keys, "_before", "_count", "_cell").agg(
        F.sum("_weight").alias("_size")
    )
    parent_window = Window.partitionBy(*keys, "_before").orderBy("_cell")
    unbounded_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = buckets.withColumns(
        {
            "_before": F.col("_before")
            + F.sum("_size").over(parent_window)
            - F.col("_size"),
            "_count": F.coalesce("_count", F.sum("_size").over(unbounded_window)),
        }
    )
    positions = F.array(
        *(percentile_position(fraction, F.col("_count")) for fraction in fractions)
    )
    return buckets.where(
        F.exists(
            positions,
            lambda position: _overlaps_rank_range(F.floor(position), F.ceil(position)),
        )
    )


def exact_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of a column, per group of non-null ``keys`` or overall.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This gets the same result by counting:
    first per coarse bucket, then per fine bucket within the few candidate buckets, then per value.
    It scans the input twice and never sorts it. ``weight`` names an optional column of row frequencies.
    """
    value = F.col("_value")
    positions = {
        name: percentile_position(fraction, F.col("_count"))
        for name, fraction in fractions.items()
    }

    def filter_candidates(rows: DataFrame, resolution: float) -> DataFrame:
        rows = rows.withColumn("_cell", _quantize(value, resolution))
        buckets = _select_percentile_buckets(rows, keys, fractions.values()).drop(
            "_size"
        )
        # Without grouping keys, at most two buckets per percentile remain, so they are safe to broadcast.
        return rows.drop("_before", "_count").join(
            buckets if keys else F.broadcast(buckets), [*keys, "_cell"]
        )

    rows = df.where(F.col(column).isNotNull()).select(
        *keys,
        F.col(column).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        F.lit(0).cast("bigint").alias("_before"),
        F.lit(None).cast("bigint").alias("_count"),
    )
    candidates = (
        filter_candidates(rows, _COARSE)
        .groupBy(*keys, "_value", "_before", "_count")
        .agg(F.sum("_weight").alias("_weight"))
    )
    bounding_values = _select_percentile_buckets(
        filter_candidates(materialize(candidates), _FINE).withColumn("_cell", value),
        keys,
        fractions.values(),
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(_overlaps_rank_range(rank, rank), F.col("_cell")))

    return bounding_values.groupBy(*keys).agg(
        *(
            interpolate(
                value_at_rank(F.floor(p)), value_at_rank(F.ceil(p)), F.max(p)
            ).alias(name)
            for name, p in positions.items()
        )
    )


def approximate_percentiles(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute one ``estimate`` per group and percentile in a single pass. The rank error is at most n / ``accuracy``."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select(
            *keys, "value_count", F.explode("found").alias("percentile", "estimate")
        )
        .select(*keys, "percentile", "value_count", "estimate")
    )


def return_distribution(returns: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the daily returns of all funds, rounded to six decimal places."""
    fractions = {f"p{percentile:02d}": percentile / 100 for percentile in PERCENTILES}
    returns = materialize(returns.select("daily_return"))
    daily_return = F.col("daily_return")
    stats = F.struct(
        F.count(daily_return).alias("return_count"),
        F.avg(daily_return).alias("mean_return"),
        F.stddev_samp(daily_return).alias("std_return"),
        F.min(daily_return).alias("min_return"),
        F.max(daily_return).alias("max_return"),
    )
    summary = exact_percentiles(returns, "daily_return", fractions).withColumn(
        "moments", returns.agg(stats).scalar()
    )
    cols_to_round = [
        "mean_return",
        "std_return",
        "min_return",
        *fractions,
        "max_return",
    ]
    return summary.select(*fractions, "moments.*").select(
        "return_count",
        *(round_half_even(F.col(name), 6).alias(name) for name in cols_to_round),
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute equal-width bins (bin, lo, hi, value_count) from a column's minimum to its maximum, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of 1 around its value; no values yield no rows.
    """
    values = stored(
        df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    )
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    lower_bound = F.min("value") - margin
    upper_bound = F.max("value") + margin
    scale = values.agg(
        F.struct(
            lower_bound.alias("start"),
            ((upper_bound - lower_bound) / bins).alias("width"),
        )
    ).scalar()
    start = F.col("scale.start")
    width = F.col("scale.width")
    bin_number = F.col("bin")
    # The epsilon assigns a value on a bin edge to the upper bin despite floating-point error.
    assigned_bin = F.least(
        F.floor((F.col("value") - start) / width + 1e-9) + 1, F.lit(bins)
    ).cast("int")
    counts = (
        values.withColumn("scale", scale).groupBy(assigned_bin.alias("bin")).count()
    )
    return (
        counts.agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .where(F.size("counts") > 0)
        .select(
            "counts",
            scale.alias("scale"),
            F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        )
        .select(
            "bin",
            (start + (bin_number - 1) * width).alias("lo"),
            (start + bin_number * width).alias("hi"),
            F.coalesce(F.try_element_at("counts", bin_number), F.lit(0)).alias(
                "value_count"
            ),
        )
    )
