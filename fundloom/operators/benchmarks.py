"""Comparison of funds with market indexes: aligned returns, tracking error and cumulative returns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import TRADING_DAYS, compound_growth_rate, years_before
from fundloom.functions.numeric import finite_or_null, percent_of
from fundloom.functions.statistics import population_std
from fundloom.operators.common import max_date_subquery, union_with_label
from fundloom.operators.returns import fund_window, cumulative_fund_window

# The default benchmark indexes, and the one used for alpha and beta.
INDEXES = ("NIFTY50", "NIFTY100")
MARKET_INDEX = "NIFTY100"


def clean_benchmark_closes(
    benchmarks: DataFrame, indexes: Sequence[str] = INDEXES
) -> DataFrame:
    """Deduplicate to the latest positive close (by ``seq``) per index and date.

    The row count is bounded by the calendar, so the result is coalesced to one partition to avoid later shuffles.
    """
    is_valid = (
        F.col("index_name").isin(*indexes)
        & F.col("date").isNotNull()
        & (finite_or_null(F.col("close_value")) > 0)
    )
    latest_close = F.max_by("close_value", "seq").alias("close_value")
    return (
        benchmarks.where(is_valid)
        .groupBy("index_name", "date")
        .agg(latest_close)
        .coalesce(1)
    )


def _forward_fill_daily_closes(closes: DataFrame, indexes: Sequence[str]) -> DataFrame:
    """Forward-fill the index closes to one row per calendar day, from the first close to the last."""
    next_close_date = F.lead("date").over(
        Window.partitionBy("index_name").orderBy("date")
    )
    intervals = closes.withColumn("end", max_date_subquery(closes)).withColumn(
        "end", F.coalesce(F.date_sub(next_close_date, 1), "end")
    )
    levels = [
        F.max(F.when(F.col("index_name") == index, F.col("close_value")))
        for index in indexes
    ]
    daily_closes = intervals.withColumn(
        "_day", F.explode(F.sequence(F.unix_date("date"), F.unix_date("end")))
    )
    return daily_closes.groupBy("_day").agg(F.array(*levels).alias("_levels"))


def with_benchmark_returns(
    returns: DataFrame, benchmarks: DataFrame, indexes: Sequence[str] = INDEXES
) -> DataFrame:
    """Expand each daily return to one row per index, adding ``index_name`` and ``bench_return``.

    ``bench_return`` is the index's compound rate per calendar day between the same two dates, using forward-filled
    closes. It is null unless the fund has a return on both dates and the index has a close on or before them. Index
    levels are bounded by the calendar and broadcast, which preserves the partitioning and sort order of ``returns``.
    """
    closes = clean_benchmark_closes(benchmarks, indexes)
    with_levels = returns.withColumn(
        "_day", F.unix_date(F.least("date", max_date_subquery(closes)))
    ).join(F.broadcast(_forward_fill_daily_closes(closes, indexes)), "_day", "left")
    return_date = F.when(F.col("daily_return").isNotNull(), F.col("date"))
    intervals = with_levels.withColumns(
        {
            "_elapsed": F.datediff("date", F.lag(return_date).over(fund_window())),
            "_opening_levels": F.lag("_levels").over(fund_window()),
        }
    )
    index_returns = [
        F.struct(
            F.lit(index).alias("index_name"),
            compound_growth_rate(
                F.col("_levels")[i], F.col("_opening_levels")[i], F.col("_elapsed")
            ).alias("bench_return"),
        )
        for i, index in enumerate(indexes)
    ]
    return intervals.select(*returns.columns, F.inline(F.array(*index_returns)))


def align_benchmark(
    returns: DataFrame, benchmarks: DataFrame, indexes: Sequence[str] = INDEXES
) -> DataFrame:
    """Return the non-null pairs of fund and index returns. A fund with n prices has at most n - 2 per index."""
    return (
        with_benchmark_returns(returns, benchmarks, indexes)
        .where(F.col("bench_return").isNotNull())
        .select(
            "amfi_code",
            "index_name",
            "date",
            F.col("daily_return").alias("fund_return"),
            "bench_return",
        )
    )


def tracking_error(
    returns: DataFrame, benchmarks: DataFrame, indexes: Sequence[str] = INDEXES
) -> DataFrame:
    """Compute the annualised tracking error per fund and index; null with fewer than two observations."""
    active_return = F.col("daily_return") - F.col("bench_return")
    n_obs = F.count(active_return)
    annualised_error = F.when(
        n_obs >= 2, population_std(active_return) * math.sqrt(TRADING_DAYS)
    )
    return (
        with_benchmark_returns(returns, benchmarks, indexes)
        .groupBy("amfi_code", "index_name")
        .agg(
            annualised_error.alias("tracking_error"),
            (annualised_error * 100).alias("tracking_error_pct"),
            n_obs.alias("n_obs"),
        )
    )


def capture_ratios(
    returns: DataFrame, benchmarks: DataFrame, indexes: Sequence[str] = INDEXES
) -> DataFrame:
    """Compute up and down capture: each fund's mean return as a percentage of each index's on its up and down days.

    A ``capture_ratio`` above 1 means that the fund captured more of the upside than the downside. Capture is null for
    a direction with no days, and the ratio is null unless the fund had a net loss on the down days.
    """
    fund_return = F.col("daily_return")
    bench_return = F.col("bench_return")
    aggregations = []
    for side, condition in {"up": bench_return > 0, "down": bench_return < 0}.items():
        capture_pct = percent_of(
            F.sum(F.when(condition, fund_return)),
            F.sum(F.when(condition, bench_return)),
        )
        aggregations += [
            F.count_if(condition).alias(f"{side}_days"),
            capture_pct.alias(f"{side}_capture_pct"),
        ]
    captures = (
        with_benchmark_returns(returns, benchmarks, indexes)
        .groupBy("amfi_code", "index_name")
        .agg(*aggregations)
    )
    up_capture = F.col("up_capture_pct")
    down_capture = F.col("down_capture_pct")
    return captures.withColumn(
        "capture_ratio", F.when(down_capture > 0, up_capture / down_capture)
    )


def cumulative_returns(
    returns: DataFrame,
    benchmarks: DataFrame,
    fund_codes: Sequence[str],
    end_date: Column | None = None,
    years: int = 3,
    indexes: Sequence[str] = INDEXES,
) -> DataFrame:
    """Compute cumulative fund and index returns from ``years`` before ``end_date`` (default: the latest price date).

    A fund's daily rate compounds once per price, so a move across a gap counts for one day only.
    """
    is_recent = F.col("date") >= years_before(
        max_date_subquery(returns) if end_date is None else end_date, years
    )
    fund_growth = (
        F.product(1 + F.col("daily_return")).over(cumulative_fund_window()) - 1
    )
    fund_series = returns.where(
        is_recent & F.col("amfi_code").isin(*fund_codes)
    ).select(
        F.col("amfi_code").alias("series"),
        "date",
        F.when(F.col("daily_return").isNotNull(), fund_growth).alias("cum_return"),
    )
    preceding_window = (
        Window.partitionBy("index_name")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    index_growth = (
        F.col("close_value") / F.first("close_value").over(preceding_window) - 1
    )
    index_series = (
        clean_benchmark_closes(benchmarks, indexes)
        .where(is_recent)
        .select(
            F.col("index_name").alias("series"),
            "date",
            index_growth.alias("cum_return"),
        )
    )
    return union_with_label({"fund": fund_series, "index": index_series}, "kind")
