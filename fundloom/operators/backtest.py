"""Point-in-time backtest of the scorecard at each past quarter end against forward returns."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.finance import (
    RISK_FREE_RATE,
    TRADING_DAYS,
    compound_growth_rate,
    years_before,
)
from fundloom.operators.as_of import as_of_join, price_pages
from fundloom.operators.joins import with_fund_attributes
from fundloom.operators.ranking import with_rank
from fundloom.operators.returns import fund_window, cumulative_fund_window
from fundloom.operators.scorecard import FACTORS, Factor
from fundloom.session import stored

# Scores that are equal to this many decimal places are tied.
_SCORE_DECIMALS = 9


def scorecard_backtest(
    daily_features: DataFrame,
    master: DataFrame,
    factors: Sequence[Factor] = FACTORS,
    num_groups: int = 5,
) -> DataFrame:
    """Score the funds in ``materialize_daily_features`` as of each quarter end and add their next-quarter return.

    The cutoff dates are the ends of all quarters with prices, except the latest. Discontinued funds are kept at their
    last price to avoid survivorship bias. Funds missing a factor are included in the factor ranks but not the output.
    Scored funds are split by rank into ``num_groups`` groups, each with its mean forward return.

    Every metric is a running aggregate sampled at quarter ends, so prices are not rescanned for each cutoff.
    """
    snapshots = stored(
        with_fund_attributes(
            _build_quarterly_snapshots(daily_features), master, "expense_ratio_pct"
        )
    )
    sort_keys = F.posexplode(F.array(*(factor.sort_key() for factor in factors))).alias(
        "factor", "key"
    )
    factor_ranks = _rank_within_group(
        snapshots.select("cut_date", "amfi_code", "forward_return_pct", sort_keys),
        "cut_date",
        "factor",
    )

    num_outranked = F.when(F.col("key").isNotNull(), F.col("size") - F.col("rank"))
    weighted_terms = (
        F.max(F.when(F.col("factor") == i, num_outranked)) * factor.weight
        for i, factor in enumerate(factors)
    )
    score = F.try_divide(reduce(operator.add, weighted_terms), F.max("size") - 1).alias(
        "score"
    )
    scored = stored(
        factor_ranks.groupBy("cut_date", "amfi_code", "forward_return_pct")
        .agg(score)
        .dropna(subset="score")
    )

    ranked = _rank_within_group(
        scored.withColumn("key", -F.round("score", _SCORE_DECIMALS)), "cut_date"
    )
    grouped = ranked.withColumn(
        "quintile",
        (1 + F.floor(num_groups * (F.col("rank") - 1) / F.col("size"))).cast("int"),
    )
    group_means = grouped.groupBy("cut_date", "quintile").agg(
        F.avg("forward_return_pct").alias("quintile_return_pct")
    )
    return grouped.join(F.broadcast(group_means), ["cut_date", "quintile"]).select(
        "cut_date",
        "amfi_code",
        "score",
        F.col("rank").cast("int").alias("score_rank"),
        "quintile",
        "forward_return_pct",
        "quintile_return_pct",
    )


def _quarter_end(date: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(date, "quarter"), 2))


def _get_quarter_end_metrics(daily_features: DataFrame) -> DataFrame:
    """Return each fund's last price per quarter, with cumulative metrics up to that date."""
    cumulative_window = cumulative_fund_window()

    def has_variance(value: Column) -> Column:
        return F.min(value).over(cumulative_window) < F.max(value).over(
            cumulative_window
        )

    daily_return = F.col("daily_return")
    bench_return = F.col("bench_return")
    paired_return = F.col("paired")
    excess_return = (
        F.avg(daily_return).over(cumulative_window) - RISK_FREE_RATE / TRADING_DAYS
    )
    sharpe = F.try_divide(
        excess_return,
        F.when(
            has_variance(daily_return),
            F.stddev_pop(daily_return).over(cumulative_window),
        ),
    ) * math.sqrt(TRADING_DAYS)
    covariance = F.when(
        has_variance(paired_return),
        F.covar_pop(paired_return, bench_return).over(cumulative_window),
    ).otherwise(0.0)
    beta = F.try_divide(
        covariance,
        F.when(
            has_variance(bench_return), F.var_pop(bench_return).over(cumulative_window)
        ),
    )
    drawdown = F.col("nav") / F.max("nav").over(cumulative_window) - 1
    running_metrics = daily_features.withColumns(
        {"paired": F.when(bench_return.isNotNull(), daily_return), "fall": drawdown}
    ).select(
        "amfi_code",
        "date",
        F.col("nav").alias("close"),
        _quarter_end(F.col("date")).alias("quarter"),
        _quarter_end(F.lead("date").over(fund_window())).alias("next_quarter"),
        sharpe.alias("sharpe_ratio"),
        (
            (
                F.avg(paired_return).over(cumulative_window)
                - beta * F.avg(bench_return).over(cumulative_window)
            )
            * TRADING_DAYS
        ).alias("alpha_ann"),
        (F.min("fall").over(cumulative_window) * 100).alias("max_drawdown_pct"),
    )
    closes = running_metrics.where(~F.col("quarter").eqNullSafe(F.col("next_quarter")))
    return closes.withColumn("next_close", F.lead("close").over(fund_window()))


def _build_quarterly_snapshots(daily_features: DataFrame) -> DataFrame:
    """Return each fund's metrics and forward return at every cutoff since its first price, forward-filling closes."""
    closes = stored(_get_quarter_end_metrics(daily_features))
    quarters = closes.groupBy(F.col("quarter").alias("cut_date")).agg(
        F.max("date").alias("last_priced")
    )
    calendar = F.sort_array(F.collect_list(F.struct("*")))
    cutoffs = quarters.agg(
        F.slice(calendar, 1, F.greatest(F.size(calendar) - 1, F.lit(0)))
    ).scalar()

    def is_effective_at(cutoff: Column) -> Column:
        return (cutoff["cut_date"] >= F.col("quarter")) & F.coalesce(
            cutoff["cut_date"] < F.col("next_quarter"), F.lit(True)
        )

    snapshots = closes.withColumn("cuts", cutoffs).select(
        *closes.columns, F.inline(F.filter("cuts", is_effective_at))
    )
    with_start_nav = as_of_join(
        snapshots.withColumn("date", years_before(F.col("last_priced"), 3)),
        price_pages(daily_features),
    )
    has_next_quarter_price = F.col("next_quarter") == _quarter_end(
        F.date_add("cut_date", 1)
    )
    return with_start_nav.withColumns(
        {
            "cagr_3yr_pct": compound_growth_rate(F.col("close"), F.col("nav"), F.lit(3))
            * 100,
            "forward_return_pct": F.when(
                has_next_quarter_price, (F.col("next_close") / F.col("close") - 1) * 100
            ).otherwise(0.0),
        }
    )


def _rank_within_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Add the ``rank`` by ``key`` within each group and the group ``size``. The calendar bounds the group count."""
    ranked = with_rank(df, [*group_cols, "key"], "amfi_code", "place")
    group_offsets = ranked.groupBy(*group_cols).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    return ranked.join(F.broadcast(group_offsets), list(group_cols)).withColumn(
        "rank", F.col("place") - F.col("first") + 1
    )
