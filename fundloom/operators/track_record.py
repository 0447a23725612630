"""Fund track record metrics: drawdowns, rolling returns, and SIP and value-at-risk backtests.

All of them process each fund's cleaned prices in date order, reusing the partitioning from the cleaning step.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import compound_growth_rate, month_index
from fundloom.functions.kernels import trailing_percentiles
from fundloom.functions.numeric import percent_of, sorted_percentile
from fundloom.operators.returns import (
    fund_window,
    cumulative_fund_window,
    lifetime_series,
)

PERCENTILES = (5, 25, 50, 75, 95)


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return each run of prices below the fund's running maximum, with its peak, earliest trough and recovery.

    ``recovery_date`` is the first price date after the run, or null if the price history ends during the drawdown.
    """
    peak = F.max(F.struct("nav", "date")).over(cumulative_fund_window())
    next_date = F.lead("date").over(fund_window())
    below_peak = prices.withColumns({"peak": peak, "following": next_date}).where(
        F.col("nav") < F.col("peak.nav")
    )
    by_peak = below_peak.groupBy(
        "amfi_code",
        F.col("peak.date").alias("peak_date"),
        F.col("peak.nav").alias("peak_nav"),
    )
    episodes = by_peak.agg(
        F.min(F.struct("nav", "date"))["date"].alias("trough_date"),
        F.min("nav").alias("trough_nav"),
        ((F.min("nav") / F.max("peak.nav") - 1) * 100).alias("drawdown_pct"),
        F.max_by("following", "date").alias("recovery_date"),
    )
    return episodes.withColumns(
        {
            "days_to_trough": F.datediff("trough_date", "peak_date"),
            "days_to_recover": F.datediff("recovery_date", "trough_date"),
        }
    )


def rolling_returns(prices: DataFrame, years: Sequence[int] = (1, 3)) -> DataFrame:
    """Compute the distribution of each fund's annualised rolling returns for each window length in ``years``.

    Only windows that end within the price history count. Each price is exploded into one extra row per window end
    date, where an as-of lookup finds the latest price on or before that date.
    """
    window_years, nav = F.col("years"), F.col("nav")
    exploded = (
        prices.withColumn("is_last", F.lead("date").over(fund_window()).isNull())
        .withColumn("years", F.explode(F.lit([0, *years])))
        .withColumn("end", F.add_months("date", window_years * 12))
    )
    as_of_window = (
        Window.partitionBy("amfi_code")
        .orderBy("end", "years")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_price = F.last(
        F.when(window_years == 0, F.struct("date", "nav", "is_last")), ignorenulls=True
    ).over(as_of_window)
    end_nav = F.when(
        ~F.col("known.is_last") | (F.col("known.date") == F.col("end")),
        F.col("known.nav"),
    )
    window_returns = (
        exploded.withColumn("known", as_of_price)
        .where(window_years > 0)
        .withColumn("rate", compound_growth_rate(end_nav, nav, window_years))
    )
    rate = F.col("rate")
    sorted_rates = F.sort_array(F.collect_list("rate"))
    return window_returns.groupBy("amfi_code", "years").agg(
        F.count(rate).alias("window_count"),
        F.avg(rate).alias("mean_return"),
        F.stddev_samp(rate).alias("std_return"),
        F.min(rate).alias("min_return"),
        *(
            sorted_percentile(sorted_rates, percentile / 100).alias(
                f"p{percentile:02d}"
            )
            for percentile in PERCENTILES
        ),
        F.max(rate).alias("max_return"),
        percent_of(F.count_if(end_nav > nav), F.count(rate)).alias("positive_pct"),
    )


def sip_backtest(prices: DataFrame, instalment: float = 1000.0) -> DataFrame:
    """Backtest a SIP that invests ``instalment`` in each fund at the first price of every month that has one.

    Units are valued at each fund's latest price. ``lumpsum_gain_pct`` is the gain on the first instalment alone.
    """
    month = month_index(F.col("date"))
    is_first_in_month = ~month.eqNullSafe(F.lag(month).over(fund_window()))
    purchases = prices.withColumn(
        "bought", F.when(is_first_in_month, instalment / F.col("nav"))
    )
    units = F.sum("bought")
    invested = F.count("bought") * float(instalment)
    last_nav = F.max_by("nav", "date")
    return purchases.groupBy("amfi_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("valuation_date"),
        F.count("bought").alias("instalments"),
        invested.alias("invested_inr"),
        units.alias("units"),
        (units * last_nav).alias("value_inr"),
        (percent_of(units * last_nav, invested) - 100).alias("sip_gain_pct"),
        (percent_of(last_nav, F.min_by("nav", "date")) - 100).alias("lumpsum_gain_pct"),
    )


def var_backtest(prices: DataFrame, window_days: int = 365) -> DataFrame:
    """Count how often each fund's return breached the 95% value at risk of the preceding ``window_days``.

    Returns come from ``lifetime_series``. Each fund's first ``window_days`` are a warm-up period and aren't tested.
    """

    @F.arrow_udf("array<double>")
    def value_at_risk(series: pa.Array) -> pa.Array:
        return trailing_percentiles(series, window_days, 0.05)

    returns_with_var = F.arrays_zip(
        F.col("series.simple_return").alias("outcome"),
        value_at_risk("series").alias("var"),
    )
    daily = lifetime_series(prices).select(
        "amfi_code", F.inline_outer(returns_with_var)
    )
    breach_return = F.when(F.col("outcome") < F.col("var"), F.col("outcome"))
    return daily.groupBy("amfi_code").agg(
        F.count("var").alias("tested_days"),
        F.count(breach_return).alias("breach_count"),
        percent_of(F.count(breach_return), F.count("var")).alias("breach_pct"),
        (F.avg("var") * 100).alias("mean_var_95_pct"),
        (F.avg(breach_return) * 100).alias("mean_breach_return_pct"),
    )
