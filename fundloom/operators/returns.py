"""Return series computed from cleaned prices (amfi_code, date, nav), with one row per fund and date.

There are two return conventions, which are not interchangeable. ``daily_returns`` converts each price change to a
compound rate per calendar day and is used for the performance metrics. ``aligned_returns`` gives simple returns on a
calendar shared by all funds and is used for value at risk and correlations.

A fund has at most one row per day, so its window or array is bounded by the calendar, not by the data volume.
"""

import datetime
import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.functions.finance import compound_growth_rate, month_index
from fundloom.operators.common import (
    with_columns_evaluated_once,
    max_date_subquery,
    index_distinct_dates,
)
from fundloom.operators.joins import (
    SALT,
    group_aggregates_by_salt,
    semi_join,
    hash_salt,
)
from fundloom.session import materialize, stored


def fund_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by date. Operators that use it share one shuffle and sort."""
    return Window.partitionBy("amfi_code").orderBy("date")


def cumulative_fund_window() -> WindowSpec:
    """Return a window over a fund's rows up to and including the current row."""
    return fund_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Add ``daily_return``, the rate per calendar day since the fund's previous price; null on its first row."""
    previous_nav, previous_date = (
        F.lag(name).over(fund_window()) for name in ("nav", "date")
    )
    return prices.withColumn(
        "daily_return",
        compound_growth_rate(
            F.col("nav"), previous_nav, F.datediff("date", previous_date)
        ),
    )


def _with_simple_returns(prices: DataFrame) -> DataFrame:
    return prices.withColumn(
        "simple_return", F.col("nav") / F.lag("nav").over(fund_window()) - 1
    )


def aligned_series(
    prices: DataFrame, group_col: str | None = None, funds: DataFrame | None = None
) -> DataFrame:
    """Return one row per fund with a date-sorted ``series`` array of (date, simple_return) on a shared calendar.

    The calendar is shared by all funds, or by those with the same ``group_col`` value, and starts once all of them
    have a price. A fund's return is 0 on dates where it has no price. ``funds`` filters the output but does not
    affect the calendar.
    """
    keys = ["amfi_code"] if group_col is None else [group_col, "amfi_code"]
    histories = _collect_return_histories(
        prices if funds is None else semi_join(prices, funds), keys
    )
    if funds is None:
        histories = stored(histories, dense=True)
        price_dates_df = histories.select(
            *keys, "start", F.explode("own.date").alias("date")
        )
    else:
        price_dates_df = prices.withColumn(
            "start", F.first("date").over(cumulative_fund_window())
        )

    all_dates = F.sort_array(F.collect_set("date"))
    calendar_dates = F.slice(
        all_dates,
        F.array_position(all_dates, F.max("start")).cast("int") + 1,
        F.size(all_dates),
    )
    if group_col is None:
        with_calendar_df = histories.withColumn(
            "days", price_dates_df.agg(calendar_dates).scalar()
        )
    else:
        calendars = group_aggregates_by_salt(
            price_dates_df, [group_col], "amfi_code", calendar_dates.alias("days")
        )
        with_calendar_df = histories.withColumn(SALT, hash_salt("amfi_code")).join(
            calendars, [group_col, SALT]
        )
    return with_calendar_df.select(*keys, _zero_filled_returns().alias("series"))


def lifetime_series(prices: DataFrame) -> DataFrame:
    """Like ``aligned_series``, but each series runs from after the fund's first price date through its last."""
    histories = materialize(_collect_return_histories(prices, ["amfi_code"]))
    calendar = (
        histories.select(F.explode("own.date").alias("date"))
        .agg(F.sort_array(F.collect_set("date")))
        .scalar()
    )
    with_calendar_df = histories.withColumn("days", calendar)
    trimmed_df = with_columns_evaluated_once(
        with_calendar_df,
        days=F.filter(
            "days", lambda day: (day > F.col("start")) & (day <= F.col("end"))
        ),
    )
    return trimmed_df.select("amfi_code", _zero_filled_returns().alias("series"))


def _collect_return_histories(prices: DataFrame, keys: list[str]) -> DataFrame:
    return_history = F.collect_list(F.struct("date", "simple_return")).alias("own")
    return (
        _with_simple_returns(prices)
        .groupBy(*keys)
        .agg(return_history, F.min("date").alias("start"), F.max("date").alias("end"))
    )


def _zero_filled_returns() -> Column:
    """Align a fund's observed returns (``own``) to its calendar (``days``), filling missing dates with 0."""
    observed_returns = F.filter(
        "own", lambda record: record["date"] >= F.get("days", 0)
    )
    zero_returns = F.transform(
        F.array_except("days", "own.date"),
        lambda day: F.struct(day.alias("date"), F.lit(0.0).alias("simple_return")),
    )
    return F.sort_array(F.concat(observed_returns, zero_returns))


def aligned_returns(
    prices: DataFrame,
    funds: DataFrame | None = None,
    fill: bool = True,
    average_repeats: bool = False,
) -> DataFrame:
    """Compute simple returns (amfi_code, date, simple_return) for the dates on which every fund has a return.

    With ``fill``, missing prices are forward-filled. Without it, a date is kept only if every fund has a price on
    both that date and the previous date in the shared calendar. ``average_repeats`` averages duplicate prices for the
    same fund and date first.
    """
    if average_repeats:
        prices = prices.groupBy("amfi_code", "date").agg(F.avg("nav").alias("nav"))
    if fill:
        return aligned_series(prices, funds=funds).select(
            "amfi_code", F.inline("series")
        )
    has_all_funds = F.col("count") == prices.agg(F.count_distinct("amfi_code")).scalar()
    calendar = prices.groupBy("date").count().withColumn("complete", has_all_funds)
    calendar = calendar.withColumn(
        "kept", F.col("complete") & F.lag("complete").over(Window.orderBy("date"))
    )
    returns_df = _with_simple_returns(
        prices if funds is None else semi_join(prices, funds)
    )
    return returns_df.join(calendar.where("kept"), "date", "left_semi").select(
        "amfi_code", "date", "simple_return"
    )


def nav_as_of(prices: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Return each fund's latest price on or before ``as_of_date``, however stale. Funds without one are omitted."""
    filtered_df = prices.where(F.col("date") <= F.lit(as_of_date))
    return filtered_df.groupBy("amfi_code").agg(
        F.max("date").alias("date"), F.max_by("nav", "date").alias("nav")
    )


def month_end_navs(prices: DataFrame) -> DataFrame:
    """Return each fund's last known price and its age at every month end, through the latest month in ``prices``."""
    month = month_index(F.col("date"))
    next_month = F.col("_next_month")
    with_next_month_df = prices.withColumn(
        "_next_month", month_index(F.lead("date").over(fund_window()))
    )
    last_in_month_df = materialize(
        with_next_month_df.where(~month.eqNullSafe(next_month))
    )
    fill_end_month = F.coalesce(
        next_month - 1, month_index(max_date_subquery(last_in_month_df))
    )
    filled_df = last_in_month_df.withColumn("_until", fill_end_month).withColumn(
        "_ahead", F.explode(F.sequence(F.lit(0), F.col("_until") - month))
    )
    month_end = F.last_day(F.add_months("date", F.col("_ahead")))
    return filled_df.select(
        "amfi_code",
        month_end.alias("target_date"),
        F.col("date").alias("nav_date"),
        "nav",
        F.datediff(month_end, "date").alias("age_days"),
    )


def rolling_nav_mean(
    prices: DataFrame, window: int = 30, shared_calendar: bool = False
) -> DataFrame:
    """Add the rolling mean of each fund's last ``window`` prices; null until the window is full.

    With ``shared_calendar``, it is also null if the window skips a date on which another fund has a price.
    """
    is_full_window = F.row_number().over(fund_window()) >= window
    df = prices
    if shared_calendar:
        df = prices.join(index_distinct_dates(prices), "date")
        is_full_window = (
            F.col("position") - F.lag("position", window - 1).over(fund_window())
            == window - 1
        )
    # Spark recomputes a sliding frame's sum for every row. Combining partial sums over short blocks takes far fewer
    # additions and, unlike a difference of cumulative sums, doesn't lose precision to one very large earlier price.
    block_size = math.isqrt(window)
    rows_in_blocks = window - window % block_size
    df = df.withColumn(
        "_run", F.sum("nav").over(fund_window().rowsBetween(1 - block_size, 0))
    )
    terms = [F.lag("_run", offset) for offset in range(0, rows_in_blocks, block_size)]
    terms += [F.lag("nav", offset) for offset in range(rows_in_blocks, window)]
    mean = sum(term.over(fund_window()) for term in terms) / window
    return df.select(
        *prices.columns, F.when(is_full_window, mean).alias("rolling_mean_nav")
    )
