"""Detect price feed anomalies in cleaned prices that would distort the return and risk metrics."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.kernels import rolling_mad_scores
from fundloom.operators.common import max_date_subquery
from fundloom.operators.returns import fund_window, cumulative_fund_window
from fundloom.session import stored

# Windows whose deviation from the median is at or below this threshold are treated as constant and yield no score.
MIN_STDDEV = 1e-12


def price_alerts(
    returns: DataFrame,
    max_gap_days: int = 7,
    min_frozen_prices: int = 5,
    window: int = 60,
    max_deviations: float = 8.0,
) -> DataFrame:
    """Return one row (amfi_code, alert, start_date, end_date, size) per anomaly in the output of ``daily_returns``.

    - ``gap``: two consecutive prices more than ``max_gap_days`` apart. ``size`` is the number of days between them.
    - ``stopped``: the same check between a fund's last price date and the latest price date across all funds.
    - ``frozen``: at least ``min_frozen_prices`` consecutive equal prices. ``size`` is the run length.
    - ``jump``: a return more than ``max_deviations`` median absolute deviations (MAD) from the median of the previous
      ``window`` returns. ``size`` is the signed MAD score. Using medians prevents one outlier from masking the next.

    All four checks share one pass over each fund's history, and only the alerts are materialized.
    """

    @F.arrow_udf("array<double>")
    def mad_scores_udf(series: pa.Array) -> pa.Array:
        return rolling_mad_scores(series, window, MIN_STDDEV)

    def detect_gap(alert_type: str, start_date: Column, end_date: Column) -> Column:
        return F.when(
            F.datediff(end_date, start_date) > max_gap_days,
            _alert_struct(
                alert_type, start_date, end_date, F.datediff(end_date, start_date)
            ),
        )

    def detect_jump(record: Column, score: Column) -> Column:
        return F.when(
            F.abs(score) > max_deviations,
            _alert_struct("jump", record["previous_date"], record["date"], score),
        )

    nav = F.col("nav")
    date = F.col("date")
    run_length = F.col("number") - F.col("since.number") + 1
    daily_df = returns.withColumns(
        {
            "number": F.row_number().over(fund_window()),
            "previous_date": F.lag(date).over(fund_window()),
            "moved": ~nav.eqNullSafe(F.lag(nav).over(fund_window())),
            "moves_next": ~nav.eqNullSafe(F.lead(nav).over(fund_window())),
        }
    ).withColumn(
        "since",
        F.max(F.when(F.col("moved"), F.struct("number", date))).over(
            cumulative_fund_window()
        ),
    )
    is_frozen = F.col("moves_next") & (run_length >= min_frozen_prices)
    return_record = F.when(
        F.col("daily_return").isNotNull(),
        F.struct(date, "previous_date", "daily_return"),
    )
    per_fund_df = daily_df.groupBy("amfi_code").agg(
        F.max(date).alias("date"),
        F.collect_list(detect_gap("gap", F.col("previous_date"), date)).alias("gaps"),
        F.collect_list(
            F.when(
                is_frozen,
                _alert_struct("frozen", F.col("since.date"), date, run_length),
            )
        ).alias("frozen"),
        F.sort_array(F.collect_list(return_record)).alias("moves"),
    )
    scored_df = per_fund_df.withColumn("sizes", mad_scores_udf("moves.daily_return"))
    alerts = F.concat(
        "gaps", "frozen", F.array_compact(F.zip_with("moves", "sizes", detect_jump))
    )
    alerts_df = stored(scored_df.select("amfi_code", "date", alerts.alias("alerts")))
    all_alerts = F.array_compact(
        F.concat("alerts", F.array(detect_gap("stopped", date, F.col("end"))))
    )
    return alerts_df.withColumn("end", max_date_subquery(alerts_df)).select(
        "amfi_code", F.inline(all_alerts)
    )


def _alert_struct(
    alert_type: str, start_date: Column, end_date: Column, size: Column
) -> Column:
    date_range = start_date.alias("start_date"), end_date.alias("end_date")
    return F.struct(
        F.lit(alert_type).alias("alert"), *date_range, size.cast("double").alias("size")
    )
