"""Forecast each fund's mean daily return and volatility, and evaluate against a holdout period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.finance import TRADING_DAYS
from fundloom.operators.common import max_date_subquery
from fundloom.session import stored


def fund_performance_forecast(
    returns: DataFrame,
    horizon_days: int = 90,
    half_life_days: float = 120,
    recent_weight: float = 0.5,
    min_history: int = TRADING_DAYS,
    min_held_out: int = 20,
) -> DataFrame:
    """Return predicted and actual mean return and volatility for the last ``horizon_days``, fitted on earlier returns.

    Volatility is persistent but mean-reverting, so the predicted variance blends an exponentially weighted variance
    with the fund's long-run variance. Recent means are poor predictors, so the predicted mean is the long-run mean.
    """
    returns = stored(returns.select("amfi_code", "date", "daily_return"))
    daily_return = F.col("daily_return")
    age = F.col("age")
    train_return = F.when(age >= 0, daily_return)
    holdout_return = F.when(age < 0, daily_return)
    weight = F.when(age >= 0, F.pow(F.lit(0.5), age / half_life_days))

    mean = F.avg(train_return)
    long_run_variance = F.var_pop(train_return)
    ewm_mean, ewm_mean_square = (
        F.try_divide(F.sum(weight * term), F.sum(weight))
        for term in (train_return, train_return * train_return)
    )
    ewm_variance = F.coalesce(
        ewm_mean_square - 2 * mean * ewm_mean + mean * mean, long_run_variance
    )
    variance = (
        recent_weight * F.greatest(ewm_variance, F.lit(0.0))
        + (1 - recent_weight) * long_run_variance
    )
    return (
        returns.withColumn(
            "age", F.datediff(max_date_subquery(returns), "date") - horizon_days
        )
        .where(daily_return.isNotNull())
        .groupBy("amfi_code")
        .agg(
            F.avg(holdout_return).alias("actual_mean_return"),
            F.stddev_pop(holdout_return).alias("actual_volatility"),
            mean.alias("predicted_mean_return"),
            F.sqrt(variance).alias("predicted_volatility"),
            (
                (F.count(train_return) >= min_history)
                & (F.count(holdout_return) >= min_held_out)
            ).alias("qualifies"),
        )
        .where("qualifies")
        .drop("qualifies")
    )
