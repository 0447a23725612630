"""Return and risk metrics per fund.

Each metric is a set of named aggregates over a fund's rows. ``fund_metrics`` evaluates all of them in one pass, with
no join between metrics and no further shuffle of the prices.
"""

import datetime
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import (
    RISK_FREE_RATE,
    TRADING_DAYS,
    compound_growth_rate,
    years_before,
)
from fundloom.functions.numeric import clamp
from fundloom.functions.statistics import (
    correlation_p_value,
    population_std,
    has_multiple_values,
)
from fundloom.operators.benchmarks import MARKET_INDEX, with_benchmark_returns
from fundloom.operators.common import max_date_subquery
from fundloom.operators.joins import with_fund_attributes
from fundloom.operators.returns import (
    daily_returns,
    fund_window,
    cumulative_fund_window,
)
from fundloom.operators.sizing import coalesce_if_small
from fundloom.session import write_with_metrics, stored

CAGR_YEARS = (1, 3, 5)


class MarketMetrics(NamedTuple):
    """Materialized ``fund_metrics`` for all funds and the latest price date (None if there are no prices)."""

    funds: DataFrame
    end: datetime.date | None


def _aggregate_per_fund(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return df.groupBy("amfi_code").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _cagr_aggregates(years: Sequence[int]) -> dict[str, Column]:
    def price_as_of(as_of_date: Column) -> Column:
        return F.max_by("nav", F.when(F.col("date") <= as_of_date, F.col("date")))

    end_date = F.col("_end")
    return {
        f"cagr_{n}yr": compound_growth_rate(
            price_as_of(end_date), price_as_of(years_before(end_date, n)), F.lit(n)
        )
        for n in years
    }


def cagr(
    prices: DataFrame,
    end_date: datetime.date | None = None,
    years: Sequence[int] = CAGR_YEARS,
) -> DataFrame:
    """Compute the compound annual growth rate up to ``end_date`` (default: the latest price date across all funds).

    Both endpoints use the fund's last known price. The result is null if the period starts before its first price.
    """
    if end_date is None:
        prices = stored(prices.select("amfi_code", "date", "nav"))
    return _aggregate_per_fund(
        prices.withColumn(
            "_end", max_date_subquery(prices) if end_date is None else F.lit(end_date)
        ),
        _cagr_aggregates(years),
    )


def _risk_ratio_aggregates(
    risk_free_rate: float, periods_per_year: int
) -> dict[str, Column]:
    daily_return = F.col("daily_return")
    return_std = population_std(daily_return)
    downside_std = population_std(F.when(daily_return < 0, daily_return))
    excess_return = F.avg(daily_return) - risk_free_rate / periods_per_year
    return {
        "mean_daily_return": F.avg(daily_return),
        "std_daily_return": return_std,
        "sharpe_ratio": F.try_divide(excess_return, return_std)
        * math.sqrt(periods_per_year),
        "sortino_ratio": F.try_divide(excess_return, downside_std)
        * math.sqrt(periods_per_year),
        "downside_std": downside_std,
    }


def sharpe_sortino(
    returns: DataFrame,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = TRADING_DAYS,
) -> DataFrame:
    """Compute annualised Sharpe and Sortino ratios. Sortino uses the standard deviation of the negative returns."""
    return _aggregate_per_fund(
        returns, _risk_ratio_aggregates(risk_free_rate, periods_per_year)
    )


def _regression_aggregates() -> dict[str, Column]:
    index_return = F.col("bench_return")
    fund_return = F.when(index_return.isNotNull(), F.col("daily_return"))
    n_obs = F.count(fund_return)
    # The regression is undefined for constant index returns. Constant fund returns fit exactly, with a slope of zero.
    index_variance = F.when(has_multiple_values(index_return), F.var_pop(index_return))
    fund_variance = F.when(
        has_multiple_values(fund_return), F.var_pop(fund_return)
    ).otherwise(0.0)
    beta = F.try_divide(
        F.when(
            has_multiple_values(fund_return), F.covar_pop(fund_return, index_return)
        ).otherwise(0.0),
        index_variance,
    )
    relative_variance = F.try_divide(fund_variance, index_variance)
    r = F.when(beta == 0, 0.0).otherwise(F.try_divide(beta, F.sqrt(relative_variance)))
    alpha = F.avg(fund_return) - beta * F.avg(index_return)
    return {
        "alpha_daily": alpha,
        "alpha_ann": alpha * TRADING_DAYS,
        "beta": beta,
        "r_value": r,
        "n_obs": n_obs,
        "_relative_variance": relative_variance,
    }


def _with_significance(regression_df: DataFrame) -> DataFrame:
    r = F.col("r_value")
    degrees_of_freedom = F.col("n_obs") - 2
    stderr = F.when(
        degrees_of_freedom > 0,
        F.sqrt((1 - r * r) * F.col("_relative_variance") / degrees_of_freedom),
    )
    return (
        regression_df.withColumn("r_value", clamp(r, -1.0, 1.0))
        .withColumns(
            {"p_value": correlation_p_value(r, degrees_of_freedom), "stderr": stderr}
        )
        .drop("_relative_variance")
    )


def alpha_beta(
    returns: DataFrame, benchmarks: DataFrame, index_name: str = MARKET_INDEX
) -> DataFrame:
    """Regress each fund's daily returns on the index's (OLS), including the slope's standard error and p-value.

    Returns one row for every fund. The coefficients are null with fewer than two paired observations or constant
    index returns. The standard error and p-value are also null with fewer than three observations.
    """
    return _with_significance(
        _aggregate_per_fund(
            with_benchmark_returns(returns, benchmarks, [index_name]),
            _regression_aggregates(),
        )
    )


def alpha_beta_report(regression_df: DataFrame, master: DataFrame) -> DataFrame:
    """Format regression results with fund names, annual alpha in percent and the p-value rounded to six decimals."""
    return with_fund_attributes(
        regression_df, master, "scheme_name", "fund_house"
    ).select(
        "amfi_code",
        "scheme_name",
        "fund_house",
        "beta",
        "r_value",
        F.round("p_value", 6).alias("p_value"),
        "stderr",
        "n_obs",
        (F.col("alpha_ann") * 100).alias("alpha_annual_pct"),
    )


def _with_drawdowns(prices: DataFrame) -> DataFrame:
    """Add the daily drawdown (``_fall``) and, on rows that set a new maximum drawdown, the peak date (``_fell_from``).

    Flagging those rows here leaves only min/max aggregates, which keeps the aggregation in whole-stage codegen.
    """
    prior_max_drawdown = F.min("_fall").over(
        fund_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        prices.withColumn(
            "_peak", F.max(F.struct("nav", "date")).over(cumulative_fund_window())
        )
        .withColumn("_fall", F.col("nav") / F.col("_peak.nav") - 1)
        .withColumn(
            "_fell_from",
            F.when(
                F.col("_fall") < F.coalesce(prior_max_drawdown, F.lit(1)),
                F.col("_peak.date"),
            ),
        )
        .drop("_peak")
    )


def _drawdown_aggregates() -> dict[str, Column]:
    return {
        "max_drawdown": F.min("_fall"),
        "max_drawdown_pct": F.min("_fall") * 100,
        "drawdown_peak_date": F.max("_fell_from"),
        "drawdown_trough_date": F.max(
            F.when(F.col("_fell_from").isNotNull(), F.col("date"))
        ),
    }


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown. Ties resolve to the earliest trough and the latest peak before it."""
    return _aggregate_per_fund(_with_drawdowns(prices), _drawdown_aggregates())


def _build_daily_features(prices: DataFrame, benchmarks: DataFrame) -> DataFrame:
    return with_benchmark_returns(
        _with_drawdowns(daily_returns(prices)), benchmarks, [MARKET_INDEX]
    ).drop("index_name")


def materialize_daily_features(prices: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Materialize prices with returns, drawdowns and benchmark returns, so they are cleaned and sorted only once."""
    return stored(_build_daily_features(prices, benchmarks))


def fund_metrics(
    daily_features: DataFrame, end_date: Column | None = None
) -> DataFrame:
    """Compute the ``cagr``, ``sharpe_sortino``, ``alpha_beta`` and ``max_drawdown`` columns and each fund's
    ``last_date`` from the output of ``materialize_daily_features``.

    Growth is measured up to ``end_date`` (default: the latest price date across all funds).
    """
    aggregates = {
        **_cagr_aggregates(CAGR_YEARS),
        **_risk_ratio_aggregates(RISK_FREE_RATE, TRADING_DAYS),
        **_regression_aggregates(),
        **_drawdown_aggregates(),
    }
    features_df = daily_features.withColumn(
        "_end", max_date_subquery(daily_features) if end_date is None else end_date
    )
    return _with_significance(
        _aggregate_per_fund(features_df, {**aggregates, "last_date": F.max("date")})
    )


def market_metrics(
    prices: DataFrame, benchmarks: DataFrame, expected_end_date: datetime.date | None
) -> MarketMetrics:
    """Compute ``fund_metrics`` up to the latest price date across all funds, materializing only one row per fund.

    That date is known only after all prices are cleaned, so the first pass assumes ``expected_end_date`` and observes
    the actual date during the write. If they differ, the metrics are recomputed, so a wrong estimate costs time but
    never changes the result.
    """
    daily_features = _build_daily_features(prices, benchmarks)

    def compute_metrics(end_date: datetime.date | None) -> MarketMetrics:
        metrics_df, observed = write_with_metrics(
            fund_metrics(daily_features, F.lit(end_date).cast("date")),
            stored,
            end=F.max("last_date"),
        )
        return MarketMetrics(
            coalesce_if_small(metrics_df),
            observed["end"] and datetime.date.fromisoformat(observed["end"]),
        )

    metrics = compute_metrics(expected_end_date)
    return (
        metrics
        if metrics.end in (expected_end_date, None)
        else compute_metrics(metrics.end)
    )


def performance_table(metrics: DataFrame) -> DataFrame:
    """Select the main ``fund_metrics`` columns, with CAGR as a percentage."""
    return metrics.select(
        "amfi_code",
        *((F.col(f"cagr_{n}yr") * 100).alias(f"cagr_{n}yr_pct") for n in CAGR_YEARS),
        "sharpe_ratio",
        "sortino_ratio",
        "alpha_ann",
        "beta",
        "max_drawdown_pct",
        "drawdown_peak_date",
        "drawdown_trough_date",
    )
