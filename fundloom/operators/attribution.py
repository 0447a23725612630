"""Performance attribution: holdings-based sector attribution and returns-based style analysis."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.kernels import fit_mixtures
from fundloom.functions.numeric import finite_or_null
from fundloom.operators.common import index_distinct_dates
from fundloom.operators.distributions import exact_percentiles
from fundloom.operators.joins import lookup_join, with_fund_attributes
from fundloom.operators.returns import aligned_series
from fundloom.schemas import columns, empty_table
from fundloom.session import stored

UNKNOWN_SECTOR = "Unknown"

_PERIOD_COLUMNS = ["start_date", "end_date"]
_STYLE_SCHEMA = columns(
    "amfi_code string, style string, is_declared boolean, fund_variance double, weight double, r_squared double"
)


def sector_attribution(holdings: DataFrame) -> DataFrame:
    """Attribute each fund's excess return between consecutive snapshots to sectors (Brinson and Fachler, 1985).

    The allocation effect comes from overweighting sectors that beat the market, and the selection effect from stocks
    that beat their sector. Summed over a fund's sectors, they equal its return minus the market return. The market is
    the equal-weighted mean of all fund portfolios. Every fund has a row for every sector in the period, held or not.
    """
    weight = F.col("weight_pct")
    w = F.col("fund_weight")
    r = F.col("fund_return")
    valid = holdings.dropna(
        subset=["amfi_code", "portfolio_date", "stock_symbol"]
    ).where(finite_or_null(weight) > 0)
    valid = valid.withColumn(
        "quote", F.struct("stock_symbol", F.col("portfolio_date").alias("date"))
    )
    holding_returns = lookup_join(
        valid, stored(_compute_stock_returns(valid)), "quote", spread_by="seq"
    )
    by_sector = holding_returns.groupBy(
        "amfi_code",
        *_PERIOD_COLUMNS,
        F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector"),
    )
    weighted_return = F.sum(weight * F.col("gain")) / F.sum(weight)
    sector_totals = by_sector.agg(
        F.sum(weight).alias("held"), weighted_return.alias("fund_return")
    )
    sector_weight = F.col("held") / F.sum("held").over(
        Window.partitionBy("amfi_code", "start_date")
    )
    fund_sectors = stored(
        sector_totals.withColumn("fund_weight", sector_weight).drop("held")
    )

    # Each fund's weights sum to 1, so a period's total weight equals its fund count.
    period_window = Window.partitionBy(_PERIOD_COLUMNS)
    market_weight = F.col("market_weight")
    market_return = F.col("market_return")
    market = (
        fund_sectors.groupBy(*_PERIOD_COLUMNS, "sector")
        .agg(
            F.sum(w).alias("weights"),
            F.try_divide(F.sum(w * r), F.sum(w)).alias("market_return"),
        )
        .withColumn(
            "market_weight",
            F.col("weights") / F.round(F.sum("weights").over(period_window)),
        )
        .withColumn("total", F.sum(market_weight * market_return).over(period_window))
    )
    grid = lookup_join(
        fund_sectors.select("amfi_code", "start_date").distinct(),
        stored(market),
        "start_date",
        "amfi_code",
    )
    return (
        grid.join(fund_sectors, ["amfi_code", *_PERIOD_COLUMNS, "sector"], "left")
        .fillna(0.0, subset="fund_weight")
        .select(
            "amfi_code",
            *_PERIOD_COLUMNS,
            "sector",
            w,
            r,
            market_weight,
            market_return,
            F.round((w - market_weight) * (market_return - F.col("total")), 9).alias(
                "allocation_effect"
            ),
            F.round(F.coalesce(w * (r - market_return), F.lit(0.0)), 9).alias(
                "selection_effect"
            ),
        )
    )


def _compute_stock_returns(holdings: DataFrame) -> DataFrame:
    """Compute each stock's return (``gain``) between consecutive snapshot dates, using the median reported price."""
    price_counts = (
        holdings.where(finite_or_null(F.col("current_price_inr")) > 0)
        .groupBy("quote", "current_price_inr")
        .count()
    )
    prices = exact_percentiles(
        stored(price_counts),
        "current_price_inr",
        {"price": 0.5},
        ["quote"],
        weight="count",
    )
    indexed = prices.select("*", "quote.*").join(
        F.broadcast(index_distinct_dates(holdings.select("quote.date"))), "date"
    )
    next_quote = F.lead(F.struct("position", "date", "price")).over(
        Window.partitionBy("stock_symbol").orderBy("date")
    )
    consecutive = indexed.withColumn("next", next_quote).where(
        F.col("next.position") == F.col("position") + 1
    )
    stock_return = F.col("next.price") / F.col("price") - 1
    return consecutive.select("quote", "date", "next.date", stock_return).toDF(
        "quote", *_PERIOD_COLUMNS, "gain"
    )


def style_analysis(
    prices: DataFrame, master: DataFrame, max_styles: int = 1000
) -> DataFrame:
    """Fit the long-only style weights that best track each fund's aligned returns (Sharpe, 1992).

    A style is a sub-category, and its return is the mean return of its funds. Weights are non-negative and sum to 1,
    and ``r_squared`` is the share of the fund's variance explained by the fit. A low weight on the ``is_declared`` row
    indicates that the fund deviates from its declared style. Funds with constant returns are omitted.

    The style return matrix is sent to every task, which fits its own funds exactly. Each fit compares all pairs of
    styles, so more than ``max_styles`` styles is assumed to mean a wrong label column and raises ``ValueError``.
    """
    funds = with_fund_attributes(aligned_series(prices), master, "sub_category")
    funds = stored(
        funds.select(
            "amfi_code", "sub_category", F.col("series.simple_return").alias("returns")
        )
    )
    daily_returns = funds.dropna(subset="sub_category").select(
        "sub_category", F.posexplode("returns").alias("day", "value")
    )
    daily_means = daily_returns.groupBy("sub_category", "day").agg(
        F.avg("value").alias("value")
    )
    style_series = daily_means.groupBy("sub_category").agg(
        F.sort_array(F.collect_list(F.struct("day", "value")))["value"]
    )
    returns_by_style = dict(sorted(style_series.limit(max_styles + 1).collect()))
    if len(returns_by_style) > max_styles:
        raise ValueError(
            f"The master has over {max_styles} sub-categories; raise max_styles if that is intended."
        )
    if not returns_by_style:
        return empty_table(prices.sparkSession, _STYLE_SCHEMA)
    style_matrix = np.array(list(returns_by_style.values()))

    @F.arrow_udf("weights array<double>, fund_variance double, r_squared double")
    def fit_style_weights(returns: pa.Array) -> pa.Array:
        return fit_mixtures(returns, style_matrix)

    fitted = funds.where(F.array_min("returns") < F.array_max("returns")).withColumn(
        "fit", fit_style_weights("returns")
    )
    weights = F.explode(
        F.map_from_arrays(F.lit(list(returns_by_style)), "fit.weights")
    ).alias("style", "weight")
    is_declared = F.col("style").eqNullSafe(F.col("sub_category"))
    return (
        fitted.select("*", "fit.*", weights)
        .withColumn("is_declared", is_declared)
        .select(*_STYLE_SCHEMA)
    )
