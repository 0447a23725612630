"""Aggregates of the reporting views that are small enough for a dashboard to import."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.finance import flow_totals
from fundloom.operators.joins import lookup_join

_FUND_ATTRIBUTE_COLUMNS = (
    "amfi_code",
    "scheme_name",
    "fund_house",
    "category",
    "sub_category",
    "plan",
    "risk_category",
)
_FUND_METRIC_COLUMNS = (
    "aum_crore",
    "expense_ratio_pct",
    "return_1yr_pct",
    "return_3yr_pct",
    "sharpe_ratio",
)
_INVESTOR_GROUP_COLUMNS = ("state", "city_tier", "age_group", "gender", "kyc_status")


def fund_overview(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per listed fund: attributes, vendor metrics, latest price, investor count and lifetime flows."""
    latest_price_aggs = F.max("date").alias("latest_date"), F.max_by(
        "nav", "date"
    ).alias("latest_nav")
    by_fund = views["transactions"].groupBy("fund_key")
    # Aggregate separately: combined with the distinct count, the sums would be shuffled per fund and investor.
    investor_counts = by_fund.agg(
        F.count_distinct("investor_id").alias("investor_count")
    )
    flows = investor_counts.join(by_fund.agg(*flow_totals()), "fund_key")
    return (
        views["funds"]
        .select("fund_key", *_FUND_ATTRIBUTE_COLUMNS)
        .join(
            views["fund_metrics"].select("fund_key", *_FUND_METRIC_COLUMNS),
            "fund_key",
            "left",
        )
        .join(
            views["prices"].groupBy("fund_key").agg(*latest_price_aggs),
            "fund_key",
            "left",
        )
        .join(flows, "fund_key", "left")
        .fillna(0, subset=flows.columns[1:])
        .drop("fund_key")
    )


def monthly_flows(views: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate purchases, redemptions and net flow by month, fund house and category."""
    funds = views["funds"].select("fund_key", "fund_house", "category")
    joined = lookup_join(views["transactions"], funds, "fund_key", spread_by="seq")
    return joined.groupBy(
        F.trunc("date", "month").alias("month"), "fund_house", "category"
    ).agg(*flow_totals())


def investor_groups(views: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate investor counts and flows by investor attributes. Groups are disjoint, so every measure is additive."""
    investor_flows = views["transactions"].groupBy("investor_id").agg(*flow_totals())
    totals = [
        F.round(F.coalesce(F.sum(name), F.lit(0)), 2).alias(name)
        for name in investor_flows.columns[1:]
    ]
    joined = views["investors"].join(investor_flows, "investor_id", "left")
    return joined.groupBy(*_INVESTOR_GROUP_COLUMNS).agg(
        F.count("*").alias("investor_count"), *totals
    )
