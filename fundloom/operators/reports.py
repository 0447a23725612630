"""The ten standard reports, implemented as Spark SQL over a set of reporting views.

The views are built either from the stored star schema or directly from cleaned extracts, so one SQL template per
report (in ``report_sql/``) serves both the scheduled export and ad hoc runs without a warehouse.

- ``funds``: fund_key, amfi_code, listing_order and the fund master's descriptive columns
- ``fund_metrics``: fund_key and the source-provided metrics
- ``prices``: fund_key, date, nav
- ``investors``: investor_id, state, kyc_status and, when backed by a warehouse, the remaining attributes
- ``transactions``: seq, investor_id, fund_key, date, transaction_type, amount_inr, for known investors and funds

The remaining views are aggregates, read from the warehouse's summary tables or else derived from the views above.

- ``price_months``: count (facts), sum, min, max, first and last price per fund_key and month
- ``investor_accounts``: investors with their transaction count (facts) and amount_inr, null if they have none
- ``yearly_totals``: transaction count (facts) and amount_inr per year and transaction_type, in one partition
- ``fund_activity``: transaction count (facts), amount_inr and distinct investor count per fund_key
- ``scheme_activity``: the same measures per scheme_name and transaction_type
- ``ranked_funds``: funds that have a three-year return, ranked by it

``fund_metrics``, ``prices`` and ``fund_activity`` may contain funds that are missing from ``funds``. Reports filter
those out with a join after aggregating.
"""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators import summaries
from fundloom.operators.joins import lookup_join, semi_join
from fundloom.operators.quality import VALID_EXPENSE_RATIO_PCT
from fundloom.operators.ranking import with_lazy_row_number
from fundloom.operators.sizing import coalesce_if_small

VIEWS = ("funds", "fund_metrics", "prices", "investors", "transactions")

# Default parameters for each report. A limit of None keeps all rows.
REPORTS: dict[str, dict[str, float | None]] = {
    "top_funds_by_aum": {"k": 5},
    "monthly_nav_stats": {},
    "sip_yoy_growth": {},
    "transactions_by_state": {"k": None},
    "low_expense_funds": {
        "k": 10,
        "lowest": VALID_EXPENSE_RATIO_PCT[0],
        "highest": VALID_EXPENSE_RATIO_PCT[1],
    },
    "lumpsum_vs_sip": {},
    "kyc_breakdown": {},
    "performance_ranking": {},
    "top_funds_by_investors": {"k": 10},
    "monthly_nav_trend": {},
}


def read_report_template(name: str) -> str:
    """Read a report's SQL template, which has ``{placeholders}`` for its views and parameters."""
    return (resources.files(__package__) / "report_sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def standard_reports() -> dict[str, str]:
    """Render every report as plain SQL, assuming the views are registered under their own names."""
    return {
        name: _render_report_sql(
            name, {view: view for view in get_report_views(name)}, {}
        )
        for name in REPORTS
    }


def _render_report_sql(
    name: str, views: Mapping[str, str], parameters: Mapping[str, float]
) -> str:
    sql_params = {
        key: "ALL" if value is None else f"{value:.17g}"
        for key, value in (REPORTS[name] | parameters).items()
    }
    return read_report_template(name).format(**views, **sql_params)


def get_report_views(name: str) -> list[str]:
    """Return the names of the views that a report reads."""
    return [
        view
        for view in (*VIEWS, *DERIVED_VIEWS)
        if f"{{{view}}}" in read_report_template(name)
    ]


def run_report(
    name: str, views: Mapping[str, DataFrame], **parameters: float
) -> DataFrame:
    """Run a report and return its rows in display order. ``parameters`` override the report's defaults."""
    unknown_params = parameters.keys() - REPORTS[name].keys()
    if unknown_params:
        raise ValueError(f"{name} has no parameter {', '.join(sorted(unknown_params))}")
    views_to_derive = DERIVED_VIEWS.keys() - views.keys()
    input_views = {
        view: DERIVED_VIEWS[view](views) if view in views_to_derive else views[view]
        for view in get_report_views(name)
    }
    query = _render_report_sql(
        name, {view: f"{{{view}}}" for view in input_views}, parameters
    )
    return next(iter(input_views.values())).sparkSession.sql(query, **input_views)


def _ranked_funds(views: Mapping[str, DataFrame]) -> DataFrame:
    """Rank funds by descending non-null three-year return. ``place`` starts at 1 and ties are broken by fund code."""
    metric_cols = (
        "return_1yr_pct",
        "return_3yr_pct",
        "return_5yr_pct",
        "sharpe_ratio",
        "aum_crore",
    )
    metrics_df = (
        views["fund_metrics"]
        .where(F.col("return_3yr_pct").isNotNull())
        .select("fund_key", *metric_cols)
    )
    joined_df = (
        views["funds"]
        .select("fund_key", "amfi_code", "scheme_name", "fund_house")
        .join(metrics_df, "fund_key")
    )
    return with_lazy_row_number(
        joined_df, F.struct(-F.col("return_3yr_pct"), "amfi_code"), "place"
    )


def _price_months(views: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate prices by fund and month. The hint adds a shuffle so that sampling for a sort doesn't recompute them."""
    return summaries.price_months(views["prices"], "fund_key").hint("rebalance")


def _investor_accounts(views: Mapping[str, DataFrame]) -> DataFrame:
    """Join investors to their transaction totals.

    Pre-aggregating avoids join skew from pooled accounts and turns a distinct count of investors into a plain count.
    """
    return views["investors"].join(
        summaries.investor_totals(views["transactions"]), "investor_id", "left"
    )


def _yearly_totals(views: Mapping[str, DataFrame]) -> DataFrame:
    """Total transactions by year and type. Pre-aggregating per fund avoids skew in the join to ``funds``."""
    fund_totals_df = semi_join(
        summaries.yearly_totals(views["transactions"], "fund_key"),
        views["funds"],
        "fund_key",
    )
    return summaries.SUMMARIES["sum_yearly_totals"].merge(fund_totals_df).coalesce(1)


def _aggregate_activity(transactions: DataFrame, *keys: str) -> DataFrame:
    totals = F.count("*").alias("facts"), F.sum("amount_inr").alias("amount_inr")
    return transactions.groupBy(*keys).agg(
        *totals, F.count_distinct("investor_id").alias("investors")
    )


def _scheme_activity(views: Mapping[str, DataFrame]) -> DataFrame:
    scheme_names_df = views["funds"].select("fund_key", "scheme_name")
    return _aggregate_activity(
        lookup_join(views["transactions"], scheme_names_df, "fund_key", "seq"),
        "scheme_name",
        "transaction_type",
    )


DERIVED_VIEWS = {
    "price_months": _price_months,
    "investor_accounts": _investor_accounts,
    "yearly_totals": _yearly_totals,
    "fund_activity": lambda views: _aggregate_activity(
        views["transactions"], "fund_key"
    ),
    "scheme_activity": _scheme_activity,
    "ranked_funds": _ranked_funds,
}

# These views are joined to ``funds`` anyway, so their input transactions don't need that join first.
FUND_JOINED_VIEWS = ("yearly_totals", "fund_activity", "scheme_activity")


def summary_views(
    views: Mapping[str, DataFrame], merged_summaries: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the aggregate views from a warehouse's base views and merged summaries, without scanning large fact tables."""
    merged_summaries = {
        name: summary.withColumnRenamed("fund_id", "fund_key")
        for name, summary in merged_summaries.items()
    }
    investor_totals = merged_summaries["sum_investor_totals"]
    investor_sets = merged_summaries["sum_investor_sets"]
    scheme_investor_sets = coalesce_if_small(
        investor_sets.join(views["funds"].select("fund_key", "scheme_name"), "fund_key")
    )
    return {
        "funds": coalesce_if_small(views["funds"]),
        "price_months": coalesce_if_small(merged_summaries["sum_price_months"]),
        "yearly_totals": merged_summaries["sum_yearly_totals"].coalesce(1),
        # Both sides have the same bucketing, so the sort-merge join needs no shuffle.
        "investor_accounts": coalesce_if_small(
            views["investors"].join(
                investor_totals.hint("merge"), "investor_id", "left"
            )
        ),
        "fund_activity": summaries.activity_from_sets(
            coalesce_if_small(investor_sets), "fund_key"
        ),
        "scheme_activity": summaries.activity_from_sets(
            scheme_investor_sets, "scheme_name", "transaction_type"
        ),
        "ranked_funds": _ranked_funds(views),
    }


def warehouse_views(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the reporting views from the star schema tables."""
    views = {
        "funds": tables["dim_fund"].withColumn(
            "listing_order", tables["dim_fund"]["fund_id"]
        ),
        "fund_metrics": tables["fact_performance"],
        "prices": tables["fact_nav"],
        "investors": tables["dim_investor"],
        "transactions": tables["fact_transactions"],
    }
    return {
        name: view.withColumnRenamed("fund_id", "fund_key")
        for name, view in views.items()
    }
