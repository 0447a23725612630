"""Star schema table queries, and jobs that publish outputs from a freshly loaded warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import quality, star_schema
from fundloom.plans import assets, etl, exports
from fundloom.plans.fact_store import FactStore
from fundloom.plans.inputs import Inputs
from fundloom.session import new_scratch_path, stored
from fundloom.sources.extracts import read_table
from fundloom.sources.warehouse import Warehouse


def dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fund dimension."""
    return star_schema.dim_fund(Inputs(spark, data_dir).master)


def observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date that appears in the cleaned prices or transactions."""
    inputs = Inputs(spark, data_dir)
    return star_schema.observed_dates(inputs.combined_prices, inputs.transactions)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return star_schema.dim_date(observed_dates(spark, data_dir))


def dim_investor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the investor dimension."""
    return star_schema.dim_investor(Inputs(spark, data_dir).transactions)


def fact_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the NAV fact table."""
    inputs = Inputs(spark, data_dir)
    prices = stored(inputs.combined_prices)
    dates = star_schema.dim_date(
        star_schema.observed_dates(prices, inputs.transactions)
    )
    return star_schema.fact_nav(prices, dim_fund(spark, data_dir), dates).drop(
        "date", "year"
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table."""
    inputs = Inputs(spark, data_dir)
    transactions = star_schema.materialize_transactions_with_ids(inputs.transactions)
    dates = star_schema.dim_date(
        star_schema.observed_dates(inputs.combined_prices, transactions)
    )
    investors = star_schema.dim_investor(transactions)
    funds = dim_fund(spark, data_dir)
    return star_schema.fact_transactions(transactions, investors, funds, dates).drop(
        "date", "year"
    )


def fact_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of vendor-supplied performance metrics."""
    return star_schema.fact_performance(
        Inputs(spark, data_dir).performance, dim_fund(spark, data_dir)
    )


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    etl.load_extracts(warehouse, data_dir)
    return warehouse


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the extracts and return the row count of each table."""
    return quality.table_row_counts(_build_warehouse(spark, data_dir).tables())


def export_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reports: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a warehouse, export SQL reports as CSV and return the status of each report."""
    warehouse = _build_warehouse(spark, data_dir)
    return exports.export_reports(
        warehouse, out_dir or new_scratch_path(spark, "reports"), reports
    )


def dashboard_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a warehouse, publish the fund, flow and investor segment extracts and return their row counts."""
    return exports.publish_dashboard(
        _build_warehouse(spark, data_dir),
        out_dir or new_scratch_path(spark, "dashboard"),
    )


def publish_fact_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact tables for lookups by fund and date or by investor, and return their monthly summary."""
    store = FactStore(spark, out_dir or new_scratch_path(spark, "facts"))
    etl.load_extracts(store, data_dir)
    return store.monthly_account()


def aum_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load AUM into the warehouse at ``out_dir`` and return each fund house's market share and growth."""
    warehouse = Warehouse(spark, out_dir or new_scratch_path(spark, "warehouse"))
    assets.load_assets(warehouse, read_table(spark, data_dir, "aum_by_fund_house"))
    return assets.compute_aum_trends(warehouse)
