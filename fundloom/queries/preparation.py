"""Queries for cleaned tables and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import cleaning, quality
from fundloom.operators.common import union_with_label
from fundloom.plans import nav_feed
from fundloom.plans.inputs import Inputs
from fundloom.schemas import EXTRACT_SCHEMAS
from fundloom.session import new_scratch_path
from fundloom.sources import payloads
from fundloom.sources.extracts import read_table


def clean_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned NAV history, with one positive NAV per fund and date."""
    return Inputs(spark, data_dir).prices


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized transactions that pass validation."""
    return Inputs(spark, data_dir).transactions


def clean_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's scheme performance data with its metrics parsed as numbers."""
    return Inputs(spark, data_dir).performance


def combine_nav_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-scheme files and the main history into one NAV series per fund. The files take precedence."""
    return Inputs(spark, data_dir).combined_prices


def dedupe_nav_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate NAVs by fund and date, keeping the last one received and flagging whether it restates the first."""
    return cleaning.dedupe_nav_keep_last(read_table(spark, data_dir, "nav_history"))


def flatten_nav_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the stored feed payloads into NAV rows and write rejected payloads to ``out_dir``."""
    validated = payloads.validate_payloads(read_table(spark, data_dir, "nav_payloads"))
    rejects = payloads.open_rejects_table(
        spark, out_dir or new_scratch_path(spark, "rejects")
    )
    rejects.upsert(rejects.next_batch(), payloads.get_rejected_payloads(validated))
    return payloads.flatten_payloads(validated)


def rejected_nav_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feed payloads that fail validation, with the rejection reason."""
    return payloads.get_rejected_payloads(
        payloads.validate_payloads(read_table(spark, data_dir, "nav_payloads"))
    )


def land_nav_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each fund's latest valid payload to its per-scheme file under ``out_dir``, ready for ingestion."""
    out_dir = out_dir or new_scratch_path(spark, "landing")
    raw_payloads = read_table(spark, data_dir, "nav_payloads")
    return nav_feed.land_nav_payloads(
        raw_payloads, f"{out_dir}/scheme_nav_files", f"{out_dir}/rejected_payloads"
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data types, nulls, infinite values and duplicate rows of each tabular extract, excluding ``seq``."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in EXTRACT_SCHEMAS
        if name != "nav_payloads"
    }
    return union_with_label(
        {name: quality.profile_table(df.drop("seq")) for name, df in tables.items()},
        "table_name",
    )


def performance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or extreme returns and invalid expense ratios in the vendor's scheme performance data."""
    return quality.performance_anomalies(Inputs(spark, data_dir).performance)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw NAV and transaction rows by the cleaning rule that dropped, repaired or kept them."""
    audits = {
        "nav_history": quality.nav_audit,
        "investor_transactions": quality.transaction_audit,
    }
    return union_with_label(
        {
            name: audit(read_table(spark, data_dir, name))
            for name, audit in audits.items()
        },
        "dataset",
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse constraint violations in the extracts, before and after cleaning."""
    return quality.check_constraints(
        {
            name: read_table(spark, data_dir, name)
            for name in quality.EXTRACT_CONSTRAINTS
        }
    )


def fund_code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per fund code and extract, showing codes missing from the fund master and listed funds without NAVs."""
    table_names = (
        "fund_master",
        "nav_history",
        "investor_transactions",
        "scheme_performance",
        "portfolio_holdings",
    )
    return quality.fund_code_consistency(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
