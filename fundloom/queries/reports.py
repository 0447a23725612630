"""The ten standard reports, run directly on the extracts. Results match those from a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.reports import run_report
from fundloom.plans.inputs import Inputs


def _run_named_report(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return run_report(name, Inputs(spark, data_dir).reporting_views())


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest funds by assets under management."""
    return _run_named_report("top_funds_by_aum", spark, data_dir)


def monthly_nav_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum NAV per fund and month."""
    return _run_named_report("monthly_nav_stats", spark, data_dir)


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly SIP totals and their year-over-year growth."""
    return _run_named_report("sip_yoy_growth", spark, data_dir)


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, amounts and investor counts by the investor's home state."""
    return _run_named_report("transactions_by_state", spark, data_dir)


def low_expense_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten funds with the lowest valid expense ratios."""
    return _run_named_report("low_expense_funds", spark, data_dir)


def lumpsum_vs_sip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lump-sum and SIP purchases per scheme name."""
    return _run_named_report("lumpsum_vs_sip", spark, data_dir)


def kyc_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate investors and their transactions by KYC status."""
    return _run_named_report("kyc_breakdown", spark, data_dir)


def performance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all funds by vendor-supplied three-year return."""
    return _run_named_report("performance_ranking", spark, data_dir)


def top_funds_by_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten funds with the most distinct investors."""
    return _run_named_report("top_funds_by_investors", spark, data_dir)


def monthly_nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low and close NAV per fund and month."""
    return _run_named_report("monthly_nav_trend", spark, data_dir)
