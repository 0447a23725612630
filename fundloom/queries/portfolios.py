"""Queries for fund holdings: concentration, sector allocation and portfolio overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import attribution, holdings, overlap
from fundloom.operators.common import union_with_label
from fundloom.plans.inputs import Inputs


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings at the latest reporting date."""
    return holdings.latest_snapshot(Inputs(spark, data_dir).holdings)


def _concentration(inputs: Inputs) -> DataFrame:
    return holdings.concentration_hhi(
        inputs.holdings, inputs.master, inputs.performance
    )


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed fund's latest Herfindahl index (HHI), concentration level and top sector, highest HHI first."""
    return _concentration(Inputs(spark, data_dir)).orderBy(
        F.desc("hhi_index"), "amfi_code"
    )


def concentration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most concentrated and the ten most diversified equity funds."""
    inputs = Inputs(spark, data_dir)
    return holdings.concentration_extremes(
        holdings.fund_concentration(inputs.holdings, inputs.master)
    )


def concentration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funds per concentration level and report whether concentrated equity funds have higher Sharpe ratios."""
    return holdings.concentration_summary(_concentration(Inputs(spark, data_dir)))


def top_sector_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent sectors of funds' largest positions, plus the most frequent among equity funds."""
    inputs = Inputs(spark, data_dir)
    concentration = holdings.fund_concentration(inputs.holdings, inputs.master)
    top_equity_sector = holdings.top_sector_frequency(
        concentration, k=1, category=holdings.EQUITY
    )
    return union_with_label(
        {
            "all": holdings.top_sector_frequency(concentration),
            "equity": top_equity_sector,
        },
        "scope",
    )


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sector weights across all portfolios, sorted by weight descending."""
    return holdings.sector_allocation(Inputs(spark, data_dir).holdings).orderBy(
        F.desc("weight"), "sector"
    )


def sector_concentration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's sector concentration per snapshot, alongside the previous snapshot's value."""
    return holdings.sector_concentration_history(Inputs(spark, data_dir).holdings)


def portfolio_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into connected components of highly overlapping portfolios."""
    return overlap.portfolio_overlap_groups(Inputs(spark, data_dir).holdings)


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each fund's portfolio that changed between consecutive snapshots."""
    return holdings.portfolio_turnover(Inputs(spark, data_dir).holdings)


def sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fund's excess return over the average fund into allocation and selection effects between snapshots."""
    return attribution.sector_attribution(Inputs(spark, data_dir).holdings)
