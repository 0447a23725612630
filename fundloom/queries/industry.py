"""Queries for industry-wide trends."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import market
from fundloom.session import new_scratch_path
from fundloom.sources.csv_files import write_csv
from fundloom.sources.extracts import read_table


def aum_by_house_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly assets under management (AUM) for 2022 to 2025 for the 30 largest fund houses as of 2022."""
    return market.aum_by_house_year(read_table(spark, data_dir, "aum_by_fund_house"))


def top_fund_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest fund houses in ``aum_by_house_year`` across all four years, with their AUM shares."""
    return market.top_fund_houses(aum_by_house_year(spark, data_dir))


def sip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly SIP inflows, accounts and AUM for 2022 to 2025, flagging the peak month."""
    return market.sip_trend(read_table(spark, data_dir, "monthly_sip_inflows"))


def sip_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest SIP inflow from 2022 to 2025."""
    return market.sip_peak_month(read_table(spark, data_dir, "monthly_sip_inflows"))


def category_inflow_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return net inflow for every category and month in long format, and write the pivoted table to CSV."""
    inflows = read_table(spark, data_dir, "category_inflows")
    out_dir = out_dir or new_scratch_path(spark, "industry")
    write_csv(
        market.category_inflow_pivot(inflows).orderBy("category"),
        f"{out_dir}/category_inflow_pivot",
    )
    return market.category_inflow_matrix(inflows)


def folio_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return folio (investor account) counts for 2022 to 2025, flagging the first and last data points."""
    return market.folio_growth(read_table(spark, data_dir, "industry_folio_count"))
