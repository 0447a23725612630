"""Queries that span funds, investors and portfolios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import distributions, holdings, investors
from fundloom.operators.common import union_with_label
from fundloom.plans import analytics
from fundloom.plans.inputs import Inputs
from fundloom.session import new_scratch_path


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and percentiles of daily returns pooled across all funds."""
    return distributions.return_distribution(Inputs(spark, data_dir).returns)


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of daily returns, investors' mean payment gaps and equity fund concentration."""
    inputs = Inputs(spark, data_dir)
    payment_gaps = investors.investment_continuity(inputs.transactions)
    equity_funds = holdings.fund_concentration(inputs.holdings, inputs.master).where(
        F.col("category") == holdings.EQUITY
    )
    histograms = {
        "daily_return": distributions.histogram(
            inputs.returns, "daily_return", bins=120
        ),
        "avg_gap_days": distributions.histogram(payment_gaps, "avg_gap_days", bins=30),
        "equity_hhi": distributions.histogram(equity_funds, "hhi_index", bins=20),
    }
    return union_with_label(histograms, "metric")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-pass approximate percentiles of daily returns, payment gaps, and SIP amounts per age group."""
    inputs = Inputs(spark, data_dir)
    metric_dfs = {
        "daily_return": inputs.returns.select(F.lit("All"), "daily_return"),
        "avg_gap_days": investors.investment_continuity(inputs.transactions).select(
            F.lit("All"), "avg_gap_days"
        ),
        "sip_amount": investors.filter_sip_payments(
            inputs.transactions, "age_group"
        ).select("age_group", "amount_inr"),
    }
    metric_values = union_with_label(
        {metric: df.toDF("segment", "value") for metric, df in metric_dfs.items()},
        "metric",
    )
    return distributions.approximate_percentiles(
        metric_values, "value", ["metric", "segment"]
    )


def advanced_insights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the risk and investor analysis job and return its key findings."""
    return analytics.run_insights(
        spark, data_dir, out_dir or new_scratch_path(spark, "insights")
    )


def chart_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the chart job and return the row count of each output dataset."""
    return analytics.run_charts(
        spark, data_dir, out_dir or new_scratch_path(spark, "charts")
    )
