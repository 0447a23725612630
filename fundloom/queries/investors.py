"""Queries for investor cohorts, payment behavior, demographics, positions and models."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.models import lapse, picks, segments
from fundloom.operators import (
    accounting,
    investor_lifecycle,
    investor_statements,
    investors,
    positions,
    risk,
)
from fundloom.operators.cleaning import dedupe_nav_keep_last
from fundloom.plans.inputs import Inputs
from fundloom.session import cached, new_scratch_path
from fundloom.sources.data_sets import replace_table


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction that has an investor ID with the year of that investor's first transaction."""
    return investors.assign_cohorts(Inputs(spark, data_dir).transactions)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lump-sum investments and the top fund for each cohort."""
    inputs = Inputs(spark, data_dir)
    return investors.cohort_summary(inputs.transactions, inputs.master)


def cohort_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top cohorts by amount invested and by investor count, with cross-cohort statistics."""
    return investors.cohort_highlights(cohort_summary(spark, data_dir))


def investment_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between each regular investor's lump-sum payments, flagging gaps over 35 days."""
    return investors.investment_continuity(Inputs(spark, data_dir).transactions)


def continuity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, payment gaps and invested amounts of at-risk regular investors."""
    return investors.continuity_summary(investment_continuity(spark, data_dir))


def top_at_risk_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten at-risk investors with the longest payment gap."""
    return investors.top_at_risk_investors(investment_continuity(spark, data_dir))


def demographic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of transactions by age group, gender and city tier."""
    return investors.demographic_split(Inputs(spark, data_dir).transactions)


def sip_amount_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of SIP amounts per age group."""
    return investors.sip_amount_by_age(Inputs(spark, data_dir).transactions)


def sip_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 states by total SIP amount."""
    return investors.sip_by_state(Inputs(spark, data_dir).transactions)


def approx_unique_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct investor counts per fund house and year, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return investors.approx_unique_investors(inputs.transactions, inputs.master)


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invested and redeemed amounts, units and market value per investor and fund."""
    inputs = Inputs(spark, data_dir)
    return positions.investor_positions(inputs.transactions, inputs.prices)


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's look-through sector exposure from their funds' holdings."""
    return positions.investor_sector_exposure(
        investor_positions(spark, data_dir), Inputs(spark, data_dir).holdings
    )


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized money-weighted return (XIRR) of each investor's portfolio."""
    inputs = Inputs(spark, data_dir)
    return positions.investor_xirr(inputs.transactions, inputs.prices)


def sip_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lapse probability of each active SIP, alongside the actual outcome."""
    return lapse.sip_lapse_prediction(Inputs(spark, data_dir).transactions)


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster investors into five segments by transaction behavior."""
    return segments.investor_segments(Inputs(spark, data_dir).transactions)


def personalized_fund_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new funds to each investor."""
    inputs = Inputs(spark, data_dir)
    return picks.personalized_fund_picks(inputs.transactions, inputs.master)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cohort that still transacts in each subsequent year."""
    return investor_lifecycle.cohort_retention(Inputs(spark, data_dir).transactions)


def switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly amounts that investors switched between fund sub-categories."""
    inputs = Inputs(spark, data_dir)
    return investor_lifecycle.switch_flows(inputs.transactions, inputs.master)


def investor_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each investor's address and status to Parquet and return the written table."""
    history = investor_lifecycle.investor_history(
        Inputs(spark, data_dir).raw("investor_transactions")
    )
    return replace_table(
        history, f"{out_dir or new_scratch_path(spark, 'investors')}/investor_history"
    )


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short- and long-term gains for each redemption using FIFO lot matching."""
    inputs = Inputs(spark, data_dir)
    return accounting.realized_gains(inputs.transactions, inputs.counted_prices())


def investor_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% value at risk and expected shortfall of each investor's portfolio."""
    inputs = Inputs(spark, data_dir)
    prices = inputs.counted_prices()
    with cached(prices):
        return risk.investor_portfolio_risk(
            positions.investor_positions(inputs.transactions, prices), prices
        )


def nav_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount owed or overpaid to each investor for transactions at NAVs that were later restated."""
    inputs = Inputs(spark, data_dir)
    return investor_statements.restatement_impact(
        inputs.transactions, dedupe_nav_keep_last(inputs.raw("nav_history"))
    )


def investor_fee_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accrued expense ratio fees per investor, fund and year."""
    inputs = Inputs(spark, data_dir)
    return investor_statements.fee_statement(
        inputs.transactions, inputs.counted_prices(), inputs.master
    )
