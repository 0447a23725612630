"""Investor behaviour from clean transactions: cohorts, payment gaps and demographics.

A pooled platform account can hold a large share of all rows. To avoid skew, rows are pre-aggregated per investor and
day, or per investor and fund, before any grouping by investor alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import LUMPSUM, SIP
from fundloom.functions.numeric import percent_of, round_half_even
from fundloom.operators.common import filter_identified_transactions
from fundloom.operators.distributions import QUARTILES, exact_percentiles
from fundloom.operators.joins import (
    salted_join,
    with_fund_attributes,
    with_group_aggregates,
)
from fundloom.operators.ranking import top_k
from fundloom.session import materialize

# Minimum payment count for a regular investor, and the gap in days above which an investor is at risk.
MIN_REGULAR_PAYMENTS = 6
MAX_PAYMENT_GAP_DAYS = 35

# The percentages of at-risk investors above which the overall risk is high or moderate.
HIGH_RISK_PCT = 50
MODERATE_RISK_PCT = 30

NOT_AVAILABLE = "N/A"
UNKNOWN = "Unknown"
WHISKER_IQR_MULTIPLIER = 1.5


def assign_cohorts(transactions: DataFrame) -> DataFrame:
    """Add ``cohort_year``, the year of the investor's earliest transaction of any type. Anonymous rows are dropped."""
    identified = filter_identified_transactions(transactions)
    cohorts = identified.groupBy("investor_id").agg(
        F.year(F.min("transaction_date")).alias("cohort_year")
    )
    return salted_join(identified, cohorts, "investor_id", spread_by="seq").select(
        *identified.columns, "cohort_year"
    )


def cohort_summary(
    transactions: DataFrame, master: DataFrame, transaction_type: str = LUMPSUM
) -> DataFrame:
    """Summarize payments of one type per cohort: investor and payment counts, amounts and the most frequent fund."""
    matches_type = F.col("transaction_type") == transaction_type
    accounts = materialize(
        filter_identified_transactions(transactions)
        .groupBy(
            "investor_id", F.when(matches_type, F.col("amfi_code")).alias("amfi_code")
        )
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.count_if(matches_type).alias("payments"),
            F.sum(F.when(matches_type, F.col("amount_inr"))).alias("amount"),
        )
    )
    cohort_year = F.year(F.min("first_date")).alias("cohort_year")
    paying = with_group_aggregates(
        accounts, ["investor_id"], "amfi_code", cohort_year
    ).where(F.col("payments") > 0)
    # Grouping sets produce each cohort's per-investor and per-fund rows in a single shuffle.
    grouping_sets = [["cohort_year", "investor_id"], ["cohort_year", "amfi_code"]]
    subtotals = paying.groupingSets(
        grouping_sets, "cohort_year", "investor_id", "amfi_code"
    ).agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    payments, amount = (
        F.sum(F.when(F.col("investor_id").isNotNull(), F.col(c)))
        for c in ("payments", "amount")
    )
    top_fund = F.min(
        F.when(
            F.col("amfi_code").isNotNull(), F.struct(-F.col("payments"), "amfi_code")
        )
    )
    cohorts = subtotals.groupBy("cohort_year").agg(
        F.count("investor_id").alias("unique_investors"),
        round_half_even(amount / payments, 2).alias("avg_investment_amount"),
        round_half_even(amount, 2).alias("total_invested_inr"),
        payments.alias("investment_transaction_count"),
        top_fund["amfi_code"].alias("amfi_code"),
    )
    return with_fund_attributes(cohorts, master, "scheme_name").select(
        *cohorts.columns[:-1],
        F.coalesce("amfi_code", F.lit(NOT_AVAILABLE)).alias("top_fund_amfi"),
        F.coalesce("scheme_name", F.lit(NOT_AVAILABLE)).alias("top_fund_name"),
    )


def cohort_highlights(cohorts: DataFrame) -> DataFrame:
    """Return one row with the top cohorts by amount and by investor count (earliest on a tie), plus averages."""
    earliest_first = -F.col("cohort_year")
    return cohorts.agg(
        F.max_by("cohort_year", F.struct("total_invested_inr", earliest_first)).alias(
            "largest_cohort_year"
        ),
        F.max("total_invested_inr").alias("largest_total_invested_inr"),
        F.max_by("cohort_year", F.struct("unique_investors", earliest_first)).alias(
            "most_active_cohort_year"
        ),
        F.max("unique_investors").alias("most_active_investors"),
        F.avg("total_invested_inr").alias("mean_cohort_total_inr"),
        F.count("*").alias("cohort_count"),
        F.mode("top_fund_name", deterministic=True).alias("most_common_top_fund"),
    )


def investment_continuity(
    transactions: DataFrame,
    transaction_type: str = LUMPSUM,
    min_count: int = MIN_REGULAR_PAYMENTS,
    max_gap: int = MAX_PAYMENT_GAP_DAYS,
) -> DataFrame:
    """Compute the gaps in days between each regular investor's payments of one type, across funds.

    Investors with a gap over ``max_gap`` are flagged as at risk. Same-day payments have a gap of 0. The time since the
    last payment does not count as a gap.
    """
    daily = (
        filter_identified_transactions(transactions)
        .where(F.col("transaction_type") == transaction_type)
        .groupBy("investor_id", "transaction_date")
        .agg(F.count("*").alias("payments"), F.sum("amount_inr").alias("amount"))
    )
    previous_date = F.lag("transaction_date").over(
        Window.partitionBy("investor_id").orderBy("transaction_date")
    )
    same_day_gap = F.when(F.col("payments") > 1, 0)
    longest_gap = F.max(F.coalesce("gap", same_day_gap))
    return (
        daily.withColumn("gap", F.datediff("transaction_date", previous_date))
        .groupBy("investor_id")
        .agg(
            F.sum("payments").alias("investment_transaction_count"),
            F.try_divide(
                F.coalesce(F.sum("gap"), F.lit(0)), F.sum("payments") - 1
            ).alias("avg_gap_days"),
            longest_gap.alias("max_gap_days"),
            F.min(F.coalesce(same_day_gap, "gap")).alias("min_gap_days"),
            F.when(longest_gap > max_gap, "YES").otherwise("NO").alias("at_risk_flag"),
            F.sum("amount").alias("total_investment_amount_inr"),
        )
        .where(F.col("investment_transaction_count") >= min_count)
    )


def continuity_summary(continuity: DataFrame) -> DataFrame:
    """Summarize regular investors in one row: at-risk counts, mean and median gaps, and the amount at risk."""
    investors = materialize(
        continuity.select("avg_gap_days", "at_risk_flag", "total_investment_amount_inr")
    )
    at_risk = F.col("at_risk_flag") == "YES"
    risk_pct = F.col("at_risk_pct")
    at_risk_amount = F.sum(F.when(at_risk, F.col("total_investment_amount_inr")))
    totals = investors.agg(
        F.count("*").alias("tracked_investors"),
        F.count_if(at_risk).alias("at_risk_investors"),
        F.count_if(~at_risk).alias("safe_investors"),
        F.coalesce(percent_of(F.count_if(at_risk), F.count("*")), F.lit(0.0)).alias(
            "at_risk_pct"
        ),
        F.avg("avg_gap_days").alias("mean_gap_days"),
        F.avg(F.when(at_risk, F.col("avg_gap_days"))).alias("at_risk_mean_gap_days"),
        F.coalesce(at_risk_amount, F.lit(0.0)).alias("at_risk_amount_inr"),
    )
    level = (
        F.when(risk_pct > HIGH_RISK_PCT, "High")
        .when(risk_pct > MODERATE_RISK_PCT, "Moderate")
        .otherwise("Low")
    )
    return totals.select(
        "tracked_investors",
        "at_risk_investors",
        "safe_investors",
        "at_risk_pct",
        "mean_gap_days",
        exact_percentiles(investors, "avg_gap_days", {"median": 0.5})
        .scalar()
        .alias("median_gap_days"),
        "at_risk_mean_gap_days",
        "at_risk_amount_inr",
        level.alias("risk_level"),
    )


def top_at_risk_investors(continuity: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` at-risk investors with the longest payment gaps."""
    at_risk = continuity.where(F.col("at_risk_flag") == "YES").select(
        "investor_id",
        "investment_transaction_count",
        "max_gap_days",
        "total_investment_amount_inr",
    )
    return top_k(at_risk, k, [F.desc("max_gap_days"), "investor_id"])


def demographic_split(
    transactions: DataFrame,
    known_only: Sequence[str] = ("age_group",),
    with_unknown: Sequence[str] = ("gender", "city_tier"),
) -> DataFrame:
    """Count transactions (not investors) per value of each attribute, with their share of the attribute's total.

    The ``known_only`` attributes exclude nulls and are sorted by value. The ``with_unknown`` attributes count nulls as
    ``Unknown`` and are sorted by descending frequency.
    """
    attribute_cols = {name: F.col(name) for name in known_only}
    attribute_cols |= {name: F.coalesce(name, F.lit(UNKNOWN)) for name in with_unknown}
    combinations = transactions.groupBy(
        *(column.alias(name) for name, column in attribute_cols.items())
    ).count()
    counts = (
        combinations.unpivot("count", list(attribute_cols), "attribute", "value")
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.sum("count").alias("transaction_count"))
    )
    total = F.sum("transaction_count").over(Window.partitionBy("attribute"))
    frequency = F.when(
        ~F.col("attribute").isin(*known_only), F.col("transaction_count")
    )
    shares = counts.withColumn(
        "share_pct", percent_of(F.col("transaction_count"), total)
    )
    return shares.orderBy("attribute", frequency.desc(), "value")


def filter_sip_payments(transactions: DataFrame, attribute: str) -> DataFrame:
    """Return the SIP payments where ``attribute`` is not null."""
    return transactions.where(
        (F.col("transaction_type") == SIP) & F.col(attribute).isNotNull()
    )


def sip_amount_by_age(transactions: DataFrame) -> DataFrame:
    """Compute box-plot statistics of SIP amounts per age group: exact quartiles, whiskers and outlier counts."""
    amounts = materialize(
        filter_sip_payments(transactions, "age_group")
        .groupBy("age_group", "amount_inr")
        .count()
    )
    quartiles = exact_percentiles(
        amounts, "amount_inr", QUARTILES, keys=["age_group"], weight="count"
    )
    amount = F.col("amount_inr")
    q1 = F.col("q1")
    q3 = F.col("q3")
    within_fences = amount.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        amounts.join(quartiles, "age_group")
        .groupBy("age_group", *QUARTILES)
        .agg(
            F.sum("count").alias("n"),
            F.least(F.min(F.when(within_fences, amount)), q1).alias("whisker_lo"),
            F.greatest(F.max(F.when(within_fences, amount)), q3).alias("whisker_hi"),
            F.sum(F.when(within_fences, 0).otherwise(F.col("count"))).alias("outliers"),
        )
        .select("age_group", "n", *QUARTILES, "whisker_lo", "whisker_hi", "outliers")
    )


def sip_by_state(transactions: DataFrame, k: int = 30) -> DataFrame:
    """Return the top ``k`` states by total SIP amount, using the state recorded on each payment."""
    totals = (
        filter_sip_payments(transactions, "state")
        .groupBy("state")
        .agg(F.sum("amount_inr").alias("total_sip_amount_inr"))
    )
    return top_k(totals, k, [F.round("total_sip_amount_inr", 4).desc(), "state"])


def approx_unique_investors(
    transactions: DataFrame, master: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute approximate distinct investors and exact transaction counts per fund house and year, with subtotals.

    One HyperLogLog sketch is built per fund and year (2^``precision`` registers, about 0.8% error by default), and
    every level of the cube merges those sketches.
    """
    sketches = (
        filter_identified_transactions(transactions)
        .groupBy("amfi_code", F.year("transaction_date").alias("year"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(F.xxhash64("investor_id"), precision).alias("sketch"),
        )
        .join(master.select("amfi_code", "fund_house"), "amfi_code")
    )
    totals = sketches.cube("fund_house", "year").agg(
        F.get(
            F.lit(["house_year", "house", "year", "total"]), F.grouping_id().cast("int")
        ).alias("level"),
        F.sum("transactions").alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_investors"),
    )
    return totals.select(
        "level",
        F.coalesce("fund_house", F.lit("All")).alias("fund_house"),
        F.coalesce(F.col("year").cast("string"), F.lit("All")).alias("year"),
        "transaction_count",
        "approx_investors",
    )
