"""Investor lifecycle analytics: cohort retention, fund switching, and address and KYC status history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import LUMPSUM, REDEMPTION, SIP, sum_amount_by_type
from fundloom.functions.numeric import percent_of
from fundloom.functions.parsing import month_label
from fundloom.operators.cleaning import validate_transactions
from fundloom.operators.common import filter_identified_transactions
from fundloom.operators.joins import lookup_join

TRACKED_ATTRIBUTES = ("state", "city", "city_tier", "kyc_status")


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Count each cohort's active investors per year, from the cohort year to the last year in the data."""
    years = F.collect_set(F.year("transaction_date")).alias("years")
    investors = (
        filter_identified_transactions(transactions).groupBy("investor_id").agg(years)
    )
    activity = investors.select(
        F.array_min("years").alias("cohort_year"),
        F.explode("years").alias("activity_year"),
    )
    # Only one row per pair of years remains, so the counts can be collected into a map to fill in inactive years.
    year_pair = F.struct("cohort_year", "activity_year")
    matrix = (
        activity.groupBy(*activity.columns)
        .count()
        .agg(
            F.map_from_entries(F.collect_list(F.struct(year_pair, "count"))).alias(
                "counts"
            ),
            F.collect_set("cohort_year").alias("cohorts"),
            F.max("activity_year").alias("last_year"),
        )
    )
    cohorts = matrix.withColumn("cohort_year", F.explode("cohorts"))
    cohort_size = F.try_element_at(
        "counts", year_pair.withField("activity_year", F.col("cohort_year"))
    )
    active_count = F.coalesce(F.try_element_at("counts", year_pair), F.lit(0))
    return cohorts.withColumn(
        "activity_year", F.explode(F.sequence("cohort_year", "last_year"))
    ).select(
        "cohort_year",
        "activity_year",
        (F.col("activity_year") - F.col("cohort_year")).alias("years_since_first"),
        cohort_size.alias("cohort_size"),
        active_count.alias("active_investors"),
        percent_of(active_count, cohort_size).alias("retention_pct"),
    )


def switch_flows(
    transactions: DataFrame, master: DataFrame, by: str = "sub_category"
) -> DataFrame:
    """Compute the amounts that investors switched between fund groups within each calendar month.

    ``by`` is the ``master`` column that defines the groups; funds where it is null are excluded. An investor's flows
    are netted per month and group, which limits skew from pooled accounts. The destination is the group with the
    largest net inflow, with ties broken by name. That inflow is allocated pro rata to the groups with net outflows,
    capped at each group's outflow.
    """
    groups = master.where(F.col(by).isNotNull()).select(
        "amfi_code", F.col(by).alias("group")
    )
    enriched = lookup_join(
        filter_identified_transactions(transactions),
        groups,
        "amfi_code",
        spread_by="seq",
    )
    net_flows = enriched.groupBy(
        "investor_id", F.trunc("transaction_date", "month").alias("first_day"), "group"
    ).agg(
        F.round(
            sum_amount_by_type(REDEMPTION) - sum_amount_by_type(SIP, LUMPSUM), 2
        ).alias("outflow")
    )
    outflow = F.col("outflow")
    month_window = Window.partitionBy("investor_id", "first_day")
    with_destination = net_flows.withColumns(
        {
            "destination": F.min(F.struct("outflow", "group")).over(month_window),
            "withdrawn": F.sum(F.when(outflow > 0, outflow)).over(month_window),
        }
    )
    inflow = -F.col("destination.outflow")
    switches = with_destination.where((outflow > 0) & (inflow > 0)).groupBy(
        month_label(F.col("first_day")).alias("month"),
        F.col("group").alias(f"from_{by}"),
        F.col("destination.group").alias(f"to_{by}"),
    )
    switched_amount = outflow * F.least(inflow / F.col("withdrawn"), F.lit(1.0))
    return switches.agg(
        F.count("*").alias("investor_count"),
        F.sum(switched_amount).alias("switched_inr"),
    )


def investor_history(raw_transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each investor's address and KYC status.

    Each ``version`` is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Null attributes are
    forward-filled, and an unknown status is treated as null. Transactions are pre-aggregated to one row per investor
    and day, so even a pooled account's window partition is bounded by the number of days.
    """
    valid = filter_identified_transactions(
        validate_transactions(raw_transactions)
    ).where(F.col("defect").isNull())
    reported = valid.withColumn(
        "kyc_status", F.when(~F.col("kyc_repaired"), F.col("kyc_status"))
    )
    daily = reported.groupBy(
        "investor_id", F.col("transaction_date").alias("date")
    ).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)
            for name in TRACKED_ATTRIBUTES
        ),
        F.count("*").alias("transactions"),
    )
    window = Window.partitionBy("investor_id").orderBy("date")
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    attrs = F.struct(*TRACKED_ATTRIBUTES)
    versions = (
        daily.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(cumulative)
                for name in TRACKED_ATTRIBUTES
            }
        )
        .withColumns(
            {
                "changed": ~attrs.eqNullSafe(F.lag(attrs).over(window)),
                "next": F.lead("date").over(window),
            }
        )
        .withColumn("version", F.count_if("changed").over(cumulative).cast("int"))
        .groupBy("investor_id", "version", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("date").alias("valid_from"),
            F.max_by("next", "date").alias("valid_to"),
            F.sum("transactions").alias("transaction_count"),
        )
    )
    return versions.select(
        "investor_id",
        "version",
        "valid_from",
        "valid_to",
        *TRACKED_ATTRIBUTES,
        "transaction_count",
    )
