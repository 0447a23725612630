"""Build the warehouse's dimension and fact tables from cleaned data.

Surrogate keys are either deterministic or materialized before use, so a task retry after an executor failure can't
change them.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.cleaning import dedupe, parse_dates
from fundloom.operators.common import (
    filter_identified_transactions,
    index_distinct_dates,
)
from fundloom.operators.joins import BUCKET_SALT, bucket_join, lookup_join, star_join
from fundloom.operators.ranking import with_row_number
from fundloom.schemas import INVESTOR_ATTRIBUTES, SUPPLIED_METRICS, WAREHOUSE_SCHEMAS
from fundloom.session import stored

# Exceeds the total number of days in all four-digit years, so it is an upper bound on any date key.
_DATE_KEY_SPAN = 4_000_000


def dim_fund(master: DataFrame) -> DataFrame:
    """Build the fund dimension: one row per fund in the master, with keys assigned from 1 in ingestion order."""
    attributes = [
        name
        for name in WAREHOUSE_SCHEMAS["dim_fund"]
        if name not in ("fund_id", "created_at")
    ]
    numbered = with_row_number(
        master.select("seq", *attributes), ["seq", "amfi_code"], "fund_id"
    )
    return parse_dates(numbered, "launch_date", drop=False).select(
        "fund_id", *attributes
    )


def observed_dates(prices: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each distinct ``date`` that has a price or a transaction."""
    return (
        prices.select("date").union(transactions.select("transaction_date")).distinct()
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """Build the date dimension: calendar attributes for each distinct ``date``, with keys assigned in date order."""
    return index_distinct_dates(dates).select(
        (F.col("position").cast("bigint") + 1).alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        F.weekofyear("date").alias("week_of_year"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def get_first_investor_records(
    transactions: DataFrame, attributes: Iterable[str] = INVESTOR_ATTRIBUTES
) -> DataFrame:
    """Return each investor's attributes from their first ingested transaction, which may not be the earliest by date.

    Attributes rarely change, so pre-aggregating by them leaves few rows to sort. Transactions bucketed by investor and
    ``BUCKET_SALT`` are pre-aggregated without a shuffle.
    """
    salt_cols = [BUCKET_SALT] if BUCKET_SALT in transactions.columns else []
    versions = (
        filter_identified_transactions(transactions)
        .groupBy("investor_id", *salt_cols, *attributes)
        .agg(F.min("seq").alias("seq"))
    )
    return dedupe(versions.drop(BUCKET_SALT), ["investor_id"])


def dim_investor(transactions: DataFrame) -> DataFrame:
    """Build the investor dimension, with keys assigned from 1 in ingestion order.

    The source ID becomes ``investor_code``.
    """
    return assign_investor_keys(get_first_investor_records(transactions))


def assign_investor_keys(first_records: DataFrame) -> DataFrame:
    """Build ``dim_investor`` rows from any subset of the ``get_first_investor_records`` output."""
    investors = stored(first_records.withColumnRenamed("investor_id", "investor_code"))
    numbered = with_row_number(investors, ["seq", "investor_code"], "investor_id")
    return numbered.select("investor_id", "investor_code", *INVESTOR_ATTRIBUTES)


def offset_surrogate_keys(
    new_df: DataFrame, existing_df: DataFrame, key_col: str
) -> DataFrame:
    """Offset the positive surrogate keys of new rows by the maximum existing key."""
    return new_df.withColumn(
        key_col,
        F.col(key_col) + F.coalesce(existing_df.agg(F.max(key_col)).scalar(), F.lit(0)),
    )


def with_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Add a positive, unique ``transaction_id``. It depends on the partitioning, so materialize it before use."""
    return transactions.withColumn(
        "transaction_id", F.monotonically_increasing_id() + 1
    )


def materialize_transactions_with_ids(transactions: DataFrame) -> DataFrame:
    """Add transaction IDs and materialize the result so that cleaning runs only once."""
    return stored(with_transaction_ids(transactions))


def _with_fund_and_date_keys(
    df: DataFrame, funds: DataFrame, dates: DataFrame, spread_by: str
) -> DataFrame:
    date_lookup = F.broadcast(
        dates.select("date", "date_id", "year")
    )  # at most _DATE_KEY_SPAN rows
    return lookup_join(
        df, funds.select("amfi_code", "fund_id"), "amfi_code", spread_by
    ).join(date_lookup, "date")


def fact_nav(prices: DataFrame, funds: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the NAV fact table, with surrogate keys, for funds in the fund dimension.

    ``date`` and ``year`` are denormalized so that readers don't need to join the date dimension.
    """
    nav_id = (F.col("fund_id") * _DATE_KEY_SPAN + F.col("date_id")).alias("nav_id")
    joined = _with_fund_and_date_keys(prices, funds, dates, spread_by="date")
    return joined.select(nav_id, "fund_id", "date_id", "nav", "date", "year")


def fact_transactions(
    transactions: DataFrame, investors: DataFrame, funds: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the transaction fact table for known investors and funds, with surrogate keys, ``date`` and ``year``.

    Expects the output of ``materialize_transactions_with_ids``. Skewed keys (pooled accounts and popular funds) are
    salted when their dimension is too large to broadcast. Transactions bucketed by investor and ``BUCKET_SALT`` use a
    bucket join for the investor lookup.
    """
    identified = filter_identified_transactions(transactions).withColumnsRenamed(
        {"investor_id": "investor_code", "transaction_date": "date"}
    )
    investor_keys = investors.select("investor_code", "investor_id")
    if BUCKET_SALT in identified.columns:
        joined = bucket_join(identified, investor_keys, "investor_code")
    else:
        joined = lookup_join(
            identified, investor_keys, "investor_code", spread_by="seq"
        )
    return _with_fund_and_date_keys(joined, funds, dates, spread_by="seq").select(
        "seq",
        "transaction_id",
        "investor_id",
        "investor_code",
        "fund_id",
        "date_id",
        "transaction_type",
        "amount_inr",
        "payment_mode",
        "date",
        "year",
    )


def fact_performance(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Build the performance fact table from the supplied metrics of known funds.

    There is one row per fund, so the fund key also serves as the primary key.
    """
    return star_join(
        performance, amfi_code=funds.select("amfi_code", "fund_id")
    ).select(
        F.col("fund_id").alias("performance_id"),
        "fund_id",
        *SUPPLIED_METRICS,
        "risk_grade",
    )
