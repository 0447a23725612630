"""Summary tables for the two large fact tables. Each load writes partial aggregates, which are merged on read.

Reports then only need to read one row per year, per fund and month, per investor, or per fund and investor block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.parsing import month_label
from fundloom.schemas import Columns, columns

# Investor keys are dense and grouped into blocks of 2^15, so a key's offset within its block fits in two bytes.
INVESTOR_BLOCK_BITS = 15


def price_months(prices: DataFrame, fund: str = "fund_id") -> DataFrame:
    """Aggregate prices by fund and month: count, sum, min, max, and the opening and closing NAV with their dates."""
    monthly = prices.groupBy(fund, F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("facts"),
        F.sum("nav").alias("nav_sum"),
        F.min("nav").alias("min_nav"),
        F.max("nav").alias("max_nav"),
        F.min("date").alias("first_date"),
        F.min_by("nav", "date").alias("opening_nav"),
        F.max("date").alias("last_date"),
        F.max_by("nav", "date").alias("closing_nav"),
    )
    return monthly.withColumn("month", month_label(F.col("month")))


def _merge_price_months(parts: DataFrame) -> DataFrame:
    return parts.groupBy("fund_id", "month").agg(
        *(F.sum(name).alias(name) for name in ("facts", "nav_sum")),
        *(F.min(name).alias(name) for name in ("min_nav", "first_date")),
        *(F.max(name).alias(name) for name in ("max_nav", "last_date")),
        F.min_by("opening_nav", "first_date").alias("opening_nav"),
        F.max_by("closing_nav", "last_date").alias("closing_nav"),
    )


def investor_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and amount by investor. Even a pooled account reduces to a single row."""
    return transactions.groupBy("investor_id").agg(
        F.count("*").alias("facts"), F.sum("amount_inr").alias("amount_inr")
    )


def yearly_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate transaction count and amount by year, transaction type and any additional ``keys``."""
    grouped = transactions.groupBy(
        F.year("date").alias("year"), "transaction_type", *keys
    )
    return grouped.agg(
        F.count("*").alias("facts"), F.sum("amount_inr").alias("amount_inr")
    )


def _sum_partial_aggregates(
    parts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return parts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("facts", "amount_inr")), *extra_aggs
    )


def investor_sets(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, amount and the exact set of investors by fund, type and investor key block.

    Each set holds offsets within its block, like a sparse container in a Roaring bitmap. Most funds have only a few of
    a block's investors, so a plain 4 KB bitmap per row would be nearly all zeros.
    """
    block = F.shiftright("investor_id", INVESTOR_BLOCK_BITS).alias("block")
    offset = (
        F.col("investor_id").bitwiseAND((1 << INVESTOR_BLOCK_BITS) - 1).cast("smallint")
    )
    return transactions.groupBy("fund_id", "transaction_type", block).agg(
        F.count("*").alias("facts"),
        F.sum("amount_inr").alias("amount_inr"),
        F.sort_array(F.collect_set(offset)).alias("members"),
    )


def _union_investor_sets(
    sets: DataFrame, keys: Sequence[str] = ("fund_id", "transaction_type")
) -> DataFrame:
    return _sum_partial_aggregates(
        sets,
        [*keys, "block"],
        F.array_distinct(F.flatten(F.collect_list("members"))).alias("members"),
    )


def activity_from_sets(sets: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``investor_sets`` by ``keys`` into ``facts``, ``amount_inr`` and an exact distinct ``investors`` count.

    Blocks are disjoint, so each is unioned independently and a popular fund can be spread over one task per block.
    """
    return _sum_partial_aggregates(
        _union_investor_sets(sets, keys),
        keys,
        F.sum(F.size("members")).alias("investors"),
    )


class SummarySpec(NamedTuple):
    """A summary's source fact table and schema, with functions to build it for one load and merge it across loads."""

    fact: str
    columns: Columns
    build: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


SUMMARIES = {
    "sum_price_months": SummarySpec(
        "fact_nav",
        columns(
            """fund_id bigint, month string, facts bigint, nav_sum double, min_nav double, max_nav double,
            first_date date, opening_nav double, last_date date, closing_nav double"""
        ),
        price_months,
        _merge_price_months,
    ),
    "sum_investor_totals": SummarySpec(
        "fact_transactions",
        columns("investor_id bigint, facts bigint, amount_inr double"),
        investor_totals,
        lambda parts: _sum_partial_aggregates(parts, ["investor_id"]),
    ),
    "sum_yearly_totals": SummarySpec(
        "fact_transactions",
        columns("year int, transaction_type string, facts bigint, amount_inr double"),
        yearly_totals,
        lambda parts: _sum_partial_aggregates(parts, ["year", "transaction_type"]),
    ),
    "sum_investor_sets": SummarySpec(
        "fact_transactions",
        columns(
            """fund_id bigint, transaction_type string, block bigint, facts bigint, amount_inr double,
            members array<smallint>"""
        ),
        investor_sets,
        _union_investor_sets,
    ),
}
