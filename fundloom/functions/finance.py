"""Market conventions and return formulas shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
RISK_FREE_RATE = 0.065

# Canonical transaction types. SIP (systematic investment plan) is a recurring payment.
SIP = "SIP"
LUMPSUM = "Lumpsum"
REDEMPTION = "Redemption"
TRANSACTION_TYPES = (SIP, LUMPSUM, REDEMPTION)


def compound_growth_rate(
    end_value: Column, start_value: Column, periods: Column
) -> Column:
    """Return the compound growth rate per period from ``start_value`` to ``end_value``."""
    return (
        F.pow(F.try_divide(end_value, start_value), F.try_divide(F.lit(1.0), periods))
        - 1
    )


def years_before(date: Column, years: int) -> Column:
    """Subtract ``years`` from a date. 29 February becomes the 28th in non-leap years."""
    return F.add_months(date, -12 * years)


def month_index(date: Column) -> Column:
    """Return a sequential month number that increases by 1 each calendar month."""
    return F.year(date) * 12 + F.month(date)


def sum_amount_by_type(*transaction_types: str) -> Column:
    """Return an aggregate that sums ``amount_inr`` for the given transaction types, or 0 if no rows match."""
    return F.sum(
        F.when(
            F.col("transaction_type").isin(*transaction_types), F.col("amount_inr")
        ).otherwise(0.0)
    )


def flow_totals() -> list[Column]:
    """Return aggregates for the transaction count, the amount per type and the net inflow rounded to 2 decimals."""
    sip = sum_amount_by_type(SIP)
    lumpsum = sum_amount_by_type(LUMPSUM)
    redemption = sum_amount_by_type(REDEMPTION)
    return [
        F.count("*").alias("transaction_count"),
        sip.alias("sip_inr"),
        lumpsum.alias("lumpsum_inr"),
        redemption.alias("redemption_inr"),
        F.round(sip + lumpsum - redemption, 2).alias("net_flow_inr"),
    ]
