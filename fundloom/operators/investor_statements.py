"""Investor account statements: accrued fees and unit corrections due to NAV restatements."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.functions.finance import REDEMPTION, month_index
from fundloom.functions.numeric import finite_or_null
from fundloom.operators.accounting import NEGLIGIBLE_UNITS
from fundloom.operators.as_of import PAGE, paged_prices, price_pages
from fundloom.operators.common import max_date_subquery
from fundloom.operators.joins import (
    SALT,
    lookup_join,
    salt_join_inputs,
    with_fund_attributes,
)
from fundloom.operators.positions import price_transactions
from fundloom.operators.returns import fund_window
from fundloom.operators.sizing import repartition_by_input_size
from fundloom.session import stored

# Day-count basis for daily accrual of the annual expense ratio (Actual/365 Fixed, so also in leap years).
ACCRUAL_DAYS = 365

_FOLIO_KEY = ["investor_id", "amfi_code"]


def restatement_impact(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute the owed and excess units caused by NAV restatements, and their current value, per investor and fund.

    ``versions`` is the result of ``dedupe_nav_keep_last``. A transaction is affected if the NAV effective on its date
    was restated: it was executed at the first version but should be priced at the last. Owed and excess units are not
    netted.

    Restatements are rare, so transactions are joined only to restated NAVs, exploded to one row per effective month.
    """
    full_window = fund_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "until": F.lead("date").over(fund_window()),
        "latest_nav": F.last("nav").over(full_window),
    }
    restated = stored(
        repartition_by_input_size(versions, "amfi_code")
        .withColumns(window_cols)
        .where("restated")
    )
    # Later months are clamped to the last month in which a restated NAV took effect or was superseded.
    final_month = F.lit(
        restated.agg(month_index(F.max(F.coalesce("until", "date")))).first()[0] or 0
    )
    months = F.sequence(
        month_index(F.col("date")), F.coalesce(month_index(F.col("until")), final_month)
    )
    monthly = restated.withColumn("month", F.explode(months)).withColumn(
        "key", F.struct("amfi_code", "month")
    )

    day = F.col("transaction_date")
    amount = F.col("amount_inr")
    join_key = F.struct(
        "amfi_code", F.least(month_index(day), final_month).alias("month")
    ).alias("key")
    trades = transactions.dropna(subset=_FOLIO_KEY).select(
        "seq", *_FOLIO_KEY, day, "transaction_type", amount, join_key
    )
    joined = lookup_join(
        trades, stored(monthly.drop("amfi_code")), "key", spread_by="seq"
    )
    affected = joined.where(
        (day >= F.col("date")) & F.coalesce(day < F.col("until"), F.lit(True))
    )

    shortfall = amount / F.col("nav") - amount / F.col("first_nav")
    correction = F.when(F.col("transaction_type") == REDEMPTION, -shortfall).otherwise(
        shortfall
    )
    owed, excess = (
        F.sum(F.greatest(units, F.lit(0.0))) for units in (correction, -correction)
    )
    return affected.groupBy(_FOLIO_KEY).agg(
        F.count("*").alias("affected_count"),
        F.sum(amount).alias("affected_amount_inr"),
        owed.alias("units_owed"),
        excess.alias("units_excess"),
        (owed * F.max("latest_nav")).alias("owed_inr"),
        (excess * F.max("latest_nav")).alias("excess_inr"),
    )


def fee_statement(
    transactions: DataFrame, prices: DataFrame, master: DataFrame
) -> DataFrame:
    """Compute the days held, average holding value and accrued expense-ratio fee per investor, fund and year.

    Every calendar day up to the latest price or priced transaction is valued at the last known price. The fee is null
    if ``master`` has no finite expense ratio for the fund.

    Holdings are never exploded to one row per investor and day. A balance is constant between transactions, so its
    daily values sum to the balance times the sum of the fund's prices over that span, which is the difference of two
    cumulative sums. The balance window, price join and yearly aggregation share one partitioning by fund, with hot
    funds salted by investor.
    """
    pages = price_pages(prices)
    priced = price_transactions(transactions, pages, keep_page=True).where(
        F.col("nav").isNotNull()
    )
    net_units = priced.groupBy(*_FOLIO_KEY, PAGE, "date").agg(
        F.sum(F.col("paid_in") / F.col("nav")).alias("units")
    )
    unit_changes = stored(net_units.drop(PAGE), dense=True)
    end_date = F.greatest(
        max_date_subquery(pages, "last_date"), max_date_subquery(unit_changes)
    )
    price_sums = with_fund_attributes(
        _compute_cumulative_price_sums(paged_prices(pages), end_date),
        master,
        "expense_ratio_pct",
    )
    salted, price_sums = salt_join_inputs(
        unit_changes, price_sums, "amfi_code", spread_by="investor_id"
    )

    salted_key = ["amfi_code", SALT]
    folio_window = Window.partitionBy(*salted_key, "investor_id").orderBy("date")
    balance_cols = {
        "balance": F.sum("units").over(folio_window),
        "last": _span_end_date(folio_window),
    }
    balances = (
        repartition_by_input_size(salted, *salted_key)
        .withColumn("end", end_date)
        .withColumns(balance_cols)
    )
    spans = _split_spans_by_year(balances.where(F.col("balance") > NEGLIGIBLE_UNITS))

    def get_price_sum(as_of: Column) -> Column:
        year_prices = F.col("years")[F.col("year")]
        return F.coalesce(
            F.get(year_prices["sums"], F.datediff(as_of, year_prices["first_day"])),
            F.lit(0.0),
        )

    value_sum = F.sum(
        F.col("balance")
        * (get_price_sum(F.col("last")) - get_price_sum(F.date_sub("date", 1)))
    )
    days_held = F.sum(F.datediff("last", "date") + 1)
    priced_spans = spans.join(price_sums.hint("merge"), salted_key)
    statements = priced_spans.groupBy(*_FOLIO_KEY, SALT, "year").agg(
        days_held.cast("int").alias("days_held"),
        (value_sum / days_held).alias("avg_value_inr"),
        (
            value_sum
            * F.max(finite_or_null(F.col("expense_ratio_pct")))
            / 100
            / ACCRUAL_DAYS
        ).alias("fee_inr"),
    )
    return statements.drop(SALT)


def _split_spans_by_year(spans: DataFrame) -> DataFrame:
    """Split each span from ``date`` to ``last`` at calendar year boundaries."""
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    return spans.withColumn(
        "year", F.explode(F.sequence(F.year("date"), F.year("last")))
    ).withColumns(
        {
            "date": F.greatest("date", year_start),
            "last": F.least("last", F.last_day(F.add_months(year_start, 11))),
        }
    )


def _compute_cumulative_price_sums(prices: DataFrame, end_date: Column) -> DataFrame:
    """Build a ``years`` map per fund, with each year's cumulative ``sums`` of daily prices from its ``first_day``."""
    spans = _split_spans_by_year(
        prices.withColumn("end", end_date).withColumn(
            "last", _span_end_date(fund_window())
        )
    )
    daily = spans.withColumn(
        "day", F.explode(F.sequence(F.unix_date("date"), F.unix_date("last")))
    )
    running = daily.withColumn(
        "sum", F.sum("nav").over(Window.partitionBy("amfi_code", "year").orderBy("day"))
    )
    # Prices are positive, so sorting the cumulative sums puts them in date order.
    sums = F.sort_array(F.collect_list("sum")).alias("sums")
    years = running.groupBy("amfi_code", "year").agg(
        F.struct(F.min("date").alias("first_day"), sums).alias("prices")
    )
    return years.groupBy("amfi_code").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "prices"))).alias("years")
    )


def _span_end_date(window: WindowSpec) -> Column:
    """Return the day before the next row's date, or the ``end`` column for the last row."""
    return F.coalesce(F.date_sub(F.lead("date").over(window), 1), "end")
