"""A warehouse for point lookups: a fund's prices or transactions in a date range, or an investor's transactions."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.parsing import month_label
from fundloom.operators.common import union_with_label
from fundloom.plans.etl import LoadError
from fundloom.schemas import WAREHOUSE_SCHEMAS
from fundloom.sources.warehouse import Layout, Warehouse

BY_INVESTOR_TABLE = "transactions_by_investor"
INVESTORS_PER_PARTITION = 1 << 16


class FactStore(Warehouse):
    """A warehouse with a second copy of the transactions, partitioned by investor range. Loaded like any other."""

    schemas = {
        **WAREHOUSE_SCHEMAS,
        BY_INVESTOR_TABLE: {
            **WAREHOUSE_SCHEMAS["fact_transactions"],
            "investor_range": "bigint",
        },
    }
    layouts = {
        **Warehouse.layouts,
        BY_INVESTOR_TABLE: Layout("investor_range", ("investor_id", "date"), span=4096),
    }

    def stage(
        self, load_id: int, rows: Mapping[str, DataFrame], refresh: bool = False
    ) -> dict[str, DataFrame]:
        """Stage the tables, plus the by-investor copy if they include the transactions.

        Raises ``LoadError`` if the copy's row count differs from that of ``fact_transactions``.
        """
        staged = super().stage(load_id, rows, refresh)
        if (facts := staged.get("fact_transactions")) is not None:
            by_investor = facts.withColumn(
                "investor_range",
                F.floor(F.col("investor_id") / INVESTORS_PER_PARTITION),
            )
            if (
                super()
                .stage(load_id, {BY_INVESTOR_TABLE: by_investor}, refresh)[
                    BY_INVESTOR_TABLE
                ]
                .count()
                != facts.count()
            ):
                raise LoadError(
                    f"{BY_INVESTOR_TABLE} doesn't have the rows of fact_transactions"
                )
        return staged

    def fund_prices(
        self, amfi_code: str, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Return a fund's prices in an inclusive date range. An unknown code returns no rows."""
        return self._of_fund("fact_nav", amfi_code, start_date, end_date)

    def fund_transactions(
        self, amfi_code: str, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Return a fund's transactions in an inclusive date range. An unknown code returns no rows."""
        return self._of_fund("fact_transactions", amfi_code, start_date, end_date)

    def investor_transactions(self, investor_code: str) -> DataFrame:
        """Return all of an investor's transactions. An unknown code returns no rows."""
        tables = self.tables()
        investor_id = _lookup_surrogate_key(
            tables["dim_investor"], "investor_code", investor_code
        )
        partition_filter = (
            F.col("investor_range") == investor_id // INVESTORS_PER_PARTITION
        )
        return (
            tables[BY_INVESTOR_TABLE]
            .where(partition_filter & (F.col("investor_id") == investor_id))
            .drop("investor_range")
        )

    def monthly_account(self) -> DataFrame:
        """Summarize both stored fact tables by month: row, fund and investor counts, date range and total amount."""
        tables = self.tables()

        def summarize_by_month(table_name: str, has_investors: bool) -> DataFrame:
            with_month = tables[table_name].withColumn(
                "month", F.trunc("date", "month")
            )
            total_amount = (
                F.sum("amount_inr") if has_investors else F.lit(None).cast("double")
            )
            monthly = with_month.groupBy("month").agg(
                F.count("*").alias("row_count"),
                F.count_distinct("fund_id").alias("fund_count"),
                F.lit(None).cast("bigint").alias("investor_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                total_amount.alias("total_amount_inr"),
            )
            if has_investors:
                monthly = (
                    monthly.drop("investor_count")
                    .join(_count_monthly_investors(with_month), "month")
                    .select(monthly.columns)
                )
            return monthly.withColumn("month", month_label(F.col("month")))

        summaries = {
            "fact_nav": summarize_by_month("fact_nav", False),
            "fact_transactions": summarize_by_month("fact_transactions", True),
        }
        return union_with_label(summaries, "table_name")

    def _of_fund(
        self,
        table_name: str,
        amfi_code: str,
        start_date: datetime.date,
        end_date: datetime.date,
    ) -> DataFrame:
        tables = self.tables()
        date_filter = F.col("year").between(start_date.year, end_date.year) & F.col(
            "date"
        ).between(str(start_date), str(end_date))
        return tables[table_name].where(
            date_filter
            & (
                F.col("fund_id")
                == _lookup_surrogate_key(tables["dim_fund"], "amfi_code", amfi_code)
            )
        )


def _count_monthly_investors(facts: DataFrame) -> DataFrame:
    """Compute the exact distinct ``investor_count`` per ``month``. Keys are dense, so they are shuffled as bitmaps."""
    distinct_count = F.bitmap_count(
        F.bitmap_construct_agg(F.bitmap_bit_position("investor_id"))
    )
    bucket_counts = facts.groupBy("month", F.bitmap_bucket_number("investor_id")).agg(
        distinct_count.alias("members")
    )
    return bucket_counts.groupBy("month").agg(F.sum("members").alias("investor_count"))


def _lookup_surrogate_key(dimension: DataFrame, code_col: str, code: str) -> int:
    """Return the surrogate key for a code, or 0 (which matches no row) if the code is unknown.

    Filtering on the key as a literal enables partition pruning and Parquet predicate pushdown.
    """
    row = dimension.where(F.col(code_col) == code).first()
    return row[0] if row else 0
