"""Streaming jobs that process incoming investor transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.finance import SIP, flow_totals
from fundloom.functions.parsing import month_label
from fundloom.operators.cleaning import clean_transactions, validate_transactions
from fundloom.operators.common import filter_identified_transactions
from fundloom.operators.investors import MAX_PAYMENT_GAP_DAYS, MIN_REGULAR_PAYMENTS
from fundloom.operators.joins import lookup_join
from fundloom.schemas import EXTRACT_SCHEMAS, columns
from fundloom.session import materialize, run_concurrently
from fundloom.sources.batch_tables import BatchTable, KeyedTable
from fundloom.streaming.base import StreamJob

LOADED_TABLE = "loaded"


class TransactionLoader(StreamJob):
    """Appends cleaned valid transactions to ``loaded`` and raw invalid transactions to ``quarantine``."""

    extract = "investor_transactions"

    def __init__(self, spark: SparkSession, path: str, master: DataFrame):
        super().__init__(spark, path)
        self.master = master
        raw_schema = EXTRACT_SCHEMAS[self.extract]
        self.loaded = BatchTable(
            spark, f"{path}/loaded", {**raw_schema, "transaction_date": "date"}
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", {**raw_schema, "outcome": "string"}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome = (
            F.when(F.col("defect").isNotNull(), F.col("defect"))
            .when(F.col("investor_id").isNull(), "missing_investor")
            .when(F.col("listed").isNull(), "unknown_fund")
            .otherwise(LOADED_TABLE)
        )
        validated_df = validate_transactions(
            batch_df.withColumn("received", F.struct(*batch_df.columns))
        )
        known_funds_df = self.master.select("amfi_code", F.lit(True).alias("listed"))
        joined_df = lookup_join(
            validated_df, known_funds_df, "amfi_code", spread_by="seq", how="left"
        )
        routed_df = joined_df.withColumn("outcome", outcome)
        writes = [
            (self.loaded, routed_df.where(F.col("outcome") == LOADED_TABLE)),
            (
                self.quarantine,
                routed_df.where(F.col("outcome") != LOADED_TABLE).select(
                    "received.*", "outcome"
                ),
            ),
        ]
        run_concurrently(
            self.spark,
            lambda table_and_df: table_and_df[0].write(batch_id, table_and_df[1]),
            writes,
        )

    def result(self) -> DataFrame:
        """Return the ``outcome`` of every processed row, with cleaned values for the loaded rows."""
        cleaned_columns = (
            "transaction_date",
            "transaction_type",
            "amount_inr",
            "kyc_status",
        )
        loaded_df = self.loaded.read().select(
            "seq", F.lit(LOADED_TABLE).alias("outcome"), *cleaned_columns
        )
        return loaded_df.unionByName(
            self.quarantine.read().select("seq", "outcome"), allowMissingColumns=True
        )


class MonthlyFundFlows(StreamJob):
    """Aggregates monthly purchases, redemptions and net flow for each fund in the fund master.

    Each batch upserts only the months it changed.
    """

    extract = "investor_transactions"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, master: DataFrame):
        super().__init__(spark, path)
        self.master = master
        schema = columns(
            """amfi_code string, month string, fund_house string, transaction_count bigint, sip_inr double,
            lumpsum_inr double, redemption_inr double, net_flow_inr double"""
        )
        self.flows = KeyedTable(spark, f"{path}/flows", schema, ["amfi_code", "month"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        transactions_df = clean_transactions(stream_df).where(
            F.col("amfi_code").isNotNull()
        )
        monthly_df = transactions_df.groupBy(
            "amfi_code", F.trunc("transaction_date", "month").alias("month")
        ).agg(*flow_totals())
        return monthly_df.withColumn("month", month_label(F.col("month")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the join may skip evaluating its input, in which case Spark would not commit the state.
        updates_df = materialize(batch_df)
        self.flows.upsert(
            batch_id,
            updates_df.join(self.master.select("amfi_code", "fund_house"), "amfi_code"),
        )

    def result(self) -> DataFrame:
        """Return one row per fund and month."""
        return self.flows.read()


class SipGapAlerts(StreamJob):
    """Raises an alert for each gap longer than ``max_gap`` days between a regular investor's SIP payments.

    The streaming state holds each investor's payment count and distinct payment dates, so its size is bounded by the
    number of calendar days, even for a pooled account. Each batch overwrites the alerts of the affected investors, so
    a late-arriving payment can shorten, split or clear an alert.
    """

    extract = "investor_transactions"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_count: int = MIN_REGULAR_PAYMENTS,
        max_gap: int = MAX_PAYMENT_GAP_DAYS,
    ):
        super().__init__(spark, path)
        self.min_count = min_count
        self.max_gap = max_gap
        schema = {
            "investor_id": "string",
            "gaps": "array<struct<gap_start: date, gap_end: date>>",
        }
        self.alerts = KeyedTable(spark, f"{path}/alerts", schema, ["investor_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        payments_df = filter_identified_transactions(
            clean_transactions(stream_df)
        ).where(F.col("transaction_type") == SIP)
        investors_df = payments_df.groupBy("investor_id").agg(
            F.count("*").alias("payments"),
            F.sort_array(F.collect_set("transaction_date")).alias("days"),
        )
        intervals = F.arrays_zip(
            F.col("days").alias("gap_start"),
            F.slice("days", 2, F.size("days")).alias("gap_end"),
        )
        gaps = F.filter(
            intervals,
            lambda interval: F.datediff(interval["gap_end"], interval["gap_start"])
            > self.max_gap,
        )
        return investors_df.where(F.col("payments") >= self.min_count).select(
            "investor_id", gaps.alias("gaps")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return one row per open alert."""
        alerts_df = self.alerts.read().select("investor_id", F.inline("gaps"))
        return alerts_df.withColumn("gap_days", F.datediff("gap_end", "gap_start"))
