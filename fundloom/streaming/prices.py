"""Streaming jobs that process incoming prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import compound_growth_rate
from fundloom.operators.cleaning import filter_valid_prices
from fundloom.schemas import columns
from fundloom.session import cached
from fundloom.sources import payloads as feed
from fundloom.sources.batch_tables import KeyedTable
from fundloom.streaming.base import StreamJob


class LatestNavTracker(StreamJob):
    """Tracks each fund's latest NAV and daily return from the price feed responses.

    Each stored row holds the prices for a fund's two latest dates and the responses they came from. Prices are never
    deleted, so later batches need no further history.
    """

    extract = "nav_payloads"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = {
            "amfi_code": "string",
            "days": "array<struct<date: date, nav: double, seq: bigint, position: int>>",
        }
        self.board = KeyedTable(spark, f"{path}/board", schema, ["amfi_code"])
        self.rejects = feed.open_rejects_table(spark, f"{path}/rejects")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = feed.validate_payloads(batch_df)
        with cached(validated_df):
            self.rejects.upsert(batch_id, feed.get_rejected_payloads(validated_df))
            state_df = self.board.read(
                before=batch_id, matching=validated_df.select("amfi_code")
            )
            candidates_df = feed.flatten_payloads(validated_df).unionByName(
                state_df.select("amfi_code", F.inline("days"))
            )
            latest_first_window = Window.partitionBy("amfi_code").orderBy(
                F.desc("date")
            )
            latest_two_df = (
                feed.deduplicate_feed_prices(candidates_df)
                .withColumn("age", F.row_number().over(latest_first_window))
                .where(F.col("age") <= 2)
                .groupBy("amfi_code")
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct("date", "nav", "seq", "position")),
                        asc=False,
                    ).alias("days")
                )
            )
            self.board.upsert(batch_id, latest_two_df)

    def result(self) -> DataFrame:
        """Return one row per fund. The previous NAV and daily return are null for funds with only one date."""
        latest = F.get("days", 0)
        previous = F.get("days", 1)
        elapsed_days = F.datediff(latest["date"], previous["date"])
        return self.board.read().select(
            "amfi_code",
            latest["date"].alias("date"),
            latest["nav"].alias("nav"),
            previous["date"].alias("previous_date"),
            previous["nav"].alias("previous_nav"),
            compound_growth_rate(latest["nav"], previous["nav"], elapsed_days).alias(
                "daily_return"
            ),
        )


class DrawdownMonitor(StreamJob):
    """Tracks each fund's drawdown from its peak NAV as prices and restatements arrive.

    ``prices`` holds the last delivered price per fund and date. Drawdown is updated incrementally from the stored peak,
    the stored latest price and the prices upserted by the batch. A fund's full history is read only when its peak is
    restated downward.
    """

    extract = "nav_history"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        price_schema = columns("amfi_code string, date date, nav double, seq bigint")
        drawdown_schema = columns(
            """amfi_code string, latest_date date, latest_nav double, peak_date date, peak_nav double,
            drawdown_pct double"""
        )
        self.prices = KeyedTable(
            spark, f"{path}/prices", price_schema, ["amfi_code", "date"]
        )
        self.board = KeyedTable(spark, f"{path}/board", drawdown_schema, ["amfi_code"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = self.prices.keys
        incoming_df = (
            filter_valid_prices(batch_df)
            .groupBy(key_columns)
            .agg(F.max_by("nav", "seq").alias("nav"), F.max("seq").alias("seq"))
        )
        with cached(incoming_df):
            existing_df = self.prices.read(
                before=batch_id, matching=incoming_df.select(key_columns)
            )
            joined_df = incoming_df.join(
                existing_df.select(*key_columns, F.col("seq").alias("held_by")),
                key_columns,
                "left",
            )
            upserted_df = self.prices.upsert(
                batch_id, joined_df.where("held_by IS NULL OR seq > held_by")
            ).drop("seq")
        state_df = self.board.read(
            before=batch_id, matching=upserted_df.select("amfi_code")
        )
        peaks_df, latest_df = (
            state_df.select("amfi_code", f"{prefix}_date", f"{prefix}_nav")
            for prefix in ("peak", "latest")
        )
        peak_and_latest_df = peaks_df.union(latest_df).toDF(*upserted_df.columns)
        candidates_df = upserted_df.unionByName(
            peak_and_latest_df.join(upserted_df, self.prices.keys, "left_anti")
        )

        restated_peaks_df = peaks_df.withColumnRenamed("peak_date", "date").join(
            upserted_df, self.prices.keys
        )
        lowered_peaks_df = restated_peaks_df.where(
            F.col("nav") < F.col("peak_nav")
        ).select("amfi_code")
        with cached(state_df):
            if not lowered_peaks_df.isEmpty():
                history_df = self.prices.read(
                    before=batch_id + 1, matching=lowered_peaks_df
                )
                candidates_df = candidates_df.unionByName(history_df.drop("seq"))
            self.board.upsert(batch_id, _compute_drawdowns(candidates_df))

    def result(self) -> DataFrame:
        """Return the current drawdown for each fund."""
        return self.board.read()


def _compute_drawdowns(prices_df: DataFrame) -> DataFrame:
    return prices_df.groupBy("amfi_code").agg(
        F.max("date").alias("latest_date"),
        F.max_by("nav", "date").alias("latest_nav"),
        F.max(F.struct("nav", "date"))["date"].alias("peak_date"),
        F.max("nav").alias("peak_nav"),
        ((F.max_by("nav", "date") / F.max("nav") - 1) * 100).alias("drawdown_pct"),
    )
