"""Batch jobs that land stored NAV feed payloads as files and upsert them into a price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.parsing import parse_number
from fundloom.operators.cleaning import parse_nav
from fundloom.schemas import columns
from fundloom.session import cached, materialize
from fundloom.sources import nav_files
from fundloom.sources import payloads as feed
from fundloom.sources.batch_tables import KeyedTable
from fundloom.sources.nav_files import extract_fund_code, nav_file_name, write_nav_files

_PRICE_KEY = ["amfi_code", "date"]


def land_nav_payloads(
    payloads: DataFrame, files_dir: str, rejects_dir: str
) -> DataFrame:
    """Write each fund's latest valid payload to its per-scheme file and quarantine rejected payloads.

    If a fund has no valid payload, any existing file is left untouched. Returns one row per fund with its total and
    rejected payload counts and the details of the landed file.
    """
    validated = feed.validate_payloads(payloads)
    accepted_seq = F.when(F.col("entries").isNotNull(), F.col("seq"))
    with cached(validated):
        fund_summary = materialize(
            validated.where(F.col("amfi_code").isNotNull())
            .groupBy("amfi_code")
            .agg(
                F.count("*").alias("payload_count"),
                F.count_if(F.col("entries").isNull()).alias("rejected_count"),
                F.max(accepted_seq).alias("landed_seq"),
                F.when(
                    F.count(accepted_seq) > 0, nav_file_name(F.col("amfi_code"))
                ).alias("file_name"),
                F.max_by(F.size("entries"), accepted_seq)
                .cast("bigint")
                .alias("row_count"),
            )
        )
        latest_payloads = validated.join(
            fund_summary.select(F.col("landed_seq").alias("seq")), "seq", "left_semi"
        )
        prices = F.transform(
            "entries",
            lambda entry: entry.withField("nav", parse_number(entry["nav"], True)),
        )
        write_nav_files(
            latest_payloads.select("amfi_code", prices.alias("prices")), files_dir
        )
        rejects = feed.open_rejects_table(payloads.sparkSession, rejects_dir)
        rejects.upsert(rejects.next_batch(), feed.get_rejected_payloads(validated))
    return fund_summary


class PriceStore:
    """A persistent NAV history table updated from the feed.

    Each row records its source payload, so upserts are idempotent and batches can arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            "amfi_code string, date date, nav double, starting_nav double, seq bigint, position int"
        )
        self.prices = KeyedTable(spark, f"{path}/prices", schema, _PRICE_KEY)
        self.rejects = feed.open_rejects_table(spark, f"{path}/rejects")

    def start_from(self, prices: DataFrame) -> None:
        """Overwrite the table with a baseline of cleaned prices."""
        null_lineage_cols = {
            "seq": F.lit(None).cast("bigint"),
            "position": F.lit(None).cast("int"),
        }
        baseline = prices.withColumns(
            {"starting_nav": F.col("nav"), **null_lineage_cols}
        )
        self.prices.replace(self.prices.next_batch(), baseline)

    def upsert(self, payloads: DataFrame) -> None:
        """Atomically upsert a batch of payloads, writing only new prices or those with a higher feed priority."""
        validated = feed.validate_payloads(payloads)
        with cached(validated):
            self.rejects.upsert(
                self.rejects.next_batch(), feed.get_rejected_payloads(validated)
            )
            incoming = materialize(
                feed.deduplicate_feed_prices(feed.flatten_payloads(validated))
            )
        priority = feed.feed_priority(F.col("seq"), F.col("position"))
        existing_priority = F.when(F.col("seq").isNotNull(), priority).alias("held_by")
        existing = self.prices.read(matching=incoming.select(_PRICE_KEY)).select(
            *_PRICE_KEY, "starting_nav", existing_priority
        )
        updates = incoming.join(existing, _PRICE_KEY, "left").where(
            F.coalesce(priority > F.col("held_by"), F.lit(True))
        )
        self.prices.upsert(self.prices.next_batch(), updates)

    def read(self) -> DataFrame:
        """Return the current prices, labeled ``inserted``, ``updated`` or ``unchanged`` relative to the baseline."""
        change_type = (
            F.when(F.col("starting_nav").isNull(), "inserted")
            .when(F.col("nav") != F.col("starting_nav"), "updated")
            .otherwise("unchanged")
        )
        return self.prices.read().select(
            *_PRICE_KEY, "nav", change_type.alias("change_type")
        )


def reconcile_nav_files(files_dir: str, prices: DataFrame) -> DataFrame:
    """Reconcile each per-scheme file in ``files_dir`` against the cleaned main NAV history.

    Lines missing a date or a positive NAV are counted as unusable, and the rest as new, matching or conflicting. The
    maximum deviation is a percentage of the main history's NAV. Each file is parsed using its own ``header``.
    """
    source_files = nav_files.open_nav_files(prices.sparkSession, files_dir)
    fund_code = extract_fund_code(F.col("file_name")).alias("amfi_code")
    lines = parse_nav(nav_files.read_nav_file_lines(source_files, in_order=False))
    is_usable = F.coalesce(F.col("date").isNotNull() & (F.col("nav") > 0), F.lit(False))
    grouped_lines = (
        lines.withColumn("nav", F.when(is_usable, F.col("nav")))
        .groupBy("file_name", fund_code, "date", "nav")
        .count()
    )
    joined = grouped_lines.join(
        prices.withColumnRenamed("nav", "main"), _PRICE_KEY, "left"
    )
    file_nav, main_nav = F.col("nav"), F.col("main")
    count_conditions = {
        "line_count": F.lit(True),
        "unusable_lines": file_nav.isNull(),
        "new_lines": file_nav.isNotNull() & main_nav.isNull(),
        "matching_lines": file_nav == main_nav,
        "conflicting_lines": file_nav != main_nav,
    }
    file_stats = joined.groupBy("file_name").agg(
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.max(
            F.when(file_nav != main_nav, F.abs((file_nav / main_nav - 1) * 100))
        ).alias("max_deviation_pct"),
    )
    file_headers = nav_files.get_nav_file_headers(source_files).select(
        "file_name", fund_code, "header"
    )
    return file_headers.join(file_stats, "file_name", "left").fillna(
        0, subset=list(count_conditions)
    )
