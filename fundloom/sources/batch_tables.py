"""Crash-safe Parquet tables written incrementally in numbered batches.

Each batch is a directory that is committed once it contains a ``_SUCCESS`` marker. Batch writes are idempotent, so a
restarted job can replay its last batch without losing or duplicating rows. Each table supports a single writer.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators.cleaning import dedupe
from fundloom.schemas import Columns, to_ddl, empty_table
from fundloom.session import catalog_entry, compressed_writer
from fundloom.sources import paths

BLUE_GREEN_SLOTS = ("blue", "green")

_SUCCESS_MARKER = "_SUCCESS"
_BUCKETS_MARKER = "_BUCKETS_"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table, optionally partitioned by ``partition_by`` within each batch.

    Partitioned tables are assumed to be large and are written with ``compressed_writer``.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: tuple[str, ...] = ()

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch."""
        self._overwrite(self._folder(batch_id), df.select(*self.columns), batch_id)

    def start_over(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` as its only batch."""
        self._overwrite(
            self.path,
            df.select(*self.columns, F.lit(batch_id).alias("batch")),
            batch_id,
            "batch",
        )

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = paths.glob(self.spark, f"{self._folder('*')}/{_SUCCESS_MARKER}")
        batch_ids = sorted(
            int(marker.removesuffix(f"/{_SUCCESS_MARKER}").rpartition("=")[2])
            for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including each row's batch ID in the ``batch`` column."""
        schema = {**self.columns, "batch": "bigint"}
        if not batch_ids:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def _overwrite(
        self, target_dir: str, df: DataFrame, batch_id: int, *outer_partition_cols: str
    ) -> None:
        writer = compressed_writer(df) if self.partition_by else df.write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*outer_partition_cols, *self.partition_by).parquet(
            target_dir
        )
        paths.touch(self.spark, f"{self._folder(batch_id)}/{_SUCCESS_MARKER}")

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class BucketedTable(BatchTable):
    """A ``BatchTable`` bucketed by ``key``, so that joins and aggregations on that key avoid a shuffle.

    ``buckets`` applies to new writes; each batch records its own bucket count. Spark only supports bucketing for
    catalog tables, so the directory is temporarily registered as an external table while writing or planning a read.
    """

    key: str = field(kw_only=True)
    buckets: int = field(kw_only=True)

    def bucket_counts(self) -> dict[int, int]:
        """Return the bucket count of each bucketed batch, keyed by batch ID."""
        markers = (
            path.split("/")[-2:]
            for path in paths.glob(
                self.spark, f"{self._folder('*')}/{_BUCKETS_MARKER}*"
            )
        )
        return {
            int(batch_dir.partition("=")[2]): int(marker.removeprefix(_BUCKETS_MARKER))
            for batch_dir, marker in markers
        }

    def read_bucketed(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read batches with one partition per bucket. Falls back to ``read`` if bucket counts differ or are missing."""
        distinct_counts = set(map(self.bucket_counts().get, batch_ids))
        if len(distinct_counts) != 1 or None in distinct_counts:
            return self.read(batch_ids)
        batch_glob = paths.qualify_path(
            self.spark, self._folder(f"{{{','.join(map(str, batch_ids))}}}")
        )
        with catalog_entry(self.spark) as table_name:
            bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {distinct_counts.pop()} BUCKETS"
            create_sql = f"CREATE TABLE {table_name} ({to_ddl(self.columns)}) USING parquet {bucket_spec} LOCATION {{folders}}"
            self.spark.sql(create_sql, folders=batch_glob)
            return self.spark.table(table_name)

    def _overwrite(
        self, target_dir: str, df: DataFrame, batch_id: int, *outer_partition_cols: str
    ) -> None:
        writer = (
            df.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        writer = writer.options(
            path=paths.qualify_path(self.spark, target_dir),
            partitionOverwriteMode="static",
        )
        with catalog_entry(self.spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                partitionBy=[*outer_partition_cols, *self.partition_by],
            )
        for marker in (f"{_BUCKETS_MARKER}{self.buckets}", _SUCCESS_MARKER):
            paths.touch(self.spark, f"{self._folder(batch_id)}/{marker}")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts. Keys must not be null.

    An upsert writes only a delta batch, so its cost is independent of table size. Reads merge the deltas into the base
    (first) batch. After ``compact_after`` deltas, the table is compacted into a new base batch in the standby slot. The
    blue and green slots are overwritten alternately, so storage stays bounded for long-running streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        compact_after: int = 24,
    ):
        self.keys = list(keys)
        self.compact_after = compact_after
        self._sides = [
            BatchTable(spark, f"{path}/{slot}", columns) for slot in BLUE_GREEN_SLOTS
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return max(self._current_and_spare()[0].batches(), default=-1) + 1

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._current_and_spare(before=batch_id)[1].start_over(batch_id, df)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows read back from storage."""
        active, standby = self._current_and_spare(before=batch_id)
        active.write(batch_id, df)
        if len(active.batches()) > self.compact_after:
            standby.start_over(batch_id, self._merged(active))
        return active.read([batch_id])

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a recent upsert."""
        return self._current_and_spare(before=batch_id)[0].read([batch_id])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding a recent batch.

        ``matching`` contains a subset of the key columns and filters the table with a semi join before the merge.
        """
        return self._merged(self._current_and_spare(before)[0], before, matching)

    def _merged(
        self,
        slot: BatchTable,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        batch_ids = slot.batches(before)
        base_df, delta_df = slot.read(batch_ids[:1]), slot.read_numbered(batch_ids[1:])
        if matching is not None:
            base_df, delta_df = (
                df.join(matching, matching.columns, "left_semi")
                for df in (base_df, delta_df)
            )
        if len(batch_ids) > 2:
            delta_df = dedupe(delta_df, self.keys, order="batch", keep="last")
        return (
            base_df.join(delta_df, self.keys, "left_anti")
            .unionByName(delta_df.drop("batch"))
            .select(*slot.columns)
        )

    def _current_and_spare(self, before: int | None = None) -> list[BatchTable]:
        return sorted(
            self._sides, key=lambda slot: -min(slot.batches(before), default=-1)
        )
