"""Spark session setup, shared scratch storage and helpers for multi-output jobs."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from fundloom.sources.paths import resolve_path

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 6

# A task keeps up to this many files open, each with small buffers, before falling back to sorting rows by bucket.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.dictionary.page.size": 256 << 10,
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# SQL_DEFAULTS and STREAM_DEFAULTS apply unless the deployment or the caller overrides them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Streams accept arbitrarily late data, so their state is unbounded and is kept on disk rather than on the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_checkpoint_setup_lock = threading.Lock()

# Intermediate directories written within the innermost active ``scratch_scope``.
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fundloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_temp_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write."
        )
    temp_dir = tempfile.mkdtemp(prefix="fundloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Limit the lifetime of a job's intermediate tables to a ``with`` block.

    Anything ``stored`` and ``materialize`` write within the block, including via ``run_concurrently``, is deleted when
    the block exits or raises, so DataFrames used afterwards must not depend on those tables. Scopes can be nested and
    are independent across threads. Tables written outside any scope are kept until the application exits.
    """
    scratch_dirs: list[str] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for directory in scratch_dirs:
            _delete_dir(spark, directory)


def _register_cleanup(spark: SparkSession, directory: str) -> None:
    """Schedule a newly written directory for deletion on scope exit, or on application exit if no scope is active."""
    scratch_dirs = _scratch_scope.get()
    if scratch_dirs is None:
        file_system, path = resolve_path(spark, directory)
        file_system.deleteOnExit(path)
    else:
        scratch_dirs.append(directory)


def _delete_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = resolve_path(spark, directory)
    file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for large Parquet tables, using delta encodings and Zstandard unless the session sets a codec.

    Avoid it for lookup tables, because Spark decides whether to broadcast them based on file size.
    """
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    return df.write.option("compression", codec).option("parquet.writer.version", "v2")


def stored(df: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Like a checkpoint, the result survives executor loss. It is also compressed, supports column pruning and gives the
    planner size statistics. Upstream shuffle files are released immediately, as they are no longer needed. If ``dense``
    is set, the table is written with ``compressed_writer``.
    """
    scratch_dir = new_scratch_path(df.sparkSession, "step")
    try:
        return _materialize_at(df, scratch_dir, dense)
    finally:
        _register_cleanup(df.sparkSession, scratch_dir)


def stored_in_buckets(df: DataFrame, buckets: int, keys: Iterable[str]) -> DataFrame:
    """Materialize ``df`` as compressed Parquet bucketed by ``keys``, so joins and aggregations on them avoid a shuffle.

    The write does not shuffle either: each task writes its own rows to one file per bucket.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    writer = (
        compressed_writer(df)
        .options(path=scratch_dir, **_SMALL_BUFFER_OPTIONS)
        .bucketBy(buckets, *keys)
    )
    try:
        with catalog_entry(spark) as table_name, settings_unless_set(
            spark, {SHUFFLE_CLEANUP_KEY: "true", **_CONCURRENT_WRITER_SETTINGS}
        ):
            writer.saveAsTable(table_name, "parquet")
            return spark.table(table_name)
    finally:
        _register_cleanup(spark, scratch_dir)


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its data files."""
    table_name = f"fundloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], dense: bool = False
) -> DataFrame:
    """Materialize the result of ``build_fn`` as ``stored`` does, then delete the intermediate tables it wrote."""
    result_dir = new_scratch_path(spark, "result")
    try:
        with scratch_scope(spark):
            return _materialize_at(build_fn(), result_dir, dense)
    finally:
        _register_cleanup(spark, result_dir)


@contextmanager
def brief_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, label)
    try:
        yield temp_dir
    finally:
        _delete_dir(spark, temp_dir)


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as ``stored`` does and delete its files on exit."""
    with brief_folder(df.sparkSession, "step") as temp_dir:
        yield _materialize_at(df, temp_dir)


def _materialize_at(df: DataFrame, path: str, dense: bool = False) -> DataFrame:
    spark = df.sparkSession
    with settings_unless_set(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        (compressed_writer(df) if dense else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Return the result of ``write_fn(df)`` and ``metrics`` over the written rows as JSON values, with no extra scan.

    ``write_fn`` must not shuffle. Spark counts each task in a job's final stage exactly once, regardless of retries,
    but may double-count tasks in earlier stages.
    """
    observation = Observation()
    metrics_struct = F.struct(*(metric.alias(name) for name, metric in metrics.items()))
    result = write_fn(
        df.observe(
            observation,
            F.to_json(metrics_struct, {"ignoreNullFields": "false"}).alias("figures"),
        )
    )
    return result, json.loads(observation.get["figures"])


@contextmanager
def settings_unless_set(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Temporarily cache DataFrames that several actions reuse. Lost cache blocks are recomputed."""
    persisted_dfs = [df.persist() for df in frames if not df.is_cached]
    try:
        yield
    finally:
        for df in reversed(persisted_dfs):
            df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
