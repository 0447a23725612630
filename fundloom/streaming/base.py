"""Shared components of the streaming jobs: a file source and a restartable sink."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundloom.schemas import EXTRACT_SCHEMAS, to_ddl
from fundloom.session import STREAM_DEFAULTS, settings_unless_set
from fundloom.sources.csv_files import READ_OPTIONS

# A stream cannot inspect its files up front. "csv-lines" assumes there are no multiline values, so files are splittable.
FILE_FORMATS = {
    "parquet": {},
    "csv": READ_OPTIONS,
    "csv-lines": READ_OPTIONS | {"multiLine": False},
}


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    extract_name: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in ``inbox`` as a stream. CSV files must contain all extract columns in schema order."""
    reader = (
        spark.readStream.format(file_format)
        .options(**FILE_FORMATS[file_format])
        .schema(to_ddl(EXTRACT_SCHEMAS[extract_name]))
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(inbox)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output tables under ``path``.

    Writes are keyed by micro-batch ID. When Spark replays a batch after a restart, its output overwrites the previous
    attempt, which gives exactly-once semantics. There is no watermark, so late rows are never dropped.
    """

    extract: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        every: str | None = None,
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Process the available files and stop, or poll at the trigger interval ``every``, such as ``"1 minute"``."""
        stream_df = self.transform(
            read_file_stream(
                self.spark, inbox, self.extract, files_per_batch, file_format
            )
        )
        writer = stream_df.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        writer = (
            writer.trigger(availableNow=True)
            if every is None
            else writer.trigger(processingTime=every)
        )
        with settings_unless_set(self.spark, STREAM_DEFAULTS):
            return writer.foreachBatch(self.store).start()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from the output tables."""
