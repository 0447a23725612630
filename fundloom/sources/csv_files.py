"""Read and write CSV with headers, preserving whitespace, quotes and the distinction between empty strings and null."""

import csv
import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import whole_number
from fundloom.functions.parsing import parse_date
from fundloom.operators.joins import lookup_join
from fundloom.operators.ranking import with_row_number
from fundloom.schemas import Columns, to_ddl, empty_table, resolve_aliases
from fundloom.session import write_with_metrics, stored, materialize_with_cleanup
from fundloom.sources import csv_records

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is overridden. An unquoted empty field is still null.
READ_OPTIONS = {
    **_DIALECT,
    "nullValue": "\uffff",
    "multiLine": True,
    "enforceSchema": False,
}

# Reserved metadata columns for a record's origin and field count. Source columns with these names are renamed.
FILE, FIELD_COUNT = "_file", "_field_count"
_PLACE, _UNPARSED = "_place", "_unparsed"

DEFECT_SCHEMA = {
    "file": "string",
    "header": "array<string>",
    "defect": "string",
    "fields": "array<string>",
}

_POSITIONAL_READ_OPTIONS = {
    **READ_OPTIONS,
    "multiLine": False,
    "enforceSchema": True,
    "columnNameOfCorruptRecord": _UNPARSED,
}
_LINE_SCHEMA = {
    "file": "string",
    "place": "struct<major: bigint, minor: bigint>",
    "text": "string",
}

# Gzip is not splittable, so cap the records per part file. Datasets within this limit are best left uncompressed.
PART_RECORDS = 250_000
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": PART_RECORDS,
}


def write_csv(df: DataFrame, path: str, gzipped: bool = False) -> None:
    """Overwrite ``path`` with CSV part files. Each has a header, and their names sort in row order."""
    df.write.mode("overwrite").options(
        **_DIALECT, **(_GZIP_OPTIONS if gzipped else {})
    ).csv(path)


def write_csv_with_count(df: DataFrame, path: str, gzipped: bool = False) -> int:
    """Write ``df`` with ``write_csv`` and return the number of rows written."""
    return write_with_metrics(
        df, lambda observed_df: write_csv(observed_df, path, gzipped), rows=F.count("*")
    )[1]["rows"]


def write_partitioned_csv(
    df: DataFrame, path: str, partition_col: str, header: bool = True
) -> None:
    """Write CSV partitioned by ``partition_col``, overwriting only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").options(
        **_DIALECT, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(partition_col).csv(path, header=header)


def count_csv_rows(spark: SparkSession, path: str) -> int:
    """Count the data rows of a CSV dataset, regardless of its schema."""
    return CsvFiles(spark, path).record_count


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Columns,
    number_rows: bool = True,
) -> DataFrame:
    """Read CSV files or directories of part files with ``CsvFiles.typed``."""
    return CsvFiles(spark, paths).typed(schema, number_rows)


def column_names(header: str) -> list[str]:
    """Parse a header into unique column names, using ``unnamed_<position>`` for blanks and ``<name>_2`` for duplicates.

    Names are compared case-insensitively, as in Spark, and generated names never collide with names in the header.
    """
    raw_names = next(csv.reader([header]))
    header_names = {name.lower() for name in raw_names}
    used_names = {FILE, FIELD_COUNT, _PLACE, _UNPARSED}
    names = []
    for position, name in enumerate(raw_names, 1):
        if not name.strip() or name.lower() in used_names:
            base_name = name if name.strip() else f"unnamed_{position}"
            candidates = (
                f"{base_name}_{suffix}" if suffix > 1 else base_name
                for suffix in count(1)
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names | header_names
            )
        used_names.add(name.lower())
        names.append(name)
    return names


class _ScanSummary(NamedTuple):
    """Statistics aggregated over all files. Its size depends on the number of distinct headers, not the file count."""

    headers: list[str]
    first_header: str | None
    records: int
    defects: int
    any_by_line: bool
    any_ragged: bool
    first_unclosed: str | None
    last_unclosed: str | None


class CsvFiles:
    """A dataset of CSV files or part file directories, each parsed with its own header and aligned by ``column_names``.

    The constructor scans the files once as plain text to find their headers and count their records. Large files are
    split across tasks even if they contain quoted line breaks; the records of such multiline files are reassembled
    once and materialized.

    Records with too few fields are padded with nulls. Records with more fields than their header, or with an unclosed
    quote, are *malformed*: their values can't be mapped to columns, so they are counted and reported by ``defects``.
    """

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        self.spark = spark
        self.paths = paths
        self._assembled = None
        self._files, self._totals = _summarize_file_stats(
            _compute_file_stats(self._lines(), by_line=True)
        )
        if self._totals.first_unclosed is not None:
            self._assembled = materialize_with_cleanup(
                spark, self._records_across_lines, dense=True
            )
            single_line_stats = self._files.where(~F.col("unclosed"))
            self._files, self._totals = _summarize_file_stats(
                single_line_stats.union(
                    _compute_file_stats(self._assembled, by_line=False)
                )
            )
        self._headers = sorted(
            self._totals.headers,
            key=lambda header: (header != self._totals.first_header, header),
        )
        self._layouts = [column_names(header) for header in self._headers]
        self._widest = max(self._layouts, key=len, default=["value"])
        self._fields = [f"field_{position}" for position in range(len(self._widest))]

    @property
    def record_count(self) -> int:
        """The number of records in all files, excluding headers and including malformed records."""
        return self._totals.records

    @property
    def defect_count(self) -> int:
        """The number of malformed records."""
        return self._totals.defects

    def headers(self) -> DataFrame:
        """Return the path (``FILE``) and raw ``header`` of each non-empty file."""
        return self._files.select(F.col("file").alias(FILE), "header")

    def as_text(self, with_origin: bool = False) -> DataFrame:
        """Return the well-formed records as raw strings. ``with_origin`` adds ``FILE`` and ``FIELD_COUNT``."""
        metadata_cols = (
            [F.col("file").alias(FILE), F.col("field_count").alias(FIELD_COUNT)]
            if with_origin
            else []
        )
        return (
            self._records()
            .where(F.col("defect").isNull())
            .select(*self._values(), *metadata_cols)
        )

    def typed(
        self, schema: Columns, number_rows: bool = True, every_record: bool = False
    ) -> DataFrame:
        """Cast the columns in ``schema`` to their types, with null for unparseable values. Other columns stay strings.

        Schema columns missing from a file are null. The exception is ``seq`` when ``number_rows`` is set: it is
        generated in file order, continuing after the highest ``seq`` in the other files. Malformed records are dropped.
        With ``every_record`` they are kept as null rows instead, and every row includes its source ``FILE``.
        """
        records = self._records()
        value_cols = self._values()
        if every_record:
            value_cols.append(F.col("file").alias(FILE))
            records = records.withColumns(
                {name: F.when(F.isnull("defect"), F.col(name)) for name in self._fields}
            )
        elif self.defect_count:
            logger.warning(
                "%s has %d defective records, which are left out",
                self.paths,
                self.defect_count,
            )
            records = records.where(F.col("defect").isNull())
        df = (
            self._numbered(records, value_cols)
            if number_rows and "seq" in schema
            else records.select(*value_cols)
        )
        df = resolve_aliases(df)
        missing_cols = [
            name for name in schema if name not in map(str.lower, df.columns)
        ]
        if missing_cols and self._layouts:
            logger.warning(
                "%s lacks the columns %s, which are read as null",
                self.paths,
                ", ".join(missing_cols),
            )
        df = df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
        return df.withColumns(
            {
                name: _try_cast_text(F.col(name), data_type)
                for name, data_type in schema.items()
            }
        )

    def defects(self) -> DataFrame:
        """Return the ``file``, ``header`` names, ``defect`` type and all ``fields`` of each malformed record."""
        if not self.defect_count:
            return empty_table(self.spark, DEFECT_SCHEMA)
        parsed_fields = F.array(*(F.coalesce(name, F.lit("")) for name in self._fields))
        fields = F.coalesce(csv_records.split_fields(F.col("text")), parsed_fields)
        header = F.array(*map(F.lit, self._layouts))[F.col("layout")]
        return (
            self._records()
            .dropna(subset="defect")
            .select("file", header, "defect", fields)
            .toDF(*DEFECT_SCHEMA)
        )

    def _lines(
        self, path_range: tuple[str, str] | None = None, **options: str
    ) -> DataFrame:
        if not self.paths:
            return empty_table(self.spark, _LINE_SCHEMA)
        lines = self.spark.read.options(recursiveFileLookup=True, **options).text(
            self.paths
        )
        lines = (
            lines.where(F.col("_metadata.file_path").between(*path_range))
            if path_range
            else lines
        )
        return lines.select(
            *_source_position_columns(F.col("_metadata")), F.col("value").alias("text")
        )

    def _records_across_lines(self) -> DataFrame:
        """Reassemble multiline records. A path range filter prunes most other files without collecting a file list."""
        lines = self._lines(
            (self._totals.first_unclosed, self._totals.last_unclosed), lineSep="\n"
        )
        if self._totals.any_by_line:
            lines = lookup_join(
                lines,
                self._files.where("unclosed").select("file"),
                "file",
                spread_by="place",
            )
        return csv_records.whole_records(lines)

    def _records(self) -> DataFrame:
        """Return each record's ``file``, ``place``, ``layout``, positional fields, ``field_count`` and ``defect``.

        ``text`` is set only if the record was reassembled or its field count differs from that of the widest header.
        """
        text, record_dfs = F.col("text"), []
        if self._totals.any_by_line:
            record_dfs.append(self._parsed_by_line().withColumn("by_line", F.lit(True)))
        if self._assembled is not None:
            parsed = F.from_csv(
                text,
                to_ddl(dict.fromkeys(self._fields, "string")),
                _POSITIONAL_READ_OPTIONS,
            )
            record_dfs.append(
                self._assembled.select(
                    "*", F.inline(F.array(parsed)), F.lit(False).alias("by_line")
                )
            )
        record_schema = _LINE_SCHEMA | dict.fromkeys(self._fields, "string")
        records = reduce(
            DataFrame.unionByName,
            record_dfs or [empty_table(self.spark, record_schema)],
        )

        if self._assembled is None and len(self._layouts) <= 1:
            records = records.withColumn("layout", F.lit(0))
        else:
            layout_id = (
                F.array_position(F.lit(self._headers), F.col("header")) - 1
            ).alias("layout")
            file_layouts = self._files.select(
                "file",
                layout_id,
                "header_place",
                F.col("by_line").alias("file_by_line"),
            )
            is_data_row = F.when(F.col("by_line"), F.col("file_by_line")).otherwise(
                F.col("place") != F.col("header_place")
            )
            records = lookup_join(
                records, file_layouts, "file", spread_by="place"
            ).where(is_data_row)

        header_width = F.lit([len(names) for names in self._layouts] or [1])[
            F.col("layout")
        ]
        default_field_count = (
            F.lit(len(self._fields)) if self._totals.any_ragged else header_width
        )
        field_count = F.coalesce(csv_records.field_count(text), default_field_count)
        defect = F.when(csv_records.ends_inside_quotes(text), "unclosed_quote").when(
            field_count > header_width, "surplus_fields"
        )
        return records.withColumns(
            {
                "field_count": field_count,
                "defect": F.when(F.lit(self.defect_count > 0), defect),
            }
        )

    def _parsed_by_line(self) -> DataFrame:
        """Parse all files by column position in a single scan, with column pruning unless any record is ragged."""
        any_ragged = self._totals.any_ragged
        reader = self.spark.read.options(
            **_POSITIONAL_READ_OPTIONS,
            recursiveFileLookup=True,
            columnPruning=not any_ragged,
        )
        raw_df = reader.schema(
            to_ddl(dict.fromkeys(self._widest + [_UNPARSED] * any_ragged, "string"))
        ).csv(self.paths)
        df = raw_df.select(
            *_source_position_columns(raw_df.metadataColumn("_metadata")), "*"
        )
        if not any_ragged:
            return df.toDF("file", "place", *self._fields).withColumn(
                "text", F.lit(None).cast("string")
            )
        # Spark rejects queries that read only the corrupt record column, so add a no-op dependency on a data field.
        text = F.concat(
            "text", F.coalesce(F.left(self._fields[0], F.lit(0)), F.lit(""))
        )
        return df.toDF("file", "place", *self._fields, "text").withColumn("text", text)

    def _values(self) -> list[Column]:
        """Return an expression per named column that selects the matching positional field for each layout."""
        canonical_names = {}
        column_sources = defaultdict(lambda: defaultdict(list))
        for layout_id, names in enumerate(self._layouts or [self._widest]):
            for field, name in zip(self._fields, names):
                column_sources[canonical_names.setdefault(name.lower(), name)][
                    field
                ].append(layout_id)
        return [
            F.coalesce(
                *(
                    F.when(F.col("layout").isin(layout_ids), F.col(field))
                    for field, layout_ids in layouts_by_field.items()
                )
            ).alias(name)
            for name, layouts_by_field in column_sources.items()
        ]

    def _numbered(self, records: DataFrame, value_cols: Sequence[Column]) -> DataFrame:
        layouts_with_seq = [
            layout_id
            for layout_id, names in enumerate(self._layouts)
            if "seq" in map(str.lower, names)
        ]
        if len(layouts_with_seq) == len(self._layouts):
            return records.select(*value_cols)
        missing_seq_df = records.where(~F.col("layout").isin(layouts_with_seq)).select(
            *value_cols, F.struct("file", "place").alias(_PLACE)
        )
        generated_seq_df = with_row_number(missing_seq_df, [_PLACE], "seq").drop(_PLACE)
        if not layouts_with_seq:
            return generated_seq_df
        existing_seq_df = records.where(F.col("layout").isin(layouts_with_seq)).select(
            *value_cols
        )
        existing_seq_df = existing_seq_df.withColumn(
            "seq", F.col("seq").try_cast("bigint")
        )
        max_seq = F.coalesce(existing_seq_df.agg(F.max("seq")).scalar(), F.lit(0))
        return existing_seq_df.unionByName(
            generated_seq_df.withColumn("seq", F.col("seq") + max_seq)
        )


def _source_position_columns(metadata: Column) -> list[Column]:
    position = csv_records.place(
        metadata["file_block_start"], F.monotonically_increasing_id()
    )
    return [metadata["file_path"].alias("file"), position.alias("place")]


def _compute_file_stats(lines: DataFrame, by_line: bool) -> DataFrame:
    """Compute each file's header and record counts, assuming one record per line. Other files are flagged ``unclosed``."""
    text, field_count = F.col("text"), F.col("fields")
    # collect_set forces hash-based aggregation. With only the min for the first line, Spark would sort all lines.
    has_unclosed_quote = F.array_max(
        F.collect_set(csv_records.ends_inside_quotes(text))
    ).alias("open")
    line_stats = lines.where(~csv_records.is_blank(text)).groupBy(
        "file", csv_records.field_count(text).alias("fields")
    )
    line_stats = line_stats.agg(
        F.count("*").alias("lines"),
        F.min(F.struct("place", text)).alias("first"),
        has_unclosed_quote,
    )
    defect_count = F.when(field_count > F.col("width"), F.col("lines")).otherwise(
        F.col("open").cast("int")
    )
    return (
        line_stats.withColumn(
            "width", F.min_by(field_count, "first").over(Window.partitionBy("file"))
        )
        .groupBy("file")
        .agg(
            F.make_valid_utf8(F.min("first")["text"]).alias("header"),
            F.min("first")["place"].alias("header_place"),
            (F.sum("lines") - 1).alias("records"),
            F.sum(defect_count).alias("defects"),
            (F.count("*") > 1).alias("ragged"),
            F.max("open").alias("unclosed"),
            (F.lit(by_line) & ~F.max("open")).alias("by_line"),
        )
    )


def _summarize_file_stats(file_stats: DataFrame) -> tuple[DataFrame, _ScanSummary]:
    unclosed_file = F.when(F.col("unclosed"), F.col("file"))
    materialized_stats, totals = write_with_metrics(
        file_stats,
        stored,
        headers=F.collect_set("header"),
        first_header=F.min_by("header", "file"),
        records=F.coalesce(F.sum("records"), F.lit(0)),
        defects=F.coalesce(F.sum("defects"), F.lit(0)),
        any_by_line=F.count_if("by_line") > 0,
        any_ragged=F.count_if(F.col("by_line") & F.col("ragged")) > 0,
        first_unclosed=F.min(unclosed_file),
        last_unclosed=F.max(unclosed_file),
    )
    return materialized_stats, _ScanSummary(**totals)


def _try_cast_text(text: Column, data_type: str) -> Column:
    if data_type == "date":
        return F.coalesce(
            parse_date(text),
            F.when(text.rlike(r"\A\d{4}-\d\d?-\d"), text.try_cast("date")),
        )
    return (
        whole_number(text.try_cast("double"))
        if data_type == "int"
        else text.try_cast(data_type)
    )
