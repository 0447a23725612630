"""Read and write per-scheme NAV files, ``nav_history_<code>.csv``. The fund code appears only in the file name.

A scheme's dataset is either a plain file with that name or, if written by Spark, a partition folder
``file_name=nav_history_<code>.csv`` containing part files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators.cleaning import parse_nav
from fundloom.operators.common import with_columns_evaluated_once
from fundloom.schemas import EXTRACT_SCHEMAS
from fundloom.sources import paths
from fundloom.sources.csv_files import FILE, CsvFiles, write_partitioned_csv

PREFIX = "nav_history_"
SUFFIX = ".csv"
PARTITION_PREFIX = "file_name="
NAME_PATTERN = rf"(?s)\A(?:{PARTITION_PREFIX})?{PREFIX}.+\{SUFFIX}\z"


def nav_file_name(amfi_code: Column) -> Column:
    """Return the NAV file name for a fund code."""
    return F.concat(F.lit(PREFIX), amfi_code, F.lit(SUFFIX))


def open_nav_files(spark: SparkSession, *folders: str) -> CsvFiles:
    """Open all per-scheme files in the given folders as one dataset. Other files are not opened."""
    patterns = [
        f"{folder}/{partition_prefix}{PREFIX}?*{SUFFIX}"
        for folder in folders
        for partition_prefix in ("", PARTITION_PREFIX)
    ]
    return CsvFiles(
        spark, [pattern for pattern in patterns if paths.exists(spark, pattern)]
    )


def read_nav_file_lines(files: CsvFiles, in_order: bool = True) -> DataFrame:
    """Read the raw lines (seq, file_name, date, nav) using each file's own header. Malformed lines have null values.

    If ``in_order`` is false, ``seq`` is omitted, which avoids numbering the lines of files that lack it.
    """
    schema = {
        name: data_type
        for name, data_type in EXTRACT_SCHEMAS["scheme_nav_files"].items()
        if in_order or name != "seq"
    }
    file_schema = {
        name: data_type for name, data_type in schema.items() if name != "file_name"
    }
    return _with_file_name(files.typed(file_schema, every_record=True)).select(*schema)


def get_nav_file_headers(files: CsvFiles) -> DataFrame:
    """Return (file_name, header) for every file, including header-only files."""
    return (
        _with_file_name(files.headers())
        .groupBy("file_name")
        .agg(F.min_by("header", FILE).alias("header"))
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    """Add ``file_name``, taken from the source file or, for a part file, from its parent folder."""
    base_name, folder_name = (
        F.split_part(FILE, F.lit("/"), F.lit(index)) for index in (-1, -2)
    )
    entry_name = _unescape(
        F.when(base_name.startswith(PREFIX), base_name).otherwise(folder_name)
    )
    df = with_columns_evaluated_once(df, file_name=entry_name)
    name = F.col("file_name")
    partition_value = _unescape(F.substr(name, F.lit(len(PARTITION_PREFIX) + 1)))
    return with_columns_evaluated_once(
        df,
        file_name=F.when(name.startswith(PARTITION_PREFIX), partition_value).otherwise(
            name
        ),
    )


def _unescape(text: Column) -> Column:
    """Decode percent-encoding. Plus signs are preserved because they do not encode spaces in paths."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def extract_fund_code(file_name: Column) -> Column:
    """Extract the fund code from a file name, or return null if it is not a per-scheme file name."""
    code_length = F.length(file_name) - len(PREFIX + SUFFIX)
    is_valid_name = (
        file_name.startswith(PREFIX) & file_name.endswith(SUFFIX) & (code_length > 0)
    )
    return F.when(is_valid_name, file_name.substr(F.lit(len(PREFIX) + 1), code_length))


def with_fund_codes(lines_df: DataFrame) -> DataFrame:
    """Return unparsed (seq, amfi_code, date, nav) rows, dropping those whose file name contains no fund code."""
    with_code_df = lines_df.select(
        "seq", extract_fund_code(F.col("file_name")).alias("amfi_code"), "date", "nav"
    )
    return with_code_df.where(F.col("amfi_code").isNotNull())


def read_nav_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's per-scheme files as one typed table without filling or dropping rows. Other files are not opened."""
    return parse_nav(
        with_fund_codes(read_nav_file_lines(open_nav_files(spark, folder)))
    )


def write_nav_files(fund_prices_df: DataFrame, folder: str) -> None:
    """Write each fund's ``prices`` array of (date, nav) to its own file in array order, overwriting any existing file.

    The header is prepended to each array so that a fund with no prices still gets a file.
    """
    header = F.array(F.struct(F.lit("date").alias("date"), F.lit("nav").alias("nav")))
    content = F.concat(
        header, F.col("prices").cast("array<struct<date: string, nav: string>>")
    )
    # Write cost depends on the number of files, so fix the partition count to stop small partitions being coalesced.
    num_partitions = fund_prices_df.sparkSession.sparkContext.defaultParallelism
    lines_df = (
        fund_prices_df.select(
            nav_file_name(F.col("amfi_code")).alias("file_name"),
            content.alias("content"),
        )
        .repartition(num_partitions, "file_name")
        .select("file_name", F.posexplode("content").alias("position", "line"))
        .sortWithinPartitions("file_name", "position")
    )
    write_partitioned_csv(
        lines_df.select("file_name", "line.*"), folder, "file_name", header=False
    )
