"""Discover and read the raw extracts in a folder."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.schemas import EXTRACT_SCHEMAS, to_ddl, resolve_aliases, with_aliases
from fundloom.session import run_concurrently
from fundloom.sources import nav_files, paths
from fundloom.sources.csv_files import CsvFiles, read_csv

SCHEME_NAV_DATASET = "scheme_nav_files"


def read_table(
    spark: SparkSession, folder: str, name: str, number_rows: bool = True
) -> DataFrame:
    """Read an extract with its declared schema from ``<name>.parquet``, ``<name>.csv`` or ``<nn>_<name>.csv``.

    Each path may be a file or a folder of part files. Unless ``number_rows`` is false, CSV rows without ``seq`` are
    assigned sequence numbers.
    """
    schema = EXTRACT_SCHEMAS[name]
    parquet_path = f"{folder}/{name}.parquet"
    if paths.exists(spark, parquet_path):
        return resolve_aliases(
            spark.read.schema(to_ddl(with_aliases(schema))).parquet(parquet_path)
        )
    if name == SCHEME_NAV_DATASET:
        return nav_files.read_nav_file_lines(open_scheme_files(spark, folder))
    csv_paths = [
        path
        for path in paths.glob(spark, f"{folder}/*{name}.csv")
        if _parse_dataset_name(path) == name
    ]
    if not csv_paths:
        raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")
    return read_csv(spark, csv_paths, schema, number_rows).select(*schema)


def read_raw_folder(spark: SparkSession, folder: str) -> dict[str, CsvFiles]:
    """Return the CSV datasets in a folder, keyed by name, excluding the per-scheme NAV files."""
    dataset_paths = dict(sorted(_discover_datasets(spark, folder).items()))
    return dict(
        zip(
            dataset_paths,
            run_concurrently(
                spark, lambda name: CsvFiles(spark, dataset_paths[name]), dataset_paths
            ),
        )
    )


def open_scheme_files(spark: SparkSession, folder: str) -> CsvFiles:
    """Open the per-scheme NAV files in a folder and its ``scheme_nav_files`` subfolder."""
    return nav_files.open_nav_files(spark, folder, f"{folder}/{SCHEME_NAV_DATASET}")


def _parse_dataset_name(path: str) -> str:
    return re.sub(r"\A\d+_", "", path.rsplit("/", 1)[-1]).removesuffix(".csv")


def _discover_datasets(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the CSV paths in a folder, grouped by dataset name.

    The number of per-scheme files grows with the number of funds, so Spark lists the folder and filters them out.
    """
    root = paths.qualify_path(spark, folder)
    entry_name = F.substring_index(F.substr("path", F.lit(len(root) + 2)), "/", 1)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    entries_df = files_df.where(
        entry_name.endswith(".csv") & ~entry_name.rlike(nav_files.NAME_PATTERN)
    ).select(entry_name.alias("entry"))
    dataset_paths = defaultdict(list)
    for row in entries_df.distinct().collect():
        dataset_paths[_parse_dataset_name(row.entry)].append(
            f"{root}/{paths.escape_glob(row.entry)}"
        )
    return dict(dataset_paths)
