"""ETL jobs that clean a directory of raw CSV files, write the processed files and rebuild the star schema.

Each extract is cleaned once. Constraint violations, expected fact row counts and distinct dates are collected while it
is materialized, so none of them needs a separate scan. Every job removes its temporary data, leaving only its outputs.
"""

import datetime
from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import cleaning, star_schema
from fundloom.operators.common import union_with_label
from fundloom.operators.joins import BUCKET_SALT, lookup_join, with_bucket_salt
from fundloom.operators.quality import (
    EXTRACT_CONSTRAINTS,
    Constraints,
    find_duplicate_keys,
    row_violation_aggregates,
)
from fundloom.operators.sizing import bucket_count
from fundloom.operators.summaries import SUMMARIES
from fundloom.plans.deliveries import write_quarantine
from fundloom.schemas import (
    EXTRACT_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    columns,
    empty_table,
    create_literal_df,
)
from fundloom.session import (
    write_with_metrics,
    run_concurrently,
    scratch_scope,
    stored,
    stored_in_buckets,
)
from fundloom.sources import paths
from fundloom.sources.csv_files import PART_RECORDS, write_csv_with_count
from fundloom.sources.extracts import (
    SCHEME_NAV_DATASET,
    open_scheme_files,
    read_raw_folder,
    read_table,
)
from fundloom.sources.nav_files import read_nav_file_lines, with_fund_codes
from fundloom.sources.warehouse import FULL_REFRESH, Warehouse

CLEANED_DATASETS = ("nav_history", "investor_transactions", "scheme_performance")
WAREHOUSE_INPUTS = ("fund_master", SCHEME_NAV_DATASET, *CLEANED_DATASETS)
QUARANTINE = "quarantine"

# Part of the schema, but a refresh leaves them empty.
RESERVED_TABLES = ("dim_location", "fact_aum")

# Checked on the cleaned inputs before the warehouse is modified. Orphan rows are dropped rather than treated as errors.
LOAD_CONSTRAINTS = {
    "fund_master": EXTRACT_CONSTRAINTS["fund_master"],
    "nav_history": Constraints(
        not_null=("amfi_code", "date", "nav"),
        unique=("amfi_code", "date"),
        positive="nav",
    ),
    "investor_transactions": Constraints(
        not_null=("seq", "transaction_date", "transaction_type", "amount_inr"),
        unique=("seq",),
        positive="amount_inr",
    ),
    "scheme_performance": Constraints(unique=("amfi_code",)),
}

_TARGET_TABLES = {
    "fund_master": "dim_fund",
    "nav_history": "fact_nav",
    "investor_transactions": "fact_transactions",
    "scheme_performance": "fact_performance",
}
_DATE_COLUMNS = {"nav_history": "date", "investor_transactions": "transaction_date"}
_INGESTION_SUMMARY_SCHEMA = columns(
    "dataset string, action string, rows_in bigint, rows_out bigint, rows_quarantined bigint"
)


class LoadError(RuntimeError):
    """Raised when the data violates a warehouse constraint or the written row counts don't reconcile."""


class CleanedDataset(NamedTuple):
    """A materialized, cleaned dataset and the metrics collected while writing it.

    ``loadable`` counts the rows whose fund is in the master and, for transactions, whose investor ID is not null.
    ``violations`` maps each row-level constraint to the number of rows that violate it.
    """

    rows: DataFrame
    loadable: int
    violations: Mapping[str, int]
    dates: frozenset[datetime.date]


def clean_extracts(
    spark: SparkSession, raw: Mapping[str, DataFrame]
) -> dict[str, CleanedDataset]:
    """Materialize the fund master and the three cleaned datasets. A missing extract is treated as empty."""
    return materialize_cleaned(_build_cleaning_plans(spark, raw))


def _build_cleaning_plans(
    spark: SparkSession, raw: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    tables = {
        name: raw[name] if name in raw else empty_table(spark, EXTRACT_SCHEMAS[name])
        for name in WAREHOUSE_INPUTS
    }
    raw_prices = with_fund_codes(tables[SCHEME_NAV_DATASET]), tables["nav_history"]
    return {
        "fund_master": tables["fund_master"],
        "nav_history": cleaning.combine_nav_sources(
            *raw_prices, cleaning.is_free_of_fund_skew(*raw_prices)
        ),
        "investor_transactions": cleaning.clean_transactions(
            tables["investor_transactions"]
        ),
        "scheme_performance": cleaning.clean_performance(tables["scheme_performance"]),
    }


def materialize_cleaned(cleaned: Mapping[str, DataFrame]) -> dict[str, CleanedDataset]:
    """Materialize ``fund_master`` and any cleaned datasets concurrently, assigning transaction IDs in the same pass.

    Large transaction datasets also get a ``BUCKET_SALT`` column and are bucketed by investor, which avoids shuffling
    them both when building the investor dimension and when joining to it.
    """
    master = cleaned["fund_master"]
    known_funds = stored(
        master.select("amfi_code", F.lit(True).alias("_listed")).distinct()
    )

    def materialize_dataset(name: str) -> CleanedDataset:
        df = cleaned[name]
        is_loadable = F.lit(True)
        constraints = LOAD_CONSTRAINTS[name]
        write = partial(stored, dense=name in _DATE_COLUMNS)
        if name == "investor_transactions" and (num_buckets := bucket_count(df)):
            df = with_bucket_salt(df, "investor_id", spread_by="seq")
            write = partial(
                stored_in_buckets,
                buckets=num_buckets,
                keys=["investor_id", BUCKET_SALT],
            )
        output_cols = list(map(_quote_identifier, df.columns))
        if name != "fund_master":
            df = lookup_join(
                df, known_funds, "amfi_code", constraints.unique[-1], "left"
            )
            is_loadable = F.col("_listed")
        if name == "investor_transactions":
            df = star_schema.with_transaction_ids(df)
            is_loadable = is_loadable & F.col("investor_id").isNotNull()
            output_cols.append("transaction_id")
        metric_exprs = {
            "loadable": F.count_if(is_loadable),
            **row_violation_aggregates(constraints),
        }
        metric_exprs |= (
            {"dates": F.collect_set(_DATE_COLUMNS[name])}
            if name in _DATE_COLUMNS
            else {}
        )
        df, metrics = write_with_metrics(
            df,
            lambda observed_df: write(observed_df.select(output_cols)),
            **metric_exprs,
        )
        dates = frozenset(map(datetime.date.fromisoformat, metrics.pop("dates", ())))
        return CleanedDataset(df, metrics.pop("loadable"), metrics, dates)

    return dict(
        zip(
            cleaned, run_concurrently(master.sparkSession, materialize_dataset, cleaned)
        )
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def observed_dates(cleaned: Mapping[str, CleanedDataset]) -> DataFrame:
    """Return each distinct ``date`` in the cleaned datasets. With one row per date, the result fits on the driver."""
    dates = frozenset().union(*(dataset.dates for dataset in cleaned.values()))
    return create_literal_df(
        cleaned["fund_master"].rows.sparkSession,
        columns("date date"),
        [(date,) for date in dates],
    )


def enforce_constraints(cleaned: Mapping[str, CleanedDataset]) -> None:
    """Raise ``LoadError`` if a dataset violates ``LOAD_CONSTRAINTS``. Only key columns are read, to find duplicates."""
    duplicate_keys = {
        name: find_duplicate_keys(dataset.rows, LOAD_CONSTRAINTS[name].unique)
        for name, dataset in cleaned.items()
    }
    duplicate_counts = dict(
        union_with_label(duplicate_keys, "data_set")
        .groupBy("data_set")
        .sum("repeats")
        .collect()
    )
    errors = [
        f"{name} breaks {rule} in {count} row(s)"
        for name, dataset in cleaned.items()
        for rule, count in {
            **dataset.violations,
            "unique": duplicate_counts.get(name),
        }.items()
        if count
    ]
    if errors:
        raise LoadError("; ".join(errors))


class _Ingestion:
    """Ingest a raw directory's CSV datasets into the processed directory, inspecting each dataset only once."""

    def __init__(self, spark: SparkSession, raw_dir: str, processed_dir: str):
        if paths.qualify_path(spark, raw_dir) == paths.qualify_path(
            spark, processed_dir
        ):
            raise ValueError(
                "The processed folder must differ from the raw folder, whose files it would replace."
            )
        self.spark = spark
        self.processed_dir = processed_dir
        self.quarantine_dir = f"{processed_dir}/{QUARANTINE}"
        if paths.contains(spark, self.quarantine_dir, raw_dir):
            raise ValueError(
                "The raw folder must lie outside the quarantine, which is replaced."
            )
        readers = [read_raw_folder, open_scheme_files]
        self.files, self.scheme_files = run_concurrently(
            spark, lambda read: read(spark, raw_dir), readers
        )

        def read_typed(name: str) -> DataFrame:
            return (
                self.files[name].typed(EXTRACT_SCHEMAS[name])
                if name in self.files
                else read_nav_file_lines(self.scheme_files)
            )

        available_inputs = [
            name
            for name in WAREHOUSE_INPUTS
            if name in self.files or name == SCHEME_NAV_DATASET
        ]
        self.extracts = dict(
            zip(available_inputs, run_concurrently(spark, read_typed, available_inputs))
        )

    def write_processed(self, cleaned: Mapping[str, DataFrame]) -> DataFrame:
        """Write each dataset as ``<name>.csv``, either cleaned or with values unchanged, and return the row counts."""

        def write_dataset(name: str) -> tuple[str, str, int, int, int]:
            df = (
                cleaned[name].drop("transaction_id", BUCKET_SALT)
                if name in CLEANED_DATASETS
                else self.files[name].as_text()
            )
            rows_in, rows_quarantined = self._records_behind(name)
            rows_out = write_csv_with_count(
                df, f"{self.processed_dir}/{name}.csv", gzipped=rows_in > PART_RECORDS
            )
            return (
                name,
                "cleaned" if name in CLEANED_DATASETS else "copied",
                rows_in,
                rows_out,
                rows_quarantined,
            )

        # Always write nav_history, because per-scheme files can supply prices even when the main file is missing.
        summary_rows = run_concurrently(
            self.spark,
            write_dataset,
            sorted({"nav_history", *self.files} - {SCHEME_NAV_DATASET}),
        )
        write_quarantine(
            self.spark,
            {SCHEME_NAV_DATASET: self.scheme_files} | self.files,
            self.quarantine_dir,
        )
        return create_literal_df(self.spark, _INGESTION_SUMMARY_SCHEMA, summary_rows)

    def _records_behind(self, name: str) -> tuple[int, int]:
        sources = [self.files[name]] if name in self.files else []
        unmatched_count = 0
        if name == "nav_history":
            sources.append(self.files.get(SCHEME_NAV_DATASET, self.scheme_files))
            if SCHEME_NAV_DATASET in self.files:
                lines = self.extracts[SCHEME_NAV_DATASET]
                unmatched_count = lines.count() - with_fund_codes(lines).count()
        return sum(source.record_count for source in sources) - unmatched_count, sum(
            source.defect_count for source in sources
        )


def ingest_directory(
    spark: SparkSession, raw_dir: str, processed_dir: str
) -> DataFrame:
    """Clean or copy each CSV dataset in a raw directory and write it to the processed directory.

    Records with extra fields or an unclosed quote go to the ``quarantine`` Parquet table in that directory. Returns
    each dataset's ``action`` and its read, written and quarantined row counts, all collected during processing. Part
    files are gzipped for datasets with more than ``PART_RECORDS`` records.
    """
    with scratch_scope(spark):
        ingestion = _Ingestion(spark, raw_dir, processed_dir)
        return ingestion.write_processed(
            _build_cleaning_plans(spark, ingestion.extracts)
        )


def load_warehouse(
    warehouse: Warehouse, cleaned: Mapping[str, CleanedDataset]
) -> DataFrame:
    """Overwrite the warehouse with the output of ``clean_extracts`` and register its tables as views.

    Constraints and row counts are validated before the load is committed. A failed check raises ``LoadError`` and, like
    an interrupted run, leaves the existing warehouse unchanged. Returns each table's ``row_count`` as read back.
    """
    with scratch_scope(warehouse.spark):
        enforce_constraints(cleaned)
        load_id = warehouse.next_load()
        counts = _verify_row_counts(
            _stage_all_tables(warehouse, load_id, cleaned), cleaned
        )
        warehouse.commit(load_id, FULL_REFRESH, refresh=True)
    warehouse.register()
    rows = [(name, counts[name]) for name in WAREHOUSE_SCHEMAS]
    return create_literal_df(
        warehouse.spark, columns("table_name string, row_count bigint"), rows
    )


def _stage_all_tables(
    warehouse: Warehouse, load_id: int, cleaned: Mapping[str, CleanedDataset]
) -> dict[str, DataFrame]:
    """Stage the dimensions before the facts, so that the facts join materialized tables of known size."""
    master, prices, transactions, performance = (
        cleaned[name].rows for name in _TARGET_TABLES
    )

    def stage_tables(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        def stage_table(name: str) -> dict[str, DataFrame]:
            return warehouse.stage(load_id, {name: builders[name]()}, refresh=True)

        return dict(ChainMap(*run_concurrently(warehouse.spark, stage_table, builders)))

    staged = stage_tables(
        dim_fund=lambda: star_schema.dim_fund(master),
        dim_date=lambda: star_schema.dim_date(observed_dates(cleaned)),
        dim_investor=lambda: star_schema.dim_investor(transactions),
        **{
            name: partial(empty_table, warehouse.spark, WAREHOUSE_SCHEMAS[name])
            for name in RESERVED_TABLES
        },
    )
    funds = staged["dim_fund"]
    dates = staged["dim_date"]
    investors = staged["dim_investor"]
    return staged | stage_tables(
        fact_nav=lambda: star_schema.fact_nav(prices, funds, dates),
        fact_transactions=lambda: star_schema.fact_transactions(
            transactions, investors, funds, dates
        ),
        fact_performance=lambda: star_schema.fact_performance(performance, funds),
    )


def _verify_row_counts(
    staged: Mapping[str, DataFrame], cleaned: Mapping[str, CleanedDataset]
) -> dict[str, int]:
    """Reconcile the staged tables' row counts, read from file footers, with the cleaned datasets and return them.

    Missing or duplicate dates and investors surface in the fact counts, because the facts were joined to those
    dimensions. For a summary table, the count is the number of fact rows it aggregates.
    """
    row_weights = {
        name: df.selectExpr("facts" if name in SUMMARIES else "1 AS facts")
        for name, df in staged.items()
    }
    actual = dict.fromkeys(staged, 0) | dict(
        union_with_label(row_weights, "table").groupBy("table").sum("facts").collect()
    )
    expected = {table: cleaned[name].loadable for name, table in _TARGET_TABLES.items()}
    expected |= {name: expected[summary.fact] for name, summary in SUMMARIES.items()}
    mismatches = [
        f"{name} has {actual[name]} rows, not {count}"
        for name, count in expected.items()
        if actual[name] != count
    ]
    if mismatches:
        raise LoadError("; ".join(mismatches))
    return actual


def load_extracts(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from a directory of Parquet or CSV extracts. Returns the tables' row counts."""
    with scratch_scope(warehouse.spark):
        raw = {
            name: read_table(warehouse.spark, data_dir, name)
            for name in WAREHOUSE_INPUTS
        }
        return load_warehouse(warehouse, clean_extracts(warehouse.spark, raw))


def full_refresh(
    spark: SparkSession, raw_dir: str, processed_dir: str, warehouse_dir: str
) -> DataFrame:
    """Write the processed directory and rebuild the warehouse from raw CSV files. Returns the tables' row counts."""
    with scratch_scope(spark):
        ingestion = _Ingestion(spark, raw_dir, processed_dir)
        cleaned = clean_extracts(spark, ingestion.extracts)
        ingestion.write_processed(
            {name: cleaned[name].rows for name in CLEANED_DATASETS}
        )
        return load_warehouse(Warehouse(spark, warehouse_dir), cleaned)
