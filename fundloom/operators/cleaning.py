"""Cleaning of prices, transactions and the vendor's performance sheet."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import TRANSACTION_TYPES
from fundloom.functions.numeric import finite_or_null, whole_number
from fundloom.functions.parsing import parse_choice, parse_date, parse_number
from fundloom.operators.common import with_columns_evaluated_once, union_with_label
from fundloom.operators.sizing import may_overload_task, repartition_by_input_size
from fundloom.schemas import SUPPLIED_METRICS

# Valid KYC statuses, and the default for missing or unrecognised values.
KYC_STATUSES = ("Verified", "Pending", "Rejected")
DEFAULT_KYC_STATUS = "Pending"

# Skew threshold: above this many raw price rows for one fund, aggregate by day before partitioning by fund.
CROWDED_ROWS = 500_000


def parse_dates(df: DataFrame, column: str, drop: bool = True) -> DataFrame:
    """Parse a date column. Rows without a valid date are dropped, or keep a null if ``drop`` is false."""
    parsed = with_columns_evaluated_once(df, **{column: parse_date(F.col(column))})
    return parsed.where(F.col(column).isNotNull()) if drop else parsed


def parse_numbers(
    df: DataFrame, columns: Sequence[str], strip_commas: bool = False
) -> DataFrame:
    """Parse string columns as finite numbers; anything else becomes null."""
    return df.withColumns(
        {name: parse_number(F.col(name), strip_commas) for name in columns}
    )


def normalize_enum(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    default: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Normalise a column to its ``allowed`` values. Others become ``default``; without one, their rows are dropped."""
    normalized = parse_choice(F.col(column), allowed, ignore_case)
    if default is None:
        return with_columns_evaluated_once(df, **{column: normalized}).where(
            F.col(column).isNotNull()
        )
    return df.withColumn(column, F.coalesce(normalized, F.lit(default)))


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = ("amfi_code",),
    order: Sequence[str] = ("date",),
) -> DataFrame:
    """Replace each null with the previous non-null value for its key. No rows are added and leading nulls remain."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(column, F.last(column, ignorenulls=True).over(window))


def dedupe(
    df: DataFrame, keys: Sequence[str], order: str = "seq", keep: str = "first"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the ``first`` or ``last`` row by a unique ``order`` column.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    window = Window.partitionBy(*keys).orderBy(
        F.asc(order) if keep == "first" else F.desc(order)
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def parse_nav(raw_nav: DataFrame) -> DataFrame:
    """Parse the date and price of every raw price row, without dropping any."""
    return with_columns_evaluated_once(
        raw_nav,
        date=parse_date(F.col("date")),
        nav=parse_number(F.col("nav"), strip_commas=True),
    )


def filter_valid_nav_keys(parsed_nav: DataFrame) -> DataFrame:
    """Keep the price rows with a non-null fund code and date."""
    return parsed_nav.where(F.col("amfi_code").isNotNull() & F.col("date").isNotNull())


def _union_nav_sources(**sources: DataFrame) -> DataFrame:
    """Union and parse raw price tables, keeping rows with valid keys and labelling each with its ``source``.

    Input too small for any fund to overload a task is repartitioned by fund up front. That is its only shuffle,
    and it parallelises parsing even for a non-splittable file.
    """
    string_cols = [F.col(name).cast("string") for name in ("date", "nav")]
    combined = union_with_label(
        {
            name: raw.select("seq", "amfi_code", *string_cols)
            for name, raw in sources.items()
        },
        "source",
    )
    return filter_valid_nav_keys(
        parse_nav(
            combined
            if may_overload_task(combined)
            else combined.repartition("amfi_code")
        )
    )


def get_latest_raw_nav_date(raw_nav: DataFrame) -> datetime.date | None:
    """Return the latest raw price date of any fund. Clean prices also end there, unless that whole day is dropped."""
    return (
        raw_nav.where(F.col("amfi_code").isNotNull())
        .agg(F.max(parse_date(F.col("date"))))
        .first()[0]
    )


def _aggregate_daily_prices(
    parsed_nav: DataFrame, **source_filters: Column
) -> DataFrame:
    """Aggregate per fund and day to each source's first price, which takes precedence, and its last non-null price."""
    aggregations = []
    for name, is_from_source in source_filters.items():
        aggregations += [
            F.min_by("nav", F.when(is_from_source, F.col("seq"))).alias(
                f"{name}_first"
            ),
            F.max_by(
                "nav", F.when(is_from_source & F.col("nav").isNotNull(), F.col("seq"))
            ).alias(f"{name}_last"),
            F.max(is_from_source).alias(f"{name}_present"),
        ]
    return parsed_nav.groupBy("amfi_code", "date").agg(*aggregations)


def is_free_of_fund_skew(*raw_prices: DataFrame) -> bool:
    """Return whether each fund's raw price rows fit in one task. For large input, this runs a count per fund."""
    fund_codes = union_with_label(
        {str(i): raw.select("amfi_code") for i, raw in enumerate(raw_prices)}, "source"
    )
    skewed_funds = (
        fund_codes.dropna()
        .groupBy("amfi_code")
        .count()
        .where(F.col("count") > CROWDED_ROWS)
    )
    return not may_overload_task(fund_codes) or skewed_funds.isEmpty()


def _aggregate_and_partition_by_fund(
    parsed_nav: DataFrame, skew_free: bool, **source_filters: Column
) -> DataFrame:
    """Run ``_aggregate_daily_prices`` partitioned by fund, which later windows and all per-fund analytics reuse.

    Unless known to be ``skew_free``, large input is first aggregated in partitions by fund and day, so that no fund can
    overload a task. Nearly every row has a unique key, so map-side aggregation of file splits would only waste memory.
    """
    if not may_overload_task(parsed_nav):
        return _aggregate_daily_prices(parsed_nav, **source_filters)
    if skew_free:
        return _aggregate_daily_prices(
            repartition_by_input_size(parsed_nav, "amfi_code"), **source_filters
        )
    return repartition_by_input_size(
        _aggregate_daily_prices(
            repartition_by_input_size(parsed_nav, "amfi_code", "date"), **source_filters
        ),
        "amfi_code",
    )


def _forward_filled_price(first: str, last: Column | str) -> Column:
    """Return the day's first price or, if it is null, the fund's last non-null price from an earlier day."""
    preceding_window = (
        Window.partitionBy("amfi_code")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(first, F.last(last, ignorenulls=True).over(preceding_window))


def forward_fill_daily_nav(parsed_nav: DataFrame, skew_free: bool = False) -> DataFrame:
    """Return the first price per fund and day, forward-filled if unparseable. It may still be null or negative."""
    daily_prices = _aggregate_and_partition_by_fund(
        parsed_nav, skew_free, main=F.lit(True)
    )
    return daily_prices.select(
        "amfi_code",
        "date",
        _forward_filled_price("main_first", "main_last").alias("nav"),
    )


def clean_nav(raw_nav: DataFrame, skew_free: bool = False) -> DataFrame:
    """Return one positive price (amfi_code, date, nav) per fund and day.

    Unparseable prices are forward-filled in order of date and ``seq``, each day is deduplicated to its first record,
    and then non-positive prices are dropped. A day filled from a non-positive price is therefore dropped too.

    ``skew_free`` is the result of ``is_free_of_fund_skew``. It saves a shuffle on large input without changing results.
    """
    return forward_fill_daily_nav(_union_nav_sources(main=raw_nav), skew_free).where(
        F.col("nav") > 0
    )


def combine_nav_sources(
    scheme_nav: DataFrame, raw_nav: DataFrame, skew_free: bool = False
) -> DataFrame:
    """Merge rows from per-scheme files with the cleaned main history; ``source`` records which one each day uses.

    A file's first row for a day overrides the main history even if its price is unparseable. It is then filled from
    the latest earlier price of either source. Both cleaning steps share the same shuffles and sort. See ``clean_nav``
    for ``skew_free``.
    """
    is_main = F.col("source") == "main"
    in_file = F.col("file_present")
    parsed_nav = _union_nav_sources(scheme_file=scheme_nav, main=raw_nav)
    daily_prices = _aggregate_and_partition_by_fund(
        parsed_nav, skew_free, main=is_main, file=~is_main
    )
    daily_prices = daily_prices.withColumn(
        "main", _forward_filled_price("main_first", "main_last")
    )
    clean_main = F.when(F.col("main_present") & (F.col("main") > 0), F.col("main"))
    nav = F.when(
        in_file,
        _forward_filled_price("file_first", F.coalesce(clean_main, "file_last")),
    ).otherwise(clean_main)
    source = F.when(in_file, "scheme_file").otherwise("main")
    return daily_prices.select(
        "amfi_code", "date", nav.alias("nav"), source.alias("source")
    ).where(F.col("nav") > 0)


def filter_valid_prices(raw_nav: DataFrame) -> DataFrame:
    """Parse and keep all rows with a fund code, date and positive price, without filling. Supports streaming."""
    return filter_valid_nav_keys(parse_nav(raw_nav)).where(F.col("nav") > 0)


def dedupe_nav_keep_last(raw_nav: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid price per fund and day, including the first price to flag restatements."""
    return (
        repartition_by_input_size(filter_valid_prices(raw_nav), "amfi_code", "date")
        .groupBy("amfi_code", "date")
        .agg(
            F.max_by("nav", "seq").alias("nav"),
            F.min_by("nav", "seq").alias("first_nav"),
            F.count("*").alias("versions"),
        )
        .withColumn("restated", F.col("nav") != F.col("first_nav"))
    )


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Standardise and validate every transaction, without dropping any. Supports streaming.

    ``defect`` is the first failed check (``bad_type``, ``bad_amount``, ``bad_date``), or null. ``kyc_repaired``
    flags rows whose missing or unrecognised KYC status was replaced with the default.
    """
    parsed = with_columns_evaluated_once(
        raw,
        transaction_type=parse_choice(
            F.col("transaction_type"), TRANSACTION_TYPES, ignore_case=True
        ),
        transaction_date=parse_date(F.col("transaction_date")),
    )
    status = parse_choice(F.col("kyc_status"), KYC_STATUSES)
    defect = (
        F.when(F.col("transaction_type").isNull(), "bad_type")
        .when(
            ~F.coalesce(finite_or_null(F.col("amount_inr")) > 0, F.lit(False)),
            "bad_amount",
        )
        .when(F.col("transaction_date").isNull(), "bad_date")
    )
    return parsed.withColumns(
        {
            "kyc_status": F.coalesce(status, F.lit(DEFAULT_KYC_STATUS)),
            "kyc_repaired": status.isNull(),
            "defect": defect,
        }
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Return standardised transactions with a known type, a positive amount and a valid date. Duplicates are kept."""
    validated = validate_transactions(raw.where(F.col("amount_inr") > 0))
    return validated.where(F.col("defect").isNull()).drop("defect", "kyc_repaired")


def clean_performance(raw: DataFrame) -> DataFrame:
    """Parse the vendor sheet's metrics as numbers. Unparseable values become null and no fund is dropped."""
    parsed = parse_numbers(raw, list(SUPPLIED_METRICS))
    integer_cols = [
        name for name, data_type in SUPPLIED_METRICS.items() if data_type == "int"
    ]
    return parsed.withColumns(
        {name: whole_number(F.col(name)) for name in integer_cols}
    )
