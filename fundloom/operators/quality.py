"""Data quality reports: column profiles, anomalies, cleaning audits and constraint checks."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numeric import finite_or_null
from fundloom.operators import cleaning
from fundloom.operators.common import union_with_label
from fundloom.operators.joins import lookup_join
from fundloom.session import stored

# Source returns above this absolute percentage are flagged as extreme. The expense ratio range is inclusive.
EXTREME_RETURN_PCT = 100.0
VALID_EXPENSE_RATIO_PCT = (0.1, 2.5)
RETURN_COLUMNS = ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct")

_BITS_PER_WORD = 63


@dataclass(frozen=True)
class Constraints:
    """Data quality constraints for a table. ``fund_key`` requires ``amfi_code`` to exist in the fund master."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    positive: str | None = None
    fund_key: bool = False


EXTRACT_CONSTRAINTS = {
    "fund_master": Constraints(
        not_null=("amfi_code", "scheme_name", "fund_house"), unique=("amfi_code",)
    ),
    "nav_history": Constraints(
        not_null=("amfi_code", "date", "nav"),
        unique=("amfi_code", "date"),
        positive="nav",
        fund_key=True,
    ),
    "investor_transactions": Constraints(
        not_null=(
            "investor_id",
            "amfi_code",
            "transaction_date",
            "transaction_type",
            "amount_inr",
        ),
        positive="amount_inr",
        fund_key=True,
    ),
    "scheme_performance": Constraints(fund_key=True),
}


def table_row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_with_label(
        {
            name: table.agg(F.count("*").alias("row_count"))
            for name, table in tables.items()
        },
        label_col,
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column: data type, null (including NaN) and infinity counts, and table row and duplicate counts.

    Runs in a single scan. Before the shuffle, each row is reduced to a 128-bit hash and one flag bit per check. The
    counts are then aggregated over the distinct rows, weighted by their number of occurrences.
    """
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    flag_exprs = []

    def register_flag_count(condition: str) -> str:
        word_index, bit_index = divmod(len(flag_exprs), _BITS_PER_WORD)
        flag_exprs.append(f"if({condition}, {1 << bit_index}L, 0L)")
        return f"coalesce(sum(copies * getbit(word{word_index}, {bit_index})), 0)"

    def build_profile_expr(col_name: str, data_type: str) -> str:
        is_float = data_type in ("float", "double")
        null_count = register_flag_count(
            f"{col_name} IS NULL OR isnan({col_name})"
            if is_float
            else f"{col_name} IS NULL"
        )
        infinite_count = (
            register_flag_count(f"abs({col_name}) = double('inf')")
            if is_float
            else "0L"
        )
        return f"struct('{data_type}', coalesce(sum(copies), 0), {null_count}, {infinite_count}, coalesce(sum(copies - 1), 0))"

    profiles_sql = ", ".join(build_profile_expr(*field) for field in renamed_df.dtypes)
    profiles = F.map_from_arrays(F.lit(df.columns), F.expr(f"array({profiles_sql})"))
    bitmasks = [
        F.expr(" + ".join(flag_exprs[start : start + _BITS_PER_WORD])).alias(
            f"word{start // _BITS_PER_WORD}"
        )
        for start in range(0, len(flag_exprs), _BITS_PER_WORD)
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hashes = [
        F.xxhash64(F.lit(seed), *renamed_df.columns, *map(F.isnull, renamed_df.columns))
        for seed in (1, 2)
    ]
    distinct_rows = renamed_df.groupBy(*row_hashes, *bitmasks).agg(
        F.count("*").alias("copies")
    )
    report = (
        distinct_rows.agg(profiles.alias("profiles"))
        .select(F.explode("profiles"))
        .select("key", "value.*")
    )
    return report.toDF(
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "infinite_count",
        "duplicate_rows",
    )


def performance_anomalies(performance: DataFrame) -> DataFrame:
    """Count missing returns, extreme returns and invalid expense ratios, with each column's overall min and max."""
    rules = [(name, "missing", F.col(name).isNull()) for name in RETURN_COLUMNS]
    rules += [
        (name, "extreme", F.abs(name) > EXTREME_RETURN_PCT) for name in RETURN_COLUMNS
    ]
    rules += [
        (
            "expense_ratio_pct",
            "out_of_range",
            ~F.col("expense_ratio_pct").between(*VALID_EXPENSE_RATIO_PCT),
        )
    ]
    rule_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(condition).alias("row_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name, rule, condition in rules
    ]
    return performance.agg(F.array(*rule_results).alias("findings")).select(
        F.inline("findings")
    )


def nav_audit(raw_nav: DataFrame) -> DataFrame:
    """Count raw NAV rows by the first cleaning rule that drops them, or as ``kept`` if none does."""
    parsed_df = stored(cleaning.parse_nav(raw_nav))
    nav = F.col("nav")
    has_date = F.col("date").isNotNull()
    has_code = F.col("amfi_code").isNotNull()
    # Pack date and seq into one number so that the minimum can be aggregated without a sort.
    sort_key = F.unix_date("date") * F.lit(Decimal(2**64)) + F.col("seq")
    fund_stats_df = stored(
        parsed_df.groupBy("amfi_code").agg(
            F.count_if(~has_date).alias("bad_date"),
            F.count_if(has_date & ~has_code).alias("missing_code"),
            F.count_if(has_date & has_code).alias("placed"),
            F.min(F.when(nav.isNotNull(), sort_key)).alias("first_readable"),
        )
    )
    null_nav_df = lookup_join(
        cleaning.filter_valid_nav_keys(parsed_df).where(nav.isNull()),
        fund_stats_df,
        "amfi_code",
        spread_by="seq",
    )
    is_leading_null = F.col("first_readable").isNull() | (
        sort_key < F.col("first_readable")
    )
    daily_nav_df = cleaning.forward_fill_daily_nav(
        cleaning.filter_valid_nav_keys(parsed_df)
    )
    partial_counts = [
        fund_stats_df.select("bad_date", "missing_code", "placed"),
        null_nav_df.agg(F.count_if(is_leading_null).alias("unfilled")),
        daily_nav_df.agg(
            F.count_if(nav <= 0).alias("non_positive"),
            F.count_if(nav > 0).alias("kept"),
        ),
    ]
    counts = {
        rule: _sum_or_zero(rule)
        for rule in ("bad_date", "missing_code", "unfilled", "non_positive", "kept")
    }
    counts["duplicate"] = (
        _sum_or_zero("placed")
        - counts["unfilled"]
        - counts["non_positive"]
        - counts["kept"]
    )
    return _aggregate_rule_counts(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
        ),
        counts,
        "row_count",
    )


def transaction_audit(raw_transactions: DataFrame) -> DataFrame:
    """Count raw transactions by their first failed validation rule, otherwise as ``kyc_repaired`` or ``kept``."""
    outcome = F.coalesce(
        "defect", F.when(F.col("kyc_repaired"), "kyc_repaired"), F.lit("kept")
    )
    outcomes = cleaning.validate_transactions(raw_transactions).select(
        outcome.alias("rule")
    )
    rules = ("bad_type", "bad_amount", "bad_date", "kyc_repaired", "kept")
    return _aggregate_rule_counts(
        outcomes,
        {rule: F.count_if(F.col("rule") == rule) for rule in rules},
        "row_count",
    )


def _aggregate_rule_counts(
    df: DataFrame, counts: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Evaluate aggregates over ``df`` and return one (rule, count) row for each."""
    return df.agg(*(count.alias(rule) for rule, count in counts.items())).unpivot(
        [], list(counts), "rule", output_col
    )


def row_violation_aggregates(constraints: Constraints) -> dict[str, Column]:
    """Build aggregates that count violations of the row-level constraints (``not_null`` and ``positive``)."""
    counts = (
        {"not_null": F.count_if(_any_null(constraints.not_null))}
        if constraints.not_null
        else {}
    )
    return counts | (
        {"positive": F.count_if(F.col(constraints.positive) <= 0)}
        if constraints.positive
        else {}
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``repeats`` counts that sum to the number of duplicate rows by non-null key. Empty if the key is unique.

    If the last key column is an int, bigint or date, every 64 consecutive values are shuffled as one 64-bit bitmap.
    """
    *prefix_cols, last_col = key_cols
    data_type = dict(df.dtypes)[last_col]
    if data_type in ("int", "bigint", "date"):
        numeric_key = F.unix_date(last_col) if data_type == "date" else F.col(last_col)
        bitmask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), numeric_key.bitwiseAND(63).cast("int")
        )
        group_key = F.shiftright(numeric_key, 6)
        distinct_count = F.bit_count(F.bit_or(bitmask))
    else:
        group_key = F.col(last_col)
        distinct_count = F.lit(1)
    grouped_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*prefix_cols, group_key)
        .agg((F.count("*") - distinct_count).alias("repeats"))
    )
    return grouped_df.where(F.col("repeats") > 0).select("repeats")


def constraint_violations(
    df: DataFrame, constraints: Constraints, master: DataFrame | None = None
) -> DataFrame:
    """Count the ``violations`` of each constraint in a single scan. ``master`` is required only for ``fund_key``."""
    keys = list(
        dict.fromkeys(
            [*constraints.unique, *(["amfi_code"] if constraints.fund_key else [])]
        )
    )
    row_checks = row_violation_aggregates(constraints)
    row_check_cols = [count.alias(rule) for rule, count in row_checks.items()]
    grouped_df = df.groupBy(*keys).agg(F.count("*").alias("rows"), *row_check_cols)
    violations = {rule: _sum_or_zero(rule) for rule in row_checks}
    if constraints.unique:
        violations["unique"] = _sum_or_zero(
            F.when(~_any_null(constraints.unique), F.col("rows") - 1)
        )
    if constraints.fund_key:
        master_codes_df = (
            master.select("amfi_code").distinct().withColumn("listed", F.lit(True))
        )
        grouped_df = grouped_df.join(master_codes_df, "amfi_code", "left")
        is_orphan = F.col("amfi_code").isNotNull() & F.col("listed").isNull()
        violations["fund_key"] = _sum_or_zero(F.when(is_orphan, F.col("rows")))
    return _aggregate_rule_counts(grouped_df, violations, "violations")


def _any_null(col_names: Iterable[str]) -> Column:
    return reduce(lambda acc, name: acc | F.col(name).isNull(), col_names, F.lit(False))


def check_constraints(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of ``EXTRACT_CONSTRAINTS`` in each extract, before and after cleaning."""
    master = raw_tables["fund_master"]
    transactions = raw_tables["investor_transactions"]
    parsed_transactions = cleaning.parse_dates(
        transactions, "transaction_date", drop=False
    )
    parsed_tables = {
        **raw_tables,
        "nav_history": cleaning.parse_nav(raw_tables["nav_history"]),
        "investor_transactions": parsed_transactions.withColumn(
            "amount_inr", finite_or_null(F.col("amount_inr"))
        ),
    }
    # Cleaning does not change the checked columns of the other extracts.
    cleaned_tables = {
        "nav_history": cleaning.clean_nav(raw_tables["nav_history"]),
        "investor_transactions": cleaning.clean_transactions(transactions),
    }

    def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
        violations_by_table = {
            name: constraint_violations(df, EXTRACT_CONSTRAINTS[name], master)
            for name, df in tables.items()
        }
        return union_with_label(violations_by_table, "table_name")

    raw_count, clean_count = (
        F.max(F.when(F.col("stage") == stage, F.col("violations")))
        for stage in ("raw", "clean")
    )
    return (
        union_with_label(
            {
                "raw": count_violations(parsed_tables),
                "clean": count_violations(cleaned_tables),
            },
            "stage",
        )
        .groupBy("table_name", "rule")
        .agg(
            raw_count.alias("raw_violations"),
            F.coalesce(clean_count, raw_count).alias("clean_violations"),
        )
    )


def fund_code_consistency(
    master: DataFrame,
    raw_nav: DataFrame,
    raw_transactions: DataFrame,
    performance: DataFrame,
    holdings: DataFrame,
) -> DataFrame:
    """Return each fund code's row count per extract and its status: ``not_in_master``, ``no_nav`` or ``ok``."""
    extracts = {
        "nav_rows": raw_nav,
        "transaction_rows": raw_transactions,
        "performance_rows": performance,
        "holding_rows": holdings,
    }
    sources = {"master_rows": master, **extracts}
    codes = union_with_label(
        {name: df.select("amfi_code") for name, df in sources.items()}, "source"
    )
    status = (
        F.when(F.col("master_rows") == 0, "not_in_master")
        .when(F.col("nav_rows") == 0, "no_nav")
        .otherwise("ok")
    )
    return (
        codes.where(F.col("amfi_code").isNotNull())
        .groupBy("amfi_code")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
        .select("amfi_code", status.alias("status"), *extracts)
    )
