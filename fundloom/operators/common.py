"""Small DataFrame helpers shared by the operator modules."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions that are filtered on afterwards.

    Catalyst would inline each expression into the filter and parse every row twice. Emitting them from a single-row
    generator evaluates them once, while filters on other columns are still pushed down to the scan.
    """
    generator = F.explode(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    return (
        df.withColumn("_once", generator)
        .withColumns({name: F.col("_once")[name] for name in columns})
        .drop("_once")
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def max_date_subquery(df: DataFrame, column: str = "date") -> Column:
    """Return the table's latest date as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def index_distinct_dates(df: DataFrame) -> DataFrame:
    """Return each distinct ``date`` with its 0-based sorted ``position``. Tasks shuffle only their distinct dates."""
    calendar = df.agg(F.sort_array(F.collect_set("date")).alias("days"))
    return calendar.select(F.posexplode("days").alias("position", "date"))


def filter_identified_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the transactions with a non-null ``investor_id``."""
    return transactions.where(F.col("investor_id").isNotNull())
