"""Test helpers for building small inputs and comparing results."""

import datetime
import json
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.cleaning import clean_transactions
from fundloom.schemas import EXTRACT_SCHEMAS, Columns, columns
from fundloom.session import get_shared_dir
from fundloom.sources import paths

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def get_sample_folder(name: str) -> str:
    """Return the path of the named folder of sample extracts under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def day(number: int) -> datetime.date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=number - 1)


def _to_arrow_table(column_types: Columns, records: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(
    spark: SparkSession, schema_ddl: str, data: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a ``"name type, ..."`` schema string and one tuple per row."""
    column_types = columns(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(
            column_types, (dict(zip(column_types, row, strict=True)) for row in data)
        )
    )


def _build_extract_table(
    name: str, fields: str, data: Iterable[Sequence], defaults: Mapping
) -> pa.Table:
    records = (dict(zip(fields.split(), row, strict=True)) for row in data)
    return _to_arrow_table(
        EXTRACT_SCHEMAS[name],
        ({"seq": seq, **defaults, **row} for seq, row in enumerate(records, 1)),
    )


def extract(
    spark: SparkSession, name: str, fields: str, data: Iterable[Sequence], **defaults
) -> DataFrame:
    """Create a raw extract DataFrame with the given fields.

    ``seq`` numbers the rows from 1, ``defaults`` supplies constant column values and all other columns are null.
    """
    return spark.createDataFrame(_build_extract_table(name, fields, data, defaults))


def save_extract(
    path: Path, name: str, fields: str, data: Iterable[Sequence], **defaults
) -> None:
    """Build the same rows as ``extract`` and write them to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_extract_table(name, fields, data, defaults), path)


def prices(spark: SparkSession, **funds: Sequence[float | None]) -> DataFrame:
    """Create a DataFrame of cleaned prices on consecutive days from day 1. ``None`` skips a day."""
    data = [
        (code, day(n), nav)
        for code, navs in funds.items()
        for n, nav in enumerate(navs, 1)
        if nav is not None
    ]
    return make_df(spark, "amfi_code string, date date, nav double", data)


def master(spark: SparkSession, *codes: str, **defaults) -> DataFrame:
    """Create a fund master extract with one row per AMFI code."""
    data = [(code, f"Fund {code}") for code in codes]
    return extract(
        spark,
        "fund_master",
        "amfi_code scheme_name",
        data,
        **{"fund_house": "House", **defaults},
    )


def rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect all or the given columns as sorted tuples, with nulls first and doubles rounded to nine places."""
    collected = (df.select(*column_names) if column_names else df).collect()
    rounded = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in collected
    ]
    return sorted(
        rounded, key=lambda row: [(value is not None, value) for value in row]
    )


def read_csv_lines(folder: Path) -> list[str]:
    """Return the header followed by the data lines of a folder's CSV part files, in part order."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(folder.glob("part-*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def list_scratch_entries(spark: SparkSession) -> set[str]:
    """Return the paths in the application's shared scratch directory."""
    return set(paths.glob(spark, f"{get_shared_dir(spark)}/*"))


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB over views of a folder's Parquet extracts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order affects floating-point results.
    """
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in actual.schema:
        actual_values = actual[field.name]
        expected_values = expected[field.name]
        assert actual_values.is_null().equals(
            expected_values.is_null()
        ), f"nulls differ in {field.name}"
        actual_values = actual_values.drop_null().to_numpy()
        expected_values = expected_values.drop_null().to_numpy()
        if pa.types.is_floating(field.type):
            tolerance = 1e-5 if field.name.endswith("_inr") else 1e-9
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                actual_values, expected_values, err_msg=field.name
            )


def transactions(
    spark: SparkSession, data: Iterable[Sequence], extra_fields: str = ""
) -> DataFrame:
    """Create cleaned transactions from (investor, day number, fund, type, amount) tuples plus any ``extra_fields``."""
    fields = f"investor_id transaction_date amfi_code transaction_type amount_inr {extra_fields}"
    dated_rows = [
        (investor, day(number).isoformat(), *rest) for investor, number, *rest in data
    ]
    return clean_transactions(
        extract(spark, "investor_transactions", fields, dated_rows)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. Capturing stdout instead would interleave plans from several threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def make_payload(*entries: tuple[int, str]) -> str:
    """Build a JSON feed response from (day number, price string) pairs."""
    return json.dumps(
        {
            "data": [
                {"date": f"{day(number):%d-%m-%Y}", "nav": nav}
                for number, nav in entries
            ]
        }
    )
