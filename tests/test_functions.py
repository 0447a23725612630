"""Tests for parsers, rounding and t-distribution p-values. All malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundloom.functions.numeric import round_half_even, whole_number
from fundloom.functions.parsing import (
    parse_choice,
    parse_date,
    parse_month,
    parse_number,
)
from fundloom.functions.statistics import correlation_p_value
from tests.support import make_df


def assert_column_function(spark, function, expected, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def test_parse_date_requires_exact_format_and_valid_date(spark):
    valid = {
        "2026-04-07": date(2026, 4, 7),
        "07-04-2026": date(2026, 4, 7),
        "29-02-2024": date(2024, 2, 29),
    }
    invalid_dates = ["31-02-2024", "2023-02-29", "0000-00-00", "2024-13-01"]
    invalid_formats = [
        "2024-06",
        "2024-1-5",
        "12/31/23",
        "45321",
        "",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T",
        None,
    ]
    assert_column_function(
        spark, parse_date, valid | dict.fromkeys(invalid_dates + invalid_formats)
    )


def test_parse_month_requires_exact_format_and_valid_month(spark):
    assert_column_function(
        spark,
        parse_month,
        {"2024-06": date(2024, 6, 1)}
        | dict.fromkeys(["2024-13", "2024-6", "2024-06-01", "Total"]),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1e3": 1000.0,
        "2.5E-1": 0.25,
    }
    invalid = [
        "",
        "-",
        "N.A.",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "12%",
        "1,000",
        "1d",
        "0x1p3",
        "1 2",
        None,
    ]
    assert_column_function(spark, parse_number, valid | dict.fromkeys(invalid))
    assert_column_function(
        spark,
        lambda text: parse_number(text, strip_commas=True),
        {" 1,234.50 ": 1234.5, ",": None},
    )


def test_parse_choice_trims_whitespace_and_optionally_ignores_case(spark):
    common_cases = {
        "SIP": "SIP",
        "\tSIP\u00a0": "SIP",
        "S.I.P.": None,
        "SIP SIP": None,
        "": None,
        None: None,
    }
    assert_column_function(
        spark, lambda text: parse_choice(text, ["SIP"]), common_cases | {" sip ": None}
    )
    assert_column_function(
        spark,
        lambda text: parse_choice(text, ["SIP"], ignore_case=True),
        common_cases | {" sip ": "SIP"},
    )


def test_round_half_even_tolerates_floating_point_error(spark):
    expected = {
        0.125: 0.12,
        math.nextafter(0.125, 1): 0.12,
        0.135: 0.14,
        math.nextafter(0.135, 0): 0.14,
        0.12501: 0.13,
    }
    assert_column_function(
        spark, lambda value: round_half_even(value, 2), expected, "double"
    )


def test_whole_number_is_null_for_fractional_or_out_of_range_values(spark):
    assert_column_function(
        spark, whole_number, {4.0: 4, -1.0: -1, 3.5: None, 1e12: None}, "double"
    )


@pytest.mark.parametrize(
    ("r", "degrees", "expected"),
    [
        (0.5, 1, 2 / 3),
        (0.5, 2, 0.5),
        (0.0, 7, 1.0),
        (-1.0, 7, 0.0),
        (2.228138852 / math.hypot(2.228138852, math.sqrt(10)), 10, 0.05),
        (2.787435814 / math.hypot(2.787435814, math.sqrt(25)), 25, 0.01),
        (1.962339081 / math.hypot(1.962339081, math.sqrt(1000)), 1000, 0.05),
        (-0.04550216560280922, 1146, 0.123358239365),
        (-0.02766872730188335, 1289, 0.320525751276),
        (0.5, 0, None),
        (0.5, -2, None),
        (None, 5, None),
    ],
)
def test_correlation_p_value_matches_t_table(spark, r, degrees, expected):
    input_df = make_df(spark, "r double, degrees bigint", [(r, degrees)])
    assert input_df.select(correlation_p_value(F.col("r"), F.col("degrees"))).first()[
        0
    ] == pytest.approx(expected, abs=1e-9)
