"""Strict parsers for string columns. Invalid input returns null instead of raising an error."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions.numeric import finite_or_null

_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"
_MONTH_PATTERN = r"\A\d{4}-\d\d\z"
_PLAIN_NUMBER_PATTERN = r"\A\d{1,18}(?:\.\d++)?\z"
_ANY_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as ``yyyy-MM-dd`` or ``dd-MM-yyyy``."""
    text = text.cast("string")
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_DAY_FIRST_PATTERN), iso_text)
        .try_cast("date")
    )


def parse_month(text: Column) -> Column:
    """Parse a valid month formatted exactly as ``yyyy-MM`` and return its first day."""
    return F.when(text.rlike(_MONTH_PATTERN), text).try_cast("date")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, independent of the session time zone."""
    return date.cast("string").substr(1, 7)


def parse_number(text: Column, strip_commas: bool = False) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation. Simple unsigned decimals, by far
    the most common case, take a fast path that needs no further validation.
    """
    text = text.cast("string")
    cleaned = F.replace(text, F.lit(","), F.lit("")) if strip_commas else text
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        cleaned.rlike(_ANY_NUMBER_PATTERN), finite_or_null(cleaned.try_cast("double"))
    )


def parse_choice(
    text: Column, choices: Sequence[str], ignore_case: bool = False
) -> Column:
    """Return the entry of ``choices`` that matches ``text``, ignoring surrounding Unicode whitespace."""
    flags = "(?iu)" if ignore_case else ""
    parsed = F.when(text.isin(*choices), text)
    for choice in choices:
        parsed = parsed.when(
            text.rlike(
                rf"{flags}\A{_PADDING_PATTERN}{re.escape(choice)}{_PADDING_PATTERN}\z"
            ),
            choice,
        )
    return parsed
