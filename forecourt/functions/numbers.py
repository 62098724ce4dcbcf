"""Numeric parsers for scraped text. Accepted formats vary by consumer; invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, trim, when

from forecourt.functions.text import (
    ColumnOrName,
    as_column,
    is_full_match,
    remove_substrings,
)

_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"


def parse_rounded_bigint(text: ColumnOrName) -> Column:
    """The warehouse's reading, as bigint: ``RM 1,234/month`` is 1234 and ``12.5`` is 13.

    Halves round away from zero. Exponents and results of more than 18 digits are unreadable.
    """
    text = as_column(text)
    cleaned = trim(remove_substrings(text, "RM", "/month", ","))
    rounded = when(
        is_full_match(cleaned, _DECIMAL), cleaned.try_cast("decimal(18,0)").cast("long")
    )
    # Fast path: most values are plain digits and can skip the decimal arithmetic.
    return when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("long")).otherwise(
        rounded
    )


def parse_finite_double(text: ColumnOrName) -> Column:
    """Parse a finite double using the dashboard rules: ``3.5e4`` is valid but ``35,000`` is not."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        is_full_match(text, f" *{_DECIMAL}{_EXPONENT} *")
        & (F.abs(number) < float("inf")),
        number,
    )


def parse_year(text: ColumnOrName) -> Column:
    """Parse a year as an int using `parse_finite_double`, accepting only whole numbers from 0 to 9999."""
    text, number = as_column(text), parse_finite_double(text)
    is_year = number.between(0, 9999) & (number == rint(number))
    return when(is_full_match(text, "[0-9]{4}"), text.try_cast("int")).when(
        is_year, number.try_cast("int")
    )


def parse_sink_year(text: ColumnOrName) -> Column:
    """Parse a year as an int using the sink rules: up to four digits with an optional ``.0`` suffix."""
    text = as_column(text)
    return when(
        is_full_match(text, r" *[0-9]{1,4}(?:\.0)? *"),
        text.try_cast("double").try_cast("int"),
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a whole RM amount as a bigint: up to nine digits after removing ``RM``, commas and spaces."""
    return _parse_digits(remove_substrings(text, "RM", ",", " "), "[0-9]{1,9}")


def parse_positive_amount(text: ColumnOrName) -> Column:
    """Parse like `parse_amount`, but accept only positive values. Used for asking prices in market reports."""
    return _parse_positive_digits(remove_substrings(text, "RM", ",", " "))


def parse_mileage(text: ColumnOrName) -> Column:
    """Parse a positive mileage as a bigint: up to nine digits after removing commas and spaces."""
    return _parse_positive_digits(remove_substrings(text, ",", " "))


def _parse_positive_digits(text: Column) -> Column:
    return _parse_digits(text, r"(?!0++\z)[0-9]{1,9}")


def _parse_digits(text: Column, pattern: str) -> Column:
    return when(is_full_match(text, pattern), text.try_cast("long"))
