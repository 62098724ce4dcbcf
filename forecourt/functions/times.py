"""Helpers for run timestamps and file name date stamps. Warehouse timestamps are timezone-naive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, regexp_replace, to_date

from forecourt.functions.text import ColumnOrName


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a ``timestamp_ntz`` literal, regardless of the session or system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_timestamp(timestamp: datetime) -> str:
    """Format ``timestamp`` as YYYYMMDDHHMMSS for use in run ids and output names."""
    return f"{timestamp:%Y%m%d%H%M%S}"


def format_date_stamp(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp column as YYYYMMDD."""
    return date_format(to_date(date_col), "yyyyMMdd")


def parse_date_stamp(date_stamp: Column) -> Column:
    """Parse a YYYYMMDD string as a date, returning null for invalid dates."""
    return regexp_replace(date_stamp, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3").try_cast(
        "date"
    )
