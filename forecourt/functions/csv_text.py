"""CSV parsing expressions. Supports doubled quotes and multiline quoted fields, with no escape character.

Spark's CSV reader matches columns by position and silently accepts unclosed quotes. The legacy files
have inconsistent headers and are sometimes truncated, so they are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from forecourt.functions.text import ColumnOrName, is_full_match

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_ENDS = r"(?:\r?\n)*+"
_FILE_START = rf"\A\x{{FEFF}}?+{_LINE_ENDS}"


def parse_header(content: ColumnOrName) -> Column:
    """Parse column names from the first record, skipping any byte order mark and leading blank lines."""
    return transform(
        split_raw_fields(regexp_extract(content, f"{_FILE_START}({_RECORD})", 1)),
        unquote,
    )


def split_records(content: ColumnOrName) -> Column:
    """Split CSV content into raw records, excluding the header and blank lines."""
    record_pattern = f"(?:{_FILE_START}{_RECORD})?+{_LINE_ENDS}({_RECORD})"
    return array_remove(regexp_extract_all(content, lit(record_pattern), 1), "")


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def has_unclosed_quote(field: Column) -> Column:
    """Check whether a raw field has an opening quote but no closing quote."""
    return is_full_match(field, f'"{_QUOTED_CONTENT}')


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)
