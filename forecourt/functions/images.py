"""Conversions between image URL list formats: arrays, JSON strings and single-quoted lists in CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    forall,
    from_json,
    get,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    to_json,
    when,
)

from forecourt.functions.json_text import parse_json_array
from forecourt.functions.text import ColumnOrName, as_column, bind_once


def first_link(links: ColumnOrName) -> Column:
    """Return the first URL, or null if the array is null or empty."""
    return get(links, 0)


def extract_quoted_links(text: ColumnOrName) -> Column:
    """Extract single-quoted URLs from a CSV field in order, regardless of the delimiter."""
    return regexp_extract_all(text, lit("'([^']*)'"), 1)


def to_quoted_list(links: ColumnOrName) -> Column:
    """Serialise URLs in the CSV list format, ``['a','b']``. Embedded quotes use JSON Unicode escapes."""
    text = to_json(links)
    for sequence in ("\\\\", '\\"', "'"):
        text = replace(text, lit(sequence), lit(f"\\u{ord(sequence[-1]):04x}"))
    return replace(text, lit('"'), lit("'"))


def from_quoted_list(text: ColumnOrName) -> Column:
    """Parse a single-quoted list into an array. This is the exact inverse of `to_quoted_list`."""
    return from_json(text, "array<string>", {"allowSingleQuotes": "true"})


def parse_staged_links(text: ColumnOrName) -> Column:
    """Return the string elements of a JSON array, or a bare URL as a one-element array; otherwise null."""
    text = as_column(text)

    def filter_strings(elements: Column) -> Column:
        # Elements starting with "http" must be JSON strings. Only other arrays need the slower variant parsing.
        typed = F.filter(
            parse_json_array(text, "variant"),
            lambda element: schema_of_variant(element) == "STRING",
        )
        all_are_links = forall(elements, lambda element: element.startswith("http"))
        return when(all_are_links, elements).otherwise(typed.cast("array<string>"))

    strings = bind_once(parse_json_array(text, "string"), filter_strings)
    return when(text.startswith("https://"), array(text)).otherwise(strings)
