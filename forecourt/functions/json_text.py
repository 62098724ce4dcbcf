"""Strict JSON parsing.

``from_json`` ignores trailing content after the first value and coerces a single object to an array.
Parsing ``[text, ["end"]]`` detects both cases: the sentinel is second only if exactly one value precedes it.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)

from forecourt.functions.text import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the text"

_STRING = r'"(?:[^"\\]+|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_POSSIBLE_FLOAT_FIELD = r"\A(?:[^:]+|:(?!\s*(?:-0|-?[0-9]+[.eE])))*+:"


def is_valid_json(text: Column) -> Column:
    return _parse_with_sentinel(text, "string").isNotNull()


def parse_json_array(
    text: Column, element_type: Literal["string", "variant"]
) -> Column:
    """Parse ``text`` as a JSON array, or return null if invalid. Objects read as strings are returned as JSON."""
    return _parse_with_sentinel(text, f"array<{element_type}>")[0]


def preserve_number_literals(text: Column) -> Column:
    """Quote numeric fields to preserve them when read as strings. Spark would turn ``3.50e4`` into ``35000.0``."""
    quoted = regexp_replace(
        text, rf'\G((?:{_STRING}|[^"0-9-]+)*+)({_NUMBER})(?!\s*+:)', '$1"$2"'
    )
    return when(text.rlike(_POSSIBLE_FLOAT_FIELD), quoted).otherwise(text)


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Return ``[value, sentinel]`` if ``text`` is exactly one value of ``value_type``, otherwise null."""
    parsed = from_json(
        concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]')),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )

    def validate_sentinel(values: Column) -> Column:
        return when(
            (size(values) == 2) & get(values, 1).cast("string").contains(_END_SENTINEL),
            values,
        )

    return bind_once(parsed, validate_sentinel)
