"""Cleaning and normalisation of scraped text and model names."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    transform,
    when,
)

ColumnOrName = Column | str

# Crawled models, in order of precedence when matching a search URL.
CRAWLED_MODELS = ("myvi", "city", "vios")

# All case variants of "Myvi". Unlike a filter on ``lower``, ``isin`` on this list is pushed down to Parquet.
MYVI_SPELLINGS = ["".join(letters) for letters in product("Mm", "Yy", "Vv", "Ii")]

# Placeholders produced when a loader casts a missing value to a string.
NULL_WORDS = ("None", "nan")


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return group 1 of the first match, or null if none (``regexp_extract`` would return an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring from ``text``, in the order given."""
    text = as_column(text)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def blank_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def has_value(text: ColumnOrName) -> Column:
    """Check that ``text`` is neither null nor a placeholder in `NULL_WORDS`."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin(*NULL_WORDS)


def null_words_to_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(~text.isin(*NULL_WORDS), text)


def normalize_model(model: ColumnOrName) -> Column:
    """Normalise the casing of ``Myvi``, which the legacy loader wrote in lowercase."""
    model = as_column(model)
    return when(model.isin(MYVI_SPELLINGS), "Myvi").otherwise(model)


def model_from_search_url(url: ColumnOrName) -> Column:
    """Return the first of `CRAWLED_MODELS` found in a search URL (case-insensitive), or ``unknown``."""
    url = as_column(url)
    return coalesce(
        *(when(url.rlike(f"(?i){model}"), model) for model in CRAWLED_MODELS),
        lit("unknown"),
    )
