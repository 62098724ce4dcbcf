"""Extract listing cards from search result pages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    posexplode_outer,
    regexp_replace,
    to_date,
)

from forecourt.functions.html import elements, has_class
from forecourt.functions.text import first_match, model_from_search_url

SITE = "https://www.autolot.example"

# CSS classes that identify an <article> as a card, and the mapping of output columns to card attributes.
CARD_CLASSES = ("js--listing", "article--details")
CARD_ATTRIBUTES = {
    "listing_id": "data-listing-id",
    "title": "data-title",
    "installment": "data-installment",
    "year": "data-year",
    "variant": "data-variant",
    "mileage": "data-mileage",
    "transmission": "data-transmission",
    "listing_image": "data-image-src",
}
MESSAGE_ATTRIBUTE = "data-default-line-text"


def extract_cards(
    list_pages_df: DataFrame,
    fields: Sequence[str] = tuple(CARD_ATTRIBUTES),
    site: str = SITE,
    *,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Return one row per card with ``fields``, numbered from 1 within its page. Missing attributes are null.

    ``url`` and ``price`` are parsed from the card's prefilled message to the seller. With
    ``keep_empty_pages``, a page without cards produces one row with a null ``card_no``.
    """
    articles = elements(
        "html",
        "article",
        ["class", MESSAGE_ATTRIBUTE, *(CARD_ATTRIBUTES[name] for name in fields)],
    )
    cards = F.filter(articles, lambda attrs: has_class(attrs[0], CARD_CLASSES))
    explode = posexplode_outer if keep_empty_pages else posexplode
    page_cols = {
        "page_url": col("url"),
        "fetch_failed": col("html").isNull(),
        "crawl_date": to_date("fetched_at"),
        "source_model": model_from_search_url("url"),
    }
    message = col("values")[1]
    return (
        list_pages_df.withColumns(page_cols)
        .select("*", explode(cards).alias("position", "values"))
        .select(
            "page_id",
            "fetched_at",
            *page_cols,
            expr("position + 1 AS card_no"),
            *(
                expr(f"values[{index}] AS {name}")
                for index, name in enumerate(fields, start=2)
            ),
            extract_quoted_price(message).alias("price"),
            extract_listing_url(message, site).alias("url"),
        )
    )


def extract_listing_url(message: Column, site: str = SITE) -> Column:
    """Extract the first listing URL on ``site``, stripping any sentence-ending period."""
    return regexp_replace(
        first_match(message, rf"(?U)({re.escape(site)}/[\w-]+/\S+)"), r"\.\z", ""
    )


def extract_quoted_price(message: Column) -> Column:
    """Extract the first sequence of digits and commas that follows an ``RM`` currency prefix."""
    return first_match(message, r"(?U)RM\s*([0-9,]+)")
