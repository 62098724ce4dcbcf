"""Reports on scrape yield and failures. Each report parses only the page content it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from forecourt.functions.numbers import parse_amount
from forecourt.plans.scrape.cards import SITE, extract_cards
from forecourt.plans.scrape.details import (
    FETCH_COLUMNS,
    join_details,
    parse_detail_pages,
)
from forecourt.plans.scrape.listings import IS_DROPPED

_PAGE_COLUMNS = ("page_id", "page_url", "fetch_failed")
_CARD_COLUMNS = ("card_no", "crawl_date", "url")


def get_card_outcomes(
    list_pages: DataFrame, detail_pages: DataFrame, site: str = SITE
) -> DataFrame:
    """Return each card with only its detail page's ``outcome``, as minimal input for `find_card_failures`."""
    cards_df = extract_cards(list_pages, ["listing_id"], site).select(
        "page_id", *_CARD_COLUMNS, "listing_id"
    )
    return join_details(
        cards_df, parse_detail_pages(detail_pages).select(*FETCH_COLUMNS, "outcome")
    )


def find_card_failures(matched_df: DataFrame) -> DataFrame:
    """Return the cards that were dropped or are missing detail fields, with the failure reason."""
    return matched_df.filter("card_no IS NOT NULL AND outcome <> 'ok'").selectExpr(
        "page_id",
        "card_no",
        "listing_id",
        "url",
        "outcome AS reason",
        f"{IS_DROPPED} AS dropped",
    )


def get_card_fetch_status(
    list_pages: DataFrame, detail_pages: DataFrame, site: str = SITE
) -> DataFrame:
    """Return each card's detail fetch status, plus a row per empty page, as input for `count_cards_per_page`."""
    cards_df = extract_cards(list_pages, [], site, keep_empty_pages=True).select(
        *_PAGE_COLUMNS, *_CARD_COLUMNS
    )
    return join_details(cards_df, _get_fetch_outcomes(detail_pages))


def count_cards_per_page(matched_df: DataFrame) -> DataFrame:
    """Count the total, linked and extracted cards per list page, including empty and failed pages."""
    counts_df = matched_df.groupBy(*_PAGE_COLUMNS).agg(
        expr("int(count(card_no)) AS cards"),
        expr("int(count(url)) AS linked"),
        expr(f"int(count_if(NOT {IS_DROPPED})) AS extracted"),
    )
    return counts_df.withColumnRenamed("page_url", "url")


def find_missing_pages(
    list_pages: DataFrame, detail_pages: DataFrame, site: str = SITE
) -> DataFrame:
    """Return the URLs to retry per crawl date, whose cards were dropped because the detail page is missing.

    ``was_tried`` is true if the latest fetch failed, and false if no fetch was attempted that day.
    """
    links_df = (
        extract_cards(list_pages, [], site)
        .groupBy("crawl_date", "url")
        .agg(count("*").alias("cards"))
    )
    missing_df = join_details(links_df, _get_fetch_outcomes(detail_pages)).filter(
        "outcome = 'no_page'"
    )
    return missing_df.selectExpr(
        "crawl_date", "url", "cards", "fetch_id IS NOT NULL AS was_tried"
    )


def find_price_mismatches(
    list_pages: DataFrame, detail_pages: DataFrame, site: str = SITE
) -> DataFrame:
    """Return the cards whose message price differs from the detail page price, even if that page is incomplete."""
    cards_df = extract_cards(list_pages, [], site).select(
        "page_id", *_CARD_COLUMNS, "price"
    )
    details_df = parse_detail_pages(detail_pages).select(
        *FETCH_COLUMNS,
        "outcome",
        parse_amount("car.offers.price").alias("detail_price"),
    )
    prices_df = join_details(cards_df, details_df).select(
        "page_id",
        "card_no",
        "url",
        "fetch_id",
        parse_amount("price").alias("card_price"),
        "detail_price",
    )
    return prices_df.withColumn("difference", expr("card_price - detail_price")).filter(
        "difference <> 0"
    )


def _get_fetch_outcomes(detail_pages: DataFrame) -> DataFrame:
    return detail_pages.selectExpr(
        *FETCH_COLUMNS, "IF(html IS NULL, 'no_page', 'fetched') AS outcome"
    )
