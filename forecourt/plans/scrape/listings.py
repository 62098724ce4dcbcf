"""Build listings from cards and their detail pages, in the raw lake schema or the legacy CSV schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt import schemas
from forecourt.functions.text import blank_to_null
from forecourt.plans.scrape.cards import CARD_ATTRIBUTES, SITE, extract_cards
from forecourt.plans.scrape.details import (
    ADDRESS_PATH,
    FETCH_COLUMNS,
    join_details,
    parse_detail_pages,
    extract_page_listings,
)

# A card is dropped if it has no link, or if its detail page was not fetched on the crawl date.
IS_DROPPED = "outcome IN ('no_link', 'no_page')"

_CARD_FIELDS = ("listing_id", "installment", "variant", "transmission")


def match_cards(
    list_pages: DataFrame, detail_pages: DataFrame, site: str = SITE
) -> DataFrame:
    """Join each card to its detail page's fields and ``outcome``, keeping one row per list page without cards."""
    cards_df = extract_cards(
        list_pages, _CARD_FIELDS, site, keep_empty_pages=True
    ).drop("fetched_at", "price")
    return join_details(cards_df, extract_page_listings(detail_pages))


def build_raw_listings(matched_df: DataFrame) -> DataFrame:
    """Build raw listings, with ``source_model`` and ``crawl_date``, from the output of `match_cards`.

    A card whose detail page was fetched but is unusable is kept, with only the card's fields populated.
    """
    column_overrides = {
        "url": expr("IF(outcome = 'ok', url, NULL)"),
        "variant": expr("nvl(variant, '')"),
        "transmission": expr("nvl(transmission, '')"),
    }
    listings_df = matched_df.filter(f"NOT {IS_DROPPED}").withColumns(column_overrides)
    return listings_df.select("source_model", "crawl_date", *schemas.RAW_LISTING.names)


def build_card_listings(
    list_pages: DataFrame, detail_pages: DataFrame, site: str = SITE
) -> DataFrame:
    """Build listings in the legacy CSV schema from card fields plus the detail page's location and photos.

    Cards without a link are kept unenriched; cards whose detail page is missing are dropped. Blanks become null.
    """
    has_image_field = (
        "photos IS NOT NULL OR array_contains(json_object_keys(car_json), 'image')"
    )
    extras_expr = f"struct({ADDRESS_PATH}.addressLocality AS location, {ADDRESS_PATH}.addressRegion AS state, photos AS image)"
    details_df = parse_detail_pages(detail_pages).selectExpr(
        *FETCH_COLUMNS,
        "outcome",
        f"IF({ADDRESS_PATH} IS NOT NULL AND ({has_image_field}), {extras_expr}, NULL) AS extras",
    )
    cards_df = extract_cards(list_pages, site=site).select(
        "crawl_date", "url", "price", *CARD_ATTRIBUTES
    )
    listings_df = (
        join_details(cards_df, details_df)
        .filter("outcome <> 'no_page'")
        .select("*", "extras.*")
    )
    string_columns = (
        blank_to_null(name).alias(name)
        for name in schemas.CSV_LISTING.names
        if name != "image"
    )
    return listings_df.select(*string_columns, "image")
