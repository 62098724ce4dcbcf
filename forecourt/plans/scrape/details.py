"""Parse structured car data (JSON-LD) from listing detail pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    schema_of_variant,
    size,
    to_date,
    when,
)

from forecourt.functions.html import extract_first_script
from forecourt.functions.json_text import (
    is_valid_json,
    parse_json_array,
    preserve_number_literals,
)
from forecourt.functions.text import bind_once
from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import adaptive_join

_CAR_SCHEMA = """
    model string, name string, vehicleModelDate string, color string, image array<string>,
    mileageFromOdometer struct<value string>,
    offers struct<
        price string,
        seller struct<
            `@type` string,
            homeLocation struct<address struct<addressLocality string, addressRegion string>>>>
"""
ADDRESS_PATH = "car.offers.seller.homeLocation.address"
FETCH_COLUMNS = ("fetch_id", "url", "fetched_at")

# Maps each listing field from the detail page to its column path in the `parse_detail_pages` output.
PAGE_FIELDS = {
    "model": "car.model",
    "title": "car.name",
    "year": "car.vehicleModelDate",
    "color": "car.color",
    "mileage": "car.mileageFromOdometer.value",
    "price": "car.offers.price",
    "seller": "car.offers.seller.`@type`",
    "location": f"{ADDRESS_PATH}.addressLocality",
    "state": f"{ADDRESS_PATH}.addressRegion",
    "image": "photos",
}


def parse_detail_pages(detail_pages_df: DataFrame) -> DataFrame:
    """Parse each fetched page, returning its data (even if incomplete) and the parse ``outcome``.

    The car is the first array element in the page's first JSON-LD script. ``car_json`` is its JSON string,
    ``car`` the parsed struct, and ``photos`` its image URLs, with a single string wrapped in an array.
    """
    script = col("script")
    elements = col("elements")
    # Read from the raw script, because `preserve_number_literals` can convert a number to a string.
    image = from_json(get(parse_json_array(script, "string"), 0), "image variant")[
        "image"
    ]
    single_image_array = bind_once(image, _wrap_string_in_array)
    outcome = (
        when(col("html").isNull(), "no_page")
        .when(script == "", "no_script")
        .when(elements.isNull() & ~is_valid_json(script), "bad_json")
        .when(elements.isNull() | (size(elements) == 0), "not_a_list")
        .when(
            expr(f"car.mileageFromOdometer IS NULL OR {ADDRESS_PATH} IS NULL"),
            "missing_parent",
        )
        .otherwise("ok")
    )
    return (
        detail_pages_df.withColumn(
            "script", extract_first_script("html", "application/ld+json")
        )
        .withColumn(
            "elements", parse_json_array(preserve_number_literals(script), "string")
        )
        .withColumn("car_json", when(script.rlike(r"\A\s*+\[\s*+\{"), get(elements, 0)))
        .withColumn("car", from_json("car_json", _CAR_SCHEMA))
        .select(
            *FETCH_COLUMNS,
            outcome.alias("outcome"),
            "car_json",
            "car",
            coalesce(
                "car.image", when(col("car_json").isNotNull(), single_image_array)
            ).alias("photos"),
        )
    )


def extract_page_listings(detail_pages_df: DataFrame) -> DataFrame:
    """Return each fetch with its ``outcome`` and the `PAGE_FIELDS`, which are null unless the outcome is ``ok``."""
    field_exprs = (
        f"IF(outcome = 'ok', {source}, NULL) AS {name}"
        for name, source in PAGE_FIELDS.items()
    )
    return parse_detail_pages(detail_pages_df).selectExpr(
        *FETCH_COLUMNS, "outcome", *field_exprs
    )


def join_details(cards_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Join each card to the latest fetch of its URL on the same crawl date.

    ``outcome`` is ``no_link`` for a card without a URL and ``no_page`` if there is no matching fetch.
    The pinned listing's URL is a hot key on both sides, so fetches are deduplicated per URL and day before the join.
    """
    fetches_df = details_df.withColumn("crawl_date", to_date("fetched_at"))
    latest_df = max_row_per_key(
        fetches_df, ["url", "crawl_date"], ["fetched_at", "fetch_id"]
    ).drop("fetched_at")
    joined_df = adaptive_join(cards_df, latest_df, ["url", "crawl_date"])
    return joined_df.withColumn(
        "outcome", expr("IF(url IS NULL, 'no_link', nvl(outcome, 'no_page'))")
    )


def _wrap_string_in_array(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", array(value.cast("string")))
