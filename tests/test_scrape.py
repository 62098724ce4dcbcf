"""Tests for the scrape queries, checked against Python's HTML and JSON parsers, and the jobs that write to the lake."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

from forecourt import schemas
from forecourt.plans.scrape import jobs, queries
from forecourt.plans.scrape.cards import SITE, extract_cards
from tests import by_hand
from tests.support import assert_same_rows, create_df, read_table_rows, values

RUN_TIME = datetime(2025, 3, 16, 1, 2, 3)
CAR = {
    "mileageFromOdometer": {},
    "offers": {"seller": {"homeLocation": {"address": {"addressRegion": "Torvana"}}}},
}


def test_parse_result_pages_extracts_cards(spark, dataset):
    expected = [
        card.place | {"source_model": card.source_model} | card.fields()
        for card in by_hand.cards(dataset)
    ]
    assert_same_rows(queries.parse_result_pages(spark, dataset), expected)


def test_parse_detail_pages_returns_car_fields_or_failure_reason(spark, dataset):
    expected = [
        {
            "fetch_id": detail.fetch["fetch_id"],
            "url": detail.fetch["url"],
            "outcome": detail.outcome,
        }
        | detail.fields()
        for detail in by_hand.details(dataset)
    ]
    assert_same_rows(queries.parse_detail_pages(spark, dataset), expected)


def test_scrape_to_lake_returns_one_row_per_card_with_detail_page(spark, dataset):
    expected = [
        card.detail.fields()
        | {name: card.fields()[name] for name in ("listing_id", "installment")}
        | {name: card.fields()[name] or "" for name in ("variant", "transmission")}
        | {
            "source_model": card.source_model,
            "crawl_date": card.page["fetched_at"].date(),
        }
        | {"url": card.link if card.outcome == "ok" else None}
        for card in by_hand.cards(dataset)
        if card.is_kept
    ]
    assert_same_rows(queries.scrape_to_lake(spark, dataset), expected)


def test_daily_files_contain_rows_for_all_models(spark, dataset):
    rows_by_date = defaultdict(list)
    for card in by_hand.cards(dataset):
        if card.is_kept:
            rows_by_date[card.page["fetched_at"].date()].append(card.fields())
    expected = [
        {
            "crawl_date": crawl_date,
            "drop_name": f"data_{crawl_date:%Y%m%d}.parquet",
            "row_count": len(rows),
            "listings": len({row["listing_id"] for row in rows} - {None}),
            "with_installment": sum(row["installment"] is not None for row in rows),
        }
        for crawl_date, rows in rows_by_date.items()
    ]
    assert_same_rows(queries.scrape_to_daily_file(spark, dataset), expected)


def test_card_listings_round_trip_through_csv(spark, dataset):
    expected = []
    for card in by_hand.cards(dataset):
        detail = card.detail
        is_usable = (
            detail
            and isinstance(detail.at(*by_hand.ADDRESS_PATH), dict)
            and "image" in detail.car
        )
        json_paths = {
            name: by_hand.PAGE_FIELDS[name] for name in ("location", "state", "image")
        }
        detail_fields = {
            name: detail.at(*path) if is_usable else None
            for name, path in json_paths.items()
        }
        if card.outcome != "no_page":
            expected.append(
                {
                    name: None if value == "" else value
                    for name, value in (card.fields() | detail_fields).items()
                }
            )
    assert_same_rows(queries.scrape_to_csv(spark, dataset), expected)


def test_quarantine_lists_all_cards_with_errors(spark, dataset):
    expected = [
        card.place
        | {"listing_id": card.fields()["listing_id"], "url": card.link}
        | {"reason": card.outcome, "dropped": not card.is_kept}
        for card in by_hand.cards(dataset)
        if card.outcome != "ok"
    ]
    assert_same_rows(queries.scrape_quarantine(spark, dataset), expected)


def test_page_yield_counts_every_page(spark, dataset):
    stats_by_page = {
        page["page_id"]: {
            "page_id": page["page_id"],
            "url": page["url"],
            "fetch_failed": page["html"] is None,
        }
        | dict.fromkeys(("cards", "linked", "extracted"), 0)
        for page in read_table_rows(dataset, "list_pages")
    }
    for card in by_hand.cards(dataset):
        counts = stats_by_page[card.page["page_id"]]
        counts["cards"] += 1
        counts["linked"] += card.link is not None
        counts["extracted"] += card.is_kept
    assert_same_rows(queries.page_yield(spark, dataset), list(stats_by_page.values()))


def test_retry_queue_lists_urls_without_detail_page(spark, dataset):
    unmatched_counts = Counter(
        (card.page["fetched_at"].date(), card.link, card.detail is not None)
        for card in by_hand.cards(dataset)
        if card.outcome == "no_page"
    )
    expected = [
        dict(zip(("crawl_date", "url", "was_tried"), key), cards=card_count)
        for key, card_count in unmatched_counts.items()
    ]
    assert_same_rows(queries.detail_retry_queue(spark, dataset), expected)


def test_price_mismatch_requires_both_prices(spark, dataset):
    expected = []
    for card in by_hand.cards(dataset):
        card_price = by_hand.parse_amount(card.price)
        detail_price = card.detail and by_hand.parse_amount(
            card.detail.at("offers", "price")
        )
        if None not in (card_price, detail_price) and card_price != detail_price:
            prices = {
                "card_price": card_price,
                "detail_price": detail_price,
                "difference": card_price - detail_price,
            }
            expected.append(
                card.place
                | {"url": card.link, "fetch_id": card.detail.fetch["fetch_id"]}
                | prices
            )
    assert_same_rows(queries.card_detail_price_mismatch(spark, dataset), expected)


def create_crawl_pages(spark, *cards):
    """Build synthetic list and detail page DataFrames from (model, day in March, listing ID) tuples.

    The listing ID ``lost`` simulates a failed fetch: its detail page has null HTML.
    """
    list_pages, detail_pages = [], []
    for index, (model, day, listing_id) in enumerate(cards):
        link = f"{SITE}/cars/{listing_id}"
        fetched_at = datetime(2025, 3, day)
        card_html = f'<article class="js--listing" data-listing-id="{listing_id}" data-default-line-text="{link}">'
        list_pages.append(
            {
                "page_id": index,
                "url": f"{SITE}/{model}",
                "fetched_at": fetched_at,
                "html": card_html,
            }
        )
        detail_html = (
            None
            if listing_id == "lost"
            else f'<script type="application/ld+json">{json.dumps([CAR])}</script>'
        )
        detail_pages.append(
            {
                "fetch_id": index,
                "url": link,
                "fetched_at": fetched_at,
                "html": detail_html,
            }
        )
    return create_df(spark, schemas.LIST_PAGES, list_pages), create_df(
        spark, schemas.DETAIL_PAGES, detail_pages
    )


def test_rerun_overwrites_only_model_date_files_with_new_rows(spark, lake):
    jobs.land_by_model(
        *create_crawl_pages(
            spark, ("myvi", 15, "a"), ("myvi", 16, "b"), ("city", 16, "c")
        ),
        lake,
        RUN_TIME,
    )
    rerun_pages = create_crawl_pages(
        spark, ("myvi", 16, "d"), ("city", 16, "lost"), ("vios", 16, "lost")
    )
    file_names = jobs.land_by_model(*rerun_pages, lake, RUN_TIME)

    assert file_names == ["myvi_20250316.parquet"]
    assert values(lake.read_listings(), "file_path", "listing_id") == [
        ("raw/listings/city_20250316.parquet", "c"),
        ("raw/listings/myvi_20250315.parquet", "a"),
        ("raw/listings/myvi_20250316.parquet", "d"),
    ]
    assert (
        values(spark.read.parquet(f"{lake.root.path}/reports/quarantine"), "reason")
        == ["no_page"] * 2
    )
    assert values(
        spark.read.parquet(f"{lake.root.path}/reports/page_yield"), "extracted"
    ) == [0, 0, 1]


def test_rerun_overwrites_daily_file(spark, lake):
    jobs.land_by_day(
        *create_crawl_pages(spark, ("myvi", 15, "a"), ("city", 16, "b")), lake
    )
    jobs.land_by_day(*create_crawl_pages(spark, ("vios", 16, "c")), lake)
    assert lake.drops.names() == ["data_20250315.parquet", "data_20250316.parquet"]
    assert values(lake.read_listings(), "listing_id") == ["a", "c"]


def test_csv_file_is_named_by_run_time_and_overwritten_on_rerun(spark, lake):
    jobs.land_as_csv(*create_crawl_pages(spark, ("myvi", 15, "a")), lake, RUN_TIME)
    file_name = jobs.land_as_csv(
        *create_crawl_pages(spark, ("myvi", 15, "b")), lake, RUN_TIME
    )
    assert file_name == "data_20250316010203.csv"
    assert values(lake.read_csv(file_name), "listing_id") == ["b"]


def test_json_dump_leaves_non_ascii_text_unescaped(spark, lake):
    file_name = lake.land_json(
        create_df(spark, schemas.RAW_LISTING, [{"title": "Sarvéa 二手 🚗"}]), RUN_TIME
    )
    assert file_name == "data_20250316010203.json"
    assert "Sarvéa 二手 🚗" in "".join(
        part.read_text("utf-8")
        for part in Path(lake.drops.path, file_name).glob("part-*")
    )


def test_extract_cards_supports_custom_site(spark):
    html = '<article class="js--listing" data-default-line-text="See https://cars.example/used/1.">'
    pages_df = create_df(spark, schemas.LIST_PAGES, [{"html": html}])
    assert values(extract_cards(pages_df, site="https://cars.example"), "url") == [
        "https://cars.example/used/1"
    ]
