"""Scrape queries over a dataset directory. Jobs write to a temporary lake and return the stored output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, substring_index

from forecourt import schemas
from forecourt.plans.scrape import crawl, jobs, reports
from forecourt.plans.scrape.cards import CARD_ATTRIBUTES, extract_cards
from forecourt.plans.scrape.details import extract_page_listings
from forecourt.sources.datasets import read_documents, read_table
from forecourt.sources.lake import Lake, file_date, file_name


def expand_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the saved searches into list page URLs, each tagged with its source model."""
    return crawl.expand_planned_pages(read_table(spark, data_dir, "search_sources"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and fetched pages per search and crawl date."""
    return crawl.compute_crawl_coverage(
        read_table(spark, data_dir, "search_sources"),
        read_table(spark, data_dir, "list_pages"),
    )


def parse_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed car data, or the failure reason, for each fetched detail page."""
    return extract_page_listings(read_documents(spark, data_dir, "detail_pages")).drop(
        "fetched_at"
    )


def parse_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card from the fetched list pages, with its attributes and the price and URL in its message."""
    cards_df = extract_cards(read_documents(spark, data_dir, "list_pages"))
    return cards_df.select(
        "page_id", "card_no", "source_model", *CARD_ATTRIBUTES, "price", "url"
    )


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards found and the rows extracted for each fetched list page."""
    return reports.count_cards_per_page(
        reports.get_card_fetch_status(*_read_pages_and_fetches(spark, data_dir))
    )


def detail_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail pages to retry, with the number of cards each would recover."""
    return reports.find_missing_pages(*_read_pages_and_fetches(spark, data_dir))


def card_detail_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose price differs from the price on their detail page."""
    return reports.find_price_mismatches(*_read_pages(spark, data_dir))


def scrape_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cards that were dropped or are missing detail fields, with the failure reason."""
    failures_df = reports.find_card_failures(
        reports.get_card_outcomes(*_read_pages(spark, data_dir))
    )
    return jobs.store_report(
        failures_df, Lake.temporary(spark), "quarantine", datetime.now()
    )


def scrape_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped listings as Parquet per model and crawl date, and read them back."""
    lake = Lake.temporary(spark)
    jobs.land_by_model(*_read_pages(spark, data_dir), lake, datetime.now())
    source_model = substring_index(file_name(), "_", 1).alias("source_model")
    return lake.read_listings().select(
        source_model, file_date().alias("crawl_date"), *schemas.RAW_LISTING.names
    )


def scrape_to_daily_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one Parquet file drop per crawl date, covering all models, and return summary counts for each."""
    lake = Lake.temporary(spark)
    jobs.land_by_day(*_read_pages(spark, data_dir), lake)
    grouped_by_file = lake.read_listings().groupBy("file_path")
    counts_df = grouped_by_file.agg(
        count("*").alias("row_count"),
        count_distinct("listing_id").alias("listings"),
        count("installment").alias("with_installment"),
    )
    return counts_df.select(
        file_date().alias("crawl_date"),
        file_name().alias("drop_name"),
        "row_count",
        "listings",
        "with_installment",
    )


def scrape_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the card-based listings as a CSV file drop and read it back."""
    lake = Lake.temporary(spark)
    return lake.read_csv(
        jobs.land_as_csv(*_read_pages(spark, data_dir), lake, datetime.now())
    )


def raw_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake's raw listings as JSON and read them back."""
    lake = Lake.temporary(spark)
    return lake.read_json(
        lake.land_json(read_table(spark, data_dir, "lake_listings"), datetime.now())
    )


def _read_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the dataset's list pages and detail pages."""
    return read_documents(spark, data_dir, "list_pages"), read_documents(
        spark, data_dir, "detail_pages"
    )


def _read_pages_and_fetches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir, "list_pages"), read_table(
        spark, data_dir, "detail_pages"
    )
