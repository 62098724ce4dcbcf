"""Scrape jobs that parse fetched pages and write the listings to the data lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from forecourt.concurrency import run_concurrently
from forecourt.functions.times import format_date_stamp, format_timestamp
from forecourt.plans.scrape import listings, reports
from forecourt.plans.scrape.cards import SITE
from forecourt.sources.lake import Lake
from forecourt.storage.publishing import publish
from forecourt.storage.scratch import materialize

log = logging.getLogger(__name__)


def land_by_model(
    list_pages: DataFrame,
    detail_pages: DataFrame,
    lake: Lake,
    run_time: datetime,
    site: str = SITE,
) -> Sequence[str]:
    """Write one file drop per source model and crawl date that has rows, and return the drop names.

    A rerun overwrites only the drops it has rows for. Failed cards and per-page row counts are written to
    ``reports/quarantine`` and ``reports/page_yield`` in the lake.
    """
    matched_df = materialize(listings.match_cards(list_pages, detail_pages, site))
    drop_name = concat(
        "source_model", lit("_"), format_date_stamp("crawl_date"), lit(".parquet")
    )
    drop_names, *_ = run_concurrently(
        lake.spark,
        lambda: lake.land_listings(listings.build_raw_listings(matched_df), drop_name),
        lambda: store_report(
            reports.find_card_failures(matched_df), lake, "quarantine", run_time
        ),
        lambda: store_report(
            reports.count_cards_per_page(matched_df), lake, "page_yield", run_time
        ),
    )
    return drop_names


def land_by_day(
    list_pages: DataFrame, detail_pages: DataFrame, lake: Lake, site: str = SITE
) -> Sequence[str]:
    """Write one file drop per crawl date, covering all models, and return the drop names."""
    raw_df = listings.build_raw_listings(
        listings.match_cards(list_pages, detail_pages, site)
    )
    return lake.land_listings(
        raw_df, concat(lit("data_"), format_date_stamp("crawl_date"), lit(".parquet"))
    )


def land_as_csv(
    list_pages: DataFrame,
    detail_pages: DataFrame,
    lake: Lake,
    run_time: datetime,
    site: str = SITE,
) -> str:
    """Write the card-based listings as one CSV file drop and return its name."""
    return lake.land_csv(
        listings.build_card_listings(list_pages, detail_pages, site), run_time
    )


def store_report(
    report_df: DataFrame, lake: Lake, name: str, run_time: datetime
) -> DataFrame:
    """Write ``report_df`` to this run's partition of the lake table ``reports/<name>`` and read it back."""
    partition_dir = lake.root / "reports" / name / f"run={format_timestamp(run_time)}"
    row_count = publish(report_df, partition_dir)
    log.info("%s: %d rows", partition_dir.path, row_count)
    return lake.spark.read.schema(report_df.schema).parquet(partition_dir.path)
