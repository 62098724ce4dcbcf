"""Deduplication state that prevents recently processed listings from being reprocessed for a week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    posexplode_outer,
    to_date,
)

from forecourt import schemas
from forecourt.functions.numbers import parse_rounded_bigint
from forecourt.functions.text import has_value
from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import join_lookup
from forecourt.storage.warehouse import Warehouse

RETENTION_DAYS = 7


def filter_unseen_rows(sink: DataFrame, dedup_state: DataFrame) -> DataFrame:
    """Return the sink rows whose listing ID is populated and not in the dedup state."""
    return join_lookup(
        sink.filter(has_value("listing_id")),
        dedup_state.select("listing_id"),
        ["listing_id"],
        "left_anti",
    )


def summarize_suppressed_adverts(sink: DataFrame, dedup_state: DataFrame) -> DataFrame:
    """Return the row count, extraction time range and state entry for each sink listing in the dedup state."""
    by_listing = sink.filter(has_value("listing_id")).groupBy("listing_id")
    listing_stats = by_listing.agg(
        count("*").alias("held_rows"),
        F.min("extracted_date").alias("first_extracted"),
        F.max("extracted_date").alias("last_extracted"),
    )
    entries = dedup_state.selectExpr(
        "listing_id",
        "extracted_date AS remembered_date",
        "bigint(price) AS remembered_price",
    )
    return listing_stats.join(entries, "listing_id")


def get_latest_entries(
    observations: DataFrame, dedup_state: DataFrame | None = None
) -> DataFrame:
    """Return the latest entry per listing from ``observations`` (with numeric prices) and optional ``dedup_state``.

    Rows are ranked by latest date, then observations before existing entries, then latest time, then lowest price.
    """
    common_exprs = (
        "listing_id",
        "car_model",
        "bigint(price) AS price",
        "date(extracted_date) AS extracted_date",
    )
    candidates = observations.selectExpr("extracted_date AS seen_at", *common_exprs)
    if dedup_state is not None:
        candidates = candidates.unionByName(
            dedup_state.selectExpr(*common_exprs), allowMissingColumns=True
        )
    candidates = candidates.filter(has_value("listing_id"))
    latest = max_row_per_key(
        candidates, ["listing_id"], ["extracted_date", "seen_at", -col("price")]
    )
    return latest.select(*schemas.RECENT_LISTINGS.names)


def merge_and_expire_entries(
    observations: DataFrame,
    dedup_state: DataFrame,
    sink: DataFrame,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Merge with `get_latest_entries`, dropping entries at least ``retention_days`` old on the latest ``sink`` date."""
    expiry_cutoff = sink.select(
        date_sub(F.max(to_date("extracted_date")), retention_days)
    ).scalar()
    # An empty sink gives a null cutoff, so no dated entry expires.
    is_unexpired = coalesce(
        to_date("extracted_date") > expiry_cutoff, col("extracted_date").isNotNull()
    )
    return get_latest_entries(
        observations.filter(is_unexpired), dedup_state.filter(is_unexpired)
    )


def roll_memory(
    sink: DataFrame, warehouse: Warehouse, retention_days: int = RETENTION_DAYS
) -> int:
    """Upsert sink listings into the dedup state, drop expired entries and return the remaining entry count."""
    observations = sink.withColumn("price", parse_rounded_bigint("price"))
    return warehouse.recent.replace(
        merge_and_expire_entries(
            observations, warehouse.recent.read(), sink, retention_days
        )
    )


def purge_expired_entries(
    warehouse: Warehouse, today: date, retention_days: int = RETENTION_DAYS
) -> int:
    """Drop entries over ``retention_days`` old on ``today``, e.g. after missed runs. Return the remaining count."""
    age_days = datediff(lit(today.isoformat()), "extracted_date")
    return warehouse.recent.replace(
        warehouse.recent.read().filter(age_days <= retention_days)
    )


def simulate_daily_dedup(
    sink: DataFrame, dedup_state: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return ``listing_id`` and ``passed_date`` for each time the daily run would have emitted a listing.

    The daily run refreshes the state on every observation, so unlike in `replay_dedup`, a listing is
    emitted only after ``retention_days`` without an observation.
    """
    listing_days = sink.filter(has_value("listing_id")).selectExpr(
        "listing_id", "date(extracted_date) AS passed_date"
    )
    listing_days = listing_days.distinct().join(
        dedup_state.selectExpr("listing_id", "extracted_date AS remembered"),
        "listing_id",
        "left",
    )
    previous_date = lag("passed_date").over(
        Window.partitionBy("listing_id").orderBy("passed_date")
    )
    gaps = listing_days.withColumn(
        "gap", datediff("passed_date", greatest(previous_date, "remembered"))
    )
    return gaps.filter(f"gap IS NULL OR gap > {int(retention_days)}").select(
        "listing_id", "passed_date"
    )


def replay_dedup(
    sink: DataFrame,
    dedup_state: DataFrame | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the dates on which deduplication would emit each listing if the sink were loaded day by day.

    A listing is emitted if it is new, or if its last emission (initially its ``dedup_state`` entry) is more
    than ``retention_days`` old. Suppressed rows do not refresh the state. ``rows_covered`` counts the
    listing's rows from one emission to the next. Each emission depends on the previous one, so a
    listing's rows are first aggregated by calendar day and then processed in date order.
    """
    daily_counts = (
        sink.filter(has_value("listing_id"))
        .groupBy("listing_id", to_date("extracted_date").alias("day"))
        .count()
    )
    listings = daily_counts.groupBy("listing_id").agg(
        expr("sort_array(collect_list(struct(day, count))) AS seen")
    )
    if dedup_state is None:
        listings = listings.withColumn("remembered", lit(None).cast("date"))
    else:
        listings = listings.join(
            dedup_state.selectExpr("listing_id", "extracted_date AS remembered"),
            "listing_id",
            "left",
        )

    is_suppressed = f"datediff(day, nvl(try_element_at(passed, -1), remembered)) <= {int(retention_days)}"
    merge_sql = (
        f"(passed, day) -> IF({is_suppressed}, passed, array_append(passed, day))"
    )
    replayed = listings.withColumn(
        "passes",
        expr(f"aggregate(seen.day, CAST(array() AS array<date>), {merge_sql})"),
    )
    emissions = replayed.select(
        "*", posexplode_outer("passes").alias("position", "passed_date")
    )
    is_covered = (
        "entry.day >= passed_date AND nvl(entry.day < get(passes, position + 1), true)"
    )
    return emissions.filter("passed_date IS NOT NULL").selectExpr(
        "listing_id",
        "position + 1 AS pass_no",
        "passed_date",
        f"aggregate(seen, 0L, (total, entry) -> total + IF({is_covered}, entry.count, 0)) AS rows_covered",
    )
