"""Expand saved searches into planned result pages and measure crawl coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    lit,
    replace,
    sequence,
    to_date,
    when,
)

from forecourt.functions.text import model_from_search_url

PAGE_PARAMETER = "page_number="
PLACEHOLDER = f"{PAGE_PARAMETER}X"


def expand_planned_pages(searches_df: DataFrame) -> DataFrame:
    """Return one row per search and page number in its range, with the page URL and the searched model."""
    return _explode_page_ranges(searches_df).filter("page_number IS NOT NULL")


def compute_crawl_coverage(
    searches_df: DataFrame, list_pages_df: DataFrame
) -> DataFrame:
    """Count fetches and planned, landed and missing pages per search and crawl date, with the first missing page."""
    fetches_df = list_pages_df.withColumn("crawl_date", to_date("fetched_at"))
    crawl_dates = fetches_df.agg(collect_set("crawl_date")).scalar()
    # A search without pages keeps one row with a null URL, so that it is reported with zero counts.
    planned_df = _explode_page_ranges(searches_df).withColumn("days", crawl_dates)
    planned_df = planned_df.selectExpr(
        "source_id",
        "explode(days) AS crawl_date",
        "url",
        "page_number",
        "true AS is_saved",
    )
    fetch_status_df = fetches_df.selectExpr(
        "source_id", "crawl_date", "url", "html IS NOT NULL AS succeeded"
    )

    per_url_df = (
        planned_df.unionByName(fetch_status_df, allowMissingColumns=True)
        .groupBy("source_id", "crawl_date", "url")
        .agg(
            expr("max(is_saved) AS is_saved"),
            expr("min(page_number) AS page_number"),
            expr("count(succeeded) AS fetches"),
            expr("count_if(succeeded) > 0 AS has_landed"),
        )
    )
    per_search_df = per_url_df.groupBy("source_id", "crawl_date").agg(
        expr("max(is_saved) AS is_saved"),
        expr("int(count(page_number)) AS planned"),
        expr("sum(fetches) AS fetches"),
        expr("int(count(page_number) FILTER (WHERE has_landed)) AS landed"),
        expr("int(count(page_number) FILTER (WHERE NOT has_landed)) AS missing"),
        expr("min(page_number) FILTER (WHERE NOT has_landed) AS first_missing"),
    )
    return per_search_df.filter("is_saved").drop("is_saved")


def _explode_page_ranges(searches_df: DataFrame) -> DataFrame:
    page_numbers = when(
        col("first_page") <= col("last_page"), sequence("first_page", "last_page")
    )
    page_param = concat(lit(PAGE_PARAMETER), col("page_number").cast("string"))
    return searches_df.withColumn("page_number", explode_outer(page_numbers)).select(
        "source_id",
        "page_number",
        replace("url_template", lit(PLACEHOLDER), page_param).alias("url"),
        model_from_search_url("url_template").alias("source_model"),
    )
