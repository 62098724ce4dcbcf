"""Lake file inventory and detection of late or missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower, when

from forecourt.functions.text import CRAWLED_MODELS
from forecourt.sources.lake import file_date, file_model, file_name, is_lake_file


def build_file_inventory(lake_df: DataFrame) -> DataFrame:
    """Return one row per loadable file with the model and date from its name, its landing time and row count."""
    return _files(lake_df).drop("first_landed")


def classify_arrivals(lake_df: DataFrame) -> DataFrame:
    """Classify each crawled model and day in the file date range as ``missing``, ``late`` or ``on_time``."""
    is_crawl_file = lower(file_name()).rlike(
        rf"\A(?:{'|'.join(CRAWLED_MODELS)})_[0-9]{{8}}"
    )
    files_df = _files(lake_df).withColumn(
        "file_date", when(is_crawl_file, col("file_date"))
    )
    landed_df = files_df.groupBy("file_model", "file_date").agg(
        count("*").alias("files"),
        F.sum("row_count").alias("row_count"),
        F.min("first_landed").alias("first_landed"),
    )
    date_spine_df = files_df.selectExpr(
        "explode(sequence(min(file_date), max(file_date))) AS file_date"
    )
    expected_df = date_spine_df.withColumn(
        "file_model", explode(lit(list(CRAWLED_MODELS)))
    )
    return expected_df.join(landed_df, ["file_model", "file_date"], "left").selectExpr(
        "file_model",
        "file_date",
        "nvl(files, 0) AS files",
        "nvl(row_count, 0) AS row_count",
        "first_landed",
        "IF(first_landed IS NULL, 'missing', IF(date(first_landed) > file_date, 'late', 'on_time')) AS verdict",
    )


def _files(lake_df: DataFrame) -> DataFrame:
    grouped_by_file = lake_df.filter(is_lake_file()).groupBy("file_path")
    file_stats_df = grouped_by_file.agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("landed_at"),
        count("*").alias("row_count"),
        count("state").alias("with_state"),
    )
    filename_cols = (file_model().alias("file_model"), file_date().alias("file_date"))
    return file_stats_df.select(
        "file_path",
        *filename_cols,
        "first_landed",
        "landed_at",
        "row_count",
        "with_state",
    )
