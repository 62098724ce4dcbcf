"""Detect drops in field fill rates. Site markup changes cause missing values without failing any job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from forecourt import schemas
from forecourt.sources.lake import file_date, is_lake_file


def detect_field_drift(
    lake_df: DataFrame, lookback_days: int = 7, alert_ratio: float = 0.5
) -> DataFrame:
    """Compare each raw field's fill rate per file date with its baseline over the preceding ``lookback_days`` days.

    ``has_dropped`` is true if the fill rate is below ``alert_ratio`` times the baseline. Nulls, empty strings
    and empty arrays count as missing. Files without a date in their name are excluded.
    """
    fields = schemas.RAW_LISTING.names
    is_present = {name: f"{name} <> ''" for name in fields} | {
        "image": "size(image) > 0",
        "row_count": "true",
    }
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in is_present.items()
    )
    file_counts_df = lake_df.filter(is_lake_file()).groupBy("file_path").agg(*counts)

    unpivoted_df = file_counts_df.unpivot(
        ["file_path", "row_count"], fields, "field", "filled"
    )
    daily_df = unpivoted_df.groupBy(file_date().alias("file_date"), "field").agg(
        F.sum("row_count").alias("row_count"), F.sum("filled").alias("filled")
    )
    lookback_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("file_date"))
        .rangeBetween(-lookback_days, -1)
    )
    fill_rates = {
        "share": expr("filled / row_count"),
        "usual_share": F.sum("filled").over(lookback_window)
        / F.sum("row_count").over(lookback_window),
    }
    has_dropped = (col("share") < alert_ratio * col("usual_share")).eqNullSafe(True)
    return (
        daily_df.withColumns(fill_rates)
        .filter("file_date IS NOT NULL")
        .withColumn("has_dropped", has_dropped)
    )
