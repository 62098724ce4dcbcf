"""Compare dealer and private seller prices. Seller type is only available in the lake; downstream loads drop it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, log, lower

from forecourt.functions.numbers import parse_year, parse_positive_amount
from forecourt.sources.lake import is_lake_file


def compute_seller_price_levels(lake_rows: DataFrame) -> DataFrame:
    """Compute price levels per model and seller type, relative to the same model and year; 1.05 means 5% higher.

    Prices are compared by geometric mean. A listing counts once per stated year, at its lowest asking price.
    """
    observations = lake_rows.filter(is_lake_file()).select(
        "listing_id",
        "seller",
        lower("model").alias("car_model"),
        parse_year("year").alias("year"),
        parse_positive_amount("price").alias("price"),
    )
    group_cols = ["car_model", "year", "seller"]
    listing_prices = (
        observations.groupBy(*group_cols, "listing_id")
        .agg(log(F.min("price")).alias("log_price"))
        .dropna()
    )
    group_stats = listing_prices.groupBy(*group_cols).agg(
        count("*").alias("adverts"), F.sum("log_price").alias("log_total")
    )
    peer_window = Window.partitionBy("car_model", "year")
    stats_with_peer_mean = group_stats.withColumn(
        "peer_mean",
        F.sum("log_total").over(peer_window) / F.sum("adverts").over(peer_window),
    )
    return stats_with_peer_mean.groupBy("car_model", "seller").agg(
        expr("sum(adverts) AS adverts"),
        expr("exp(sum(log_total - adverts * peer_mean) / sum(adverts)) AS price_level"),
    )
