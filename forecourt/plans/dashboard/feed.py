"""Front-end feed: one JSON document per advert, with its latest values and all of its image URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, sort_array
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.operators.columns import cast_decimals_to_bigint
from forecourt.operators.selection import max_row_per_key
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import resolve_published_folder, publish

DOCUMENT_SCHEMA = StructType(
    [field for field in schemas.PROD if field.name != "image"]
).add("images", schemas.STRING_ARRAY)


def build_advert_documents(prod_df: DataFrame, images_df: DataFrame) -> DataFrame:
    """Return the latest row per advert, breaking ties by lowest price, with its sorted distinct image URLs."""
    adverts_df = (
        cast_decimals_to_bigint(prod_df).filter("listing_id IS NOT NULL").drop("image")
    )
    latest_df = max_row_per_key(
        adverts_df, ["listing_id"], ["dim_processing_date", -col("fct_price")]
    )
    image_urls_df = images_df.groupBy("listing_id").agg(
        sort_array(collect_set("image_url")).alias("images")
    )
    return latest_df.join(image_urls_df, "listing_id", "left").withColumn(
        "images", expr("nvl(images, array())")
    )


def write_feed(prod_df: DataFrame, images_df: DataFrame, path: str) -> int:
    """Publish the documents as JSON Lines, replacing the previous feed, and return the document count."""
    return publish(
        build_advert_documents(prod_df, images_df),
        Folder(prod_df.sparkSession, path),
        "json",
        ignoreNullFields=False,
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the most recently published feed at ``path``."""
    return cast_decimals_to_bigint(
        spark.read.json(
            resolve_published_folder(Folder(spark, path)).path,
            DOCUMENT_SCHEMA,
            mode="FAILFAST",
        )
    )
