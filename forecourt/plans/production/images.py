"""The image table: one row per listing and URL, with ``listing_id`` as a logical foreign key to production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, expr

from forecourt import schemas
from forecourt.functions.images import parse_staged_links
from forecourt.operators.rules import Rule, column_rules, first_broken
from forecourt.operators.skew import join_lookup
from forecourt.plans.production.purge import exclude_purged_rows
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

_IMAGE_KEY = ["listing_id", "image_url"]
_RULES = [
    Rule("image", "readable", "is_unreadable"),
    Rule("image_url", "not_empty", "image_url = ''"),
    *column_rules(["listing_id"], {"image_url": schemas.IMAGE_URL_LENGTH}),
]


def extract_image_pairs(staging: DataFrame) -> DataFrame:
    """Return the distinct (listing, URL) pairs in staging, with a rejection ``reason`` for invalid ones.

    An unparseable URL list is kept as the ``image_url`` so that it can be quarantined with the invalid URLs.
    """
    # Every observation of a listing repeats its URL list, so deduplicate before parsing.
    url_lists = (
        staging.filter("image IS NOT NULL").select("listing_id", "image").distinct()
    )
    urls = url_lists.withColumn("links", parse_staged_links("image")).selectExpr(
        "listing_id",
        "links IS NULL AS is_unreadable",
        "explode(nvl(links, array(image))) AS image_url",
    )
    pairs = urls.groupBy(*_IMAGE_KEY).agg(every("is_unreadable").alias("is_unreadable"))
    return pairs.select(*_IMAGE_KEY, first_broken(_RULES).alias("reason"))


def load_images(staging: DataFrame, warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Insert new (listing, URL) pairs into the image table, quarantine invalid ones, and return the inserted rows.

    A purged listing's images are reloaded only if the listing is observed again.
    """
    pairs = extract_image_pairs(
        exclude_purged_rows(staging, "processing_date", warehouse)
    )
    new_pairs = materialize(
        pairs.join(warehouse.images.read(), _IMAGE_KEY, "left_anti")
    )
    warehouse.set_aside(new_pairs.filter("reason IS NOT NULL"), f"images-{batch_id}")
    valid_pairs = new_pairs.filter("reason IS NULL").select(*_IMAGE_KEY)
    warehouse.images.upsert(valid_pairs)
    return valid_pairs


def find_orphan_images(images: DataFrame, prod: DataFrame) -> DataFrame:
    """Return image rows whose listing is missing from production, flagging URLs shared with a live listing."""
    live_ids = prod.selectExpr("listing_id", "true AS is_live").distinct()
    flagged = join_lookup(images, live_ids, ["listing_id"])
    is_mixed = expr("count(is_live) BETWEEN 1 AND count(*) - 1 AS is_mixed")
    shared_urls = flagged.groupBy("image_url").agg(is_mixed).filter("is_mixed")
    orphans = join_lookup(
        flagged.filter("is_live IS NULL").select(*_IMAGE_KEY),
        shared_urls,
        ["image_url"],
        costly_rows=True,
    )
    return orphans.selectExpr(*_IMAGE_KEY, "is_mixed IS NOT NULL AS shared_with_live")
