"""Table definitions for a warehouse folder. Each table is created by the first job that writes to it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_json

from forecourt import schemas
from forecourt.storage.audit import AuditTrail
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import publish
from forecourt.storage.scratch import scratch_folder
from forecourt.storage.tables import KeyedTable, PartitionedTable

log = logging.getLogger(__name__)


class Warehouse:
    """A catalog of the tables under ``path``; nothing is read or written until a job uses them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = root = Folder(spark, path)

        self.sink = PartitionedTable(root / "daily_sink", schemas.DAILY_SINK)
        self.recent = KeyedTable(
            root / "recent_listings", schemas.RECENT_LISTINGS, ["listing_id"]
        )
        self.typed_staging = PartitionedTable(
            root / "typed_staging", schemas.TYPED_STAGING
        )
        self.staging = PartitionedTable(root / "staging_listings", schemas.STAGING)

        # Production is loaded by appending; its three keyed variants are maintained only where their jobs run.
        self.prod = PartitionedTable(root / "prod_listings", schemas.PROD)
        self.prod_by_listing = KeyedTable(
            root / "prod_by_listing", schemas.PROD, ["listing_id"]
        )
        self.prod_by_day = PartitionedTable(
            root / "prod_by_day", schemas.PROD, "dim_processing_date"
        )
        extract_keys = ["listing_id", "dim_extracted_date"]
        self.prod_by_extract = KeyedTable(
            root / "prod_by_extract", schemas.PROD_EXTRACTS, extract_keys
        )
        self.images = KeyedTable(
            root / "listing_images", schemas.LISTING_IMAGES, ["listing_id", "image_url"]
        )
        self.snapshot = root / "dashboard" / "snapshot.parquet"

        # The inputs of each staging and production batch. An entry is valid only once its batch is committed.
        self.staged_files = PartitionedTable(
            root / "staged_files", schemas.LOADED_FILES
        )
        keys_schema = schemas.layout("listing_id dim_car_model price_text").add(
            "dim_processing_date", schemas.DATE
        )
        self.prod_keys = PartitionedTable(root / "prod_keys", keys_schema)
        self.prod_sources = PartitionedTable(
            root / "prod_sources", schemas.layout("staging_batch")
        )

        purged_schema = schemas.layout(
            "listing_id last_seen cutoff", last_seen=schemas.DATE, cutoff=schemas.DATE
        )
        self.purged_listings = PartitionedTable(root / "purged_listings", purged_schema)
        self.quarantine = PartitionedTable(root / "quarantine", schemas.QUARANTINE)
        self.audit = AuditTrail(root / "audit")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, deleted when the application exits."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    @property
    def sourced_staging(self) -> PartitionedTable:
        """The staging table as used by load jobs, including the ``source_id`` of each row's source file."""
        return PartitionedTable(self.staging.folder, schemas.SOURCED_STAGING)

    def tables(self) -> dict[str, PartitionedTable | KeyedTable]:
        """Return the tables keyed by folder name."""
        members = [*vars(self).values(), self.audit.table]
        return {
            table.folder.name: table
            for table in members
            if isinstance(table, PartitionedTable | KeyedTable)
        }

    def set_aside(self, rejected_df: DataFrame, batch_id: str) -> int:
        """Quarantine rejected rows, which have a ``reason`` and, if they came from a file, a ``file_path``.

        The remaining columns are serialized as one JSON record. Returns the row count.
        """
        fields = ", ".join(
            f"`{name}`"
            for name in rejected_df.columns
            if name not in ("reason", "file_path")
        )
        file_path = (
            col("file_path") if "file_path" in rejected_df.columns else lit(None)
        )
        record = to_json(
            expr(f"struct({fields})"),
            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        )
        quarantine_df = rejected_df.select(
            "reason", file_path.alias("file_path"), record.alias("record")
        )
        row_count = self.quarantine.put(quarantine_df, batch_id)
        log.info("batch %s: %d rows quarantined", batch_id, row_count)
        return row_count

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the derived table ``name`` with ``df`` and read it back."""
        publish(df, self.folder / name)
        return self.spark.read.schema(df.schema).parquet((self.folder / name).path)
