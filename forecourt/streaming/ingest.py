"""Streaming ingestion of lake files into staging."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forecourt import schemas
from forecourt.plans.loading.ledger import Arrivals, find_arrivals, lake_arrivals
from forecourt.plans.loading.staging import (
    IS_ACCEPTED,
    IS_DROPPED,
    IS_REFUSED,
    append_fitted,
    fit_lake_rows,
    loaded_files,
)
from forecourt.sources.lake import Lake, is_lake_file
from forecourt.storage.tables import PartitionedTable
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.runner import StreamJob

_BATCH_PREFIX = "stream-"
_COUNT_CONDITIONS = {
    "rows_read": "true",
    "dropped": IS_DROPPED,
    "refused": IS_REFUSED,
    "loaded": IS_ACCEPTED,
}


class LakeIngest(StreamJob):
    """Appends each micro-batch of lake rows to staging with a UTC timestamp, and records row counts per file.

    It shares its file ledger with the batch load, so each skips what the other has loaded, and a
    redelivered drop replaces its earlier rows. The input is either a stream of table rows or a real
    lake's `Lake.stream_files`, in which case the files are read with their stored column types.
    """

    name = "lake_ingest"
    reads = ("lake_listings",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        long_columns = ["source_id", *_COUNT_CONDITIONS]
        schema = schemas.layout(
            " ".join(["file_path", *long_columns]),
            **dict.fromkeys(long_columns, schemas.LONG),
        )
        self.tallies = PartitionedTable(warehouse.folder / self.name, schema)

    def prepare(self, lake_df: DataFrame) -> DataFrame:
        return lake_df.filter(is_lake_file())

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_id = f"{_BATCH_PREFIX}{batch_no:010d}"
        if batch_id in self.warehouse.staging.partitions():
            return
        # With a table source, one drop can span many micro-batches; the checkpoint tracks those instead of the ledger.
        ledger_df = loaded_files(self.warehouse).filter(
            f"part IS NOT NULL OR batch_id NOT LIKE '{_BATCH_PREFIX}%'"
        )
        if arrivals := _find_batch_arrivals(batch_df, ledger_df):
            conformed_df = fit_lake_rows(arrivals.rows, datetime.now(timezone.utc))
            count_exprs = (
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
            counts_df = conformed_df.groupBy("file_path", "source_id").agg(*count_exprs)
            append_fitted(
                conformed_df,
                arrivals,
                self.warehouse,
                batch_id,
                after=[lambda: self.tallies.put(counts_df, batch_id)],
            )

    def result(self) -> DataFrame:
        """Return the counts of rows read, dropped, rejected and loaded for the latest delivery of each drop."""
        committed_df = self.tallies.read(
            self.warehouse.staging.partitions(), labelled=True
        )
        current_df = committed_df.join(
            loaded_files(self.warehouse), ["batch_id", "source_id"], "left_semi"
        )
        return current_df.groupBy("file_path").agg(
            *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
        )


def _find_batch_arrivals(batch_df: DataFrame, ledger_df: DataFrame) -> Arrivals | None:
    if "lake_root" not in batch_df.columns:
        return lake_arrivals(batch_df, ledger_df)
    row = batch_df.select("lake_root").first()
    return (
        find_arrivals(
            batch_df,
            Lake(batch_df.sparkSession, row.lake_root).read_listings,
            ledger_df,
        )
        if row
        else None
    )
