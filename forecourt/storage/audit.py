"""Audit table that tracks run status, with one row per batch and job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.operators.columns import create_literal_df, cast_decimals_to_bigint
from forecourt.storage.folders import Folder
from forecourt.storage.tables import KeyedTable

log = logging.getLogger(__name__)


class AuditTrail:
    """Records each job as Pending, then Success or Failed, so that a restart can resume unfinished work."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, schemas.AUDIT, ["batch_id", "job_name"])

    def read(self) -> DataFrame:
        return cast_decimals_to_bigint(self.table.read())

    def finished_batches(self, job_name: str, batch_ids: Sequence[str]) -> set[str]:
        """Return the ``batch_ids`` for which the job has succeeded."""
        return self._successes(
            "batch_id", (col("job_name") == job_name) & col("batch_id").isin(*batch_ids)
        )

    def open_batches(self, job_name: str, batch_ids: Sequence[str]) -> list[str]:
        """Return the sorted ``batch_ids`` for which the job has not yet succeeded."""
        return (
            sorted(set(batch_ids) - self.finished_batches(job_name, batch_ids))
            if batch_ids
            else []
        )

    def finished_jobs(self, batch_id: str, job_names: Sequence[str]) -> set[str]:
        """Return the ``job_names`` that have succeeded for the batch."""
        return self._successes(
            "job_name", (col("batch_id") == batch_id) & col("job_name").isin(*job_names)
        )

    @contextmanager
    def tracking(self, job_name: str, *batch_ids: str) -> Iterator[dict[str, int]]:
        """Track the status of a ``with`` block. The caller sets each batch's row count in the yielded dict."""
        self._record(
            [(batch_id, job_name, schemas.PENDING, None) for batch_id in batch_ids]
        )
        row_counts = dict.fromkeys(batch_ids, 0)
        with self._noting_failure(job_name, batch_ids):
            yield row_counts
        self._record(
            [
                (batch_id, job_name, schemas.SUCCESS, row_counts[batch_id])
                for batch_id in batch_ids
            ]
        )

    def run_stages(
        self, batch_id: str, stages: Mapping[str, Callable[[], int]]
    ) -> None:
        """Run the batch's stages in order, skipping any that already succeeded. Each stage returns its row count."""
        completed_stages = self.finished_jobs(batch_id, list(stages))
        remaining_stages = [name for name in stages if name not in completed_stages]
        pending_entries = [
            (batch_id, name, schemas.PENDING, None) for name in remaining_stages
        ]
        self._record(pending_entries[:1])
        for next_index, name in enumerate(remaining_stages, start=1):
            with self._noting_failure(name, [batch_id]):
                row_count = stages[name]()
            log.info("batch %s: %s wrote %d rows", batch_id, name, row_count)
            self._record(
                [
                    (batch_id, name, schemas.SUCCESS, row_count),
                    *pending_entries[next_index : next_index + 1],
                ]
            )

    @contextmanager
    def _noting_failure(
        self, job_name: str, batch_ids: Sequence[str]
    ) -> Iterator[None]:
        try:
            yield
        except Exception:
            self._record(
                [(batch_id, job_name, schemas.FAILED, None) for batch_id in batch_ids]
            )
            raise

    def _successes(self, column: str, condition: Column) -> set[str]:
        if not self.table.exists():
            return set()
        succeeded_df = self.table.read().filter(
            condition & (col("status") == schemas.SUCCESS)
        )
        return {row[column] for row in succeeded_df.select(column).collect()}

    def _record(self, entries: Sequence[tuple[str, str, str, int | None]]) -> None:
        if entries:
            now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
            rows = [
                (batch_id, job_name, now, status, row_count)
                for batch_id, job_name, status, row_count in entries
            ]
            self.table.upsert(
                create_literal_df(self.table.folder.spark, schemas.AUDIT, rows)
            )
