"""Warehouse table types: partitioned tables, written by partition, and keyed tables, with one row per key."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from forecourt import schemas
from forecourt.concurrency import Action
from forecourt.operators.columns import conform_to_schema, create_empty_df
from forecourt.operators.selection import max_row_per_key
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import (
    rebalance_by,
    publish,
    publish_partitions,
    list_published,
    retire,
    delete_rows,
)

_INITIAL_BATCH = "initial"


class PartitionedTable:
    """A plain partitioned Parquet table in which each partition is published atomically.

    When partitioned by batch (the default), it is an append-only table in which a retried batch
    overwrites its earlier attempt. The partition column is a string unless ``schema`` declares it.
    """

    def __init__(self, folder: Folder, schema: StructType, column: str = "batch_id"):
        self.folder = folder
        self.schema = schema
        self.column = column
        self._stored = [field for field in schema if field.name != column]
        self._labelled = (
            schema
            if column in schema.names
            else StructType([*schema, *schemas.layout(column)])
        )
        self._adopted: dict[str, DataFrame] = {}

    def start_from(self, df: DataFrame, partition: str = _INITIAL_BATCH) -> None:
        """Register ``df`` as a partition without copying it, until a partition of that name is written."""
        self._adopted[partition] = conform_to_schema(
            df.withColumn(self.column, lit(partition)), self._labelled
        )

    def fill(self, df: DataFrame) -> int:
        """Write ``df`` as the initial batch and return the row count."""
        return self.put(df, _INITIAL_BATCH)

    def exists(self) -> bool:
        return bool(self.partitions())

    def partitions(self) -> list[str]:
        """Return the sorted partition values."""
        return sorted(self._adopted | self._locations())

    def next_batch(self, job_name: str) -> str:
        """Return the job's next batch ID, which stays the same until that batch is written."""
        suffixes = [
            value.removeprefix(f"{job_name}-")
            for value in self.partitions()
            if value.startswith(job_name)
        ]
        return f"{job_name}-{max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0) + 1:06d}"

    def read(
        self, partitions: Iterable[str] | None = None, *, labelled: bool = False
    ) -> DataFrame:
        """Read ``partitions`` (all by default). With ``labelled``, always include the partition column."""
        spark = self.folder.spark
        locations = self._locations()
        scans, paths_by_base = [], defaultdict(list)
        for value in sorted(
            self._adopted | locations if partitions is None else set(partitions)
        ):
            if value in locations:
                paths_by_base[locations[value].parent.path].append(
                    locations[value].path
                )
            elif value in self._adopted:
                scans.append(self._adopted[value])
        for base_path, paths in paths_by_base.items():
            scans.append(
                spark.read.schema(self._labelled)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        df = (
            reduce(DataFrame.unionByName, scans)
            if scans
            else create_empty_df(spark, self._labelled)
        )
        return conform_to_schema(df, self._labelled if labelled else self.schema)

    def row_counts(self, partitions: Iterable[str]) -> dict[str, int]:
        """Return the row count of each non-empty partition in ``partitions``."""
        return dict(
            self.read(partitions, labelled=True).groupBy(self.column).count().collect()
        )

    def put(
        self, df: DataFrame, partition: str, *, after: Sequence[Action] = ()
    ) -> int:
        """Write ``df`` as one partition, creating the table if needed, and return the row count.

        The partition is committed only once the ``after`` actions have succeeded.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", partition):
            raise ValueError(
                f"{partition!r} cannot name a partition: use letters, digits and _ . -"
            )
        return publish(
            conform_to_schema(df, self._stored),
            self.folder / f"{self.column}={partition}",
            after=after,
        )

    def put_all(self, df: DataFrame, *, after: Sequence[Action] = ()) -> list[str]:
        """Write or overwrite every partition present in ``df`` and return the partition values.

        If this creates the table, all its partitions are committed together.
        """
        df = conform_to_schema(df, self._labelled)
        if self.folder.exists():
            return publish_partitions(
                df, self.column, self.folder, f"{self.column}=", after=after
            )
        publish(
            rebalance_by(df, self.column),
            self.folder,
            after=after,
            partitionBy=self.column,
        )
        return sorted(self._locations())

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which includes the partition column; any without rows are emptied."""
        if len(partitions) == 1:
            self.put(df, *partitions)
        elif partitions:
            for empty_partition in set(partitions) - set(self.put_all(df)):
                self.put(self.read([]), empty_partition)

    def withdraw(self, partitions: Iterable[str], condition: Column) -> None:
        """Delete a small number of rows from ``partitions``, rewriting only the affected files; see `delete_rows`."""
        locations = self._locations()
        for partition in partitions:
            delete_rows(locations[partition], StructType(self._stored), condition)

    def retire(self, partition: str) -> None:
        """Drop a partition from the table, archiving its files under ``_replaced``."""
        retire(self.folder / f"{self.column}={partition}", self.folder)

    def _locations(self) -> dict[str, Folder]:
        prefix = f"{self.column}="
        published = list_published(self.folder)
        return {
            name.removeprefix(prefix): published[name]
            for name in published
            if name.startswith(prefix)
        }


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus subsequent changes.

    Plain Parquet has no MERGE, so an upsert appends its rows and readers select the latest per key.
    After ``max_changes`` upserts, the changes are compacted into a new snapshot. Nothing is
    modified in place, so a job may read the table that it writes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 24,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._max_changes = max_changes
        storage_schema = StructType(
            [*schema, StructField("is_deleted", schemas.BOOLEAN)]
        )
        self._revisions = PartitionedTable(folder, storage_schema, "revision")

    def start_from(self, df: DataFrame) -> None:
        """Register ``df`` as the initial snapshot without copying it."""
        self._revisions.start_from(_mark_not_deleted(df), _format_revision(0, "full"))

    def fill(self, df: DataFrame) -> int:
        """Write ``df`` as the initial snapshot and return the row count."""
        return self._revisions.put(_mark_not_deleted(df), _format_revision(0, "full"))

    def exists(self) -> bool:
        return self._revisions.exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        active_revisions = _revisions_since_snapshot(self._revisions.partitions())
        df = self._revisions.read(active_revisions[:1])
        if active_revisions[1:]:
            changes_df = self._revisions.read(active_revisions[1:], labelled=True)
            latest_df = (
                max_row_per_key(changes_df, self.keys, ["revision"])
                .filter("NOT is_deleted")
                .drop("revision")
            )
            df = df.join(changes_df, self.keys, "left_anti").unionByName(latest_df)
        return conform_to_schema(df, self.schema)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        revisions = self._revisions.partitions()
        row_count = self._revisions.put(
            _mark_not_deleted(df),
            _format_revision(_next_revision_number(revisions), "full"),
        )
        # Retain the previous snapshot and its changes for queries that are still reading them.
        for revision in set(revisions) - set(_revisions_since_snapshot(revisions)):
            self._revisions.retire(revision)
        return row_count

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> int:
        """Atomically upsert ``df`` (one row per key) and delete the keys in ``deleted``.

        Returns the number of keys written.
        """
        active_revisions = _revisions_since_snapshot(self._revisions.partitions())
        if not active_revisions:
            return self.replace(df)
        changes_df = _mark_not_deleted(conform_to_schema(df, self.schema))
        if deleted is not None:
            tombstones_df = deleted.selectExpr(*self.keys, "true AS is_deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        row_count = self._revisions.put(
            changes_df,
            _format_revision(_next_revision_number(active_revisions), "changes"),
        )
        if len(active_revisions) >= self._max_changes:
            self.replace(self.read())
        return row_count


def _mark_not_deleted(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "false AS is_deleted")


def _format_revision(number: int, kind: str) -> str:
    return f"{number:010d}-{kind}"


def _next_revision_number(revisions: list[str]) -> int:
    return int(revisions[-1].partition("-")[0]) + 1 if revisions else 1


def _revisions_since_snapshot(revisions: list[str]) -> list[str]:
    snapshot_indices = [
        index for index, name in enumerate(revisions) if name.endswith("-full")
    ]
    if revisions and not snapshot_indices:
        raise FileNotFoundError(
            "the table holds only changes; call start_from with the rows that it began with"
        )
    return revisions[snapshot_indices[-1] :] if revisions else []
