"""Publish output to its final path only after the write has completed.

Output is written to a temporary folder next to its target and then renamed into place. The previous
version is never deleted: it is archived under ``_replaced``, where it can be restored from, and
`list_expired_versions` lists the versions past retention. Each target supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from forecourt.concurrency import Action, run_concurrently
from forecourt.storage.folders import Folder

_INCOMING = "_incoming"
OUTGOING = "_outgoing"
_REPLACED = "_replaced"


def publish(
    rows: DataFrame,
    target: Folder,
    file_format: str = "parquet",
    *,
    single_file: bool = False,
    after: Sequence[Action] = (),
    **options,
) -> int:
    """Write ``rows`` to ``target``, replacing any existing output, and return the row count.

    ``target`` becomes a folder of part files. With ``single_file`` it becomes one plain file,
    written by one task, for readers that cannot open a folder. ``options`` are passed to Spark's writer.
    The ``after`` actions run concurrently with the write and must succeed before it is committed.
    """
    observation = Observation()
    observed_df = (rows.repartition(1) if single_file else rows).observe(
        observation, expr("count(*) AS row_count")
    )
    with _temp_write_folder(target.parent) as temp_dir:
        run_concurrently(
            target.spark,
            lambda: observed_df.write.save(temp_dir.path, file_format, **options),
            *after,
        )
        _swap_in(temp_dir / temp_dir.names()[0] if single_file else temp_dir, target)
    return observation.get["row_count"]


def publish_partitions(
    rows: DataFrame,
    column: str,
    parent: Folder,
    prefix: str = "",
    *,
    after: Sequence[Action] = (),
) -> list[str]:
    """Publish one Parquet folder per value of ``column``, named ``prefix`` + value, in a single job.

    Other partitions are left unchanged. Returns the partition values written.
    """
    writer = rebalance_by(rows, column).write.partitionBy(column)
    with _temp_write_folder(parent) as temp_dir:
        run_concurrently(parent.spark, lambda: writer.parquet(temp_dir.path), *after)
        partition_values = [
            name.removeprefix(f"{column}=") for name in temp_dir.names()
        ]
        for value in partition_values:
            _swap_in(temp_dir / f"{column}={value}", parent / f"{prefix}{value}")
    return partition_values


def delete_rows(folder: Folder, schema: StructType, condition: Column) -> None:
    """Delete rows matching ``condition`` from a Parquet folder, replacing only the affected files, one by one.

    File names are preserved, so a stream that has already read them does not reprocess the remaining rows.
    If interrupted, one file may be missing until this is called again.
    """
    for pending_file in list_pending_replacements(folder):
        pending_file.move_to(folder / pending_file.name)
    rows = (
        folder.spark.read.schema(schema)
        .parquet(folder.as_pattern())
        .selectExpr("*", "_metadata.file_name AS file")
    )
    affected_files = [
        name for (name,) in rows.filter(condition).select("file").distinct().collect()
    ]
    with _temp_write_folder(folder) as temp_dir:
        retained_df = rows.filter(col("file").isin(affected_files) & ~condition)
        retained_df.repartition("file").write.partitionBy("file").option(
            "maxRecordsPerFile", 0
        ).parquet(temp_dir.path)
        for name in affected_files:
            if (partition_dir := temp_dir / f"file={name}").exists():
                _swap_in(partition_dir / partition_dir.names()[0], folder / name)
            else:
                retire(folder / name, folder)


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance ``rows`` for a partitioned write: small partitions get one file, large ones are split across tasks."""
    return rows.hint("rebalance", column)


def list_published(parent: Folder) -> dict[str, Folder]:
    """Map each published name in ``parent`` to its location, including any whose replacement was interrupted."""
    return {
        name: folder / name
        for folder in (parent / OUTGOING, parent)
        for name in folder.names()
    }


def list_pending_replacements(parent: Folder) -> list[Folder]:
    """List the previous versions of entries missing from ``parent`` due to an ongoing or interrupted replacement."""
    return [
        parent / OUTGOING / name
        for name in (parent / OUTGOING).names()
        if not (parent / name).exists()
    ]


def resolve_published_folder(target: Folder) -> Folder:
    """Return the location of the latest published version of ``target``."""
    for candidate in (target, target.parent / OUTGOING / target.name):
        if candidate.exists():
            return candidate
    raise FileNotFoundError(f"nothing has been published as {target.path}")


def retire(folder: Folder, parent: Folder) -> None:
    """Archive ``folder``, if it exists, in the ``_replaced`` folder of ``parent``."""
    if folder.exists():
        version_suffix = (
            f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        folder.move_to(parent / _REPLACED / f"{folder.name}.{version_suffix}")


def list_expired_versions(root: Folder, keep: int) -> list[Folder]:
    """List archived versions under ``root``, except the latest ``keep`` of each name. No job reads them."""
    if keep < 0:
        raise ValueError("the number of versions to keep cannot be negative")
    expired = []
    for _, versions in groupby(
        (root / _REPLACED).names(), lambda name: name.rpartition(".")[0]
    ):
        expired += [
            root / _REPLACED / name for name in sorted(versions, reverse=True)[keep:]
        ]
    # Skip names with an extension, such as lake drops and part files; of those, only snapshots can hold nested output.
    subfolders = (
        name for name in root.names() if name.startswith("snapshot") or "." not in name
    )
    return expired + [
        folder
        for name in subfolders
        for folder in list_expired_versions(root / name, keep)
    ]


def _swap_in(source: Folder, target: Folder) -> None:
    backup = target.parent / OUTGOING / target.name
    if target.exists():
        retire(backup, target.parent)
        target.move_to(backup)
    source.move_to(target)
    retire(backup, target.parent)


@contextmanager
def _temp_write_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a unique temporary folder for one write, and delete it with any remaining contents on exit."""
    temp_dir = parent / _INCOMING / uuid.uuid4().hex
    try:
        yield temp_dir
    finally:
        temp_dir.file_system.delete(temp_dir.hadoop_path, True)
