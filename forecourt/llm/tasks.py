"""Helpers for running vectorised Python on executors in size-bounded blocks of rows."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from forecourt.storage.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def iter_block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Slice a string or binary array into balanced blocks of about ``block_bytes``, never splitting a value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    n_blocks = -(-total_bytes // block_bytes)
    boundaries = (
        np.searchsorted(
            end_offsets,
            [total_bytes * block // n_blocks for block in range(1, n_blocks)],
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(sorted({0, *boundaries.tolist(), len(values)}))
    )


def make_block_udf(
    kernel: Callable[..., pa.Array], return_type: str, block_bytes: int = 1 << 20
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` once per block, using `iter_block_slices` on its first argument."""
    distribute_package(SparkSession.active())

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        block_slices = iter_block_slices(columns[0], block_bytes)
        result = pa.concat_arrays(
            [kernel(*(column[block] for column in columns)) for block in block_slices]
        )
        release_memory()
        return result

    # Mark the UDF nondeterministic, or the optimizer would inline it into every filter on its result and run it twice.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Otherwise the allocators retain it, consuming executor memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors. If it was imported from an archive, it has already been shipped."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    archive_path = scratch_folder(spark, "library") / f"{_PACKAGE.name}-tasks.zip"
    stream = archive_path.file_system.create(archive_path.hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(archive_path.uri())
    _contexts_with_package.add(spark.sparkContext)
