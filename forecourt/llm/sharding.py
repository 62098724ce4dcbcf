"""Uniform random shuffle into shards of equal row count, using a single exchange.

The table is split into *senders* (contiguous row ranges) and each shard into *receivers* (contiguous
slot ranges). The number of rows each sender sends to each receiver is sampled from the multivariate
hypergeometric distribution. Senders permute their rows before the exchange and receivers permute theirs
after it, which makes every permutation of the table equally likely. See Gustedt, "Efficient sampling of
random permutations" (2008).

Rows are identified by file path and row index, and all sampling is determined by the seed, so a retried
task sends the same rows to the same destinations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import to_struct_array
from forecourt.llm.frames import (
    get_shuffle_partitions,
    store,
    with_struct_fields,
    with_global_offsets,
)
from forecourt.llm.tasks import distribute_package
from forecourt.operators.skew import adaptive_join
from forecourt.storage.scratch import materialize

_MAX_ROWS_PER_SENDER = 1 << 20
# Fits over a million file paths. Above this threshold, assigning row numbers requires an extra shuffle.
_BROADCAST_BYTES = 256 << 20


def shard_table(
    spark: SparkSession,
    path: str,
    shards: int,
    seed: int = 0,
    receivers_per_shard: int | None = None,
) -> DataFrame:
    """Read the Parquet table at ``path`` and assign each row a ``shard`` and a gapless, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. Assignment ignores row values, so nulls, ties and duplicate rows
    each get their own slot, and an empty table returns no rows. By default there are about as many
    receivers as shuffle partitions; set ``receivers_per_shard`` for a reproducible order across sessions.
    """
    return _shard_files(spark.read.parquet(path), shards, seed, receivers_per_shard)


def shard_rows(
    df: DataFrame, shards: int, seed: int = 0, receivers_per_shard: int | None = None
) -> DataFrame:
    """Shard any DataFrame like `shard_table`, materialising it first so that row positions are stable."""
    return _shard_files(store(df, "unsharded"), shards, seed, receivers_per_shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory ``path``. Each file holds consecutive slots in order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts per sender and receiver. Never fully materialised: each sender computes its own matrix row."""

    rows: int
    shards: int
    receivers_per_shard: int
    seed: int

    @property
    def receivers(self) -> int:
        return self.shards * self.receivers_per_shard

    @property
    def sender_rows(self) -> int:
        return min(self.rows // self.receivers + 1, _MAX_ROWS_PER_SENDER)

    def capacities(self) -> np.ndarray:
        """Return each receiver's slot count, with shape (shards, receivers_per_shard)."""
        return _split_evenly(
            _split_evenly(np.int64(self.rows), self.shards), self.receivers_per_shard
        )

    def line(self, sender: int) -> np.ndarray:
        """Compute a sender's matrix row by bisecting the senders and sampling the left half's slots at each step."""
        slots = self.capacities().ravel()
        low = 0
        high = math.ceil(self.rows / self.sender_rows)
        while high - low > 1:
            mid = (low + high) // 2
            left_slots = draw_hypergeometric(
                self._random(low, high), slots, (mid - low) * self.sender_rows
            )
            slots, low, high = (
                (left_slots, low, mid)
                if sender < mid
                else (slots - left_slots, mid, high)
            )
        return slots

    def destinations(self, sender: int) -> np.ndarray:
        """Return the receiver ID for each of a sender's rows."""
        return self._random(sender, sender).permutation(
            np.repeat(np.arange(self.receivers), self.line(sender))
        )

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, low, high])


def draw_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one selects every item with equal probability, then
    corrects any surplus or shortfall the same way. Every step is unbiased, so the distribution is exact.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := sample_size - int(sampled.sum()):
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _shard_files(
    table: DataFrame, shards: int, seed: int, receivers_per_shard: int | None
) -> DataFrame:
    if (
        shards < 1
        or seed < 0
        or (receivers_per_shard is not None and receivers_per_shard < 1)
    ):
        raise ValueError(
            "shards and receivers_per_shard must be positive, and the seed must not be negative"
        )
    numbered_df, n_rows = _with_row_numbers(table)
    matrix = CommunicationMatrix(
        n_rows,
        shards,
        receivers_per_shard or -(-get_shuffle_partitions(table) // shards),
        seed,
    )
    distribute_package(table.sparkSession)
    shuffled_df = with_struct_fields(
        numbered_df, _assign_receiver(matrix)
    ).repartitionById(matrix.receivers, "receiver")
    window = Window.partitionBy("receiver").orderBy(
        xxhash64(lit(seed), "number"), "number"
    )
    return shuffled_df.select(
        "row.*",
        "shard",
        (col("first_slot") + row_number().over(window) - 1).alias("slot"),
    )


def _with_row_numbers(table: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with its global ``number`` in file order, along with the total row count."""
    metadata = table.metadataColumn("_metadata")
    row = struct(
        *(
            table["`" + name.replace("`", "``") + "`"]
            for name in table.drop("shard", "slot").columns
        )
    )
    rows_df = table.select(
        row.alias("row"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    counts_df = rows_df.groupBy("file").count().repartitionByRange("file")
    files_df = materialize(counts_df.withColumn("run", spark_partition_id()))
    n_rows, lookup_bytes = files_df.selectExpr(
        "nvl(sum(count), 0)", "nvl(sum(octet_length(file) + 8), 0)"
    ).first()
    local_offset = F.sum("count").over(Window.partitionBy("run").orderBy("file")) - col(
        "count"
    )
    offsets_df = materialize(
        with_global_offsets(
            files_df.withColumn("start_in_run", local_offset), "count"
        ).select("file", "start")
    )
    if lookup_bytes <= _BROADCAST_BYTES:
        rows_df = rows_df.join(broadcast(offsets_df), "file")
    else:
        rows_df = adaptive_join(rows_df, offsets_df, ["file"], "inner")
    return rows_df.selectExpr("row", "start + index AS number"), n_rows


def _assign_receiver(matrix: CommunicationMatrix) -> Column:
    """Map each row ``number`` to a struct of its ``receiver`` and that receiver's ``shard`` and ``first_slot``."""

    def assign_receivers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        capacities = matrix.capacities()
        first_slots = (np.cumsum(capacities, axis=1) - capacities).ravel()
        get_destinations = lru_cache(maxsize=1)(matrix.destinations)
        for row_numbers in batches:
            senders, positions = np.divmod(row_numbers.to_numpy(), matrix.sender_rows)
            receivers = np.empty(len(senders), np.int32)
            for sender in np.unique(senders).tolist():
                receivers[senders == sender] = get_destinations(sender)[
                    positions[senders == sender]
                ]
            shard_ids = receivers // np.int32(matrix.receivers_per_shard)
            yield to_struct_array(
                receiver=receivers, shard=shard_ids, first_slot=first_slots[receivers]
            )

    return arrow_udf(assign_receivers, "receiver int, shard int, first_slot long")(
        "number"
    )


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    quotient, remainder = np.divmod(np.expand_dims(totals, -1), n_parts)
    return quotient + (np.arange(n_parts) < remainder)
