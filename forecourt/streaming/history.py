"""Event history for streaming jobs, partitioned by event day."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from forecourt.storage.folders import Folder
from forecourt.storage.tables import PartitionedTable

_PARTITIONS_PER_COMPACTION = 8


class EventHistory:
    """Events in partitions named ``<day>_<level>_<micro-batch>``; ``day_number`` is a SQL expression for the day.

    A micro-batch adds a level 0 partition for each day in its events. Eight partitions at one level are
    compacted into one at the next, which keeps both the file count per day and write amplification low.
    An interruption can leave duplicate events, which readers must handle in any case.
    """

    def __init__(self, folder: Folder, schema: StructType, day_number: str):
        self.table = PartitionedTable(folder, schema)
        self.day_number = expr(f"nvl({day_number}, 0)")

    def add(self, events_df: DataFrame, batch_no: int) -> DataFrame | None:
        """Write a micro-batch's events and read them back, or return None if there are none."""
        partition_name = concat(
            self.day_number.cast("string"), lit(f"_0_{batch_no:010d}")
        )
        written_partitions = self.table.put_all(
            events_df.withColumn(self.table.column, partition_name)
        )
        return self.table.read(written_partitions) if written_partitions else None

    def read(self, day_ranges: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the events in any of the inclusive day ranges, pruning all other partitions."""
        ranges = [range(first_day, last_day + 1) for first_day, last_day in day_ranges]
        partitions = self.table.partitions()
        return self.table.read(
            name
            for name in partitions
            if any(int(name.split("_")[0]) in days for days in ranges)
        )

    def compact(self, condense: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the partitions of each day and level that has reached the compaction threshold."""
        partitions_by_day_level = defaultdict(list)
        for name in self.table.partitions():
            partitions_by_day_level[name.rpartition("_")[0]].append(name)
        for partitions in partitions_by_day_level.values():
            if len(partitions) >= _PARTITIONS_PER_COMPACTION:
                day, level, batch = partitions[-1].split("_")
                compacted_partition = f"{day}_{int(level) + 1}_{batch}"
                self.table.put(
                    condense(self.table.read([*partitions, compacted_partition])),
                    compacted_partition,
                )
                for name in partitions:
                    self.table.retire(name)
