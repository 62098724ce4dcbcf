"""Structured Streaming jobs that write idempotent micro-batches to warehouse tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forecourt.operators.columns import conform_to_schema
from forecourt.operators.skew import join_lookup
from forecourt.storage.scratch import materialize
from forecourt.storage.tables import KeyedTable
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.history import EventHistory


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint in the target warehouse.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Every `store`
    implementation is idempotent, so no rows are lost or duplicated.
    """

    name: str
    reads: tuple[str, ...]
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one input stream per table in ``reads``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``; if unset, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint = self.warehouse.folder / "checkpoints" / self.name
        return writer.foreachBatch(self.store).start(checkpointLocation=checkpoint.path)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then return the `result`."""
        self.start(*streams).awaitTermination()
        return self.result()


class UpsertingJob(StreamJob):
    """A streaming aggregation with Spark-managed state. Each micro-batch upserts the keys that changed."""

    output_mode = "update"
    schema: StructType
    keys: list[str]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = KeyedTable(warehouse.folder / self.name, self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class LateEventJob(UpsertingJob):
    """A job whose output depends on event order, so late-arriving events can update or delete stored rows.

    Events are reduced and persisted to a history table. A row only affects rows with the same ``scope`` key,
    and only up to ``reach`` days later on ``timeline``, the event-time column of both tables. Each micro-batch
    recomputes that time range for every scope with new events and writes only the changes.
    """

    output_mode = "append"
    history_schema: StructType
    scope: list[str]
    timeline: str
    day_number: str
    reach = 0

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.history = EventHistory(
            warehouse.folder / f"{self.name}_history",
            self.history_schema,
            self.day_number,
        )

    @abstractmethod
    def condense(self, events: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows to persist in the history."""

    @abstractmethod
    def derive(self, history: DataFrame) -> DataFrame:
        """Compute the output for complete scopes of the history, which may have duplicates across micro-batches."""

    def is_affected(self) -> Column:
        """Return a predicate for output rows that their scope's new events (``first`` to ``last``) can change."""
        return col(self.timeline).between(col("first"), col("last") + self.reach)

    def needed(self, events: DataFrame, scope_bounds: DataFrame) -> DataFrame:
        """Read the history required to recompute the affected rows of the scopes in ``scope_bounds``."""
        # Safe to collect: at most one row per calendar day.
        day_ranges = scope_bounds.groupBy("first_day").agg(F.max("last_day")).collect()
        history = self.history.read(
            (first - self.reach, last + self.reach) for first, last in day_ranges
        )
        is_in_range = col(self.timeline).between(
            col("first") - self.reach, col("last") + self.reach
        )
        return (
            join_lookup(history, scope_bounds, self.scope, "inner")
            .filter(is_in_range)
            .select(*history.columns)
        )

    def remember(self, events: DataFrame) -> None:
        """Compact the history for the next micro-batch. Called once the output is up to date."""
        self.history.compact(self.condense)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self.history.add(self.condense(batch_df), batch_id)
        if events is None:
            return
        if self.table.exists():
            self._correct(events)
        else:
            self.table.replace(self.derive(events))
        self.remember(events)

    def _correct(self, events: DataFrame) -> None:
        scope_bounds = events.groupBy(*self.scope).agg(
            F.min(self.timeline).alias("first"),
            F.max(self.timeline).alias("last"),
            F.min(self.history.day_number).alias("first_day"),
            F.max(self.history.day_number).alias("last_day"),
        )
        # Collect the lower bound as a string to avoid time zone conversion.
        (min_event_time,) = events.selectExpr(f"string(min({self.timeline}))").first()
        is_recent = col(self.timeline) >= lit(min_event_time).cast(
            self.schema[self.timeline].dataType
        )
        recomputed_df = conform_to_schema(
            self.derive(self.needed(events, scope_bounds)), self.schema
        ).selectExpr("*", "true AS is_fresh")
        combined_df = recomputed_df.union(
            self.table.read().filter(is_recent).selectExpr("*", "false")
        )
        affected_df = materialize(
            join_lookup(combined_df, scope_bounds, self.scope, "inner").filter(
                self.is_affected()
            )
        )
        new_df, existing_df = (
            conform_to_schema(affected_df.filter(predicate), self.schema)
            for predicate in ("is_fresh", "NOT is_fresh")
        )
        self.table.upsert(
            new_df.exceptAll(existing_df),
            deleted=existing_df.join(new_df, self.keys, "left_anti"),
        )
