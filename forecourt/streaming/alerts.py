"""Streaming alerts on the daily sink: listings not seen in the past week, and price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, expr, lag, last

from forecourt.functions.numbers import parse_positive_amount
from forecourt.functions.text import has_value
from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import join_lookup
from forecourt.plans.loading.memory import RETENTION_DAYS
from forecourt.schemas import DATE, LONG, TIMESTAMP, layout
from forecourt.storage.scratch import materialize_with_metric
from forecourt.storage.tables import KeyedTable
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.runner import LateEventJob

_INITIAL_LOOKBACK_DAYS = 8


class NewListings(LateEventJob):
    """Emits a listing if it was not seen in the previous seven days. Every sighting resets the deduplication window."""

    name = "passed_sightings"
    reads = ("daily_sink",)
    keys = ["listing_id", "passed_date"]
    schema = history_schema = layout(
        "listing_id passed_date passed_at", passed_date=DATE, passed_at=TIMESTAMP
    )
    scope = ["listing_id"]
    timeline = "passed_date"
    day_number = "unix_date(passed_date)"
    reach = RETENTION_DAYS

    def prepare(self, sink_df: DataFrame) -> DataFrame:
        valid_df = sink_df.filter(has_value("listing_id"))
        return valid_df.selectExpr(
            "listing_id",
            "date(extracted_date) AS passed_date",
            "extracted_date AS passed_at",
        )

    def condense(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*self.keys).agg(F.min("passed_at").alias("passed_at"))

    def derive(self, history_df: DataFrame) -> DataFrame:
        previous_date = lag("passed_date").over(
            Window.partitionBy("listing_id").orderBy("passed_date")
        )
        gaps_df = self.condense(history_df).withColumn(
            "gap", datediff("passed_date", previous_date)
        )
        return gaps_df.filter(f"gap IS NULL OR gap > {RETENTION_DAYS}").drop("gap")

    def result(self) -> DataFrame:
        """Return the emitted sightings; ``is_return`` flags those whose listing was emitted before."""
        first_passed_date = F.min("passed_date").over(Window.partitionBy("listing_id"))
        return (
            super()
            .result()
            .withColumn("is_return", col("passed_date") > first_passed_date)
        )


class PriceChanges(LateEventJob):
    """Emits an alert when a listing's lowest price at a timestamp differs from that at its previous timestamp."""

    name = "price_alerts"
    reads = ("daily_sink",)
    keys = ["listing_id", "changed_at"]
    schema = layout(
        "listing_id changed_at previous_at old_price new_price",
        changed_at=TIMESTAMP,
        previous_at=TIMESTAMP,
        old_price=LONG,
        new_price=LONG,
    )
    scope = ["listing_id"]
    timeline = "changed_at"
    day_number = "unix_date(date(changed_at))"
    history_schema = layout(
        "listing_id changed_at price", changed_at=TIMESTAMP, price=LONG
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        # Per-listing state: the latest price, and the epoch day of the earliest price (since_day).
        state_schema = layout(
            "listing_id changed_at price since_day",
            changed_at=TIMESTAMP,
            price=LONG,
            since_day=LONG,
        )
        self.last_prices = KeyedTable(
            warehouse.folder / f"{self.name}_last", state_schema, self.scope
        )

    def prepare(self, sink_df: DataFrame) -> DataFrame:
        prices_df = sink_df.filter(has_value("listing_id")).withColumn(
            "price", parse_positive_amount("price")
        )
        return prices_df.selectExpr(
            "listing_id", "extracted_date AS changed_at", "price"
        )

    def condense(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy(*self.keys)
            .agg(F.min("price").alias("price"))
            .filter("price > 0")
        )

    def is_affected(self) -> Column:
        return col("changed_at") >= col("first")

    def needed(self, events_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Combine the events with each listing's latest price, reading history only for listings with late events."""
        state_df = join_lookup(
            self.last_prices.read(), affected_df, self.scope, "inner"
        )
        state_df, late_count = materialize_with_metric(
            state_df, count_if(self.is_affected())
        )
        prices_df = events_df.union(state_df.select(*events_df.columns))
        return (
            prices_df.union(self._recent_history(state_df.filter(self.is_affected())))
            if late_count
            else prices_df
        )

    def remember(self, events_df: DataFrame) -> None:
        state_df = join_lookup(
            self.last_prices.read(),
            events_df.select(*self.scope).distinct(),
            self.scope,
            "left_semi",
        )
        prices_df = events_df.withColumn("since_day", self.history.day_number).union(
            state_df
        )
        latest_df = max_row_per_key(
            prices_df,
            self.scope,
            ["changed_at", -col("price")],
            earliest=F.min("since_day"),
        )
        self.last_prices.upsert(latest_df.withColumn("since_day", col("earliest")))
        super().remember(events_df)

    def derive(self, history_df: DataFrame) -> DataFrame:
        """Detect price changes, windowing by day to limit skew; only each day's first row looks at an earlier day."""
        prices_df = self.condense(history_df).selectExpr(
            "*", "date(changed_at) AS day", "struct(changed_at, price) AS seen"
        )
        day_window = Window.partitionBy("listing_id", "day").orderBy("changed_at")
        day_close = last("seen").over(
            day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        lagged_df = prices_df.withColumns(
            {"previous": lag("seen").over(day_window), "day_close": day_close}
        )
        # A listing's first rows of each day share one window partition; its other rows stay partitioned by day.
        cross_day_window = Window.partitionBy(
            "listing_id", expr("IF(previous IS NULL, NULL, day)")
        ).orderBy("day")
        lagged_df = lagged_df.withColumn(
            "previous", coalesce("previous", lag("day_close").over(cross_day_window))
        )
        return lagged_df.filter("price <> previous.price").selectExpr(
            *self.keys,
            "previous.changed_at AS previous_at",
            "previous.price AS old_price",
            "price AS new_price",
        )

    def _recent_history(self, late_df: DataFrame) -> DataFrame:
        """Read history for the listings in ``late_df``, from at least the last priced day before their late events.

        The lookback doubles on each iteration until that day is found for every listing that has one.
        """
        day_bounds = (
            F.min("since_day"),
            F.min("first_day"),
            F.max(self.history.day_number),
        )
        oldest_day, first_day, last_day, expected_count = late_df.agg(
            *day_bounds, expr("count_if(since_day < first_day)")
        ).first()
        listings_df = late_df.select(*self.scope, "first_day")
        lookback_days = _INITIAL_LOOKBACK_DAYS
        while True:
            prices_df = join_lookup(
                self.history.read([(first_day - lookback_days, last_day)]),
                listings_df,
                self.scope,
                "inner",
            )
            matched_df = (
                prices_df.filter(self.history.day_number < col("first_day"))
                .select(*self.scope)
                .distinct()
            )
            if (
                first_day - lookback_days <= oldest_day
                or matched_df.count() == expected_count
            ):
                return prices_df.drop("first_day")
            lookback_days *= 2
