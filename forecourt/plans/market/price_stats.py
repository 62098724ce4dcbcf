"""Asking price statistics per model and state over all observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lower, percentile_approx
from pyspark.sql.types import DecimalType

from forecourt import schemas
from forecourt.functions.numbers import parse_positive_amount
from forecourt.functions.text import has_value
from forecourt.plans.market.sightings import normalize_observations
from forecourt.storage.tables import PartitionedTable
from forecourt.storage.warehouse import Warehouse

_EXACT_SUM = DecimalType(38, 0)
_SUMS_SCHEMA = schemas.layout(
    "car_model state cars total squares",
    cars=schemas.LONG,
    total=_EXACT_SUM,
    squares=_EXACT_SUM,
)
_BASE_BATCH = "base"


def estimate_price_quantiles(staging: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each group's 10th, 50th and 90th percentiles, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("amount", [0.1, 0.5, 0.9], accuracy).alias("at")
    group_stats = (
        normalize_observations(staging)
        .groupBy("car_model", "state")
        .agg(count("amount").alias("cars"), quantiles)
    )
    return group_stats.filter("cars > 0").selectExpr(
        "car_model", "state", "cars", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )


class PriceStatistics:
    """Maintain count, mean and standard deviation incrementally, without rescanning earlier rows.

    The base and each increment are stored as exact sums in separate partitions. Adding an increment
    is therefore idempotent, and results do not depend on how rows are split into increments.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._sums = PartitionedTable(
            warehouse.folder / "price_sums", _SUMS_SCHEMA, "part"
        )

    def is_built(self) -> bool:
        return _BASE_BATCH in self._sums.partitions()

    def build(self, staging: DataFrame) -> None:
        """Aggregate ``staging`` into the base partition."""
        self._sums.put(_sums(staging), _BASE_BATCH)

    def add(self, sink_rows: DataFrame, increment_id: str) -> None:
        """Aggregate ``sink_rows`` into the partition for ``increment_id``."""
        self._sums.put(_sums(sink_rows), f"added-{increment_id}")

    def publish(self) -> DataFrame:
        """Write the statistics over the base and all increments to ``price_stats``, and return them."""
        by_model_state = self._sums.read(labelled=True).groupBy("car_model", "state")
        sums = by_model_state.agg(
            expr("sum(cars) AS cars"),
            expr(f"sum(IF(part = '{_BASE_BATCH}', 0, cars)) AS added_cars"),
            expr("sum(total) AS total"),
            expr("sum(squares) AS squares"),
        )
        # Center the sum of squares on the integer part of the mean before casting to double, to preserve precision.
        sums_with_mean = sums.selectExpr(
            "*", "total div cars AS whole_mean", "bigint(total % cars) AS rest"
        )
        squared_deviations_sql = (
            "double(squares - whole_mean * (total + rest)) - double(rest) * rest / cars"
        )
        statistics = sums_with_mean.selectExpr(
            "car_model",
            "state",
            "cars",
            "added_cars",
            "whole_mean + rest / cars AS mean_price",
            f"sqrt(try_divide({squared_deviations_sql}, cars - 1)) AS std_price",
        )
        return self._warehouse.store(statistics, "price_stats")


def _sums(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(has_value("car_model") & has_value("state"))
    # Prices have low cardinality, so pre-aggregating by the raw string avoids most parsing and decimal arithmetic.
    price_counts = valid_rows.groupBy("car_model", "state", "price").count()
    parsed_prices = price_counts.withColumn(
        "amount", parse_positive_amount("price").cast("decimal(9, 0)")
    )
    sums = parsed_prices.groupBy(lower("car_model").alias("car_model"), "state").agg(
        expr("sum(count) FILTER (WHERE amount > 0) AS cars"),
        expr("sum(amount * count) AS total"),
        expr("sum(amount * amount * count) AS squares"),
    )
    return sums.filter("cars > 0")
