"""Listing counts by location and peer group, for models with one coefficient per location."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.plans.market.offers import PEER_GROUP
from forecourt.storage.scratch import materialize


class CrossTable:
    """A contingency table. ``cells`` has one row per location, model and year, with its count in ``adverts``.

    Listings are aggregated into these cells once, and each fitting iteration scans the cells in a
    Spark job. Only the model's coefficients are held in driver memory, as arrays aligned with `places`.
    """

    def __init__(self, cells: DataFrame, location_col: str):
        self._place = location_col
        self._cells = materialize(cells)
        sums = (
            F.sum(name).alias(name)
            for name in cells.columns
            if name not in (location_col, *PEER_GROUP)
        )
        self._sums = (
            self._cells.groupBy(location_col).agg(*sums).toArrow().sort_by(location_col)
        )
        self.places = self._sums[location_col].combine_chunks()

    def totals(self, measure: str) -> np.ndarray:
        """Return the sum of the ``measure`` column for each location."""
        return self._sums[measure].to_numpy()

    def per_place(self, **columns: np.ndarray) -> DataFrame:
        """Build a DataFrame with one row per location and the given arrays as columns."""
        return self._cells.sparkSession.createDataFrame(
            pa.table({self._place: self.places, **columns})
        )

    def with_coefficients(self, coefficients: np.ndarray) -> DataFrame:
        """Return the cells with their location's ``coefficient`` and its count-weighted ``peer_mean`` per peer group."""
        cells = self._cells.join(self.per_place(coefficient=coefficients), self._place)
        peer_window = Window.partitionBy(*PEER_GROUP)
        peer_mean = expr("sum(adverts * coefficient)").over(peer_window) / F.sum(
            "adverts"
        ).over(peer_window)
        return cells.withColumn("peer_mean", peer_mean)

    def sweep(self, coefficients: np.ndarray, power: float) -> np.ndarray:
        """Return the sum of ``adverts * peer_mean ** power`` for each location."""
        term = col("adverts") * F.pow("peer_mean", float(power))
        sums = (
            self.with_coefficients(coefficients)
            .groupBy(self._place)
            .agg(F.sum(term).alias("swept"))
        )
        return sums.toArrow().sort_by(self._place)["swept"].to_numpy()
