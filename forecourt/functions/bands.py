"""Price bands for the heat maps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class PriceBands:
    """Contiguous price bands with inclusive upper bounds. The first also includes its lower bound."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one edge more than labels"
            )
        if not all(lower < upper for lower, upper in pairwise(self.edges)):
            raise ValueError("band edges must rise")

    @classmethod
    def up_to(cls, thousands: int) -> PriceBands:
        """Create RM 10,000 bands from zero to ``thousands * 1000``, plus an unbounded top band."""
        steps = range(0, thousands + 1, 10)
        edge_labels = [f"{step}k" if step else "0" for step in steps]
        labels = [f"{lower}-{upper}" for lower, upper in pairwise(edge_labels)]
        return cls(
            (*(step * 1000 for step in steps), math.inf),
            (*labels, f"{edge_labels[-1]}+"),
        )

    def band_no(self, price: Column) -> Column:
        """Return the 1-based index of the band containing ``price``, or null if it is out of range."""
        band_expr = when(price < self.edges[0], None)
        for band_no, upper in enumerate(self.edges[1:], start=1):
            band_expr = band_expr.when(price <= upper, band_no)
        return band_expr

    def label_list(self) -> Column:
        return lit(list(self.labels))
