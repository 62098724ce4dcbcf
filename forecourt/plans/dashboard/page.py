"""Build a dashboard page for one set of filters, reading every panel from the same snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lit, row_number

from forecourt.plans.dashboard import charts
from forecourt.plans.dashboard.snapshot import read_snapshot

HEAT_MAP_AXES = ("state", "variant")


@dataclass(frozen=True)
class Selection:
    """Sidebar filter values. A reversed ``years`` range is reported and no year filter is applied."""

    model: str = "Myvi"
    years: charts.Years = None
    min_sample: int = 5
    axis: str = "state"

    def __post_init__(self) -> None:
        if self.axis not in HEAT_MAP_AXES:
            raise ValueError(f"the heat map is drawn by {' or '.join(HEAT_MAP_AXES)}")


def serve_page(
    spark: SparkSession, snapshot_path: str, filters: Selection
) -> dict[str, DataFrame]:
    """Return the panels for the snapshot at ``snapshot_path``, each in display order and numbered by ``item_no``.

    Raises `FileNotFoundError` if no snapshot has been published.
    """
    snapshot = read_snapshot(spark, snapshot_path)
    axis = filters.axis
    options = charts.filter_options(snapshot)
    listings = charts.chart_rows(snapshot, filters.model, filters.years)
    price_gap = charts.price_gap(listings, filters.min_sample)
    return {
        "models": _with_item_numbers(
            options.filter("kind = 'model'").selectExpr("choice AS car_model"),
            "car_model",
        ),
        "years": _with_item_numbers(
            options.filter("kind = 'year'").selectExpr(
                "try_cast(choice AS int) AS year"
            ),
            "-year",
        ),
        "states": _with_item_numbers(
            charts.top_states(listings).selectExpr("state", "listings AS cars"),
            "-cars",
            "state",
        ),
        "gap": _with_item_numbers(
            price_gap.select("state", "year", "cars", "price_diff"), "state", "year"
        ),
        "bands": _with_item_numbers(
            charts.heat_map(listings, axis).select(axis, "band_no", "band", "cars"),
            axis,
            "band_no",
        ),
    }


def union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Union all ``panels``, tagging each row with its ``panel`` name and filling missing columns with null."""
    tagged_panels = (
        df.select(lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_panels
    )


def _with_item_numbers(df: DataFrame, *order_by: str) -> DataFrame:
    return df.select(
        row_number().over(Window.orderBy(*map(expr, order_by))).alias("item_no"), "*"
    )
