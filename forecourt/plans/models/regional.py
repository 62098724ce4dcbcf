"""Regional price effects and weights, adjusted for vehicle mix."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from forecourt.operators.skew import join_lookup
from forecourt.plans.market.offers import PEER_GROUP
from forecourt.plans.models.cross_table import CrossTable

_TOLERANCE = 1e-12
_MAX_STEPS = 10_000


def fit_state_price_levels(prod: DataFrame) -> DataFrame:
    """Estimate each state's price level, controlling for vehicle mix; 1.05 means 5% above the average state.

    Fits ``ln(price) = a[model, year] + b[state]`` by least squares with a ridge penalty of ``b^2`` per
    state. Each ``a`` is the mean of ``ln(price) - b`` over its offers, so the fit reduces to a linear system in ``b``.
    """
    offers = (
        prod.select("listing_id", *PEER_GROUP, "dim_state", "fct_price")
        .filter("fct_price > 0")
        .dropna()
    )
    cells = (
        offers.distinct()
        .groupBy(*PEER_GROUP, "dim_state")
        .agg(count("*").alias("adverts"), F.sum(log("fct_price")).alias("log_total"))
    )
    peer_window = Window.partitionBy(*PEER_GROUP)
    demeaned_total = col("log_total") - col("adverts") * F.sum("log_total").over(
        peer_window
    ) / F.sum("adverts").over(peer_window)
    table = CrossTable(
        cells.withColumn("excess", demeaned_total).drop("log_total"), "dim_state"
    )

    counts = table.totals("adverts")
    effects = _solve_conjugate_gradient(
        lambda b: (counts + 1) * b - table.sweep(b, 1),
        table.totals("excess"),
        counts + 1,
    )
    return table.per_place(offers=counts, price_level=np.exp(effects))


def compute_raking_weights(
    prod: DataFrame, state_regions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute weights per region, model and year that roughly equalize region totals and preserve the vehicle mix.

    Uses raking (iterative proportional fitting): each iteration scales the regions to equal totals, then each
    model and year back to its listing count. A weight is the region's factor divided by the peer group's mean factor.
    """
    listings = (
        prod.select("listing_id", *PEER_GROUP, col("dim_state").alias("state"))
        .dropna()
        .distinct()
    )
    state_counts = join_lookup(
        listings.groupBy(*PEER_GROUP, "state").count(),
        state_regions,
        ["state"],
        "inner",
    )
    cells = state_counts.groupBy("region", *PEER_GROUP).agg(
        F.sum("count").alias("adverts")
    )
    table = CrossTable(cells, "region")

    counts = table.totals("adverts")
    # Only the ratios between the factors matter, so each region is scaled to a total of 1.
    factors = 1 / counts
    for _ in range(iterations - 1):
        factors = 1 / table.sweep(factors, -1)
    weighted = table.with_coefficients(factors)
    return weighted.selectExpr(
        "region", *PEER_GROUP, "adverts", "coefficient / peer_mean AS weight"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite matrix; ``preconditioner`` approximates its diagonal."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    for _ in range(_MAX_STEPS):
        if error <= _TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / previous_error * direction
    raise ArithmeticError(f"the state effects did not converge in {_MAX_STEPS} steps")
