"""Monthly payment calculations for car loans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Default loan terms for listings with no stated payment: 3% annual interest over nine years.
MONTHLY_RATE = Decimal("0.0025")
TERM_MONTHS = 108


def annuity_factor(rate: Decimal = MONTHLY_RATE, months: int = TERM_MONTHS) -> Decimal:
    """Return the monthly payment per RM of principal."""
    return rate / (1 - (1 + rate) ** -months)


def estimated_installment(
    price: Column, rate: Decimal = MONTHLY_RATE, months: int = TERM_MONTHS
) -> Column:
    """Estimate the monthly payment on ``price`` as a bigint, rounded to two decimal places and then to whole RM."""
    payment = price.cast("decimal(18,0)") * lit(round(annuity_factor(rate, months), 19))
    return F.round(F.round(payment, 2)).cast("long")
