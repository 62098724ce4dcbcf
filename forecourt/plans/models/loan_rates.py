"""Interest rates implied by listings' monthly payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.loans import TERM_MONTHS, annuity_factor

_NEWTON_STEPS = 6
# Below this interest-to-price ratio the closed form loses precision to cancellation, and a series expansion suffices.
_NEAR_ZERO_INTEREST = 1e-5


def compute_implied_rates(prod: DataFrame, months: int = TERM_MONTHS) -> DataFrame:
    """Solve for the ``monthly_rate`` that amortizes the price, for each distinct listing, price and payment.

    The rate is null when total payments do not exceed the price. ``assumed_installment`` is the
    unrounded payment at the rate assumed by the warehouse's installment estimates.
    """
    loans = prod.filter(
        "listing_id IS NOT NULL AND fct_price > 0 AND fct_installment > 0"
    )
    loans = loans.selectExpr(
        "listing_id", "bigint(fct_price)", "bigint(fct_installment)"
    ).distinct()
    total_interest = (
        f"double(CAST(fct_installment AS decimal(20, 0)) * {months} - fct_price)"
    )
    loan_ratios = loans.selectExpr(
        "*",
        "fct_installment / fct_price AS payment",
        f"nullif(greatest({total_interest}, 0), 0) / fct_price AS interest",
    )

    # The payment is convex in the rate, so Newton's method converges monotonically from the smaller upper bound.
    rates = loan_ratios.withColumn(
        "rate", expr(f"least(payment, 2 * interest / {months + 1})")
    )
    for _ in range(_NEWTON_STEPS):
        rates = rates.withColumn("repaid", expr(f"-expm1(-{months} * log1p(rate))"))
        slope = f"1 - {months} * rate * (1 - repaid) / ((1 + rate) * repaid)"
        step = f"IF(interest >= {_NEAR_ZERO_INTEREST}, (rate - payment * repaid) / ({slope}), 0)"
        rates = rates.withColumn("rate", expr(f"rate - {step}"))

    series_approx = f"rate * (1 - {months - 1} * rate / 6)"
    return rates.selectExpr(
        *loans.columns,
        f"CASE WHEN interest >= {_NEAR_ZERO_INTEREST} THEN rate WHEN interest > 0 THEN {series_approx} END AS monthly_rate",
        f"fct_price * {float(annuity_factor(months=months))}D AS assumed_installment",
    )
