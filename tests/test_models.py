"""Tests that check model fits against NumPy and exact arithmetic, and evaluate predictions on held-out listings."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import upper

from forecourt import schemas
from forecourt.plans.models import forecasts, loan_rates, queries, variants
from forecourt.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    get_sample_dataset_path,
    run_reference_query,
    read_table_rows,
    values,
)


def get_distinct_prod_rows(dataset, *columns):
    rows = {
        tuple(row[name] for name in columns)
        for row in read_table_rows(dataset, "prod_listings")
    }
    return [row for row in rows if None not in row]


def get_plausible_offers(dataset):
    offers = run_reference_query(dataset, "offers")
    return [
        row
        for row in offers
        if 2000 <= row["fct_year"] <= 2025 and 1 <= row["fct_mileage"] <= 500_000
    ]


def test_state_price_effects_match_ridge_regression(spark, dataset):
    rows = get_distinct_prod_rows(
        dataset, "listing_id", "dim_car_model", "fct_year", "dim_state", "fct_price"
    )
    rows = [
        ((model, year), state, math.log(price))
        for _, model, year, state, price in rows
        if price > 0
    ]
    states = sorted({row[1] for row in rows})
    model_years = sorted({row[0] for row in rows})
    num_features = len(states) + len(model_years)
    normal_matrix = np.diag([1.0] * len(states) + [0.0] * len(model_years)).reshape(
        num_features, num_features
    )
    rhs = np.zeros(num_features)
    for model_year, state, log_price in rows:
        feature_indices = [
            states.index(state),
            len(states) + model_years.index(model_year),
        ]
        normal_matrix[np.ix_(feature_indices, feature_indices)] += 1
        rhs[feature_indices] += log_price
    offer_counts = Counter(row[1] for row in rows)
    expected = [
        {
            "dim_state": state,
            "offers": offer_counts[state],
            "price_level": math.exp(effect),
        }
        for state, effect in zip(states, np.linalg.solve(normal_matrix, rhs))
    ]
    assert_same_rows(queries.state_price_effects(spark, dataset), expected)


def test_region_weights_match_reference_raking(spark, dataset):
    regions = {
        row["state"]: row["region"] for row in read_table_rows(dataset, "state_regions")
    }
    listings = get_distinct_prod_rows(
        dataset, "listing_id", "dim_state", "dim_car_model", "fct_year"
    )
    cell_counts = Counter(
        (regions[state], *model_year)
        for _, state, *model_year in listings
        if state in regions
    )
    weights = dict.fromkeys(cell_counts, 1.0)

    def rescale_weights(key_slice, target_fn):
        totals = Counter()
        for cell, size in cell_counts.items():
            totals[cell[key_slice]] += size * weights[cell]
        for cell in cell_counts:
            weights[cell] *= target_fn(cell, len(totals)) / totals[cell[key_slice]]

    model_year_counts = Counter(cell[1:] for cell in cell_counts.elements())
    for _ in range(20):
        rescale_weights(
            slice(1), lambda cell, num_groups: cell_counts.total() / num_groups
        )
        rescale_weights(
            slice(1, 3), lambda cell, num_groups: model_year_counts[cell[1:]]
        )
    key_columns = ("region", "dim_car_model", "fct_year")
    expected = [
        dict(zip(key_columns, cell), adverts=cell_counts[cell], weight=weights[cell])
        for cell in cell_counts
    ]
    assert_same_rows(queries.region_balance_weights(spark, dataset), expected)


def compute_implied_rate_row(listing_id, price, payment):
    """Compute the expected implied-rate row using bisection at 60-digit precision."""
    with localcontext(prec=60):
        low, high = Decimal("1e-30"), Decimal(payment) / price
        for _ in range(60):
            rate = (low * high).sqrt()
            low, high = (
                (rate, high)
                if price * rate / (1 - (1 + rate) ** -108) < payment
                else (low, rate)
            )
    return {
        "listing_id": listing_id,
        "fct_price": price,
        "fct_installment": payment,
        "monthly_rate": float(high) if 108 * payment > price else None,
        "assumed_installment": float(price) * 0.0025 / (1 - 1.0025**-108),
    }


def test_implied_rates_match_reference_bisection(spark, dataset):
    loans = get_distinct_prod_rows(
        dataset, "listing_id", "fct_price", "fct_installment"
    )
    assert_same_rows(
        queries.implied_loan_rate(spark, dataset),
        [compute_implied_rate_row(*row) for row in loans if min(row[1:]) > 0],
    )


def test_implied_rates_are_accurate_for_extreme_values(spark):
    loans = [(108 * 10**15 - 10**power, 10**15) for power in range(18)] + [
        (1, 10**18 - 1)
    ]
    loans += [(100_000, payment) for payment in range(926, 9000, 37)]
    expected = {
        str(index): compute_implied_rate_row(str(index), *row)
        for index, row in enumerate(loans)
    }
    for row in loan_rates.compute_implied_rates(
        create_df(spark, schemas.PROD, expected.values())
    ).collect():
        assert math.isclose(
            row.monthly_rate, expected.pop(row.listing_id)["monthly_rate"], rel_tol=1e-9
        )
    assert not expected


def test_price_cut_risk_covers_every_listing_in_scoring_window(spark, dataset):
    price_histories, expected = defaultdict(dict), []
    for row in run_reference_query(dataset, "daily_prices"):
        price_histories[row["listing_id"]][row["day"]] = row["price"]
    for listing_id, prices in price_histories.items():
        first_date = min(prices)
        if date(2025, 1, 1) <= first_date <= date(2025, 1, 24):
            was_cut = any(
                price < prices[first_date]
                for day, price in prices.items()
                if (day - first_date).days <= 21
            )
            expected.append(
                dict(
                    listing_id=listing_id,
                    first_date=first_date,
                    first_price=prices[first_date],
                    was_cut=was_cut,
                )
            )
    scored_df = queries.price_cut_risk(spark, dataset)
    assert_same_rows(
        scored_df.filter("cut_risk BETWEEN 0 AND 1").drop("cut_risk"), expected
    )


def test_price_cut_risk_meets_auc_threshold_without_data_leakage(spark):
    staging_df = read_table(spark, get_sample_dataset_path("sf0.1"), "staging_listings")
    scoring_window = (date(2025, 1, 1), date(2025, 1, 24))
    scored_df = forecasts.predict_price_cut_risk(staging_df, *scoring_window)
    scored_pdf = scored_df.toPandas()
    n_pos = scored_pdf.was_cut.sum()
    n_neg = (~scored_pdf.was_cut).sum()
    assert (
        scored_pdf.cut_risk.rank()[scored_pdf.was_cut].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg) >= 0.6

    joined_df = staging_df.join(
        scored_df.select("listing_id", "first_date"), "listing_id", "left"
    )
    truncated_history_df = joined_df.filter(
        "first_date IS NULL OR date(processing_date) = first_date"
    )
    rescored_df = forecasts.predict_price_cut_risk(
        truncated_history_df, *scoring_window
    )
    assert_same_rows(
        rescored_df.select("listing_id", "cut_risk"),
        collect_rows(scored_df.select("listing_id", "cut_risk")),
    )


def test_variants_are_predicted_for_held_out_and_unlabelled_examples(spark, dataset):
    rows_by_example = defaultdict(list)
    for row in read_table_rows(dataset, "staging_listings"):
        if None not in (
            example_key := (row["listing_id"], row["car_model"], row["title"])
        ):
            rows_by_example[example_key].append(row)
    training_labels, expected = set(), []
    for example_key, rows in rows_by_example.items():
        label = min(
            (row["variant"].lower() for row in rows if row["variant"]), default=None
        )
        if label and min(row["processing_date"] for row in rows).date() < date(
            2025, 1, 15
        ):
            training_labels.add(label)
        else:
            expected.append(
                dict(zip(variants.EXAMPLE_KEY, example_key), known_variant=label)
            )
    result_df = queries.fill_missing_variant(spark, dataset)
    assert_same_rows(result_df.drop("predicted_variant"), expected)
    assert set(values(result_df, "predicted_variant")) <= training_labels


def test_variant_classifier_meets_accuracy_threshold_and_is_case_insensitive(spark):
    examples_df = variants.build_examples(
        read_table(spark, get_sample_dataset_path("sf0.1"), "staging_listings")
    ).dropna()
    classifier = variants.fit_variant_classifier(
        examples_df.filter("first_day < '2025-01-15'")
    )
    holdout_df = examples_df.filter("first_day >= '2025-01-15'").selectExpr(
        "*", "concat(car_model, title) AS as_written"
    )
    predictions_df = variants.predict_variants(holdout_df, classifier)
    assert (
        predictions_df.filter("predicted_variant = known_variant").count()
        >= 0.8 * holdout_df.count()
    )

    uppercase_predictions_df = variants.predict_variants(
        holdout_df.withColumns({name: upper(name) for name in ("title", "car_model")}),
        classifier,
    )
    columns = ("listing_id", "as_written", "predicted_variant")
    assert values(uppercase_predictions_df, *columns) == values(
        predictions_df, *columns
    )
