"""Predict a listing's variant from its title.

The classifier is a decision list (Yarowsky, 1994): each unigram and bigram in a car model's titles maps
to its most frequent variant, and a title is assigned the variant of its highest-confidence feature. The list
is stored as a DataFrame, so neither the vocabulary size nor the number of variants is limited.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, regexp_extract_all, upper

from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import join_lookup
from forecourt.storage.scratch import materialize

EXAMPLE_KEY = ["listing_id", "car_model", "title"]

# Pseudocount added to each feature's total so that rare features never get high confidence.
_CONFIDENCE_SMOOTHING = 3


def build_examples(staging: DataFrame) -> DataFrame:
    """Return one example per listing, model and title, with its lowercase ``known_variant`` and ``first_day``."""
    example_groups = staging.dropna(subset=EXAMPLE_KEY).groupBy(*EXAMPLE_KEY)
    return example_groups.agg(
        expr("min(nullif(lower(variant), '')) AS known_variant"),
        expr("date(min(processing_date)) AS first_day"),
    )


def fit_variant_classifier(labelled: DataFrame) -> DataFrame:
    """Return the most frequent variant and its ``confidence`` for each feature in the labelled examples."""
    variant_counts = (
        _explode_features(labelled)
        .groupBy("clue", col("known_variant").alias("predicted_variant"))
        .count()
    )
    top_variants = max_row_per_key(
        variant_counts, ["clue"], ["count"], total=F.sum("count")
    )
    return top_variants.selectExpr(
        "clue",
        "predicted_variant",
        f"IF(clue = '', 0, count / (total + {_CONFIDENCE_SMOOTHING})) AS confidence",
    )


def predict_variants(examples: DataFrame, decision_list: DataFrame) -> DataFrame:
    """Add ``predicted_variant`` to distinct examples; it is null only if ``decision_list`` is empty."""
    matches = join_lookup(_explode_features(examples), decision_list, ["clue"]).drop(
        "clue"
    )
    return max_row_per_key(matches, examples.columns, ["confidence"]).drop("confidence")


def fill_variants(staging: DataFrame, learn_before: date) -> DataFrame:
    """Train on labelled examples first seen before ``learn_before``, and predict variants for the rest."""
    is_training = col("known_variant").isNotNull() & (
        col("first_day") < learn_before.isoformat()
    )
    examples = materialize(build_examples(staging))
    return predict_variants(
        examples.filter(~is_training).drop("first_day"),
        fit_variant_classifier(examples.filter(is_training)),
    )


def _explode_features(examples: DataFrame) -> DataFrame:
    """Return one row per example and feature, with the feature in ``clue``.

    Features are the title's unigrams and bigrams prefixed with the car model, plus two fallbacks:
    the car model alone and the empty string.
    """
    tokens = regexp_extract_all(lower(upper("title")), lit(r"(?U)[\w.]+"), 0)
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat_ws(' ', word, next))"
    ngrams = f"array_union(array_append(words, ''), {bigrams})"
    features = f"array_append(transform({ngrams}, phrase -> concat(lower(upper(car_model)), ':', phrase)), '')"
    return examples.withColumn("words", tokens).selectExpr(
        *examples.columns, f"explode({features}) AS clue"
    )
