"""Character-level language models of accepted and rejected URLs, and their calibrated likelihood ratio.

Both are Markov models whose orders are interpolated with Witten-Bell smoothing. Rare contexts are
not pruned, so the context table grows with the training data. URLs are scored by joining their
n-grams (a symbol and its preceding context) to that table.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from forecourt.llm.frames import store, unique_column_name

MAX_ORDER = 7

_START, _END, _OTHER = "\x02", "\x03", " "
_ALPHABET = _END + _OTHER + "0" + string.ascii_lowercase + string.punctuation
_CLASS_LABELS = ("accepted", "rejected")
_CALIBRATION_FOLDS = 5
# The alphabet allows only a few thousand contexts up to this length, so they can always be broadcast.
_SHORT_CONTEXT = 2


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. ``contexts`` holds next-symbol counts per ``context`` for ``accepted`` and ``rejected`` URLs.

    ``slope`` and ``intercept`` convert a URL's mean log ratio into the log-odds that it is accepted.
    Scoring broadcasts up to ``broadcast_grams`` of the most frequent n-grams, so the shuffle join on
    the rest has no hot keys. ``broadcast_grams`` does not affect the scores.
    """

    order: int
    contexts: DataFrame
    broadcast_grams: int
    slope: float = 1.0
    intercept: float = 0.0

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the mean per-character log-likelihood ratio of ``url``, including the end marker.

        Null URLs are scored as empty strings.
        """
        symbols = _normalize_url(col("url"), self.order)
        urls_df = (
            df.select(symbols.alias("symbols"))
            .distinct()
            .withColumn("digest", _hash_symbols(col("symbols")))
        )
        key_col = unique_column_name(df, "digest")
        ratio_col = unique_column_name(df, "ratio")
        # Materialize the scores so that this is a plain join, in which AQE can split a hot URL.
        scores_df = store(
            self._mean_log_ratios(store(urls_df, "urls")), "url-scores"
        ).toDF(key_col, ratio_col)
        scored_df = df.withColumn(key_col, _hash_symbols(symbols)).join(
            scores_df, key_col, "left"
        )
        return scored_df.withColumn("log_ratio", col(ratio_col)).drop(
            key_col, ratio_col
        )

    def probability(self, log_ratio: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * log_ratio + self.intercept)))

    def _mean_log_ratios(self, urls_df: DataFrame) -> DataFrame:
        ngrams_df = urls_df.select(
            "digest", _explode_ngrams(col("symbols"), self.order)
        )
        ratios_df = store(
            self._gram_ratios(
                ngrams_df.groupBy("gram").agg(F.count("*").alias("uses"))
            ),
            "url-ratios",
        )
        (total_ngrams,) = ratios_df.agg(expr("nvl(sum(uses), 0)")).first()
        is_frequent = col("uses") * float(self.broadcast_grams) >= total_ngrams
        frequent_df = broadcast(ratios_df.filter(is_frequent))
        rare_df = ngrams_df.join(frequent_df, "gram", "anti").join(
            ratios_df.filter(~is_frequent), "gram"
        )
        # Sum as decimals so that the result does not depend on row order.
        mean = F.sum(col("ratio").cast("decimal(18, 12)")).cast("double") / F.count("*")
        return (
            ngrams_df.join(frequent_df, "gram")
            .unionByName(rare_df)
            .groupBy("digest")
            .agg(mean.alias("ratio"))
        )

    def _gram_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        """Add ``ratio``: the log of P(accepted model) / P(rejected model) for the last symbol of each ``gram``."""
        probs_df = ngrams_df.withColumns(
            {f"{label}_chance": lit(1 / len(_ALPHABET)) for label in _CLASS_LABELS}
        )
        for length in range(self.order + 1):
            contexts_df = self.contexts.filter(F.length("context") == length)
            probs_df = (
                probs_df.withColumn("context", _ngram_context(self.order, length))
                .join(
                    broadcast(contexts_df) if length <= _SHORT_CONTEXT else contexts_df,
                    "context",
                    "left",
                )
                .select(
                    *ngrams_df.columns,
                    *(_smoothed_probability(label) for label in _CLASS_LABELS),
                )
            )
        return probs_df.select(
            *ngrams_df.columns,
            (log("accepted_chance") - log("rejected_chance")).alias("ratio"),
        )


def fit_url_model(
    examples_df: DataFrame, order: int = 5, broadcast_grams: int = 20_000
) -> UrlModel:
    """Fit a model on ``url`` and the boolean label ``accepted``, ignoring rows where either is null.

    A fifth of the URLs, selected by hash, are held out to calibrate the ratio by logistic regression.
    The rest, including duplicates, provide the n-gram counts. If either class has no training rows, every
    URL gets ratio 0 and probability 0.5; if either has no calibration rows, the ratio is used as the
    log-odds. The counts are an intermediate table, so the model is only valid while the application runs.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie in 0 to {MAX_ORDER}")
    examples_df = examples_df.select("url", "accepted").dropna()
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    contexts_df = store(
        _count_contexts(examples_df.filter(~is_holdout), order), "url-contexts"
    )
    if contexts_df.filter(
        "context = '' AND size(accepted) > 0 AND size(rejected) > 0"
    ).isEmpty():
        return UrlModel(order, contexts_df.limit(0), broadcast_grams)
    model = UrlModel(order, contexts_df, broadcast_grams)

    ratios_df = model.with_log_ratio(examples_df.filter(is_holdout))
    # Mean log ratios span only a few tens, so rounding to two decimals keeps the histogram small.
    histogram = (
        ratios_df.groupBy("accepted", F.round("log_ratio", 2).alias("ratio"))
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("accepted", "ascending"), ("ratio", "ascending")])
    slope, intercept = _fit_platt_scaling(
        *(histogram[name].to_numpy() for name in ("ratio", "accepted", "count"))
    )
    return replace(model, slope=slope, intercept=intercept)


def _normalize_url(url: Column, order: int) -> Column:
    """Map a URL to the model alphabet, in which all digits share one symbol, and add start and end markers."""
    ascii_only = regexp_replace(coalesce(url, lit("")), "[^!-~]", _OTHER)
    normalized = translate(
        ascii_only,
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + "0" * 10,
    )
    return concat(lit(_START * order), normalized, lit(_END))


def _hash_symbols(symbols: Column) -> Column:
    """Return a fixed-size join key, so that a long URL is not repeated on each of its n-gram rows."""
    return unhex(sha2(symbols, 256))


def _explode_ngrams(symbols: Column, order: int) -> Column:
    return explode(
        regexp_extract_all(symbols, lit(f"(?=(.{{{order + 1}}}))"), 1)
    ).alias("gram")


def _ngram_context(order: int, length: int) -> Column:
    """Return the ``length`` symbols preceding the last symbol of ``gram``."""
    return substring("gram", order - length + 1, length)


def _count_contexts(examples_df: DataFrame, order: int) -> DataFrame:
    """Count how often each symbol follows each ``context`` in ``accepted`` and in ``rejected`` URLs."""
    class_counts = count_if("accepted").alias("accepted"), count_if(
        ~col("accepted")
    ).alias("rejected")
    ngrams_df = (
        examples_df.select(
            "accepted", _explode_ngrams(_normalize_url(col("url"), order), order)
        )
        .groupBy("gram")
        .agg(*class_counts)
    )
    suffixes = array(*(_ngram_context(order, length) for length in range(order + 1)))
    counts_df = (
        ngrams_df.select(
            explode(suffixes).alias("context"),
            expr("ascii(right(gram, 1)) AS symbol"),
            *_CLASS_LABELS,
        )
        .groupBy("context", "symbol")
        .agg(*(F.sum(label).alias(label) for label in _CLASS_LABELS))
    )
    entries = {
        label: collect_list(when(col(label) > 0, struct("symbol", label)))
        for label in _CLASS_LABELS
    }
    return counts_df.groupBy("context").agg(
        *(map_from_entries(entries[label]).alias(label) for label in _CLASS_LABELS)
    )


def _smoothed_probability(label: str) -> Column:
    """Apply Witten-Bell smoothing: the more distinct symbols follow a context, the more weight its suffix gets."""
    count = expr(f"nvl(try_element_at({label}, ascii(right(gram, 1))), 0)")
    total = expr(
        f"nvl(aggregate(map_values({label}), 0L, (total, count) -> total + count), 0)"
    )
    num_distinct = greatest(size(label), lit(1))
    return (
        (count + num_distinct * col(f"{label}_chance")) / (total + num_distinct)
    ).alias(f"{label}_chance")


def _fit_platt_scaling(
    ratios: np.ndarray, accepted: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Smoothed targets keep the slope finite on separable data."""
    positives = counts[accepted].sum()
    negatives = counts[~accepted].sum()
    if not (positives and negatives):
        return 1.0, 0.0
    targets = np.where(accepted, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([ratios, np.ones(len(ratios))])
    weights = np.zeros(2)
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        weights += (
            np.linalg.lstsq(hessian, features.T @ (counts * (targets - probs)))[0] / 2
        )
    return float(weights[0]), float(weights[1])
