"""A text quality classifier based on a small ensemble of interpretable rules.

Each decision path in a random forest of shallow trees is a candidate rule over text statistics. A lasso
logistic regression shrinks most rule weights to 0, and the remaining rules compile into one Spark
expression. See Friedman and Popescu, "Predictive learning via rule ensembles" (2008).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    struct,
    xxhash64,
)

from forecourt.llm.frames import with_struct_fields
from forecourt.llm.measurements import measure_text
from forecourt.storage.scratch import materialize

MIN_SCORE = 0.7

# Features available to rules: the word count and ratios of the text measurements.
STATISTICS = {"words": "double(n_words)"} | {
    name: f"{numerator} / greatest({denominator}, 1)"
    for name, (numerator, denominator) in {
        "word_length": ("word_chars", "n_words"),
        "line_length": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stops_per_word": ("n_stops", "n_words"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "capital_share": ("n_capitals", "n_letters"),
        "letter_share": ("n_letters", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "top_word_share": ("n_top_word", "n_words"),
        "doubled_word_share": ("n_doubled_words", "n_words"),
        "repeated_passage_share": ("n_repeat_words", "n_words"),
    }.items()
}

_MAX_LOG_ODDS = 30.0
_BRANCH = re.compile(
    r"^  (?P<depth> *)(?:If|Else) \(feature (?P<feature>\d+) (?P<test>\S+) (?P<bound>\S+)\)$",
    re.M,
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of all matching rules.

    Each rule is a SQL conjunction of threshold conditions on the `STATISTICS`.
    """

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the `STATISTICS` columns."""
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        return cls(**json.loads(text))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.0005,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` (1 good, 0 bad) on at most ``max_examples`` labeled texts, sampled by hash.

    Other label values, null IDs and labels with no matching document are ignored, and duplicate rows count
    once. With no negative examples the model accepts everything; with only negatives it rejects everything.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples, seed))
    n_total, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_total):
        return RuleEnsemble(
            _MAX_LOG_ODDS if n_positive == n_total else -_MAX_LOG_ODDS, {}
        )

    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=256, seed=seed
    )
    fitted_trees = forest.fit(_assemble_features(examples, list(STATISTICS))).trees
    # Fall back to an always-true rule if no tree found a split.
    rules = sorted(
        {
            rule
            for tree in fitted_trees
            for rule in _extract_decision_paths(tree.toDebugString)
        }
    ) or ["true"]
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    )
    lasso_model = lasso.fit(_assemble_features(examples, rules))
    weights = {
        rule: float(weight)
        for rule, weight in zip(rules, lasso_model.coefficients.toArray())
        if weight
    }
    return RuleEnsemble(lasso_model.intercept, weights)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on each row's full text. Null text is scored as empty."""
    return _score_rows(docs.drop("score"), model).select("row.*", "score")


def filter_by_score(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return _score_rows(docs, model).filter(col("score") >= min_score).select("row.*")


def _score_rows(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    return _with_statistics(docs).select("row", model.probability().alias("score"))


def _with_statistics(docs: DataFrame) -> DataFrame:
    measurements = with_struct_fields(
        docs.select(struct("*").alias("row"), "text"), measure_text("text")
    )
    return measurements.selectExpr(
        "row", *(f"{expr} AS {name}" for name, expr in STATISTICS.items())
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    sort_keys = [xxhash64(lit(seed), "doc_id"), "label"]
    sampled_labels = valid_labels.distinct().orderBy(*sort_keys).limit(max_examples)
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        _with_statistics(labeled_docs)
        .select("row.doc_id", "row.label", *STATISTICS)
        .distinct()
    )
    # Sort deterministically so the model does not depend on how the corpus is partitioned.
    return examples.orderBy(*sort_keys, *STATISTICS).limit(max_examples)


def _assemble_features(examples: DataFrame, expressions: list[str]) -> DataFrame:
    # Materialize to avoid serializing hundreds of expressions with the tasks of every training iteration.
    values = materialize(
        examples.selectExpr("label", f"array({', '.join(expressions)}) AS values")
    )
    return values.select(
        "label", array_to_vector(col("values").cast("array<double>")).alias("features")
    )


def _extract_decision_paths(debug_string: str) -> Iterator[str]:
    """Parse a tree's debug string and yield the path to each non-root node as a SQL predicate."""
    feature_names, path = list(STATISTICS), []
    for branch in _BRANCH.finditer(debug_string):
        path[len(branch["depth"]) :] = [
            f"{feature_names[int(branch['feature'])]} {branch['test']} {branch['bound']}D"
        ]
        yield " AND ".join(sorted(path))
