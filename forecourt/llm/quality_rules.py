"""Quality rules, evaluated once into a metrics table of text statistics and failure bitmasks.

Scanning the text is the expensive step. Once the metrics are persisted, applying another policy takes
one bitwise test per document, and the impact of every rule comes from one small aggregation. Each row
also records which rules were evaluated, so a rule added later is never assumed to have passed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from forecourt.llm.frames import with_struct_fields
from forecourt.llm.measurements import measure_text

# Failure condition per rule. A rule's position is its bit in persisted metrics, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "doubled_words": "100 * n_doubled_words > 30 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned subset of `RULES`. A document is kept if it passes every rule in the subset."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown_rules := set(self.rules) - set(RULES):
            raise ValueError(
                f"unknown quality rules: {', '.join(sorted(unknown_rules))}"
            )

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules. The query fails if any of them was not evaluated."""
        all_evaluated = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        stale_error = raise_error(
            f"the ledger is older than a rule of policy {self.version}; use complete_ledger"
        )
        return when(all_evaluated, col("failure_bits").bitwiseAND(self.mask)).otherwise(
            stale_error
        )


BASE = Policy("base-1", ("too_short", "repeated_passages"))
MIXED_CONTENT = Policy(
    "mixed-1", (*BASE.rules, "repeated_lines", "one_word_dominates", "doubled_words")
)
PROSE = Policy(
    "prose-1",
    (
        *MIXED_CONTENT.rules,
        "many_symbols",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)
POLICIES = {policy.version: policy for policy in (BASE, MIXED_CONTENT, PROSE)}


def build_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``evaluated_bits`` and ``failure_bits`` for every row.

    Duplicate rows and null IDs are kept. Null or empty text gets 0 for every metric and fails only ``too_short``.
    """
    return _with_quality_metrics(docs_df.select("doc_id", "text")).drop("text")


def write_quality_metrics(docs_df: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics as Parquet to the new directory ``path`` and return the persisted table."""
    metrics_df = build_quality_metrics(docs_df)
    metrics_df.write.parquet(path)
    return docs_df.sparkSession.read.schema(metrics_df.schema).parquet(path)


def evaluate_missing_rules(metrics_df: DataFrame) -> DataFrame:
    """Backfill unevaluated rules from the stored metrics without reading the text. Existing results are preserved."""
    bit_exprs = (
        f"if(evaluated_bits & {bit} = 0 AND ({RULES[rule]}), {bit}L, 0L)"
        for rule, bit in RULE_BITS.items()
    )
    evaluated_bits = col("evaluated_bits").bitwiseOR(sum(RULE_BITS.values()))
    return metrics_df.withColumns(
        {
            "failure_bits": expr(" | ".join(["failure_bits", *bit_exprs])),
            "evaluated_bits": evaluated_bits,
        }
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Add the ``kept`` flag, the names of the policy's ``failed_rules`` and the ``policy`` version to the metrics."""
    rule_names = [
        when(col("failure_bits").bitwiseAND(RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    ]
    failed_rules = array_compact(array(*rule_names).cast("array<string>"))
    return metrics_df.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": failed_rules,
            "policy": lit(policy.version),
        }
    )


def filter_by_policy(docs_df: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Metrics are computed inline to avoid a shuffle."""
    metrics_df = _with_quality_metrics(docs_df.select(struct("*").alias("row"), "text"))
    return apply_policy(metrics_df, policy).filter("kept").select("row.*")


def compute_rule_ablations(metrics_df: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """For each ``rule`` in the policy, count what it rejects and what removing it would recover.

    ``failed_docs`` counts documents that fail the rule; ``regained_docs`` and ``regained_words`` cover those that
    fail no other. ``always_with_bits`` marks the other rules that fail whenever it does. Empty input returns no rows.
    """
    mask_counts_df = metrics_df.groupBy(policy.failures().alias("bits")).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bits = create_map(
        *(lit(item) for rule in policy.rules for item in (rule, RULE_BITS[rule]))
    )
    exploded_df = mask_counts_df.select(
        "*", explode(rule_bits.cast("map<string,long>")).alias("rule", "rule_bit")
    )
    return exploded_df.groupBy("rule").agg(
        expr("sum(if(bits & rule_bit != 0, docs, 0)) AS failed_docs"),
        expr("sum(if(bits = rule_bit, docs, 0)) AS regained_docs"),
        expr("sum(if(bits = rule_bit, words, 0)) AS regained_words"),
        expr(
            "nvl(bit_and(if(bits & rule_bit != 0, bits ^ rule_bit, NULL)), 0) AS always_with_bits"
        ),
    )


def compare_policies(
    metrics_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Summarise a policy change as ``docs`` and ``words`` counts grouped by ``kept_before`` and ``kept_after``.

    ``deciding_bits`` is the bitmask of the rules that changed the outcome, or 0 where both policies agree.
    Empty input returns no rows.
    """
    failures_df = metrics_df.select(
        "n_words",
        old_policy.failures().alias("old"),
        new_policy.failures().alias("new"),
    )
    return failures_df.groupBy(
        expr("old = 0").alias("kept_before"), expr("new = 0").alias("kept_after")
    ).agg(
        count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        expr("bit_or(if(old = 0 OR new = 0, old | new, 0)) AS deciding_bits"),
    )


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    initial_bits = dict.fromkeys(
        ["evaluated_bits", "failure_bits"], lit(0).cast("long")
    )
    return evaluate_missing_rules(
        with_struct_fields(df, measure_text("text")).withColumns(initial_bits)
    )
