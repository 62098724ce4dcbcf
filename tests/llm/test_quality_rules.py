from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from forecourt.llm import queries
from forecourt.llm.quality_rules import (
    BASE,
    RULE_BITS,
    MIXED_CONTENT,
    PROSE,
    Policy,
    compute_rule_ablations,
    apply_policy,
    build_quality_metrics,
    evaluate_missing_rules,
    filter_by_policy,
    compare_policies,
    write_quality_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    load_sample_texts,
    word_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    get_query_plan,
    get_sample_dataset_path,
    read_table_rows,
    values,
)

# Synthetic texts, each paired with the exact rules it fails. Only the first is clean.
CASES = [
    (generate_text(0, 100), []),
    (generate_text(1, 19), ["too_short"]),
    (f"{generate_text(2, 50)} {generate_text(2, 50)}", ["repeated_passages"]),
    (generate_text(3, 100).replace(" ", "## "), ["many_symbols"]),
    (generate_text(4, 100).upper(), ["mostly_capitals"]),
    (generate_text(5, 10).upper(), ["too_short", "mostly_capitals"]),
    (generate_text(6, 100) + "\nhome" * 5, ["repeated_lines"]),
]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g " * 2,
        "a b c d e f g h " * 2,
        generate_text(0, 300_000),
        generate_text(0, 8),
    ]
    metrics = collect_by_id(build_quality_metrics(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert metrics[doc_id].asDict().items() >= expected_counts(text).items()
        assert metrics[doc_id].n_distinct_words == len(set(split_words(text)))
        assert metrics[doc_id].n_top_word == max(
            Counter(split_words(text)).values(), default=0
        )
    assert metrics[0].failure_bits == metrics[1].failure_bits == RULE_BITS["too_short"]


def test_sample_results_match_expected_counts_and_labels(spark):
    results = collect_by_id(
        queries.quality_verdicts(spark, get_sample_dataset_path("sf0.01"))
    )
    assert results.keys() == load_sample_texts().keys()
    for doc_id, text in load_sample_texts().items():
        row = results[doc_id]
        assert row.asDict().items() >= expected_counts(text).items()
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = [
        row
        for row in read_table_rows(get_sample_dataset_path("sf0.01"), "labels")
        if not results[row["doc_id"]].base_failed
    ]
    assert sum(
        results[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_policies_require_only_stored_metrics(spark, tmp_path):
    metrics_df = write_quality_metrics(
        make_corpus(spark, [text for text, _ in CASES]), str(tmp_path / "ledger")
    )
    assert values(apply_policy(metrics_df), "doc_id", "failed_rules") == list(
        enumerate(rules for _, rules in CASES)
    )
    for policy, expected_ids in (
        (PROSE, [0]),
        (MIXED_CONTENT, [0, 3, 4]),
        (BASE, [0, 3, 4, 6]),
    ):
        assert (
            values(apply_policy(metrics_df, policy).filter("kept"), "doc_id")
            == expected_ids
        )
    assert apply_policy(metrics_df, Policy("everything", ())).filter(
        "kept"
    ).count() == len(CASES)
    assert "Python" not in get_query_plan(apply_policy(metrics_df))


def test_ablations_report_effect_of_removing_each_rule(spark, tmp_path):
    ablations = collect_by_id(
        compute_rule_ablations(
            write_quality_metrics(
                make_corpus(spark, [text for text, _ in CASES]), str(tmp_path / "l")
            )
        ),
        "rule",
    )
    assert ablations.keys() == set(PROSE.rules)
    for rule, row in ablations.items():
        regained_texts = [
            text for text, failed_rules in CASES if failed_rules == [rule]
        ]
        assert row.failed_docs == sum(rule in failed_rules for _, failed_rules in CASES)
        assert (row.regained_docs, row.regained_words) == (
            len(regained_texts),
            sum(len(text.split()) for text in regained_texts),
        )


def test_unevaluated_rules_are_not_treated_as_passed(spark, tmp_path):
    metrics_df = write_quality_metrics(
        make_corpus(spark, [text for text, _ in CASES]), str(tmp_path / "ledger")
    )
    bitmask_cols = ["evaluated_bits", "failure_bits"]
    stale_df = metrics_df.withColumns(
        {name: col(name).bitwiseAND(BASE.mask) for name in bitmask_cols}
    )
    assert values(apply_policy(stale_df, BASE).filter("kept"), "doc_id") == [0, 3, 4, 6]
    with pytest.raises(SparkRuntimeException, match="older than a rule"):
        apply_policy(stale_df, PROSE).collect()
    assert values(evaluate_missing_rules(stale_df), "doc_id", *bitmask_cols) == values(
        metrics_df, "doc_id", *bitmask_cols
    )
    assert set(
        values(
            evaluate_missing_rules(metrics_df.withColumn("failure_bits", lit(0))),
            "failure_bits",
        )
    ) == {0}


def test_policy_comparison_reports_counts_and_responsible_rules(spark, tmp_path):
    metrics_df = write_quality_metrics(
        make_corpus(spark, [text for text, _ in CASES]), str(tmp_path / "ledger")
    )
    changes = compare_policies(
        metrics_df,
        MIXED_CONTENT,
        Policy("quiet-1", ("too_short", "many_symbols", "mostly_capitals")),
    )
    assert values(changes, *changes.columns) == [
        (False, False, 2, 29, 0),
        (
            False,
            True,
            2,
            205,
            RULE_BITS["repeated_passages"] | RULE_BITS["repeated_lines"],
        ),
        (True, False, 2, 200, RULE_BITS["many_symbols"] | RULE_BITS["mostly_capitals"]),
        (True, True, 1, 100, 0),
    ]
    assert compare_policies(metrics_df.limit(0), BASE, PROSE).count() == 0


def test_filter_preserves_passing_rows_in_one_pass_without_a_shuffle(spark):
    docs = with_clashing_columns(
        make_corpus(
            spark, [generate_text(0, 40)] * 3 + [None, "short"], [1, 1, None, 2, 3]
        )
    )
    filtered_df = filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "kept", "row") == [
        (1, "extra", "extra")
    ] * 2 + [(None, "extra", "extra")]
    plan = get_query_plan(
        filter_by_policy(
            queries.read_corpus_table(
                spark, get_sample_dataset_path("sf0.001"), "documents"
            )
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_table_and_unknown_rule(spark):
    assert (
        filter_by_policy(make_corpus(spark, [])).count()
        == compute_rule_ablations(build_quality_metrics(make_corpus(spark, []))).count()
        == 0
    )
    with pytest.raises(ValueError, match="too_loud"):
        Policy("typo", ("too_loud",))
