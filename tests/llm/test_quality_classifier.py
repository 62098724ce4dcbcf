import zlib

import pytest

from forecourt.llm import queries
from forecourt.llm.quality_classifier import (
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_score,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import get_sample_dataset_path, read_table_rows, values


def make_labels(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, quality int")


def styled(seed):
    """Return a synthetic (text, label) pair, labeled 0 if the text is both uppercase and symbol-heavy."""
    text = generate_text(seed, 40 + seed % 50)
    text = text.upper() if seed & 1 else text
    return text.replace(" ", "# ") if seed & 2 else text, int(seed & 3 != 3)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(styled, range(400)))
    invalid_labels = [(None, 1), (3, None), (999, 0)]
    return fit_rule_ensemble(
        make_corpus(spark, texts),
        make_labels(spark, [*enumerate(labels), *invalid_labels]),
    )


def test_predicts_held_out_labels(spark):
    scores = collect_by_id(
        queries.quality_scores(spark, get_sample_dataset_path("sf0.01"))
    )
    assert scores.keys() == load_sample_texts().keys()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        row
        for row in read_table_rows(get_sample_dataset_path("sf0.01"), "labels")
        if scores[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            scores[row["doc_id"]].predicted == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    dataset_dir = get_sample_dataset_path("sf0.001")
    queries.read_corpus_table(spark, dataset_dir, "documents").repartition(
        5
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flip_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels = queries.read_corpus_table(spark, dataset_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.train_quality_model(
        spark, str(tmp_path)
    ) == queries.train_quality_model(spark, dataset_dir)


def test_model_learns_conjunction_and_round_trips_through_json(spark, model):
    assert any(" AND " in rule for rule in model.weights)
    assert RuleEnsemble.from_json(model.to_json()) == model
    texts, labels = zip(*map(styled, range(400, 480)))
    assert values(filter_by_score(make_corpus(spark, texts), model), "doc_id") == [
        doc_id for doc_id, label in enumerate(labels) if label
    ]


def test_score_is_sigmoid_of_weighted_rule_sum(spark):
    model = RuleEnsemble(
        -1.0, {"words > 1.5D": 1.0, "words > 2.5D AND capital_share <= 0.5D": 2.0}
    )
    scores = values(
        score_quality(make_corpus(spark, ["a", "a b", "a b c", "A B C"]), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [0.268941, 0.5, 0.880797, 0.5], abs=1e-6
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = with_clashing_columns(
        make_corpus(
            spark,
            EDGE_CASE_TEXTS * 2,
            [None] * len(EDGE_CASE_TEXTS) + [7] * len(EDGE_CASE_TEXTS),
        )
    )
    scored_df = score_quality(docs, model)
    assert (
        scored_df.columns == [*docs.columns, "score"]
        and filter_by_score(docs, model).columns == docs.columns
    )
    scores = values(scored_df, "text", "score")
    assert len(scores) == 2 * len(set(scores)) == 2 * len(EDGE_CASE_TEXTS)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)[""]
    )
    assert score_quality(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 4), ([1, 1], 4), ([0, 0], 0), ([0, 1, 0, 1], 0)]
)
def test_uninformative_labels_produce_a_constant_score(spark, labels, kept):
    docs = make_corpus(spark, ["the same text"] * 4)
    assert (
        filter_by_score(
            docs, fit_rule_ensemble(docs, make_labels(spark, enumerate(labels)))
        ).count()
        == kept
    )
