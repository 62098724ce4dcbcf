import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from forecourt.llm.__main__ import main
from forecourt.llm.quality_classifier import RuleEnsemble
from forecourt.llm.token_files import read_token_files
from tests.llm.support import make_corpus
from tests.support import get_sample_dataset_path, values


def run(command, output, data=None):
    main(
        [
            *command.split(),
            "--data",
            str(data or get_sample_dataset_path("sf0.001")),
            "--output",
            str(output),
        ]
    )


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("measure --policy base-1", "ablations", range(2, 3)),
        ("measure --policy mixed-1 --against mixed-1", "changes", range(2, 3)),
        ("deduplicate --shingle-words 3 --percent 90", "documents", range(150, 190)),
        ("decontaminate --spans", "documents", range(200, 201)),
        ("find-licenses", "licenses", range(200, 201)),
        ("judge-urls", "verdicts", range(50, 51)),
        ("shard --shards 3", "documents", range(200, 201)),
        ("encode", "tokens", range(200, 201)),
    ],
)
def test_job_writes_output_table(spark, tmp_path, line, table, rows):
    run(line, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/{table}.parquet").count() in rows


def test_classify_writes_model_and_scores(spark, tmp_path):
    run("classify", tmp_path)
    assert RuleEnsemble.from_json(
        spark.read.text(f"{tmp_path}/model", wholetext=True).first().value
    ).weights
    assert "score" in spark.read.parquet(f"{tmp_path}/documents.parquet").columns


def test_pack_does_not_overwrite_token_files(spark, tmp_path):
    run("pack", tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        run("pack", tmp_path)
    assert read_token_files(spark, str(tmp_path)).count() == 200


def test_count_tokens_applies_document_edits(spark, tmp_path):
    docs = make_corpus(spark, ["a b"]).withColumn(
        "edits", expr("array(struct(3, 0, ' c'))")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    run("count-tokens", tmp_path / "out", tmp_path)
    assert values(
        spark.read.parquet(f"{tmp_path}/out/documents.parquet"), "text", "n_tokens"
    ) == [("a b c", 3)]
