"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and encoding.

Each stage takes the session, the previous stage's output and the dataset directory. The four filter
stages return the retained rows unchanged, including any extra columns; the last stage returns token
ids. Null and empty texts fail the quality rules, duplicate rows are reduced to one, rows with a null
id bypass deduplication, and empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import byte_bpe, queries
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.frames import store
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.pieces import resolve_tokenizer_path
from forecourt.llm.quality_classifier import filter_by_score
from forecourt.llm.quality_rules import filter_by_policy
from forecourt.llm.shingles import Similarity
from forecourt.session import create_cluster_session
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import publish


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labelled documents."""
    return filter_by_score(docs, queries.train_quality_model(spark, sf_dir))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every rule in the prose quality policy."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the dataset's benchmark."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and of the decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(queries.TOKEN_RANKS))
    return queries.with_round_trip_digests(
        byte_bpe.encode_documents(docs, ranks), ranks
    )


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the `STAGES` on the dataset's documents, materialising each stage's output as Parquet.

    With an ``output_dir``, each output is saved there under the stage name, and an interrupted run
    resumes after the last completed stage. Otherwise, outputs last only as long as the session.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output_dir is None:
            docs = store(stage(spark, docs, sf_dir), name)
            continue
        stage_dir = Folder(spark, output_dir) / name
        if not stage_dir.exists():
            publish(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="the dataset folder")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args()
    encoded_df = run(create_cluster_session("corpus pipeline"), args.data, args.output)
    print(f"{encoded_df.count()} documents encoded")


if __name__ == "__main__":
    main()
