"""Queries that run the corpus operators on a dataset directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from forecourt.llm import byte_bpe, quality_rules
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.near_duplicates import near_duplicate_groups
from forecourt.llm.pieces import Tokenizer, resolve_tokenizer_path
from forecourt.llm.quality_classifier import (
    MIN_SCORE,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from forecourt.llm.sharding import shard_table
from forecourt.llm.shingles import Similarity
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.url_filter import ALLOW, BLOCK, classify_urls
from forecourt.storage.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on a dataset, holding out a quarter of its labels."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_HOLDOUT_PREDICATE})"
    )
    return fit_rule_ensemble(_read_texts(spark, data_dir), train_labels_df)


def with_round_trip_digests(encoded_df: DataFrame, ranks: byte_bpe.Ranks) -> DataFrame:
    """Add SHA-256 digests of the packed ``ids`` and of their decoded bytes."""
    decoded = byte_bpe.decode("ids", ranks)
    return encoded_df.withColumns(
        {"ids_sha256": sha2("ids", 256), "decoded_sha256": sha2(decoded, 256)}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {MIN_SCORE}D) AS predicted",
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count and return their positions, sizes and checksums."""
    return shard_table(spark, f"{data_dir}/documents.parquet", shards).selectExpr(
        "doc_id",
        f"nvl(octet_length(text), 0) + {_RECORD_OVERHEAD_BYTES}L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the quality metrics and use them to evaluate every document against the prose policy."""
    metrics_df = quality_rules.write_quality_metrics(
        _read_texts(spark, data_dir), scratch_folder(spark, "ledger").path
    )
    base_failed = (quality_rules.BASE.failures() != 0).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality_rules.apply_policy(metrics_df)
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document's text."""
    return scan_licenses(_read_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, reporting the matching rule unless the model decided."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matched item IDs."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), Similarity(shingle_words=3, percent=85)
    ).drop("n_rows")


def token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's stream offset, token count and checksum."""
    path = scratch_folder(spark, "tokens").path
    write_token_files(
        _read_texts(spark, data_dir),
        path,
        Tokenizer(resolve_tokenizer_path(TOKENIZER, tokenizer_dir)),
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and the decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(TOKEN_RANKS, tokenizer_dir))
    return with_round_trip_digests(
        byte_bpe.encode_documents(_read_texts(spark, data_dir), ranks), ranks
    ).drop("ids")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
