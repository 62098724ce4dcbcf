"""Jobs that run an operator on a dataset directory and write its full output to a new directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.llm import (
    byte_bpe,
    decontamination,
    quality_rules,
    queries,
    token_counts,
)
from forecourt.llm.license_templates import COMMON_TEMPLATES, read_templates
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.pieces import Tokenizer, id_array, resolve_tokenizer_path
from forecourt.llm.quality_classifier import score_quality
from forecourt.llm.sharding import shard_table, write_shards
from forecourt.llm.shingles import Similarity
from forecourt.llm.token_files import write_token_files
from forecourt.operators.columns import create_literal_df
from forecourt.schemas import layout


class Job(NamedTuple):
    run: Callable[..., None]
    options: dict[str, dict]


JOBS: dict[str, Job] = {}

_TOKENIZER_OPTION = {
    "help": "a tokenizer file; by default the usual one in TOKENIZER_DIR"
}


def job(**options: dict) -> Callable:
    """Register a function as a job under its name; ``options`` are ``argparse`` settings for its keyword arguments."""

    def register(func: Callable) -> Callable:
        flags = {
            f"--{name.replace('_', '-')}": settings
            for name, settings in options.items()
        }
        JOBS[func.__name__.replace("_", "-")] = Job(func, flags)
        return func

    return register


@job()
def classify(spark: SparkSession, data_dir: str, output: str) -> None:
    """Train the quality classifier on the labels, then write the model and the scored documents."""
    model = queries.train_quality_model(spark, data_dir)
    create_literal_df(spark, layout("json"), [(model.to_json(),)]).write.text(
        f"{output}/model"
    )
    score_quality(_read_documents(spark, data_dir), model).write.parquet(
        f"{output}/documents.parquet"
    )


@job(
    policy={
        "choices": quality_rules.POLICIES,
        "help": "the policy whose rules are weighed",
    },
    against={
        "choices": quality_rules.POLICIES,
        "help": "the policy that it would replace",
    },
)
def measure(
    spark: SparkSession,
    data_dir: str,
    output: str,
    policy: str = quality_rules.PROSE.version,
    against: str = quality_rules.BASE.version,
) -> None:
    """Write the quality metrics, a policy's per-rule ablations, and its comparison with a baseline policy."""
    baseline = quality_rules.POLICIES[against]
    candidate = quality_rules.POLICIES[policy]
    metrics_df = quality_rules.write_quality_metrics(
        _read_documents(spark, data_dir), f"{output}/ledger.parquet"
    )
    quality_rules.compute_rule_ablations(metrics_df, candidate).write.parquet(
        f"{output}/ablations.parquet"
    )
    quality_rules.compare_policies(metrics_df, baseline, candidate).write.parquet(
        f"{output}/changes.parquet"
    )


@job(
    shingle_words={"type": int},
    percent={"type": int, "help": "the least share of shingles in common"},
)
def deduplicate(
    spark: SparkSession, data_dir: str, output: str, **similarity: int
) -> None:
    """Write the deduplicated documents, keeping one per cluster of near duplicates."""
    deduplicated_df = drop_near_duplicates(
        _read_documents(spark, data_dir), Similarity(**similarity)
    )
    deduplicated_df.write.parquet(f"{output}/documents.parquet")


@job(
    spans={
        "action": "store_true",
        "help": "cut the passages out and keep their documents",
    }
)
def decontaminate(
    spark: SparkSession, data_dir: str, output: str, spans: bool = False
) -> None:
    """Remove documents that overlap the benchmark, or only the overlapping spans, and write the result."""
    decontaminate_fn = (
        decontamination.cut_contaminated_spans
        if spans
        else decontamination.drop_contaminated
    )
    clean_df = decontaminate_fn(
        _read_documents(spark, data_dir),
        queries.read_corpus_table(spark, data_dir, "benchmark"),
    )
    clean_df.write.parquet(f"{output}/documents.parquet")


@job(
    templates={"help": "a folder of licence texts to use in place of the built-in ones"}
)
def find_licenses(
    spark: SparkSession, data_dir: str, output: str, templates: str | None = None
) -> None:
    """Write the licenses detected in each document."""
    license_templates = read_templates(templates) if templates else COMMON_TEMPLATES
    scan_licenses(_read_documents(spark, data_dir), license_templates).write.parquet(
        f"{output}/licenses.parquet"
    )


@job()
def judge_urls(spark: SparkSession, data_dir: str, output: str) -> None:
    """Classify each page's URL as allowed or blocked and write the results."""
    queries.url_verdicts(spark, data_dir).write.parquet(f"{output}/verdicts.parquet")


@job(shards={"type": int, "required": True}, seed={"type": int})
def shard(
    spark: SparkSession, data_dir: str, output: str, shards: int, seed: int = 0
) -> None:
    """Write the documents in uniformly random order to shards of equal length."""
    write_shards(
        shard_table(spark, f"{data_dir}/documents.parquet", shards, seed),
        f"{output}/documents.parquet",
    )


@job(tokenizer=_TOKENIZER_OPTION)
def count_tokens(
    spark: SparkSession, data_dir: str, output: str, tokenizer: str | None = None
) -> None:
    """Write the documents with their token counts and token trees, applying the ``edits`` column if present."""
    docs = _read_documents(spark, data_dir)
    encoder = Tokenizer(tokenizer or resolve_tokenizer_path(queries.TOKENIZER))
    if "token_tree" not in docs.columns:
        docs = token_counts.count_tokens(docs, encoder)
    if "edits" in docs.columns:
        docs = token_counts.apply_edits(docs, col("edits"), encoder).drop("edits")
    docs.write.parquet(f"{output}/documents.parquet")


@job(tokenizer=_TOKENIZER_OPTION)
def encode(
    spark: SparkSession, data_dir: str, output: str, tokenizer: str | None = None
) -> None:
    """Encode each document using a BPE rank file and write its token ids as a Parquet list."""
    ranks = byte_bpe.read_ranks(
        tokenizer or resolve_tokenizer_path(queries.TOKEN_RANKS)
    )
    encoded_df = byte_bpe.encode_documents(_read_documents(spark, data_dir), ranks)
    encoded_df.withColumn("ids", id_array("ids")).write.parquet(
        f"{output}/tokens.parquet"
    )


@job(
    tokenizer=_TOKENIZER_OPTION,
    end_id={"type": int, "help": "the id that follows each document"},
)
def pack(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> None:
    """Write the corpus as binary token files that support random access."""
    encoder = Tokenizer(tokenizer or resolve_tokenizer_path(queries.TOKENIZER))
    write_token_files(_read_documents(spark, data_dir), output, encoder, end_id)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.read_corpus_table(spark, data_dir, "documents")
