"""Allow or block URLs by rule, falling back to a model trained on the rule-labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from forecourt.llm.url_model import UrlModel, fit_url_model

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the `apply_rules` columns and the model's ``log_ratio`` and ``allow_probability`` to every row.

    If no rule matches, ``verdict`` is `ALLOW` when the probability is at least ``min_probability``. If
    ``model`` is omitted, one is fitted on all URLs that match a rule. Null URLs are treated as empty, and
    identical URLs get the same verdict.
    """
    labelled_df = apply_rules(pages_df, rules)
    model = model or fit_url_model(
        labelled_df.select("url", (col("verdict") == ALLOW).alias("accepted"))
    )
    scored_df = model.with_log_ratio(labelled_df)
    scored_df = scored_df.withColumn(
        "allow_probability", model.probability(col("log_ratio"))
    )
    model_verdict = when(col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def apply_rules(pages_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    ``rules`` maps patterns such as ``example.com/en/`` to `ALLOW` or `BLOCK`. A rule matches its host and
    all subdomains by path prefix; ties between rules of equal length are broken by the longer host.
    The host is everything between the first ``://`` and the path, with A-Z lowercased. Host and path are
    empty if the URL is null or has no ``://``.
    """
    if malformed := [
        rule
        for rule, verdict in rules.items()
        if "/" not in rule or verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"a rule needs a slash and the verdict {ALLOW} or {BLOCK}: {malformed}"
        )
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, url_pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = pages_df.withColumns(
        {"host": host, "path": regexp_extract(url, url_pattern, 2)}
    )

    matched_rule = verdict = when(lit(False), lit(""))
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"))):
        domain, slash, path = rule.partition("/")
        matches = concat(lit("."), "host").endswith(f".{domain.lower()}") & col(
            "path"
        ).startswith(slash + path)
        matched_rule, verdict = matched_rule.when(matches, rule), verdict.when(
            matches, rules[rule]
        )
    return parsed_df.withColumns({"rule": matched_rule, "verdict": verdict})
