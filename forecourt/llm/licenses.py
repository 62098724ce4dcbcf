"""License detection by Dice coefficient over word bigrams, using only built-in Spark functions.

A license can be a whole document or a single line, so templates are compared with every *passage*,
meaning every run of consecutive sentences. Line breaks also end sentences, so the passages include
the full text and every run of lines or paragraphs.

For bigram sets A and T, the coefficient 2 * |A & T| / (|A| + |T|) can reach d only if the intersection,
and therefore each set, is at least d / (2 - d) times the size of either set. This bound allows two
lossless pruning steps. Length filtering compares a passage only with templates of a compatible size.
Prefix filtering splits a document into passages only if it contains one of a template's *anchors*,
a subset of its bigrams large enough that every match must include at least one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_repeat,
    array_sort,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    expr,
    flatten,
    floor,
    get,
    inline,
    lag,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from forecourt.llm.frames import store
from forecourt.llm.license_templates import COMMON_TEMPLATES
from forecourt.operators.columns import create_literal_df
from forecourt.schemas import INT, layout

MAX_TEMPLATE_CHARS = 16_000_000

_SENTENCE_END = r"[.!?]\s|\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Return the sorted ``licenses`` for each ``doc_id``, with the ``license_id`` and ``dice`` of its best match.

    Documents with no match, including null or empty texts, get an empty list and nulls in the other two
    columns. Ties are broken by longer passage, then by license ID. Rows with the same ID, including a
    null ID, are treated as one document.
    """
    matches = find_license_matches(docs, templates, min_percent).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    best_match = F.min(
        when(
            col("dice").isNotNull(),
            struct(-col("dice"), -col("n_bigrams"), "license_id"),
        )
    )
    return matches.groupBy("doc_id").agg(
        best_match["license_id"].alias("license_id"),
        F.max("dice").alias("dice"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Return the distinct license matches as ``doc_id``, ``n_bigrams``, ``license_id`` and ``dice``.

    ``templates`` holds (license_id, text) pairs totaling at most `MAX_TEMPLATE_CHARS` characters. Passages
    whose best coefficient is below ``min_percent`` are dropped. Overlapping passages that match similar
    templates count as one match, so a license's opening clauses are not also reported as a shorter license.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie in 1 to 100")
    index = _build_bigram_index(docs.sparkSession, templates)
    is_anchor = _can_reach_threshold(
        col("template_size") - col("place"), col("template_size"), min_percent
    )
    anchors = [
        row.bigram
        for row in index.filter(is_anchor).select("bigram").distinct().collect()
    ]
    text = col("text")
    candidates = docs.select("doc_id", "text").filter(
        exists(word_bigrams(text), lambda bigram: bigram.isin(anchors))
    )
    candidates = store(
        candidates.withColumn("text_id", monotonically_increasing_id()),
        "license-suspects",
    )

    # The remaining steps operate per text, so repartitioning the texts once avoids shuffling their bigrams.
    bigrams = _bigram_positions(candidates.repartition("text_id"))
    passages = _find_matching_passages(
        bigrams, _find_candidate_starts(bigrams, index, min_percent), index, min_percent
    )
    return _resolve_overlapping_matches(
        passages.join(
            broadcast(_find_similar_templates(index, min_percent)), "template"
        )
    ).distinct()


def word_bigrams(text: Column) -> Column:
    """Extract word bigrams, normalizing case, punctuation, whitespace and the "licence"/"license" spelling."""
    words = regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " ")
    normalized = replace(words, lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit("(?<![^ ])(?=([^ ]++ [^ ]++))[^ ]++ "), 1)


def _can_reach_threshold(overlap: Column, size: Column, min_percent: int) -> Column:
    """Check whether a set of ``size`` elements can reach the Dice threshold with ``overlap`` shared elements."""
    return overlap.cast("long") * (200 - min_percent) >= size.cast("long") * min_percent


def _bigram_positions(texts: DataFrame) -> DataFrame:
    """Return each ``bigram`` with the sentence indices of its first word (``opens``) and second word (``closes``).

    ``before`` is the ``opens`` value of the bigram's previous occurrence, or -1 if there is none.
    ``seen`` is the running count of distinct bigrams in the text.
    """
    word_counts = transform(
        split(lower("text"), _SENTENCE_END),
        lambda sentence: regexp_count(sentence, lit(r"[\p{L}\p{N}]+")),
    )
    sentence_indices = flatten(
        transform(word_counts, lambda n_words, i: array_repeat(i, n_words))
    )
    bigrams = (
        texts.withColumns(
            {"bigram": word_bigrams(col("text")), "opens": sentence_indices}
        )
        .withColumn("closes", F.slice("opens", 2, F.size("opens")))
        .select(
            "doc_id", "text_id", posexplode(arrays_zip("bigram", "opens", "closes"))
        )
        .select("doc_id", "text_id", "pos", "col.*")
        .filter("bigram IS NOT NULL")
    )
    prev_occurrence = lag("opens", 1, -1).over(
        Window.partitionBy("text_id", "bigram").orderBy("pos")
    )
    distinct_count = count_if(col("before") < 0).over(
        Window.partitionBy("text_id").orderBy("pos")
    )
    return bigrams.withColumn("before", prev_occurrence).withColumn(
        "seen", distinct_count
    )


def _find_candidate_starts(
    bigrams: DataFrame, index: DataFrame, min_percent: int
) -> DataFrame:
    """Find sentences that contain a template bigram followed by enough others within the template's size bound.

    A passage starting elsewhere either does not match or scores at least as well without its first
    sentence. A matching passage from ``start`` has at most ``longest`` distinct bigrams, so ``reach``
    is an upper bound on ``seen`` at its end.
    """
    size = col("template_size").cast("long")
    min_hits = ceil(size * min_percent / (200 - min_percent)).cast("int")
    max_bigrams = floor(size * (200 - min_percent) / min_percent)
    dense_hits = F.filter(
        "hits",
        lambda hit, i: get("hits", i + min_hits - 1)["seen"] - hit["seen"]
        < max_bigrams,
    )
    return (
        bigrams.join(broadcast(index), "bigram")
        .groupBy("text_id", "template", "template_size")
        .agg(
            expr("sort_array(collect_list(struct(seen, opens))) AS hits"),
            expr("count_if(before < 0) AS shared"),
        )
        .filter(_can_reach_threshold(col("shared"), size, min_percent))
        .select("text_id", max_bigrams.alias("longest"), inline(dense_hits))
        .groupBy("text_id", col("opens").alias("start"))
        .agg(
            F.max("longest").alias("longest"),
            expr("max(seen) + max(longest) + 1 AS reach"),
        )
    )


def _find_matching_passages(
    bigrams: DataFrame, starts: DataFrame, index: DataFrame, min_percent: int
) -> DataFrame:
    """Return each matching passage, from sentence ``start`` to ``end``, with its best-matching template.

    A bigram is counted at its first occurrence after a start, so running totals give the size and overlap
    for every end in one pass. ``support`` is the size of the intersection minus that of the symmetric difference.
    """
    passage_window = Window.partitionBy("text_id", "start").orderBy("end")
    template_window = Window.partitionBy("text_id", "start", "template").orderBy("end")
    passage_cols = "doc_id", "text_id", "start", "end", "n_bigrams"
    return (
        bigrams.join(starts.hint("merge"), "text_id")
        .filter("before < start AND start <= opens AND seen <= reach")
        .withColumnRenamed("closes", "end")
        .withColumn("n_bigrams", count("*").over(passage_window).cast("int"))
        .filter("n_bigrams <= longest")
        .join(broadcast(index), "bigram")
        .filter(
            _can_reach_threshold(col("template_size"), col("n_bigrams"), min_percent)
        )
        .groupBy(*passage_cols, "template", "template_size", "license_id")
        .count()
        .withColumn("shared", F.sum("count").over(template_window))
        .filter(f"200 * shared >= {min_percent}L * (n_bigrams + template_size)")
        .withColumn("dice", expr("2 * shared / (n_bigrams + template_size)"))
        .withColumn("support", expr("3 * shared - n_bigrams - template_size"))
        .groupBy(*passage_cols)
        .agg(expr("min(struct(-dice, license_id, template, dice, support)) AS closest"))
        .select(
            *passage_cols,
            "closest.license_id",
            "closest.template",
            "closest.dice",
            "closest.support",
        )
    )


def _find_similar_templates(index: DataFrame, min_percent: int) -> DataFrame:
    """List the templates similar to each ``template``, including itself, in ``alike``.

    Two templates are similar if either could contain a match for the other.
    """
    others = index.selectExpr(
        "bigram", "template AS other", "template_size AS other_size"
    )
    pairs = index.join(broadcast(others), "bigram").withColumn(
        "smaller", least("template_size", "other_size")
    )
    overlaps = pairs.groupBy("template", "other", "smaller").count()
    similar_pairs = overlaps.filter(
        _can_reach_threshold(col("count"), col("smaller"), min_percent)
    )
    return similar_pairs.groupBy("template").agg(collect_list("other").alias("alike"))


def _resolve_overlapping_matches(passages: DataFrame) -> DataFrame:
    """Deduplicate overlapping passages with similar templates, keeping the one with the highest ``support``.

    Each retained match is reported with the metrics of the best-scoring overlapping passage for the same license.
    """

    def overlaps(left: Column, right: Column) -> Column:
        return (left["start"] <= right["end"]) & (right["start"] <= left["end"])

    def add_if_new(acc: Column, passage: Column) -> Column:
        is_duplicate = exists(
            acc,
            lambda x: overlaps(x, passage)
            & array_contains(x["alike"], passage["template"]),
        )
        return when(is_duplicate, acc).otherwise(concat(acc, array(passage)))

    def get_best_metrics(passage: Column) -> Column:
        overlapping = F.filter(
            "ranked",
            lambda x: overlaps(x, passage) & (x["license_id"] == passage["license_id"]),
        )
        return array_max(transform(overlapping, lambda x: x["figures"]))

    metrics = struct("dice", "n_bigrams", "license_id").alias("figures")
    sort_keys = -col("support"), -col("dice"), "license_id", col("end") - col("start")
    ranked = sort_array(
        collect_list(struct(*sort_keys, "start", "end", "template", "alike", metrics))
    )
    deduplicated = aggregate("ranked", F.slice("ranked", 1, 0), add_if_new)
    return (
        passages.groupBy("doc_id", "text_id")
        .agg(ranked.alias("ranked"))
        .select("doc_id", inline(transform(deduplicated, get_best_metrics)))
        .select("doc_id", "n_bigrams", "license_id", "dice")
    )


def _build_bigram_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Index each template's distinct bigrams. ``place`` ranks them longest first, as long bigrams tend to be rare."""
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates are broadcast and must not exceed {MAX_TEMPLATE_CHARS} characters; scan in turns"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_literal_df(
        spark, layout("template license_id text", template=INT), rows
    )
    bigrams = array_distinct(word_bigrams(col("text")))
    by_length = array_sort(
        transform(
            bigrams, lambda bigram: struct(-length(bigram), bigram.alias("bigram"))
        )
    )
    return templates_df.withColumn("bigrams", by_length["bigram"]).selectExpr(
        "template",
        "license_id",
        "size(bigrams) AS template_size",
        "posexplode(bigrams) AS (place, bigram)",
    )
