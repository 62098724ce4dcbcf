import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from forecourt.llm import queries
from forecourt.llm.url_filter import ALLOW, BLOCK, apply_rules, classify_urls
from forecourt.llm.url_model import fit_url_model
from tests.llm.support import collect_by_id, generate_text, with_clashing_columns
from tests.support import get_sample_dataset_path, read_table_rows, values

# Synthetic URLs with their expected host, path and matching rule.
URL_CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.com/en/", "", "", None),
    ("https://example.com", "example.com", "", None),
    ("https://Example.COM/en/1?a=/b#c", "example.com", "/en/1", "example.com/en/"),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("https://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None),
    ("http://É.net/fr/a\nb://c", "É.net", "/fr/a\nb://c", "net/fr/"),
    ("x?to=http://net/es/#/", "net", "/es/", "net/es/"),
    ("http://a.net?/es/", "a.net", "", None),
    ("://" + "a" * 200_000, "a" * 200_000, "", None),
]


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_url(seed, domain):
    """Generate a synthetic URL; odd seeds produce spam-like URLs."""
    name, topic = generate_text(seed, 2).split()
    return (
        f"http://{name}-win{seed}.{domain}/bet?ref={seed}"
        if seed % 2
        else f"https://{name}.{domain}/news/{topic}"
    )


def test_applies_longest_rule_matching_host_and_path(spark):
    docs = with_clashing_columns(
        create_pages_df(spark, [url for url, *_ in URL_CASES])
    ).withColumn("verdict", lit(1))
    results = collect_by_id(classify_urls(docs, queries.URL_RULES), "page_id")
    for page_id, expected in enumerate(URL_CASES):
        row = results[page_id]
        assert (row.url, row.host, row.path, row.rule) == expected and row[
            "a.b"
        ] == "extra"
        assert row.verdict == queries.URL_RULES.get(
            row.rule, ALLOW if row.allow_probability >= 0.5 else BLOCK
        )
    assert results[0].log_ratio == results[1].log_ratio


def test_classifies_every_sample_page(spark):
    dataset_dir = get_sample_dataset_path("sf0.1")
    results = collect_by_id(queries.url_verdicts(spark, dataset_dir), "page_id")
    assert results.keys() == {
        row["page_id"] for row in read_table_rows(dataset_dir, "pages")
    }
    rule_matches = [row for row in results.values() if row.rule]
    assert sum(
        (row.allow_probability >= 0.5) == (row.verdict == ALLOW) for row in rule_matches
    ) > 0.85 * len(rule_matches)


def test_model_generalizes_rules_to_unseen_hosts(spark):
    urls = [
        make_url(seed, "bad.example" if seed % 2 else "good.example")
        for seed in range(600)
    ]
    urls += [make_url(seed, "other.test") for seed in range(600, 800)]
    unmatched_df = classify_urls(
        create_pages_df(spark, urls), {"good.example/": ALLOW, "bad.example/": BLOCK}
    ).filter("rule IS NULL")
    assert values(unmatched_df, "page_id", "verdict") == [
        (seed, BLOCK if seed % 2 else ALLOW) for seed in range(600, 800)
    ]


def test_model_learns_rare_sites_despite_data_skew(spark):
    # Synthetic data: rare sites distinguishable only by their full names, mixed with 60,000 pages from two common sites.
    sites = {
        "".join(name): BLOCK if name.count("x") % 2 else ALLOW
        for name in product("xy", repeat=5)
    }
    urls = [
        f"http://common.{verdict}/{page}"
        for verdict in (ALLOW, BLOCK)
        for page in range(30_000)
    ]
    urls += [
        f"http://{site}.{verdict}/{page}"
        for site, verdict in sites.items()
        for page in range(12)
    ]
    urls += [f"http://{site}." for site in sites]
    unmatched_df = classify_urls(
        create_pages_df(spark, urls), {"allow/": ALLOW, "block/": BLOCK}
    ).filter("rule IS NULL")
    assert {
        host.rstrip("."): verdict
        for host, verdict in values(unmatched_df, "host", "verdict")
    } == sites


@pytest.mark.parametrize("broadcast_grams", [0, 30, 300, 100_000])
def test_log_ratios_match_reference_witten_bell_smoothing(spark, broadcast_grams):
    examples = create_pages_df(spark, [make_url(seed, "example") for seed in range(60)])
    examples = examples.selectExpr("url", "page_id % 2 = 0 AS accepted")

    def extract_transitions(url):
        text = "\x02" * 3 + re.sub(r"\d", "0", url.lower()) + "\x03"
        return [
            ([text[pos - length : pos] for length in range(4)], text[pos])
            for pos in range(3, len(text))
        ]

    transition_counts = defaultdict(Counter)
    for url, accepted in examples.filter("pmod(xxhash64(url), 5) != 0").collect():
        for contexts, symbol in extract_transitions(url):
            for context in contexts:
                transition_counts[accepted, context][symbol] += 1

    def compute_log_prob(accepted, contexts, symbol):
        prob = 1 / 61
        for context in contexts:
            if counts := transition_counts[accepted, context]:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    model = fit_url_model(examples, 3, broadcast_grams)
    assert collect_by_id(model.contexts, "context").keys() == {
        context for _, context in transition_counts
    }
    unseen_df = create_pages_df(
        spark, ["", "HTTP://X.ORG/~7", make_url(100, "test"), make_url(101, "test")]
    )
    for url, log_ratio in (
        model.with_log_ratio(unseen_df).select("url", "log_ratio").collect()
    ):
        char_log_ratios = [
            compute_log_prob(True, *transition) - compute_log_prob(False, *transition)
            for transition in extract_transitions(url)
        ]
        assert log_ratio == pytest.approx(
            sum(char_log_ratios) / len(char_log_ratios), abs=1e-5
        )


def test_allows_all_urls_when_there_are_no_blocked_examples(spark):
    classified_df = classify_urls(
        create_pages_df(spark, ["http://a.com/"] * 3 + ["http://b.org/", None]),
        queries.URL_RULES,
    )
    assert values(classified_df, "verdict", "allow_probability") == [(ALLOW, 0.5)] * 5
    assert classify_urls(create_pages_df(spark, []), queries.URL_RULES).count() == 0
    with pytest.raises(ValueError, match="slash"):
        apply_rules(create_pages_df(spark, []), {"com": ALLOW})
