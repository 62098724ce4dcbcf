import random
import re
import textwrap
from itertools import combinations

import pytest

from forecourt.llm import queries
from forecourt.llm.license_templates import COMMON_TEMPLATES, read_templates
from forecourt.llm.licenses import find_license_matches, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    load_sample_texts,
    word_ngrams,
    with_clashing_columns,
)
from tests.support import get_query_plan, get_sample_dataset_path, values

LONGEST_TEMPLATES = dict(
    sorted(COMMON_TEMPLATES, key=lambda template: len(template[1]))
)


def dice(left, right):
    left, right = (
        set(word_ngrams(re.findall(r"[^\W_]+", text.lower()), 2))
        for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def make_license_header(license_text):
    """Format a license as a line-wrapped source comment with blank lines between clauses."""
    paragraphs = re.split(r"\n\n|\n(?=\d\. )", license_text)
    return "\n#\n".join(
        textwrap.fill(text, 72, initial_indent="# ", subsequent_indent="# ")
        for text in paragraphs
    )


def test_detects_sample_licenses_without_python_udfs(spark):
    license_by_keyword = {
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    result = queries.document_licenses(spark, get_sample_dataset_path("sf0.01"))
    texts = load_sample_texts()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", get_query_plan(result)
    )
    actual = {doc_id: row.licenses for doc_id, row in collect_by_id(result).items()}
    assert actual == {
        doc_id: [
            license_by_keyword[keyword]
            for keyword in license_by_keyword
            if keyword in (text or "")
        ]
        for doc_id, text in texts.items()
    }
    assert any(actual.values())


def test_identifies_licenses_regardless_of_formatting(spark):
    texts = [
        text.upper().replace("\n", "\n * ").replace("LICENSE", "LICENCE")
        for text in LONGEST_TEMPLATES.values()
    ]
    texts += [
        f"{generate_text(0, 500)}\n\n{text}\n\n{generate_text(1, 500)}"
        for text in LONGEST_TEMPLATES.values()
    ]
    results = collect_by_id(scan_licenses(make_corpus(spark, texts)))
    best_matches = [
        (results[doc_id].license_id, results[doc_id].dice)
        for doc_id in range(len(texts))
    ]
    assert best_matches == [(name, 1) for name in LONGEST_TEMPLATES] * 2


def test_detects_multi_paragraph_license_in_long_text(spark):
    prefix = generate_text(0, 300)
    suffix = generate_text(1, 2000)
    texts = [
        f"{make_license_header(text)}\n\n{suffix}"
        for text in LONGEST_TEMPLATES.values()
    ]
    texts += [
        f"{prefix}\n{make_license_header(text)}\n{suffix}"
        for text in LONGEST_TEMPLATES.values()
    ]
    texts += [
        f"{prefix}. {' '.join(text.split())}. {suffix}"
        for text in LONGEST_TEMPLATES.values()
    ]
    results = collect_by_id(scan_licenses(make_corpus(spark, texts)))
    assert [
        doc_id
        for doc_id, name in enumerate([*LONGEST_TEMPLATES] * 3)
        if tuple(results[doc_id]) != (doc_id, name, 1, [name])
    ] == []


def test_each_notice_matches_one_license_without_masking_others(spark):
    bsd2, bsd3, apache = (
        LONGEST_TEMPLATES[name]
        for name in ("BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")
    )
    # The copyright holder is fictional.
    expected = {
        bsd3.replace("the copyright holder nor", "Example Widgets nor"): [
            "BSD-3-Clause"
        ],
        f"{bsd2}\n\n{bsd3}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{bsd3}\n\n" * 20: ["BSD-3-Clause"],
        f"{bsd2}\n\nIcons are released under the MIT License": ["BSD-2-Clause", "MIT"],
        apache.replace("Unless", "All rights reserved. Unless"): [
            "Apache-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        LONGEST_TEMPLATES["MIT"].partition("\n\n")[0]: ["MIT"],
    }
    results = collect_by_id(
        scan_licenses(
            make_corpus(
                spark,
                [
                    f"{make_license_header(text)}\n\n{generate_text(0, 500)}"
                    for text in expected
                ],
            )
        )
    )
    assert [results[doc_id].licenses for doc_id in range(len(expected))] == list(
        expected.values()
    )


@pytest.mark.parametrize("min_percent", [50, 80])
def test_best_score_matches_brute_force_over_sentence_spans(spark, min_percent):
    rng = random.Random(0)
    template = generate_text(0, 24)
    fragments = [
        " ".join(template.split()[start : start + 3]) for start in range(0, 24, 3)
    ]
    texts, expected = [], []
    for seed in range(1, 200):
        sentences = [
            fragment
            for fragment in fragments * rng.randint(1, 2)
            if rng.random() < 0.85
        ]
        for extra in rng.choices(
            [
                *fragments,
                generate_text(seed, 1),
                generate_text(seed, 4),
                generate_text(seed, 80),
            ],
            k=rng.randint(0, 8),
        ):
            sentences.insert(rng.randint(0, len(sentences)), extra)
        texts.append(
            "".join(
                sentence + rng.choice([". ", "\n", "!\n\n"]) for sentence in sentences
            )
        )
        spans = combinations(range(len(sentences) + 1), 2)
        best_score = max(
            dice(" ".join(sentences[start:end]), template) for start, end in spans
        )
        expected.append(best_score if 100 * best_score >= min_percent else None)
    results = collect_by_id(
        scan_licenses(make_corpus(spark, texts), [("t", template)], min_percent)
    )
    assert (
        [results[doc_id].dice for doc_id in range(len(texts))] == expected
        and any(expected)
        and not all(expected)
    )


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_pruning_preserves_all_matches(spark, min_percent):
    templates = [(f"t{size}", generate_text(size, size)) for size in (3, 11, 40)]
    texts = [
        f"{' '.join(text.split()[offset:])} {generate_text(99, padding)}"
        for _, text in templates
        for offset in range(0, 30, 2)
        for padding in (0, 1, 5, 20, 60)
    ]
    expected = [
        (doc_id, name, dice(text, template))
        for doc_id, text in enumerate(texts)
        for name, template in templates
        if 100 * dice(text, template) >= min_percent
    ]
    matches = find_license_matches(make_corpus(spark, texts), templates, min_percent)
    assert values(matches, "doc_id", "license_id", "dice") == expected


def test_edge_cases_ties_and_multiple_licenses(spark, tmp_path):
    # The copyright holder is fictional.
    multi_license_text = f"{generate_text(0, 100_000)}. Copyright 2020 Ann Example. All rights reserved.\nReleased under the MIT licence"
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            multi_license_text,
            multi_license_text,
            "All rights reserved",
        ],
        [*range(len(EDGE_CASE_TEXTS)), 99, 99, None],
    )
    results = collect_by_id(scan_licenses(with_clashing_columns(docs)))
    assert all(
        tuple(results[doc_id])[1:] == (None, None, [])
        for doc_id in range(len(EDGE_CASE_TEXTS))
    )
    assert (
        tuple(results[99])
        == (99, "MIT", 1.0, ["LicenseRef-All-Rights-Reserved", "MIT"])
        and results[None].dice == 1
    )
    for name in ("b", "a"):
        (tmp_path / f"{name}.txt").write_text("free for all")
    assert values(
        scan_licenses(make_corpus(spark, ["Free for all!"]), read_templates(tmp_path)),
        "licenses",
    ) == [["a"]]


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    assert values(
        scan_licenses(make_corpus(spark, ["All rights reserved."]), []), "licenses"
    ) == [[]]
