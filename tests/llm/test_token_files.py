import zlib
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries, token_files
from forecourt.llm.addressable_codes import AddressableCodes
from forecourt.llm.pieces import Tokenizer, resolve_tokenizer_path
from forecourt.llm.token_files import (
    Segment,
    read_manifest,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    encode_with_tokenizers,
    pack_token_ids,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import get_query_plan, get_sample_dataset_path, values


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(resolve_tokenizer_path(queries.TOKENIZER))


def expected_token_stream(rows):
    documents, start = [], 0
    for doc_id, text in rows:
        ids = [*encode_with_tokenizers(text), 0]
        documents.append((doc_id, start, len(ids), pack_token_ids(ids)))
        start += len(ids)
    return documents


def test_sample_token_stream_matches_reference_tokenizer(spark):
    stream = queries.token_stream(spark, get_sample_dataset_path("sf0.01"))
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_token_stream(sorted(load_sample_texts().items()))
    ]
    assert values(stream, "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_sequential_and_random_access_to_edge_case_rows_across_segments(
    spark, tmp_path, tokenizer
):
    rows = [
        (-3, "a"),
        (-3, "b"),
        (-3, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**40, generate_text(0, 50_000)),
    ]
    doc_ids, texts = zip((None, "left out"), *reversed(rows))
    path = str(tmp_path / "tokens")
    write_token_files(
        with_clashing_columns(make_corpus(spark, texts, doc_ids)),
        path,
        tokenizer,
        segment_tokens=20,
    )
    expected = expected_token_stream(rows)
    assert (
        values(read_token_files(spark, path), "doc_id", "start", "n_tokens", "ids")
        == expected
    )

    tokens = [
        (token, doc_id)
        for doc_id, _, _, ids in expected
        for token in np.frombuffer(ids, "<u4").tolist()
    ]
    valid_positions = [*range(200), *range(200, len(tokens), 997), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, 0, None, -1, len(tokens)]],
        "position long",
    )
    assert values(
        lookup_tokens(positions_df, path), "position", "token_id", "doc_id"
    ) == [(pos, *tokens[pos]) for pos in valid_positions]

    manifest = read_manifest(spark, path).collect()
    assert len(manifest) > 3
    for entry in manifest:
        segment = Segment.open(f"{path}/segments/{entry.file}")
        assert segment.ids.at([entry.n_tokens // 2]).tolist() == [
            tokens[entry.start + entry.n_tokens // 2][0]
        ]


def test_multi_segment_runs_form_one_stream_without_a_join(spark, tmp_path, tokenizer):
    texts = [generate_text(seed, 1 + seed % 9) for seed in range(60)]
    path = str(tmp_path / "tokens")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(make_corpus(spark, texts), path, tokenizer, segment_tokens=40)
    runs = values(read_manifest(spark, path), "run")
    assert 2 < len(set(runs)) < len(runs) / 2
    documents = read_token_files(spark, path)
    expected = expected_token_stream(enumerate(texts))
    assert values(
        documents, *documents.columns
    ) == expected and "Exchange" not in get_query_plan(documents)

    tokens = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4").tolist()
    with support.settings(spark, support.NO_BROADCAST_CONF), patch.object(
        token_files, "_STRETCH", 25
    ):
        result = lookup_tokens(
            spark.range(-30, len(tokens) + 30).toDF("position"), path
        )
        assert values(result, "position", "token_id") == list(enumerate(tokens))


def test_empty_table(spark, tmp_path, tokenizer):
    path = str(tmp_path / "tokens")
    write_token_files(make_corpus(spark, []), path, tokenizer)
    assert (
        read_token_files(spark, path).count()
        == lookup_tokens(spark.range(3).toDF("position"), path).count()
        == 0
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    size=st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    bits=st.integers(0, 32),
    seed=st.integers(0, 999),
)
def test_addressable_codes_round_trip_by_index_and_range(size, bits, seed):
    rng = np.random.default_rng(seed)
    numbers = rng.integers(
        1 << np.minimum(rng.geometric(0.15, size), bits), dtype=np.int64
    ).astype(np.uint32)
    codes = AddressableCodes.from_words(AddressableCodes.of(numbers).to_words())
    indices, (start, stop) = rng.permutation(size), sorted(
        rng.integers(size + 1, size=2)
    )
    assert codes.at(indices).tolist() == numbers[indices].tolist()
    assert codes.between(start, stop).tolist() == numbers[start:stop].tolist()


def test_outliers_encode_compactly_and_invalid_reads_raise():
    numbers = np.arange(100_000, dtype=np.uint32) % 16
    numbers[::1000] = 2**32 - 1
    codes = AddressableCodes.of(numbers)
    assert [level.width for level in codes.levels][
        0
    ] == 4 and codes.to_words().nbytes < 0.66 * len(numbers)
    assert codes.at([1000, 1001]).tolist() == [2**32 - 1, 9]
    with pytest.raises(IndexError):
        codes.at([len(numbers)])
    with pytest.raises(ValueError, match="no token segment"):
        Segment.from_bytes(b"some other file")
