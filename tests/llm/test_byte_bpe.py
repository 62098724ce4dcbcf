from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.byte_bpe import (
    decode,
    encode_documents,
    merge_pairs,
    pre_tokenize,
    read_ranks,
)
from forecourt.llm.pieces import (
    EncodingCache,
    Tokenizer,
    id_array,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    encode_with_tiktoken,
    encode_with_tokenizers,
    pack_token_ids,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import get_query_plan, get_sample_dataset_path, values

TRICKY_TEXTS = st.lists(
    st.text("  \n\t\r'sdlretA1.!é中 \u0085 　\x1c😀à…", max_size=30), max_size=6
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.TOKEN_RANKS))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(resolve_tokenizer_path(queries.TOKENIZER))


def test_sample_encoding_matches_tiktoken_and_round_trips(spark):
    result = collect_by_id(
        queries.token_round_trip(spark, get_sample_dataset_path("sf0.01"))
    )
    texts = load_sample_texts()
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = encode_with_tiktoken(text)
        content = (text or "").encode()
        assert tuple(result[doc_id])[1:] == (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(content).hexdigest(),
        )


@pytest.mark.parametrize("name", [queries.TOKEN_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encodes_edge_case_long_and_duplicate_rows_across_blocks(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    ranks = read_ranks(resolve_tokenizer_path(name))
    docs = with_clashing_columns(
        make_corpus(spark, texts, [None, 1] * len(EDGE_CASE_TEXTS) + [2])
    )
    encoded_df = encode_documents(docs, ranks, block_bytes=64)
    rows = encoded_df.select(
        "n_tokens", id_array("ids"), decode("ids", ranks).cast("string")
    ).collect()
    expected = [
        (
            len(encode_with_tiktoken(text, name)),
            encode_with_tiktoken(text, name),
            text or "",
        )
        for text in texts
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert values(encoded_df, "doc_id") == values(docs, "doc_id")


def test_shuffles_only_words_and_token_ids(spark, ranks):
    encoded_df = encode_documents(make_corpus(spark, ["a b"]), ranks)
    assert get_query_plan(encoded_df).count(
        "Exchange"
    ) == 2 and "Bucketed: true" in get_query_plan(encoded_df, "formatted")
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("scratch_")
    ]


def test_handles_empty_inputs_and_unknown_token_ids(spark, ranks):
    assert encode_documents(make_corpus(spark, []), ranks).count() == 0
    assert values(
        encode_documents(make_corpus(spark, [None, ""]), ranks), "n_tokens"
    ) == [0, 0]
    ids_df = spark.createDataFrame(
        [(pack_token_ids([ranks[b"a"], 2**32 - 1]),), (None,)], "ids binary"
    )
    assert values(
        ids_df.select(decode("ids", ranks).cast("string").alias("text")), "text"
    ) == ["", "a�"]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TRICKY_TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(ranks, tokenizer, texts):
    words, word_indices, offsets = pre_tokenize(pa.array(texts, pa.string()))
    ids = [merge_pairs(word.encode(), ranks) for word in words.to_pylist()]
    bpe_ids = [
        [token for index in word_indices[start:end] for token in ids[index]]
        for start, end in pairwise(offsets)
    ]
    assert bpe_ids == [encode_with_tiktoken(text) for text in texts]
    packed_ids = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert packed_ids == [
        pack_token_ids(encode_with_tokenizers(text)) for text in texts
    ]


def test_pre_tokenize_matches_tiktoken_on_old_and_newly_assigned_code_points(ranks):
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}  \n" for code_point in range(0x3100)
    )
    words, word_indices, _ = pre_tokenize(pa.array([text]))
    ids = [
        token
        for word in words.take(word_indices).to_pylist()
        for token in merge_pairs(word.encode(), ranks)
    ]
    assert ids == encode_with_tiktoken(text)


@pytest.mark.parametrize(
    ("max_bytes", "encoded"),
    [(1000, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "bb"])],
)
def test_cache_reencodes_words_only_after_eviction(max_bytes, encoded):
    cache_misses = []
    cache = EncodingCache(
        lambda words: cache_misses.extend(words) or [[len(word)] for word in words],
        max_bytes,
    )
    for words in (["a", "bb", "a"], ["ccc", "bb", "a"]):
        assert cache.ids_of(pa.array(words)).to_pylist() == [
            pack_token_ids([len(word)]) for word in words
        ]
    assert cache_misses == encoded


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
