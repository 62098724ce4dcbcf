"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are short spans of pre-tokens, and every node stores the
character and token counts of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those, and updates their ancestors' sums. The tree is a regular column, so it can be
persisted with the text and reused for any number of later edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges, to_struct_array
from forecourt.llm.frames import with_struct_fields
from forecourt.llm.pieces import Tokenizer, split_into_pieces, unpack_ids
from forecourt.llm.tasks import make_block_udf, release_memory

EDITS = "array<struct<start: long, length: long, replacement: string>>"

_TOKEN_COUNT_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)
_PIECES_PER_LEAF = 16
_BLOCK_BYTES = 4 << 20

Leaves = tuple[list[int], list[int]]


def count_tokens(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` to every row. Null or empty text has zero tokens."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def build_trees(texts: pa.Array) -> pa.StructArray:
        trees = [
            SegmentTree.over(*leaves)
            for leaves in _build_leaves(texts, tokenizer_bc.value, _PIECES_PER_LEAF)
        ]
        return to_struct_array(**_tree_fields(trees))

    return with_struct_fields(
        docs_df,
        make_block_udf(build_trees, _TOKEN_COUNT_SCHEMA, _BLOCK_BYTES)(
            make_valid_utf8("text")
        ),
    )


def apply_edits(
    counted_df: DataFrame, edits: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Apply edits to each row's ``text``, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    ``edits`` is an array of (start, length, replacement), using zero-based character offsets into the
    original text. Edits are applied in start order, with ties in input order. Each is clipped to the text
    and to the end of the previous edit. Null edits and edits with a null start are skipped; a null length or
    replacement is treated as empty. Null text stays null if there are no edits and is otherwise treated as empty.
    """
    tokenizer_bc = counted_df.sparkSession.sparkContext.broadcast(tokenizer)

    def apply_block_edits(
        texts: pa.Array, trees: pa.StructArray, edits_by_row: pa.Array
    ) -> pa.StructArray:
        trees = list(
            map(
                SegmentTree,
                _to_python_lists(trees.field("chars")),
                _to_python_lists(trees.field("tokens")),
            )
        )
        return _edit_block(
            texts.to_pylist(), trees, edits_by_row.to_pylist(), tokenizer_bc.value
        )

    edit_udf = make_block_udf(
        apply_block_edits,
        f"text string, {_TOKEN_COUNT_SCHEMA}, reencoded_chars long",
        _BLOCK_BYTES,
    )
    return with_struct_fields(
        counted_df, edit_udf(make_valid_utf8("text"), "token_tree", edits.cast(EDITS))
    )


@dataclass
class Region:
    """A range of consecutive leaves, its character span, and the edits within it as (start, end, replacement)."""

    leaves: range
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)

    def edited(self, text: str) -> str:
        return _splice_text(text, self.edits, self.start, self.end)


@dataclass
class SegmentTree:
    """Array-backed tree: node 1 is the root, node i has children 2i and 2i + 1, and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> SegmentTree:
        return cls(_subtree_sums(leaf_chars), _subtree_sums(leaf_tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        chars = self.chars
        first_leaf = len(self.chars) // 2
        position = max(min(position, chars[1] - 1), 0)
        node = 1
        start = 0
        while node < first_leaf:
            node *= 2
            if position >= start + chars[node]:
                start, node = start + chars[node], node + 1
        return node, start

    def regions(self, edits: Iterable[tuple[int, int, str]]) -> list[Region]:
        """Group sorted edits into regions of affected leaves.

        A leaf boundary depends on the character on either side of it. Including one character of
        context around each edit keeps the region's boundaries valid in the edited text.
        """
        regions = []
        for start, end, replacement in edits:
            (first, first_start), (last, last_start) = self.leaf_at(
                start - 1
            ), self.leaf_at(end)
            if not regions or first >= regions[-1].leaves.stop:
                regions.append(Region(range(first, first), first_start, first_start))
            region = regions[-1]
            region.leaves, region.end = (
                range(region.leaves.start, last + 1),
                last_start + self.chars[last],
            )
            region.edits.append((start, end, replacement))
        return regions

    def replace(self, updates: Sequence[tuple[range, Leaves]]) -> None:
        """Replace ranges of leaves in place, rebuilding the tree if the new leaves do not fit."""
        if all(len(chars) <= len(span) for span, (chars, _) in updates):
            for span, leaves in updates:
                for sums, values in zip((self.chars, self.tokens), leaves):
                    for node, value in zip(span, values + [0] * len(span)):
                        _set_leaf(sums, node, value)
            return
        first_leaf = len(self.chars) // 2
        for span, (chars, tokens) in reversed(updates):
            self.chars[span.start : span.stop], self.tokens[span.start : span.stop] = (
                chars,
                tokens,
            )
        self.chars = _subtree_sums(
            [value for value in self.chars[first_leaf:] if value]
        )
        self.tokens = _subtree_sums(
            [value for value in self.tokens[first_leaf:] if value]
        )


def _subtree_sums(leaves: list[int]) -> list[int]:
    sums = level = leaves + [0] * (
        (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
    )
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]


def _set_leaf(sums: list[int], node: int, value: int) -> None:
    delta = value - sums[node]
    while node:
        sums[node] += delta
        node //= 2


def _build_leaves(
    texts: pa.Array, tokenizer: Tokenizer, pieces_per_leaf: int
) -> Iterator[Leaves]:
    """Return the per-leaf character and token counts for each text."""
    release_memory()
    pieces, offsets = split_into_pieces(texts)
    n_leaves = -(-np.diff(offsets) // pieces_per_leaf)
    boundaries = np.repeat(offsets[:-1], n_leaves) + pieces_per_leaf * concat_ranges(
        np.zeros_like(n_leaves), n_leaves
    )
    boundaries = np.append(boundaries, len(pieces))
    chars = np.diff(
        lengths_to_offsets(pc.utf8_length(pieces).to_numpy())[boundaries]
    ).tolist()
    tokens = np.diff(
        unpack_ids(tokenizer.encode_pieces(pieces))[1][boundaries]
    ).tolist()
    return (
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(lengths_to_offsets(n_leaves).tolist())
    )


def _edit_block(
    texts: list[str | None],
    trees: list[SegmentTree],
    edits_by_row: list[list | None],
    tokenizer: Tokenizer,
) -> pa.StructArray:
    regions_by_row = [
        tree.regions(_normalize_edits(edits or [], tree.chars[1]))
        for tree, edits in zip(trees, edits_by_row)
    ]
    patches_by_row = [
        [region.edited(text or "") for region in regions]
        for text, regions in zip(texts, regions_by_row)
    ]
    # Let leaves grow to twice their initial size so that most edits avoid rebuilding the tree.
    flat_patches = pa.array(
        [patch for patches in patches_by_row for patch in patches], pa.string()
    )
    new_leaves = _build_leaves(flat_patches, tokenizer, 2 * _PIECES_PER_LEAF)
    for row, (tree, regions) in enumerate(zip(trees, regions_by_row)):
        if regions:
            replacements = [
                (region.start, region.end, patch)
                for region, patch in zip(regions, patches_by_row[row])
            ]
            texts[row] = _splice_text(texts[row] or "", replacements, 0, tree.chars[1])
            tree.replace([(region.leaves, next(new_leaves)) for region in regions])
    reencoded_chars = pa.array(
        [sum(map(len, patches)) for patches in patches_by_row], pa.int64()
    )
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        **_tree_fields(trees),
        reencoded_chars=reencoded_chars,
    )


def _normalize_edits(
    edits: Iterable[Mapping | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    cursor = 0
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        yield start, cursor, edit["replacement"] or ""


def _splice_text(
    text: str, edits: Iterable[tuple[int, int, str]], start: int, end: int
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _tree_fields(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    list_type = pa.list_(pa.int32())
    chars = pa.array([tree.chars for tree in trees], list_type)
    tokens = pa.array([tree.tokens for tree in trees], list_type)
    return {
        "n_tokens": pc.list_element(tokens, 1).cast(pa.int64()),
        "token_tree": to_struct_array(chars=chars, tokens=tokens),
    }


def _to_python_lists(list_array: pa.ListArray) -> list[list[int]]:
    return [row.tolist() for row in list_array.to_numpy(zero_copy_only=False)]
