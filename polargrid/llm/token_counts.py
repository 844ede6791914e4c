"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are short runs of whole pre-tokens, split at the tokenizer's word
boundaries. An edit is located in the tree with one character of context on each side, because it may merge or split
the adjacent pre-tokens. Only the affected leaves are re-encoded, and their ancestors' sums are updated. The count at
the root always equals the token count of the full text.

Null text is treated as empty and has no tokens; very long text just produces a deeper tree. Empty input returns no
rows, and an empty set of edits is a no-op. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other
columns are ignored, regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from polargrid.functions.sql import exprs
from polargrid.llm.batches import chunk_by_bytes
from polargrid.llm.corpus import deduplicate_by_id
from polargrid.llm.segment_tree import SegmentTree
from polargrid.llm.tokenizer import VALID_TEXT_SQL, WORD_START, EncodedWords, Tokenizer

WORDS_PER_LEAF = 32

_BYTES_PER_BATCH = 1 << 20
_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tree": _TREE_TYPE,
        "n_edits": pa.int64(),
        "n_reencoded": pa.int64(),
    }
)


@dataclass
class _EditedRegion:
    """A range of consecutive leaves affected by edits, with its character offsets in the fully edited text."""

    leaves: range
    start: int
    end: int


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, words_per_leaf: int = WORDS_PER_LEAF
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``tree`` and ``n_tokens`` per document. Save the result to apply edits later."""
    if words_per_leaf < 1:
        raise ValueError("a leaf needs at least one word")

    @arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees_udf(texts: pa.Array) -> pa.Array:
        encoded_chunks = tokenizer.encode_words(texts)
        return pa.array(
            [
                vars(tree)
                for chunk in encoded_chunks
                for tree in _build_segment_trees(chunk, words_per_leaf)
            ],
            _TREE_TYPE,
        )

    return (
        deduplicate_by_id(documents.select("doc_id", "text"))
        .selectExpr("doc_id", f"{VALID_TEXT_SQL} AS text")
        .withColumn("tree", build_trees_udf("text"))
        .selectExpr("*", "bigint(tree.tokens[1]) AS n_tokens")
    )


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    tokenizer: Tokenizer,
    words_per_leaf: int = WORDS_PER_LEAF,
) -> DataFrame:
    """Apply edits to the output of ``count_tokens``. The result can be passed back in to apply further edits.

    Adds ``n_tokens_before``, ``n_edits`` and ``n_reencoded``, the number of re-encoded characters.

    An edit replaces ``length`` characters (0 if null or negative) at the zero-based offset ``start`` of document
    ``doc_id`` with ``replacement`` (empty if null). All offsets refer to the text before this call, and a character
    covered by overlapping edits is removed once. Edits with the same start are deduplicated by keeping the longest,
    with ties broken by the greatest replacement. Edits with no matching document or an out-of-bounds start are ignored.
    """

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def apply_edits_udf(documents: pa.Array) -> pa.Array:
        def process_chunk(rows: slice) -> pa.Array:
            chunk = documents[rows].to_pylist()
            return pa.array(
                [
                    document
                    and _apply_document_edits(document, tokenizer, words_per_leaf)
                    for document in chunk
                ],
                _EDIT_RESULT_TYPE,
            )

        return pa.concat_arrays(
            list(
                map(
                    process_chunk,
                    chunk_by_bytes(documents.field("text"), _BYTES_PER_BATCH),
                )
            )
        )

    # Pass NULL for unedited documents to avoid serializing them to the Python worker.
    edited_col = apply_edits_udf(
        expr("if(edits IS NULL, NULL, struct(text, tree, edits))")
    ).alias("edited")
    with_edits = token_counts.select("doc_id", "text", "tree").join(
        _group_edits_by_document(token_counts, edits), "doc_id", "left"
    )
    return with_edits.select("*", edited_col).selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(edited.text, text) AS text",
        "coalesce(edited.tree, tree) AS tree",
        "bigint(coalesce(edited.tree.tokens[1], tree.tokens[1])) AS n_tokens",
        "bigint(tree.tokens[1]) AS n_tokens_before",
        "coalesce(edited.n_edits, 0) AS n_edits",
        "coalesce(edited.n_reencoded, 0) AS n_reencoded",
    )


def _group_edits_by_document(token_counts: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect each document's edits in order. Only one is kept per offset, so the text length bounds the array size."""
    length_sql = "greatest(bigint(length), 0)"
    replacement_sql = "make_valid_utf8(coalesce(replacement, ''))"
    return (
        edits.selectExpr(
            "doc_id",
            "bigint(start) AS start",
            f"{length_sql} AS length",
            f"{replacement_sql} AS replacement",
        )
        .groupBy("doc_id", "start")
        .agg(*exprs("max(struct(start, length, replacement)) AS edit"))
        .join(
            token_counts.selectExpr("doc_id", "char_length(text) AS n_chars"), "doc_id"
        )
        .where("start BETWEEN 0 AND n_chars")
        .groupBy("doc_id")
        .agg(*exprs("sort_array(collect_list(edit)) AS edits"))
    )


def _build_segment_trees(
    encoded: EncodedWords, words_per_leaf: int
) -> Iterator[SegmentTree]:
    char_offsets = np.append(0, np.cumsum(pc.utf8_length(encoded.words).to_numpy()))
    token_offsets = encoded.ids.offsets.to_numpy()
    for start, end in pairwise(encoded.bounds.tolist()):
        leaf_bounds = [*range(start, end, words_per_leaf), end]
        yield SegmentTree.of_leaves(
            np.diff(char_offsets[leaf_bounds]).tolist(),
            np.diff(token_offsets[leaf_bounds]).tolist(),
        )


def _apply_document_edits(
    document: dict, tokenizer: Tokenizer, words_per_leaf: int
) -> dict:
    tree = SegmentTree(**document["tree"])
    edits = document["edits"]
    text, regions = _splice_edits(document["text"], tree, edits)
    for region in reversed(regions):
        leaf_texts = _split_into_leaves(
            text[region.start : region.end], len(region.leaves), words_per_leaf
        )
        token_counts = [len(tokenizer.encode(leaf_text)) for leaf_text in leaf_texts]
        tree.replace(region.leaves, list(map(len, leaf_texts)), token_counts)
    return {
        "text": text,
        "tree": vars(tree),
        "n_edits": len(edits),
        "n_reencoded": sum(region.end - region.start for region in regions),
    }


def _splice_edits(
    text: str, tree: SegmentTree, edits: list[dict]
) -> tuple[str, list[_EditedRegion]]:
    """Return the edited text and the regions affected by the edits."""
    parts = []
    regions = []
    cursor = 0
    length_delta = 0
    for edit in edits:
        start = max(edit["start"], cursor)
        end = max(start, min(edit["start"] + edit["length"], len(text)))
        parts += text[cursor:start], edit["replacement"]
        (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.locate(
            start - 1
        ), tree.locate(end)
        region_start += length_delta
        if regions and first_leaf in regions[-1].leaves:
            previous_region = regions.pop()
            first_leaf = previous_region.leaves.start
            region_start = previous_region.start
        cursor = end
        length_delta = length_delta + len(edit["replacement"]) - (end - start)
        regions.append(
            _EditedRegion(
                range(first_leaf, last_leaf + 1),
                region_start,
                region_end + length_delta,
            )
        )
    return "".join([*parts, text[cursor:]]), regions


def _split_into_leaves(text: str, n_leaves: int, words_per_leaf: int) -> list[str]:
    """Split a region's new text across its existing leaves, unless they would exceed twice the target leaf size."""
    words = WORD_START.split(text) if text else []
    leaf_size = math.ceil(len(words) / n_leaves)
    if not 0 < leaf_size <= 2 * words_per_leaf:
        leaf_size = words_per_leaf
    return ["".join(words[i : i + leaf_size]) for i in range(0, len(words), leaf_size)]
