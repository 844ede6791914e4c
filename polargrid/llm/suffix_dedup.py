"""Exact substring deduplication with suffix arrays, keeping only the first occurrence of each long byte string.

Suffixes are partitioned by the anchor of their leading bytes (``anchors``), so all occurrences of a substring land in
the same task, and text whose anchors are unique is never distributed. Each task sorts its suffixes by bucket-pointer
refinement (``suffix_sort``) and keeps the earliest of each run of matches. Hashes are only used for partitioning;
matches are verified on the bytes.

Identical excerpts have identical suffixes, so colocated excerpts are deduplicated both before and after the shuffle,
keeping the first. A skewed anchor with too many segments is salted across tasks. Duplicates found within a salted
group are final, and the remaining text goes through another pass with longer anchors. The group size limit affects
the number of passes, never the result.

Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and very long text is partitioned like any
other. Empty input produces empty output. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Extra
columns are ignored or passed through, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from polargrid.functions.sql import exprs
from polargrid.llm.anchors import find_shared_segments
from polargrid.llm.batches import (
    TEXT_BYTES,
    flatten_to_bytes,
    map_small_groups,
    is_run_start,
    chunk_by_bytes,
)
from polargrid.llm.corpus import merge_spans, deduplicate_by_id, store
from polargrid.llm.suffix_sort import GRAM_BYTES, mark_duplicate_positions
from polargrid.session import drop_materialized

MIN_BYTES = 100
SEGMENTS_PER_GROUP = 256
_MAX_STRING_LENGTH = 10_000
_SEGMENTS_PER_SUFFIX_ARRAY = 2048
_BYTES_PER_BATCH = 1 << 20
_MATCH_SCHEMA = "doc_id long, start int, end int, bytes binary"
_EXCERPT_SCHEMA = f"{_MATCH_SCHEMA}, is_split boolean, share long"


def remove_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_group: int = SEGMENTS_PER_GROUP,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` (see ``find_duplicate_spans``) and the remaining bytes as ``kept``."""
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    return (
        documents.join(
            find_duplicate_spans(documents, min_bytes, segments_per_group),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id", f"{TEXT_BYTES} AS bytes", "coalesce(spans, array()) AS spans"
        )
        .select(
            "doc_id",
            expr("bigint(length(bytes)) AS n_bytes"),
            "spans",
            _bytes_without_spans(whole_characters=False),
        )
    )


def deduplicate_text(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_group: int = SEGMENTS_PER_GROUP,
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all other columns and dropping fully duplicated documents.

    A character is removed only if all of its bytes are duplicates, so the text remains valid UTF-8.
    """
    documents = deduplicate_by_id(documents)
    return (
        documents.select("doc_id", struct("*").alias("row"))
        .join(
            find_duplicate_spans(documents, min_bytes, segments_per_group),
            "doc_id",
            "left",
        )
        .filter(
            "spans IS NULL OR spans[0].end - spans[0].start < octet_length(row.text)"
        )
        .selectExpr(
            "row", "spans", "if(spans IS NULL, NULL, binary(row.text)) AS bytes"
        )
        .select("row", _bytes_without_spans(whole_characters=True))
        .select(
            col("row")
            .withField("text", expr("coalesce(string(kept), row.text)"))
            .alias("row")
        )
        .select("row.*")
    )


def find_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_group: int = SEGMENTS_PER_GROUP,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document containing duplicate text. Document ids must be unique.

    Spans are the maximal UTF-8 byte ranges ``[start, end)`` covered by substrings of ``min_bytes`` bytes that also
    occur in a document with a smaller id or start earlier in the same document.
    """
    if not GRAM_BYTES <= min_bytes <= _MAX_STRING_LENGTH or segments_per_group < 2:
        raise ValueError(
            f"strings have {GRAM_BYTES} to {_MAX_STRING_LENGTH} bytes, and groups at least 2 segments"
        )
    find_matches = partial(_find_excerpt_matches, length=min_bytes)
    passages = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "0 AS origin", f"{TEXT_BYTES} AS bytes"
    )
    match_dfs, duplicates = [], None
    for anchor_bytes in chain((min_bytes // 3, min_bytes * 5 // 6), repeat(min_bytes)):
        segments = store(find_shared_segments(passages, min_bytes, anchor_bytes))
        excerpts = _build_excerpts(passages, segments, min_bytes, segments_per_group)
        matches = store(
            map_small_groups(
                excerpts,
                "share",
                find_matches,
                _MATCH_SCHEMA,
                _SEGMENTS_PER_SUFFIX_ARRAY,
            )
        )
        drop_materialized(segments)
        match_dfs.append(matches)
        confirmed = matches.filter("bytes IS NULL")
        duplicates = confirmed if duplicates is None else duplicates.union(confirmed)
        passages = matches.filter("bytes IS NOT NULL").selectExpr(
            "doc_id", "start AS origin", "bytes"
        )
        if passages.isEmpty():
            break
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        *exprs("sort_array(collect_list(struct(start, end))) AS spans")
    )
    spans = store(spans_by_doc.selectExpr("doc_id", f"{merge_spans('spans')} AS spans"))
    drop_materialized(*match_dfs)
    # The result grows with the corpus, so hint a sort-merge join to avoid broadcasting it or holding it in memory.
    return spans.hint("merge")


def _bytes_without_spans(whole_characters: bool) -> Column:
    """Return the ``bytes`` column with its ``spans`` removed."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0]
        for span in spans:
            start, end = span["start"], span["end"]
            while (
                whole_characters and start < end and _is_continuation_byte(text, start)
            ):
                start += 1
            while whole_characters and start < end and _is_continuation_byte(text, end):
                end -= 1
            bounds += start, end
        return b"".join(
            text[lo:hi] for lo, hi in zip(bounds[::2], [*bounds[1::2], len(text)])
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), doc_spans.as_py()) for text, doc_spans in zip(texts, spans)
        )
        return pa.array(
            (text and remove_spans(text, doc_spans) for text, doc_spans in pairs),
            pa.binary(),
            size=len(texts),
        )

    return remove_spans_udf("bytes", "spans").alias("kept")


def _is_continuation_byte(text: bytes, offset: int) -> bool:
    return offset < len(text) and text[offset] >> 6 == 0b10


def _build_excerpts(
    passages: DataFrame, segments: DataFrame, length: int, segments_per_group: int
) -> DataFrame:
    """Return the segments with their ``bytes``, partition key (``share``) and whether it is salted (``is_split``)."""
    skewed_anchors = store(
        segments.groupBy("anchor").count().filter(f"count > {segments_per_group}")
    )
    salt = f"pmod(xxhash64(doc_id, origin + start), ceil(count / {segments_per_group}))"
    segment_lists = (
        segments.join(skewed_anchors, "anchor", "left")
        .selectExpr(
            "*", f"xxhash64(anchor, {salt}) AS share", "count IS NOT NULL AS is_split"
        )
        .groupBy("doc_id", "origin")
        .agg(
            *exprs(
                "collect_list(struct(share, is_split, start, n_strings)) AS segments"
            )
        )
    )
    excerpts = passages.join(segment_lists, ["doc_id", "origin"]).mapInArrow(
        partial(_slice_segments, length=length), _EXCERPT_SCHEMA
    )
    return excerpts.withColumn(
        "share", expr("if(bytes IS NULL, xxhash64(doc_id, start), share)")
    )


def _slice_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Slice segments out of their passages. Spark's ``substring`` would copy the whole passage for every segment."""
    for batch in batches:
        for passages in (
            batch[rows] for rows in chunk_by_bytes(batch["bytes"], _BYTES_PER_BATCH)
        ):
            texts, row_ids = (
                passages["bytes"].to_pylist(),
                pc.list_parent_indices(passages["segments"]).to_numpy(),
            )
            partition_key, is_split, start, n_strings = (
                passages["segments"].flatten().flatten()
            )
            starts, ends = (
                start.to_numpy(),
                start.to_numpy() + n_strings.to_numpy() + length - 1,
            )
            content = [
                texts[i][lo:hi]
                for i, lo, hi in zip(row_ids.tolist(), starts.tolist(), ends.tolist())
            ]
            origin = passages["origin"].to_numpy()[row_ids]
            columns = [
                passages["doc_id"].take(row_ids),
                origin + starts,
                origin + ends,
                content,
                is_split,
                partition_key,
            ]
            excerpts = pa.table(
                columns, ["doc_id", "start", "end", "bytes", "is_split", "share"]
            )
            yield from _nullify_duplicate_bytes(excerpts).to_batches()


def _nullify_duplicate_bytes(excerpts: pa.Table) -> pa.Table:
    """Sort the excerpts in corpus order and set ``bytes`` to null where it duplicates an earlier excerpt."""
    excerpts = excerpts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = (
        excerpts["bytes"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    content = pc.if_else(
        is_run_start(np.maximum.accumulate(codes)), excerpts["bytes"], None
    )
    return excerpts.set_column(
        excerpts.schema.get_field_index("bytes"), "bytes", content
    )


def _find_excerpt_matches(excerpts: pa.Table, length: int) -> pa.Table:
    """Return the excerpts' confirmed duplicate spans, with null ``bytes``, and unresolved spans, with their ``bytes``.

    A span is unresolved if another group of the same salted anchor may hold an earlier occurrence. Excerpts are
    concatenated in corpus order, so an earlier position in the suffix array's text is also earlier in the corpus.
    """
    excerpts = _nullify_duplicate_bytes(excerpts)
    duplicates = excerpts.filter(excerpts["bytes"].is_null()).drop_columns(
        ["is_split", "share"]
    )
    if not len(originals := excerpts.drop_null()):
        return duplicates
    data, bounds = flatten_to_bytes(originals["bytes"].combine_chunks())
    is_start = np.arange(len(data)) + length <= np.repeat(bounds[1:], np.diff(bounds))
    is_duplicate = mark_duplicate_positions(data, is_start, length)
    is_unresolved = (
        is_start
        & ~is_duplicate
        & np.repeat(originals["is_split"].to_numpy(), np.diff(bounds))
    )

    def to_spans(mask: np.ndarray, with_bytes: bool) -> pa.Table:
        starts, run_ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        row_ids = np.searchsorted(bounds, starts, "right") - 1
        ends = run_ends + length - 1
        shift = originals["start"].to_numpy()[row_ids] - bounds[row_ids]
        content = (
            [data[lo:hi].tobytes() for lo, hi in zip(starts, ends)]
            if with_bytes
            else [None] * len(row_ids)
        )
        return pa.table(
            [originals["doc_id"].take(row_ids), starts + shift, ends + shift, content],
            duplicates.schema,
        )

    return pa.concat_tables(
        [
            duplicates,
            to_spans(is_duplicate, with_bytes=False),
            to_spans(is_unresolved, with_bytes=True),
        ]
    )
