"""Tests for suffix arrays against a naive sort, and for substring deduplication against a set-based reference."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polargrid.llm import queries
from polargrid.llm.suffix_dedup import deduplicate_text, remove_duplicate_spans
from polargrid.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    deduplicate_texts,
    documents,
    edge_case_documents,
    generate_text,
    find_consecutive_ranges,
)

PASSAGE = "".join(random.Random(0).choices("abcdefghij ", k=300))
ROWS = [
    (2, PASSAGE),
    (1, f"first {PASSAGE} é"),
    (3, f"#{PASSAGE[:99]}#"),
    (4, f"%{PASSAGE[50:150]}%"),
    (5, f"{PASSAGE[-120:]} è stays"),
    (6, "a" * 1000 + "ab" * 400 + "\x00" * 130),
    (7, generate_text(7, 30) + generate_text(7, 30)),
    (8, generate_text(8, 40)[:60]),
    (9, generate_text(8, 40)[60:120]),
    (10, generate_text(8, 40)[:120]),
    (1000, generate_text(904, 30_000)[20_000:90_000]),
    *edge_case_documents(),
]


def reference_suffix_dedup(texts: dict[int, str], length: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        data, duplicate_offsets = texts[doc_id].encode(), set()
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                duplicate_offsets.update(range(offset, offset + length))
            seen.add(data[offset : offset + length])
        retained_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in duplicate_offsets
        )
        results.append(
            (
                doc_id,
                len(data),
                find_consecutive_ranges(duplicate_offsets),
                retained_bytes,
            )
        )
    return results


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 9, b"\x00" * 9]),
        min_size=1,
        max_size=60,
    )
)
@settings(deadline=None)
def test_suffixes_are_sorted(parts):
    data = b"".join(parts)
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), len(data) + 9)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


def test_sorts_repetitive_input_across_multiple_passes():
    rng = random.Random(1)
    data = b"".join(
        rng.choices([bytes(rng.choices(b"ab", k=70)) for _ in range(6)], k=900)
    )
    prefixes = [
        data[offset : offset + 100]
        for offset in sort_suffixes(np.frombuffer(data, np.uint8), 100)
    ]
    assert prefixes == sorted(prefixes)


def test_edge_case_documents(spark):
    actual = sorted(remove_duplicate_spans(documents(spark, ROWS)).collect())
    assert actual == reference_suffix_dedup(deduplicate_texts(ROWS))
    spans = {row.doc_id: row.spans for row in actual}
    assert [spans[doc_id] for doc_id in (1, 2, 3, 4, 10)] == [
        [],
        [(0, 300)],
        [],
        [(1, 101)],
        [],
    ]


@pytest.mark.parametrize(("min_bytes", "segments_per_group"), [(100, 6), (12, 20)])
def test_splits_skewed_groups_without_missing_duplicates(
    spark, min_bytes, segments_per_group
):
    rows = [
        (i, f"{generate_text(i, 12)} {PASSAGE[i % 7 :]} {generate_text(-i - 1, 12)}")
        for i in range(120)
    ]
    deduplicated_df = remove_duplicate_spans(
        documents(spark, rows).repartition(5), min_bytes, segments_per_group
    )
    assert sorted(deduplicated_df.collect()) == reference_suffix_dedup(
        dict(rows), min_bytes
    )


def test_span_removal_respects_utf8_character_boundaries(spark):
    same_last_byte = [(11, f"é{PASSAGE[::-1]}"), (12, f"©{PASSAGE[::-1]}")]
    texts = assert_extra_columns_preserved(
        deduplicate_text(documents(spark, ROWS + same_last_byte))
    )
    assert deduplicate_texts(ROWS).keys() - texts.keys() == {2, 1000}
    assert [texts[doc_id] for doc_id in (4, 5, 12, 900, 901)] == [
        "%%",
        "è stays",
        "©",
        None,
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference(spark, sample_folder, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_suffix_dedup(
            sample_texts
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_folder).collect()) == expected
