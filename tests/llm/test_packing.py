"""Tests for document chunking and sequence packing under token, document and attention limits."""

from __future__ import annotations

import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polargrid.llm import queries
from polargrid.llm.packing import (
    Capacity,
    dot_product,
    pack,
    assemble_sequences,
    residual_norm,
    tokenize_into_pieces,
    vector_best_fit,
)
from tests.llm.corpora import (
    deduplicate_texts,
    documents,
    edge_case_documents,
    generate_text,
)

ROWS = [(i, generate_text(i, i % 45)) for i in range(200)] + [
    (200, " a" * 63),
    (201, " a" * 64),
    *edge_case_documents(),
]


def reference_chunks(ids: list[int], size: int) -> list[tuple[int, list[int]]]:
    return [
        (max(0, end - size), ids[max(0, end - size) : end])
        for end in range(len(ids), 0, -size)
    ][::-1]


def validate_sequence_lengths(
    placements: list[tuple[int, int, int]], capacity: Capacity
) -> list[list[int]]:
    """Check offsets and capacity limits of (sequence, offset, length) tuples and return piece lengths per sequence."""
    sequences = []
    for _, pieces in groupby(sorted(placements), lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or sum(length**2 for length in lengths) <= capacity.limits[2]
        )
        sequences.append(list(lengths))
    return sequences


def fit(lengths: list[int], capacity: Capacity) -> list[list[int]]:
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    return validate_sequence_lengths(
        list(zip(*vector_best_fit(lengths, capacity), lengths)), capacity
    )


def test_uses_best_fit_rather_than_first_fit():
    assert fit([8, 6, 3, 1], Capacity(10)) == [[8], [6, 3, 1]]


def test_enforces_each_capacity_limit():
    assert fit([2] * 5, Capacity(10)) == [[2] * 5]
    assert fit([2] * 5, Capacity(10, documents=3)) == [[2] * 3, [2] * 2]
    assert fit([7, 5, 5, 3, 1], Capacity(10, attention=34)) == [[7], [5, 3], [5, 1]]


@pytest.mark.parametrize("misfit", [dot_product, residual_norm])
def test_weights_determine_sequence_assignment(misfit):
    assert fit([17, 10, 8, 1], Capacity(20, weights=(1, 0, 0), misfit=misfit)) == [
        [17],
        [10, 8, 1],
    ]
    assert fit([17, 10, 8, 1], Capacity(20, weights=(0, 0, 1), misfit=misfit)) == [
        [17, 1],
        [10, 8],
    ]


@given(st.lists(st.integers(1, 30)), st.integers(1, 6), st.integers(1, 1200))
@settings(deadline=None)
def test_packs_every_piece_within_capacity_limits(
    lengths, max_documents, max_attention
):
    assert sorted(
        sum(fit(lengths, Capacity(30, max_documents, max_attention)), [])
    ) == sorted(lengths)


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        fit([11], Capacity(10))


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, plain_ids):
    capacity = Capacity(64, documents=4)
    pieces_df = tokenize_into_pieces(documents(spark, ROWS), tokenizer, 2, 64)
    packed_df = pack(pieces_df.selectExpr("*", "'x' AS offset"), capacity, 300)
    pieces = sorted(packed_df.collect())
    validate_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in pieces], capacity
    )
    ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert [
        (
            row.doc_id,
            row.piece,
            row.start,
            ids[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ] == [
        (doc_id, piece_index, *piece)
        for doc_id, text in deduplicate_texts(ROWS).items()
        for piece_index, piece in enumerate(reference_chunks([*plain_ids(text), 2], 64))
    ]
    assert sorted(pack(packed_df.repartition(7), capacity, 300).collect()) == pieces


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(tokenize_into_pieces(documents(spark, []), tokenizer, 2)).count() == 0


def test_packed_pieces_query_has_low_padding_overhead(
    spark, sample_folder, sample_texts, plain_ids
):
    pieces = sorted(queries.packed_pieces(spark, sample_folder).collect())
    assert [row[:5] for row in pieces] == [
        (doc_id, piece_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id in sorted(sample_texts)
        for piece_index, (start, ids) in enumerate(
            reference_chunks([*plain_ids(sample_texts[doc_id]), 2], 1024)
        )
    ]
    sequences = validate_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in pieces], Capacity()
    )
    assert len(sequences) <= 1.01 * sum(row.length for row in pieces) / 1024


@pytest.mark.parametrize("misfit", [dot_product, residual_norm])
@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_matches_linear_scan_reference(misfit, lengths):
    limits, weights, free_capacities, expected = (32, 4, 512), (1.0, 0.5, 0.25), [], []
    for length in sorted(lengths, reverse=True):
        demand, candidates = (length, 1, min(length**2, 512)), []
        for sequence_id, free_capacity in enumerate(free_capacities):
            residual = [
                weight * (free - required) / limit
                for weight, free, required, limit in zip(
                    weights, free_capacity, demand, limits
                )
            ]
            coefficients = (
                residual
                if misfit is residual_norm
                else [required / limit for required, limit in zip(demand, limits)]
            )
            if min(residual) >= 0:
                candidates.append(
                    (sum(x * y for x, y in zip(residual, coefficients)), sequence_id)
                )
        best_id = min(candidates)[1] if candidates else len(free_capacities)
        free_capacities += [] if candidates else [limits]
        expected.append((best_id, 32 - free_capacities[best_id][0]))
        free_capacities[best_id] = [
            free - required for free, required in zip(free_capacities[best_id], demand)
        ]
    placements = vector_best_fit(
        np.array(sorted(lengths, reverse=True)), Capacity(*limits, weights, misfit)
    )
    assert list(zip(*placements)) == expected
