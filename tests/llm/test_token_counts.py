"""Compare incrementally updated token counts with a full re-encoding of the edited text."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from polargrid.llm import queries
from polargrid.llm.corpus import store
from polargrid.llm.token_counts import apply_edits, count_tokens
from tests.llm.corpora import (
    deduplicate_texts,
    documents,
    edge_case_documents,
    generate_text,
    table,
)
from tests.llm.test_tokenizer import EDGE_CASE_FRAGMENTS


def make_edits_df(spark, rows):
    types = {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "replacement": pa.string(),
    }
    return table(spark, rows, **types).selectExpr("*", "'extra' AS text", "0 AS edit")


def reference_apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    removed = {
        pos for start, length, _ in edits for pos in range(start, start + length)
    }
    inserted = {start: replacement for start, _, replacement in edits}
    return "".join(
        inserted.get(pos, "") + text[pos : pos + (pos not in removed)]
        for pos in range(len(text) + 1)
    )


def assert_tree_totals_match(row) -> None:
    for sums in row.tree:
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )
    assert (row.tree.chars[1], row.tree.tokens[1]) == (len(row.text), row.n_tokens)


@pytest.mark.parametrize("words_per_leaf", [1, 3])
def test_counts_stay_exact_after_successive_edits(
    spark, tokenizer, plain_ids, words_per_leaf
):
    rng = random.Random(words_per_leaf)

    def random_text(max_fragments):
        return "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, *[" word", " ", "s"] * 6],
                k=rng.randint(0, max_fragments),
            )
        )

    def random_edits(text):
        starts = rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(0, 6)))
        return [
            (start, rng.choice([0, 1, 2, 5, 90]), random_text(rng.choice([0, 2, 40])))
            for start in starts
        ]

    texts = {doc_id: random_text(100) for doc_id in range(400)}
    counts_df = count_tokens(
        documents(spark, list(texts.items())), tokenizer, words_per_leaf
    )
    for _ in range(4):
        edits_by_doc = {doc_id: random_edits(text) for doc_id, text in texts.items()}
        rows = [
            (doc_id, *edit) for doc_id in edits_by_doc for edit in edits_by_doc[doc_id]
        ]
        counts_df = store(
            apply_edits(
                counts_df, make_edits_df(spark, rows), tokenizer, words_per_leaf
            )
        )
        for row in counts_df.collect():
            assert row.n_tokens_before == len(plain_ids(texts[row.doc_id]))
            texts[row.doc_id] = reference_apply_edits(
                texts[row.doc_id], edits_by_doc[row.doc_id]
            )
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                len(plain_ids(row.text)),
            )
            assert_tree_totals_match(row)


def test_edge_case_documents_and_edits(spark, tokenizer, plain_ids):
    rows = [
        (900, 0, 5, "filled"),
        (903, 0, 2**62, None),
        (904, 100_000, 3, " put in "),
        (904, 100_000, 3, " put in "),
    ]
    rows += [
        (907, 0, 3, "a"),
        (907, 0, 3, "my"),
        (907, 0, 1, "z"),
        (907, 10, None, "!"),
        (907, 15, -4, "s"),
    ]
    rows += [
        (None, 0, 1, "x"),
        (5, 0, 1, "x"),
        (906, None, 1, "x"),
        (906, -1, 3, "x"),
        (906, 10**6, 1, "x"),
    ]
    counts_df = count_tokens(documents(spark, edge_case_documents()), tokenizer)
    actual = {
        row.doc_id: row
        for row in apply_edits(
            counts_df, make_edits_df(spark, rows), tokenizer
        ).collect()
    }
    long_text = reference_apply_edits(
        generate_text(904, 30_000), [(100_000, 3, " put in ")]
    )
    edited = {
        900: "filled",
        903: "",
        904: long_text,
        907: "my second! texts under this id",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == deduplicate_texts(
        edge_case_documents()
    ) | edited
    assert all(row.n_tokens == len(plain_ids(row.text)) for row in actual.values())
    assert 0 < actual[904].n_reencoded < 600 and actual[904].n_edits == 1
    assert actual[906].n_reencoded == actual[906].n_edits == 0


def test_empty_tables(spark, tokenizer):
    empty_df = count_tokens(documents(spark, []), tokenizer)
    assert (
        apply_edits(empty_df, make_edits_df(spark, [(1, 0, 0, "x")]), tokenizer).count()
        == 0
    )
    counts_df = count_tokens(documents(spark, [(1, "Hello world")]), tokenizer)
    assert (
        apply_edits(counts_df, make_edits_df(spark, []), tokenizer).first()[:4]
        == counts_df.first()
    )


def test_edited_token_counts_query_matches_reference(
    spark, sample_folder, sample_texts, plain_ids
):
    rows = [
        (doc_id, len(text) // 2, 9, " [cut] ")
        for doc_id, text in sample_texts.items()
        if doc_id % 3
    ]
    edits_by_doc = {doc_id: [edit] for doc_id, *edit in rows}
    results = queries.edited_token_counts(
        spark, sample_folder, make_edits_df(spark, rows)
    ).collect()
    assert sorted(row.doc_id for row in results) == sorted(sample_texts)
    for row in results:
        text, doc_edits = sample_texts[row.doc_id], edits_by_doc.get(row.doc_id, [])
        edited = reference_apply_edits(text, doc_edits)
        assert (row.n_tokens, row.n_tokens_edited) == (
            len(plain_ids(text)),
            len(plain_ids(edited)),
        )
        assert (row.n_edits, row.edited_sha256) == (
            len(doc_edits),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
