"""Tests for benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

import hashlib

import duckdb
import pyarrow as pa
import pytest

from polargrid.llm import queries, statements
from polargrid.llm.decontamination import (
    find_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    deduplicate_texts,
    documents,
    edge_case_documents,
    reference_words,
    generate_text,
    find_consecutive_ranges,
    table,
)

QUESTION = "which of these twelve made up rivers flows north into the sea"
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION + " today"),
    (3, "Short item"),
    (4, "École"),
]
ITEMS += [
    (5, None),
    (6, "?!"),
    (None, "an item without id"),
    (7, generate_text(7, 400)),
]
ROWS = [
    (1, f"(Before) {QUESTION.upper().replace(' ', ',  ')}; after."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, "short item short ITEM, but short of an item"),
    (4, "école"),
    (5, f"{generate_text(5, 250)} {QUESTION} {generate_text(7, 400)}"),
    (6, "Here is an item without id"),
    *edge_case_documents(),
]


def make_benchmark_df(spark, items=ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string()).selectExpr(
        "*", "0 AS words", "1 AS doc_id"
    )


def reference_contamination(text: str) -> tuple:
    words = reference_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = reference_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        find_consecutive_ranges(matched_positions),
        sorted(matched_item_ids - {None}),
    )


@pytest.mark.parametrize("hashes_per_scan", [150, 10**6])
def test_contamination_matches_reference_regardless_of_scan_count(
    spark, hashes_per_scan
):
    actual = find_contamination(
        documents(spark, ROWS),
        make_benchmark_df(spark),
        hashes_per_scan=hashes_per_scan,
    ).collect()
    expected = [
        (doc_id, *reference_contamination(text))
        for doc_id, text in deduplicate_texts(ROWS).items()
    ]
    assert sorted(actual) == expected
    assert (1, 14, [(1, 13)], [2, 10]) in actual


def test_distinguishes_items_with_shared_prefix_at_end_of_text(spark):
    words = QUESTION.split()
    items = [(length, " ".join(words[:length])) for length in range(2, 11)]
    rows = [
        (length, " ".join(["filler"] * 254 + words[:length])) for length in range(1, 11)
    ]
    actual = sorted(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        ).collect()
    )
    assert actual[0] == (1, 255, [], [])
    assert actual[1:] == [
        (n, 254 + n, [(254, 254 + n)], list(range(2, n + 1))) for n in range(2, 11)
    ]


def test_contaminated_documents_are_dropped(spark):
    clean_texts = assert_extra_columns_preserved(
        drop_contaminated(documents(spark, ROWS), make_benchmark_df(spark))
    )
    assert deduplicate_texts(ROWS).keys() - clean_texts.keys() == {1, 3, 5, 6, 905}


def test_removes_only_contaminated_spans(spark):
    texts = assert_extra_columns_preserved(
        remove_contaminated_spans(documents(spark, ROWS), make_benchmark_df(spark))
    )
    assert [texts[1], texts[3], texts[5]] == [
        "(Before) after.",
        "but short of an item",
        generate_text(5, 250) + " ",
    ]
    assert [texts[900], texts[902], texts[904]] == [
        None,
        " \t\r\n ",
        generate_text(904, 30_000),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).count() == 0
    )
    assert (
        drop_contaminated(
            documents(spark, ROWS[:3]), make_benchmark_df(spark, [])
        ).count()
        == 3
    )


def test_benchmark_contamination_query_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            statements.BENCHMARK_CONTAMINATION_SQL
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_folder), expected)


def test_shared_prefix_does_not_cause_join_explosion(spark, tmp_path):
    prefix = "read the passage below and then choose the best answer"
    count = 20_000
    items = [(i, f"{prefix} question{i}") for i in range(count)] + [
        (count, "a stray item")
    ]
    rows = [
        (i, f"{prefix} question{i} a stray {'item' if i % 2 else 'cat'}")
        for i in range(count)
    ]
    documents(spark, [*rows, (-1, "clean")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")

    def summarize_item_ids(n_items: int) -> tuple[int, str]:
        return (
            n_items,
            hashlib.sha256(
                ",".join(sorted(map(str, range(n_items)))).encode()
            ).hexdigest(),
        )

    expected_by_parity = (11, *summarize_item_ids(count), True), (
        14,
        *summarize_item_ids(count + 1),
        True,
    )
    expected = [
        (-1, 1, 0, *summarize_item_ids(0), False),
        *((i, 14, *expected_by_parity[i % 2]) for i in range(count)),
    ]
    assert (
        sorted(queries.benchmark_contamination(spark, str(tmp_path)).collect())
        == expected
    )
