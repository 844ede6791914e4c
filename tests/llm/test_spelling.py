"""Tests for spelling variants against a brute-force, full-alphabet search. The small vocabularies are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from polargrid.llm import queries
from polargrid.llm.reduced_words import ReducedWords
from polargrid.llm.spelling import (
    SYMBOLS,
    count_words,
    group_spelling_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.corpora import documents, edge_case_documents, table


def vocabulary(spark, rows):
    extra_columns = (
        f"'x' AS {name}"
        for name in ("form", "root", "other", "reduced", "shape", "count")
    )
    return table(spark, rows, word=pa.string(), n=pa.int64()).selectExpr(
        "*", *extra_columns
    )


def generate_single_edits(word, alphabet) -> set:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in alphabet
        for skip in (0, 1)
    }
    return (edits | {prefix + suffix[1:] for prefix, suffix in splits}) - {word}


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    rows = (
        (word, parents.get(word), find_root(word), n, len(neighbours[word]))
        for word, n in counts.items()
    )
    return sorted((*row, counts.get(row[1])) for row in rows)


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def test_neighbourhood_contains_each_reduced_word_within_one_edit_exactly_once():
    words = [word for size in range(1, 6) for word in product((1, 2, 3), repeat=size)]
    hashes_by_word = [[] for _ in words]
    for word_indices, hashes in ReducedWords(pa.array(words)).neighbourhoods(3):
        for word_index, hash_value in zip(word_indices, hashes):
            hashes_by_word[word_index].append(hash_value)
    for word, hashes in zip(words, hashes_by_word):
        expected = [word, *generate_single_edits(word, [(1,), (2,), (3,)])]
        assert sorted(hashes) == sorted(ReducedWords(pa.array(expected)).hashes())


@pytest.mark.parametrize("symbols, words_per_reduced_word", [(SYMBOLS, 32), (2, 3)])
def test_dense_vocabulary_matches_reference(spark, symbols, words_per_reduced_word):
    rng = random.Random(1)
    # "a", "h" and "o" map to the same symbol, so words made of them collide on a single reduced word per length.
    words = {
        "".join(rng.choices("aho" if n % 3 else "ahbÉé東😀", k=rng.randint(1, 6)))
        for n in range(2500)
    }
    counts = {word: rng.choice([1, 4, 5, 25, 125, 625, 3125]) for word in sorted(words)}
    groups_df = group_spelling_variants(
        vocabulary(spark, list(counts.items())), 5, symbols, words_per_reduced_word
    )
    assert sorted(groups_df.collect()) == reference_spelling_groups(counts)


def test_resolves_variant_chains_to_root_and_handles_edge_cases(spark):
    chain = [("x" * size, 5**size) for size in range(1, 13)]
    edge_cases = [
        (None, 9),
        ("", 9),
        ("tie", 1),
        ("tia", 3),
        ("tia", 2),
        ("tiz", 5),
        ("nil", None),
        ("nul", 0),
    ]
    groups = {
        row.word: row[1:]
        for row in group_spelling_variants(
            vocabulary(spark, chain + edge_cases)
        ).collect()
    }
    assert groups["x"] == ("xx", "x" * 12, 5, 1, 25)
    assert groups["tie"] == ("tia", "tia", 1, 2, 5)
    assert groups["nil"] == (None, "nil", 0, 1, None)
    assert len(groups) == 17


def test_very_long_words(spark):
    word = "".join(random.Random(2).choices("abcdefg", k=100_000))
    colliding_letter = chr(ord(word[70_000]) + SYMBOLS)
    variants = [
        word[:50_000] + word[50_001:],
        word + "z",
        word[:70_000] + colliding_letter + word[70_001:],
    ]
    two_edit_variant = (
        "".join(chr(ord(letter) + SYMBOLS) for letter in word[:2]) + word[2:]
    )
    pairs = find_one_edit_pairs(
        vocabulary(spark, [(text, 1) for text in (word, two_edit_variant, *variants)])
    ).collect()
    assert sorted(pairs) == sorted(
        tuple(sorted((word, variant))) for variant in variants
    )


def test_word_counts_for_edge_case_documents(spark):
    rows = [
        *edge_case_documents(),
        (1, "ÉCOLES Écoles ÉCOLES×ÿ naïveté STRASSE straße short Łódźów abcdef7ghijkl"),
    ]
    counts = Counter(
        word for _, text in rows for word in extract_words(text) if len(word) >= 6
    )
    assert (
        dict(
            count_words(
                extract_word_occurrences(documents(spark, rows)), min_count=1
            ).collect()
        )
        == counts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spelling_variants(
            count_words(extract_word_occurrences(documents(spark, [])))
        ).collect()
        == []
    )


def test_spelling_variants_query_matches_reference(spark, sample_folder, sample_texts):
    counts = Counter(
        word for text in sample_texts.values() for word in extract_words(text)
    )
    expected = reference_spelling_groups(
        {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    )
    assert sorted(queries.spelling_variants(spark, sample_folder).collect()) == expected
