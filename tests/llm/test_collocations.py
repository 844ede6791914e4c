"""Tests for collocation mining against brute-force n-gram counts. The small corpora are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from polargrid.llm import collocations, queries, statements, stripes
from polargrid.llm.collocations import split_score, mine_collocations, top_collocations
from polargrid.llm.corpus import store
from polargrid.session import defaults_applied
from tests.compare import assert_same_rows
from tests.llm.corpora import table

CONFLICTING_COLUMNS = (
    "phrase",
    "prefix",
    "part",
    "total",
    "following",
    "slot",
    "a",
    "n",
    "score",
    "rank",
)


def make_corpus_df(spark, rows):
    df = table(spark, rows, lang=pa.string(), text=pa.string())
    return df.selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))


def reference_collocations(rows, max_words, min_count, subsumption_percent):
    ngram_counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            word_totals[lang] += len(words)
            for n in range(1, max_words + 1):
                ngram_counts.update(
                    (lang, tuple(words[start : start + n]))
                    for start in range(len(words) - n + 1)
                )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    max_superphrase_counts = Counter()
    for (lang, words), count in candidates.items():
        for subphrase in {
            words[start:end]
            for start in range(len(words))
            for end in range(len(words) + 1)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in candidates.items():
        split_counts = [
            (ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * count * count // (pair[0] * pair[1])
        )
        subsumed = (
            lang,
            words,
        ) in max_superphrase_counts and 100 * max_superphrase_counts[
            lang, words
        ] >= subsumption_percent * count
        yield lang, " ".join(words), count, left, right, word_totals[
            lang
        ], 10**6 * count * count // (left * right), subsumed


def generate_skewed_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "The",
        "the",
        "of",
        "É",
        "é",
        "new york",
        "San José city",
        "東京",
        "a b",
        "\x00",
        "😀",
        "￿",
        "x-y",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    return "".join(
        rng.choices(words, range(len(words), 0, -1))[0] + rng.choice(separators)
        for _ in range(n_words)
    )


ROWS = [
    *(
        (["en", "de", None, "und", ""][seed % 5], generate_skewed_text(seed, 150))
        for seed in range(40)
    ),
    *[("en", "ends with new"), ("en", "york starts the next")] * 12,
    *[
        ("en", None),
        ("fr", ""),
        ("it", " \t.,"),
        ("es", "sola"),
        ("la", "ha " * 400_000),
    ],
]


@pytest.mark.parametrize(
    "max_words, min_count, percent, entries_per_part",
    [(3, 10, 50, 100_000), (4, 3, 30, 20), (2, 1, 50, 5)],
)
def test_collocations_match_reference_implementation(
    spark, max_words, min_count, percent, entries_per_part
):
    with defaults_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        collocations_df = mine_collocations(
            make_corpus_df(spark, ROWS), max_words, min_count, percent, entries_per_part
        )
    assert sorted(collocations_df.collect()) == sorted(
        reference_collocations(ROWS, max_words, min_count, percent)
    )


def test_breaks_ties_by_count_then_byte_order(spark):
    phrase_counts = {
        "b c": 10,
        "😀 q": 10,
        "￿ r": 10,
        "z y": 12,
        "a d": 10,
        "k l m": 10,
    }
    rows = [
        ("en", phrase) for phrase, count in phrase_counts.items() for _ in range(count)
    ]
    top_rows = (
        top_collocations(mine_collocations(make_corpus_df(spark, rows)), 5)
        .orderBy("rank")
        .collect()
    )
    assert [(row.rank, row.phrase) for row in top_rows] == list(
        enumerate(["z y", "a d", "b c", "k l m", "￿ r"], 1)
    )
    assert top_rows[0][3:] == (12, 12, 12, 134, 1_000_000)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "...")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert (
        top_collocations(mine_collocations(make_corpus_df(spark, rows)), 10).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    split_counts = [
        (10**15, 10**15 + 1, 10**15),
        (3 * 10**14 + 7, 9 * 10**15 + 1, 4 * 10**14),
        (10**15, 10**15, 10**15),
    ]
    counts_df = table(spark, split_counts, a=pa.int64(), l=pa.int64(), r=pa.int64())
    for count, left, right, score in counts_df.selectExpr(
        "*", split_score("a", "l", "r")
    ).collect():
        assert score == 10**6 * count * count // (left * right)


def test_splits_stripes_only_for_hot_keys():
    texts = pa.array([f"the w{i} x".encode() for i in range(1000)])
    split_counts = stripes.StripeSplitCounts(
        stripes.checksums(pa.array([b"the"])), np.array([10]), 1
    )
    bundles = next(
        stripes.build_bundles(
            pa.array(["en"] * 1000), texts, 2, split_counts, n_buckets=10**6
        )
    )
    rows = stripes.filter_frequent(stripes.merge_bundles(bundles), 1).to_pylist()
    hot_key_rows = [row for row in rows if row["prefix"] == b"the"]
    assert (
        len(hot_key_rows) == bundles["prefixes"].to_pylist().count(b"the") == 10
        and len(rows) == 10 + 1000 + 1
    )
    assert (
        sum(row["total"] for row in hot_key_rows) == 1000
        and max(len(row["following"]) for row in hot_key_rows) < 150
    )
    assert {"lang": "en", "prefix": b"x", "total": 1000, "following": []} in rows


def test_stripes_are_shuffled_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(collocations, "store", lambda df: df.explain() or store(df))
    mine_collocations(make_corpus_df(spark, ROWS[:5]))
    assert len(re.findall(r"Exchange .*bucket", capsys.readouterr().out)) == 1


def test_top_phrases_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_folder}/documents.parquet")
        )
        expected = connection.sql(statements.TOP_PHRASES_SQL).to_arrow_table()
    assert_same_rows(queries.top_phrases(spark, sample_folder), expected)
