"""Scalability tests on multi-megabyte texts, where superlinear algorithms would be prohibitively slow."""

from __future__ import annotations

import random

import pytest
import xxhash

import corpus_pipeline
from polargrid.llm import queries
from polargrid.llm.corpus import store
from polargrid.llm.decontamination import find_contamination
from polargrid.llm.licenses import scan_licenses
from polargrid.llm.packing import pack, tokenize_into_pieces
from polargrid.llm.quality import score_quality
from polargrid.llm.simhash import compute_fingerprints
from polargrid.llm.spelling import count_words, extract_word_occurrences
from polargrid.llm.suffix_dedup import remove_duplicate_spans
from polargrid.llm.token_counts import apply_edits, count_tokens
from polargrid.llm.token_shards import write_token_shards
from polargrid.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import documents, labels

TEXT_LENGTH = 3_000_000
ROWS = [
    (1, "a" * TEXT_LENGTH),
    (2, " " * TEXT_LENGTH + "x"),
    (3, "mit license " * (TEXT_LENGTH // 12)),
]
N_TOKENS = {1: TEXT_LENGTH // 4, 2: TEXT_LENGTH, 3: TEXT_LENGTH // 6 + 1}


@pytest.fixture
def monotonous(spark):
    return documents(spark, ROWS).repartition(len(ROWS))


def test_removes_duplicate_spans(spark, monotonous):
    random_text = random.Random(0).randbytes(TEXT_LENGTH // 2).hex()
    edited_text = "".join(
        random_text[i : i + 149] + "#" for i in range(0, TEXT_LENGTH, 150)
    )
    deduplicated_df = remove_duplicate_spans(
        monotonous.union(documents(spark, [(4, random_text), (5, edited_text)]))
    ).select("doc_id", "kept")
    assert dict(deduplicated_df.collect()) == {
        1: b"a",
        2: b" x",
        3: b"mit license ",
        4: random_text.encode(),
        5: b"#" * (TEXT_LENGTH // 150),
    }


def test_writes_all_tokens_to_shards(monotonous, tokenizer, tmp_path):
    index_df = write_token_shards(
        monotonous, str(tmp_path), tokenizer, sequence_length=64
    )
    assert index_df.selectExpr("sum(n_tokens)").first()[0] == sum(
        N_TOKENS.values()
    ) + len(ROWS)


def test_contamination_license_scan_and_word_counts(spark, monotonous):
    benchmark_df = spark.sql("SELECT 1L AS item_id, repeat('license mit ', 8) AS text")
    assert sorted(find_contamination(monotonous, benchmark_df).collect())[2] == (
        3,
        TEXT_LENGTH // 6,
        [(0, TEXT_LENGTH // 6)],
        [1],
    )
    assert (
        scan_licenses(monotonous).selectExpr("sum(size(mentions))").first()[0]
        == TEXT_LENGTH // 12
    )
    word_counts_df = count_words(extract_word_occurrences(monotonous), min_count=1)
    assert dict(word_counts_df.collect()) == {
        "a" * TEXT_LENGTH: 1,
        "license": TEXT_LENGTH // 12,
    }


def test_token_counts_and_packing(spark, monotonous, tokenizer):
    edits_df = spark.sql(
        f"SELECT 3L AS doc_id, {TEXT_LENGTH} AS start, 0 AS length, 'and more' AS replacement"
    )
    updated_df = apply_edits(count_tokens(monotonous, tokenizer), edits_df, tokenizer)
    assert dict(updated_df.select("doc_id", "n_tokens").collect()) == N_TOKENS | {
        3: N_TOKENS[3] + 1
    }
    packed_lengths_df = (
        pack(tokenize_into_pieces(monotonous, tokenizer, end_id=2))
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(packed_lengths_df.collect()) == {
        doc_id: count + 1 for doc_id, count in N_TOKENS.items()
    }


def test_scores_and_fingerprints_do_not_truncate_text(spark, monotonous, data_folder):
    fingerprints = dict(compute_fingerprints(monotonous).collect())
    assert [fingerprints[1] % 2**64, fingerprints[2] % 2**64] == [
        xxhash.xxh64_intdigest(word, 42) for word in (b"a" * TEXT_LENGTH, b"x")
    ]
    # The letter x is a placeholder for a toxic word.
    examples = [(doc_id, "xy"[doc_id % 2]) for doc_id in range(100)]
    labels_df = labels(spark, [(doc_id, int(text == "x")) for doc_id, text in examples])
    toxic_df = score_toxicity(
        monotonous, train_toxicity_model(documents(spark, examples), labels_df)
    ).filter("score > 0.5")
    assert [row.doc_id for row in toxic_df.collect()] == [2]
    scores = score_quality(
        monotonous, queries.train_quality_model(spark, f"{data_folder}/sf0.001")
    ).collect()
    assert [0 <= row.score <= 1 for row in scores] == [True] * len(ROWS)


def test_pipeline_stages_after_quality_filter(spark, monotonous, data_folder):
    for _, stage in corpus_pipeline.STAGES[1:]:
        monotonous = store(stage(spark, monotonous, f"{data_folder}/sf0.001"))
    assert sorted(monotonous.select("doc_id", "length").collect()) == [
        (1, 2),
        (2, 2),
        (3, 4),
    ]
