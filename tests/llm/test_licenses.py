"""Tests for the filtered license similarity join against a brute-force comparison of all blocks and templates."""

from __future__ import annotations

import random

import pytest

from polargrid.llm import queries
from polargrid.llm.license_notices import LICENSE_NAMES, TEMPLATES, Notice
from polargrid.llm.licenses import get_block_size, scan_licenses
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    reference_words,
    generate_text,
)


def reference_license_scan(text, templates=TEMPLATES, threshold=0.9) -> tuple:
    words = reference_words(text)
    names = [(reference_words(name.text), name.label) for name in LICENSE_NAMES]
    mentions = [
        (i, label)
        for i in range(len(words))
        for name, label in names
        if words[i : i + len(name)] == name
    ]
    matches = []
    for template_index, template in enumerate(templates):
        template_words = set(reference_words(template.text))
        stride = get_block_size(template) // 2
        for start in range(0, max(1, len(words) - stride), stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                matches.append((start, template_index, template.label, containment))
    return len(words), sorted(mentions), sorted(matches)


def test_detects_notices_at_any_position(spark):
    modified_notice = (
        TEMPLATES[0].text.upper().replace(" TO ", "\n * to ").replace("HEREBY", "")
    )
    rows = [
        (n, f"{generate_text(n, n)} {modified_notice} {generate_text(n, 200 - n)}")
        for n in range(0, 201, 10)
    ]
    rows += [
        (1, "MIT-license, the Apache\nLicense and mit licenses"),
        (2, "Released under the Apache License"),
    ]
    rows += edge_case_documents()
    actual = scan_licenses(documents(spark, rows)).collect()
    expected = [(doc_id, *reference_license_scan(text)) for doc_id, text in rows]
    assert len(actual) == len(expected) and all(row in actual for row in expected)
    labels_by_doc = {
        row.doc_id: {match.label for match in row.matches}
        for row in actual
        if row.matches
    }
    assert labels_by_doc == dict.fromkeys(range(0, 201, 10), {"mit"})


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]

    def make_random_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [1 / (i + 1) for i in range(30)], k=n_words)
        )

    templates = [Notice(f"kind-{i}", make_random_text(2 + i)) for i in range(20)]
    rows = [(i, make_random_text(i)) for i in range(120)]
    actual = sorted(
        scan_licenses(documents(spark, rows), templates, threshold=threshold).collect()
    )
    assert actual == [
        (doc_id, *reference_license_scan(text, templates, threshold))
        for doc_id, text in rows
    ]
    assert any(row.matches for row in actual)


@pytest.mark.parametrize("length", [3, 110, 160, 1000])
def test_detects_template_of_any_length_at_every_offset(spark, length):
    template = Notice("long", " ".join(f"clause{i}" for i in range(length)))
    docs_df = spark.range(get_block_size(template) // 2 + 1).selectExpr(
        "id AS doc_id",
        f"concat(repeat('lead ', int(id)), '{template.text}', repeat(' tail', int(id % 7))) AS text",
    )
    containment_df = scan_licenses(docs_df, [template, TEMPLATES[0]]).selectExpr(
        "array_max(matches.containment)"
    )
    assert containment_df.distinct().collect() == [(1.0,)]


def test_scattered_words_do_not_match_short_notice(spark):
    # Synthetic sentences written for this test.
    rows = [
        (1, "We reserved a table for all of us, and talked about voting rights."),
        (2, "Researchers at MIT released the tool under the Apache License."),
    ]
    shifted_rows = [
        (doc_id, "so " * shift + text) for doc_id, text in rows for shift in range(16)
    ]
    assert (
        scan_licenses(documents(spark, shifted_rows))
        .filter("size(matches) > 0")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_labels_query_matches_reference(spark, sample_folder, sample_texts):
    actual = queries.license_labels(spark, sample_folder).collect()
    assert len(actual) == len(sample_texts) and any(
        row.labels != row.base_labels for row in actual
    )
    for row in actual:
        n_words, mentions, matches = reference_license_scan(sample_texts[row.doc_id])
        positions = [position for position, _ in mentions]
        mentioned_labels = {label for _, label in mentions}
        assert row[1:5] == (
            n_words,
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        assert row.base_labels == ",".join(sorted(mentioned_labels))
        assert row.labels == ",".join(
            sorted(mentioned_labels | {match[2] for match in matches})
        )
        assert row.score == max(
            [bool(mentioned_labels), *(match[3] for match in matches)]
        )
