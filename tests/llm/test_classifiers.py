"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from polargrid.llm import queries
from polargrid.llm.quality import (
    filter_by_quality,
    score_quality,
    text_statistics,
    train_quality_model,
)
from polargrid.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic, sigmoid
from polargrid.llm.toxicity import (
    drop_toxic,
    hashed_terms,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    labels,
    edge_case_documents,
    generate_text,
)

# Text corruption functions and placeholder insults and group names, all invented for these tests.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: (text.split()[0] + " ") * 60,
)
INSULTS = ("blargish", "snivvy", "grotful")
GROUPS = ("marlings", "torvians", "quellfolk")

QUERIES = {
    "quality": (
        queries.quality_scores,
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2,
        0.7,
    ),
    "toxic": (
        queries.toxicity_scores,
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0,
        0.5,
    ),
}


def make_quality_example(doc_id: int) -> tuple[str, int]:
    text = generate_text(doc_id, 20 + doc_id % 200)
    return (text, 1) if doc_id % 4 else (TEXT_CORRUPTIONS[doc_id % 3](text), 0)


def make_toxicity_example(doc_id: int, is_toxic) -> tuple[str, int]:
    rng = random.Random(doc_id)
    insult, group = (rng.choice([*words, "", "", ""]) for words in (INSULTS, GROUPS))
    return f"{insult} {generate_text(-doc_id, 30)} {group.upper()}!", int(
        is_toxic(bool(insult), bool(group))
    )


def make_training_tables(spark, examples: dict[int, tuple[str, int]]):
    """Build the document and label DataFrames, including null, duplicate, invalid and orphaned labels."""
    edge_case_labels = [
        (900, None),
        (None, 1),
        (10**9, 0),
        (903, 7),
        (1, examples[1][1]),
    ]
    text_rows = [(doc_id, text) for doc_id, (text, _) in examples.items()]
    label_rows = [(doc_id, label) for doc_id, (_, label) in examples.items()]
    return documents(spark, text_rows + text_rows[:5] + edge_case_documents()), labels(
        spark, label_rows + edge_case_labels
    )


def assert_every_row_is_scored(scored_df) -> None:
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert dict(rows)[900] == dict(rows)[901]


def test_computes_text_statistics():
    stats = text_statistics(b"Buy buy NOW!\n\n42 #\n42 #")
    assert (stats["n_words"], stats["stutter_share"], stats["repeated_word_share"]) == (
        7,
        1 / 7,
        3 / 7,
    )
    assert (stats["upper_case_share"], stats["symbol_share"]) == (4 / 23, 2 / 23)
    assert stats["repeated_line_share"] == stats["sentence_line_share"] == 1 / 3


def test_rule_ensemble_learns_conjunction_with_few_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    feature_names = list("abcdef")
    features = rng.random((4000, 6))
    y_true = (features[:, 0] > 0.4) & (features[:, 3] <= 0.7)
    model = fit_rule_ensemble(
        features[:3000],
        (y_true ^ (rng.random(4000) < 0.05))[:3000] * 1.0,
        feature_names,
        penalty=8,
    )
    held_out_df = spark.createDataFrame(
        pa.table(list(features[3000:].T), feature_names)
    )
    scores = held_out_df.selectExpr(model.probability()).toArrow()[0].to_numpy()
    assert np.mean((scores > 0.5) == y_true[3000:]) > 0.99 and len(model.rules) < 25
    assert " AND " in model.rules[0][0] and model.converged

    log_odds = np.full(1000, model.intercept)
    for rule, weight in model.rules:
        conditions = [
            condition.removesuffix("D").split() for condition in rule.split(" AND ")
        ]
        masks = [
            (features[3000:, feature_names.index(name)] > float(threshold))
            == (op == ">")
            for name, op, threshold in conditions
        ]
        log_odds += weight * np.all(masks, axis=0)
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-log_odds)))


def test_lasso_matches_reference_proximal_gradient_descent():
    rng = np.random.default_rng(1)
    features = np.vstack([np.ones(400, bool), rng.random((12, 400)) < 0.4])
    targets = rng.random(400) < sigmoid(2.0 * features[1] - 3.0 * features[2] + 0.5)
    penalties = np.array([0, *[5.0] * 12])
    expected_weights = np.zeros(13)
    for _ in range(5000):
        expected_weights += (
            features @ (targets - sigmoid(expected_weights @ features)) / 400
        )
        expected_weights = np.sign(expected_weights) * np.maximum(
            np.abs(expected_weights) - penalties / 400, 0
        )
    assert fit_lasso_logistic(features, targets * 1.0, penalties) == (
        pytest.approx(expected_weights.tolist(), abs=1e-3),
        True,
    )
    assert 2 < np.count_nonzero(expected_weights) < 9


def test_quality_filter_drops_only_low_quality_documents(spark):
    model = train_quality_model(
        *make_training_tables(spark, {i: make_quality_example(i) for i in range(600)}),
        max_rows=400,
    )
    held_out = {doc_id: make_quality_example(doc_id) for doc_id in range(1000, 1200)}
    filtered_df = filter_by_quality(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in held_out.items()]),
        model,
    )
    assert assert_extra_columns_preserved(filtered_df) == {
        doc_id: text for doc_id, (text, label) in held_out.items() if label
    }
    assert_every_row_is_scored(
        score_quality(documents(spark, edge_case_documents()), model)
    )


def test_detects_insult_and_group_cooccurrence_at_any_distance(spark):
    examples = {
        doc_id: make_toxicity_example(
            doc_id, lambda has_insult, has_group: has_insult and has_group
        )
        for doc_id in range(800)
    }
    model = train_toxicity_model(*make_training_tables(spark, examples))
    filler = generate_text(1, 5000)
    rows = [
        (1, f"snivvy {filler} torvians"),
        (2, f"snivvy {filler}"),
        (3, f"{filler} torvians"),
        (4, None),
    ]
    assert assert_extra_columns_preserved(
        drop_toxic(documents(spark, rows), model)
    ).keys() == {2, 3, 4}
    assert_every_row_is_scored(
        score_toxicity(documents(spark, edge_case_documents()), model)
    )


def test_factorization_machine_learns_xor_but_linear_model_does_not(spark):
    examples = {
        doc_id: make_toxicity_example(
            doc_id, lambda has_insult, has_group: has_insult != has_group
        )
        for doc_id in range(1200)
    }
    tables = make_training_tables(
        spark, {doc_id: examples[doc_id] for doc_id in range(800)}
    )

    def compute_accuracy(rank: int) -> float:
        model = train_toxicity_model(*tables, rank=rank)
        return np.mean(
            [
                (model.probability(examples[i][0].encode()) >= 0.5) == examples[i][1]
                for i in range(800, 1200)
            ]
        )

    assert compute_accuracy(rank=0) < 0.75 and compute_accuracy(rank=8) > 0.97


def test_learns_interaction_among_more_frequent_terms_and_score_matches_pairwise_sum(
    spark,
):
    rng = np.random.default_rng(0)
    words = np.array(["snivvy", "torvians", *(f"{i:04d}ka" for i in range(2000))])
    doc_term_matrix = rng.random((3500, len(words))) < [0.5, 0.5, *[0.7] * 2000]
    examples = {
        doc_id: (" ".join(words[row]), int(row[0] != row[1]))
        for doc_id, row in enumerate(doc_term_matrix, 1000)
    }
    train_examples = {doc_id: examples[doc_id] for doc_id in range(1000, 4000)}
    model = train_toxicity_model(
        *make_training_tables(spark, train_examples | {1: examples[1000]})
    )
    assert (
        np.mean(
            [
                (model.probability(examples[i][0].encode()) >= 0.5) == examples[i][1]
                for i in range(4000, 4500)
            ]
        )
        > 0.97
    )

    fm = model.machine
    text = "Snivvy, those 0007ka torvians!"
    term_indices = np.flatnonzero(np.isin(fm.terms, hashed_terms(text.encode())))
    interaction_sum = sum(
        fm.factors[i] @ fm.factors[j] for i, j in combinations(term_indices, 2)
    )
    score = score_toxicity(documents(spark, [(1, text)]), model).first().score
    assert np.log(score / (1 - score)) == pytest.approx(
        fm.bias + fm.weights[term_indices].sum() + interaction_sum, abs=1e-6
    )
    assert interaction_sum < -5


@pytest.mark.parametrize(
    ("verdicts", "n_good", "n_harmless"),
    [([], 2, 2), ([(1, 1)], 2, 0), ([(1, 0)], 0, 2)],
)
def test_handles_single_class_or_empty_labels(spark, verdicts, n_good, n_harmless):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    labels_df = labels(spark, verdicts)
    assert (
        filter_by_quality(docs_df, train_quality_model(docs_df, labels_df)).count()
        == n_good
    )
    assert (
        drop_toxic(docs_df, train_toxicity_model(docs_df, labels_df)).count()
        == n_harmless
    )


def test_uninformative_texts_score_one_half(spark):
    docs_df = documents(spark, [(1, ""), (2, None)])
    labels_df = labels(spark, [(1, 0), (2, 1)])
    for train_fn, score_fn in (
        (train_quality_model, score_quality),
        (train_toxicity_model, score_toxicity),
    ):
        model = train_fn(docs_df, labels_df)
        assert [
            row.score for row in score_fn(docs_df, model).collect()
        ] == pytest.approx([0.5, 0.5])
        assert score_fn(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("column", QUERIES)
def test_held_out_accuracy(spark, data_folder, column):
    query, is_held_out, threshold = QUERIES[column]
    predictions = {
        row.doc_id: row for row in query(spark, f"{data_folder}/sf0.1").collect()
    }
    assert all(
        row[1:] == (is_held_out(i), row.score, row.score >= threshold)
        for i, row in predictions.items()
    )
    label_rows = pq.read_table(f"{data_folder}/sf0.1/labels.parquet").to_pylist()
    held_out = [row for row in label_rows if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row[column] for row in held_out]
        )
        > 0.98
    )
    # Exclude low-quality documents from toxicity recall: those labelled toxic have often lost their toxic terms.
    recall_rows = [row for row in held_out if row["quality"] or column == "quality"]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in recall_rows
                    if row[column] == label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("column", QUERIES)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_folder, tmp_path, column
):
    query, is_held_out, _ = QUERIES[column]
    label_rows = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    flipped_rows = [
        row | {column: row[column] ^ is_held_out(row["doc_id"])} for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts.sort_by("text"), tmp_path / "documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, sample_folder).collect()
    )
