"""Classify document quality with a few interpretable rules over document-level text statistics.

The statistics are language-independent. The rules are learned from a bounded sample of labelled documents
(``rule_ensemble``) and compiled into one Spark expression, so scoring is a single pass without a shuffle.

Each row is scored independently using only its text, so duplicate rows and rows with a null id are all scored. A null
or empty text has all-zero statistics and is scored normally. Long texts are not truncated. Empty input produces an
empty result. Other columns are ignored or passed through regardless of name.
"""

from __future__ import annotations

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from polargrid.functions.sql import literal
from polargrid.llm.batches import apply_text_udf
from polargrid.llm.corpus import sample_labelled_documents
from polargrid.llm.rule_ensemble import ROWS_PER_TREE, RuleEnsemble, fit_rule_ensemble

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "blank_share": string.whitespace.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_SHORT_WORD_BYTES = 3
_SATURATED_LOG_ODDS = 20.0


def text_statistics(text: bytes) -> dict[str, float]:
    """Compute the features used by the rules. Words are split on whitespace, and blank lines are ignored."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_shares = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    return dict(zip(_BYTE_CLASSES, class_shares.tolist())) | {
        "n_words": len(words),
        "words_per_line": len(words) / n_lines,
        "mean_word_bytes": int(lengths.sum()) / n_words,
        "short_word_share": np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n_words,
        "repeated_word_share": (len(words) - len(word_counts)) / n_words,
        "commonest_word_share": max(word_counts.values(), default=0) / n_words,
        "stutter_share": sum(map(operator.eq, words, words[1:])) / n_words,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "sentence_line_share": sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    }


STATISTICS = tuple(text_statistics(b""))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 1.0,
    rows_per_tree: int = ROWS_PER_TREE,
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_rows`` documents, sampled by ``corpus.sample_labelled_documents``.

    Label 1 means high quality. With no negative examples the model accepts everything; otherwise, with no positive
    examples it rejects everything. ``penalty`` and ``rows_per_tree`` are passed to ``fit_rule_ensemble``.
    """
    sample = sample_labelled_documents(documents, labels, max_rows).select(
        "doc_id", "label", _statistics_column()
    )
    table = sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy().astype(float)
    if targets.all() or not targets.any():
        return RuleEnsemble(
            _SATURATED_LOG_ODDS if targets.all() else -_SATURATED_LOG_ODDS
        )
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    return fit_rule_ensemble(
        features, targets, STATISTICS, penalty=penalty, rows_per_tree=rows_per_tree
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality."""
    features_df = documents.select("doc_id", _statistics_column()).select(
        "doc_id", "statistics.*"
    )
    return features_df.selectExpr("doc_id", f"{model.probability()} AS score")


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all input columns."""
    features_df = documents.select(
        struct("*").alias("row"), _statistics_column()
    ).select("row", "statistics.*")
    return features_df.filter(
        f"{model.probability()} >= {literal(float(threshold))}"
    ).select("row.*")


def _statistics_column() -> Column:
    return apply_text_udf(
        text_statistics, pa.struct([(name, pa.float64()) for name in STATISTICS])
    ).alias("statistics")
