"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its distinct words and their stems, which let inflected forms share evidence. Each term has a linear
weight and a few latent factors, so the model can capture pairwise interactions, such as an insult combined with the
name of a group.

Any hashed term can get a weight and factors, and there is no cap on how many do. However, a text contains thousands of
harmless pairs that would let the factors overfit, so a term's parameters stay zero until a test over all terms finds
it significant, either alone or in a pair that explains the current model's residuals. Only the number of labelled rows
is bounded. They stay in Spark, only the terms needed for fitting are collected to the driver, and scoring is a single
pass with no shuffle.

Each row is scored independently on its full text, however long, so duplicate rows and rows with a null id each get a
score. Null or empty text has no terms and is scored by the bias alone. Empty input returns no rows. Other columns are
ignored, regardless of their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from polargrid.functions.sql import exprs, literal
from polargrid.llm.batches import flatten_to_bytes, apply_text_udf
from polargrid.llm.corpus import sample_labelled_documents, store
from polargrid.llm.factorization import (
    FactorizationMachine,
    fit_factorization_machine,
    score_interactions,
)
from polargrid.llm.rule_ensemble import sigmoid
from polargrid.session import drop_materialized

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
HASH_BITS = 24
FACTOR_RANK = 8

_STEM_BYTES = range(4, 9)
# Stems use a different hash seed so that a word doesn't collide with the same prefix of a longer word.
_STEM_SEED = 1
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MAX_LOG_ODDS = 20.0

# Log-likelihood ratio thresholds. Above the weak one a term is a candidate; above the strong one it is always kept,
# because even among some hundred thousand uninformative terms none scores that high by chance.
_WEAK_EVIDENCE = 4.0
_STRONG_EVIDENCE = 12.0
# Significance threshold for a pair, in standard errors. Reaching it takes at least this value squared in examples.
_PAIR_SIGNIFICANCE = 4.5
_PAIRED_PENALTY = 0.1
# The search for pairs continues while each round reduces the sum of squared errors by at least this fraction.
_MIN_GAIN = 0.2
# Number of buckets that terms are summed into, so that all pairs can be tested at once.
_HASHED_COLUMNS = 2048


def hashed_terms(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's words and their byte prefixes (stems)."""
    words = set(text.translate(_NORMALISATION_TABLE).split())
    stems = {word[:size] for size in _STEM_BYTES for word in words if len(word) > size}
    hashes = np.fromiter(
        chain(map(zlib.crc32, words), map(zlib.crc32, stems, repeat(_STEM_SEED))),
        np.uint32,
    )
    hashes = np.sort(hashes % 2**HASH_BITS).astype(np.int32)
    return hashes[np.diff(hashes, prepend=-1) > 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over ``hashed_terms``."""

    machine: FactorizationMachine

    def probability(self, text: bytes) -> float:
        """Return the probability that a text is toxic."""
        return float(
            sigmoid(
                self.machine.log_odds(
                    _find_term_indices(self.machine.terms, hashed_terms(text))
                )
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    rank: int = FACTOR_RANK,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents, sampled by ``corpus.sample_labelled_documents``. Label 1 is toxic.

    A ``rank`` of 0 gives a linear model. With no toxic examples, the model predicts every text as non-toxic; with only
    toxic examples, it predicts every text as toxic.
    """
    terms_col = apply_text_udf(hashed_terms, pa.list_(pa.int32())).alias("terms")
    sample = store(
        sample_labelled_documents(documents, labels, max_rows).select(
            "doc_id", "label", terms_col
        )
    )
    is_toxic = (
        sample.select("doc_id", "label").toArrow().sort_by("doc_id")["label"].to_numpy()
    )
    if is_toxic.all() or not is_toxic.any():
        bias = _MAX_LOG_ODDS if is_toxic.any() else -_MAX_LOG_ODDS
        return ToxicityModel(
            FactorizationMachine(
                np.zeros(0, np.int32), bias, np.zeros(0), np.zeros((0, rank))
            )
        )

    terms, doc_freqs, evidence = map(
        np.asarray,
        _score_testable_terms(sample, is_toxic.mean()).toArrow().sort_by("term"),
    )
    # As in the adaptive lasso, terms with stronger evidence get a smaller penalty.
    penalties = (_WEAK_EVIDENCE / np.maximum(evidence, 1e-3)) ** 3

    def fit(
        is_selected: np.ndarray, n_factors: int
    ) -> tuple[FactorizationMachine, np.ndarray]:
        selected_terms = terms[is_selected]
        examples = _collect_per_example(
            sample,
            lambda doc_terms: _find_term_indices(selected_terms, doc_terms),
            pa.list_(pa.int32()),
        )
        fitted = fit_factorization_machine(
            selected_terms, examples, is_toxic, penalties[is_selected], n_factors
        )
        return fitted, fitted.errors(examples, is_toxic)

    linear_model, residuals = fit(evidence > _WEAK_EVIDENCE, 0)
    has_main_effect = (evidence > _STRONG_EVIDENCE) | np.isin(
        terms, linear_model.terms[linear_model.weights != 0]
    )
    terms_by_freq = terms[np.argsort(-doc_freqs, kind="stable")][
        : np.count_nonzero(doc_freqs > _PAIR_SIGNIFICANCE**2)
    ]
    fm = None
    has_interaction = np.zeros(len(terms), bool)
    while (
        rank
        and (
            is_new := np.isin(
                terms, _find_interacting_terms(sample, terms_by_freq, residuals)
            )
            & ~has_interaction
        ).any()
    ):
        has_interaction |= is_new
        penalties[is_new] = np.minimum(penalties[is_new], _PAIRED_PENALTY)
        previous_sse, (fm, residuals) = residuals @ residuals, fit(
            has_main_effect | has_interaction, rank
        )
        if residuals @ residuals > (1 - _MIN_GAIN) * previous_sse:
            break
    model = ToxicityModel(fm or fit(has_main_effect, rank)[0])
    drop_materialized(sample)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic."""
    return documents.select(
        "doc_id", apply_text_udf(model.probability, pa.float64()).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.where(apply_text_udf(model.probability, pa.float64()) < threshold)


def _find_term_indices(vocabulary: np.ndarray, doc_terms: np.ndarray) -> np.ndarray:
    """Return the indices of ``doc_terms`` in the sorted ``vocabulary``, skipping out-of-vocabulary terms."""
    indices = vocabulary.searchsorted(doc_terms)
    return indices[indices < vocabulary.searchsorted(doc_terms, "right")]


def _collect_per_example(
    sample: DataFrame, func: Callable[[np.ndarray], object], return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to each example's terms and collect the results, ordered by ``doc_id``."""

    def apply_to_batch(term_lists: pa.Array) -> pa.Array:
        return pa.array(
            [func(term_list.values.to_numpy()) for term_list in term_lists], return_type
        )

    value_col = arrow_udf(apply_to_batch, from_arrow_type(return_type))("terms").alias(
        "value"
    )
    return (
        sample.select("doc_id", value_col)
        .toArrow()
        .sort_by("doc_id")["value"]
        .combine_chunks()
    )


def _score_testable_terms(sample: DataFrame, toxic_rate: float) -> DataFrame:
    """Return each ``term`` with its document frequency (``total``) and log-likelihood ratio (``evidence``) for toxicity.

    Terms that could pass neither the single-term test nor the pair test are dropped.
    """

    def build_llr_sql(count_sql: str, base_rate: float) -> str:
        return f"{count_sql} * ln(greatest({count_sql}, 1) / (total * {literal(base_rate)}))"

    evidence_sql = f"{build_llr_sql('toxic', toxic_rate)} + {build_llr_sql('(total - toxic)', 1 - toxic_rate)}"
    return (
        sample.selectExpr("label", "explode(terms) AS term")
        .groupBy("term")
        .agg(*exprs("sum(label) AS toxic", "count(*) AS total"))
        .selectExpr(
            "term",
            "total",
            f"if(toxic > total * {literal(toxic_rate)}, {evidence_sql}, 0) AS evidence",
        )
        .where(
            f"evidence > {literal(_WEAK_EVIDENCE)} OR total > {literal(_PAIR_SIGNIFICANCE**2)}"
        )
    )


def _find_interacting_terms(
    sample: DataFrame, candidates: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return the candidate terms in the pairs whose co-occurrence correlates most strongly with the residuals.

    Uses group testing to handle any number of candidates. They are assigned to buckets round-robin with alternating
    signs, and those in the most strongly interacting buckets are reassigned until each has its own bucket.
    """
    while len(candidates):
        n_buckets = min(len(candidates), _HASHED_COLUMNS)
        rank_in_bucket, buckets = np.divmod(np.argsort(candidates), n_buckets)
        sorted_candidates, signs = np.sort(candidates), 1 - 2 * (rank_in_bucket % 2)

        def sum_by_bucket(doc_terms: np.ndarray) -> bytes:
            indices = _find_term_indices(sorted_candidates, doc_terms)
            return (
                np.bincount(buckets[indices], signs[indices], n_buckets)
                .clip(-127, 127)
                .astype(np.int8)
                .tobytes()
            )

        bucket_sums = (
            flatten_to_bytes(_collect_per_example(sample, sum_by_bucket, pa.binary()))[
                0
            ]
            .view(np.int8)
            .reshape(-1, n_buckets)
        )
        scores = score_interactions(bucket_sums, residuals)
        if n_buckets == len(candidates):
            return candidates[scores > _PAIR_SIGNIFICANCE]
        is_top_bucket = scores > max(_PAIR_SIGNIFICANCE, np.quantile(scores, 0.9))
        candidates = candidates[np.resize(is_top_bucket, len(candidates))]
    return candidates
