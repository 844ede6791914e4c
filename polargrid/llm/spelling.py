"""Group the spelling variants in a vocabulary under their canonical forms.

Letters are hashed to a small alphabet, which keeps each word's full one-edit neighbourhood small. The neighbourhoods
are joined to the reduced vocabulary, and candidate pairs are verified against the original words. Skewed reduced forms
(those shared by many words) are excluded from the vocabulary side of the join. Their words are reduced again with a
larger alphabet, so the work stays linear in the vocabulary size regardless of skew and no pair is missed.

A vocabulary has a ``word`` column and its count ``n``; other columns are ignored, regardless of their names. Rows with
a null or empty word are dropped, a null count is treated as 0, and the counts of duplicate words are summed. Words may
be of any length. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from polargrid.functions.sql import exprs, literal
from polargrid.functions.text import ascii_lower
from polargrid.llm.corpus import store
from polargrid.llm.reduced_words import ReducedWords
from polargrid.session import drop_materialized

LETTERS = r"A-Za-z\x{C0}-\x{FF}"
MIN_LENGTH = 6
MIN_COUNT = 5
# A canonical form must be at least this many times as frequent as its variant.
FORM_RATIO = 5
SYMBOLS = 7
# A reduced form shared by more words than this is deferred to a pass with a larger alphabet.
WORDS_PER_REDUCED_WORD = 32

# Spark's edit distance takes quadratic time, so longer words are compared by binary search for their common prefix.
_LONG_WORD = 256


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Each row is processed independently and in full, including duplicates and very long texts. Null text has no words.
    """
    runs = f"explode(regexp_extract_all(text, {literal(f'[{letters}]{{{max(min_length, 1)},}}')}, 0)) AS run"
    lowercased = f"if(octet_length(run) = char_length(run), lower(run), {ascii_lower('run')}) AS word"
    return documents.selectExpr("doc_id", runs).selectExpr("doc_id", lowercased)


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build a vocabulary of the words with at least ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = occurrences.groupBy("word").agg(*exprs("count(*) AS n"))
    return word_counts.filter(
        f"if(n >= {min_count}, char_length(word) >= {min_length}, false)"
    )


def group_spelling_variants(
    vocabulary: DataFrame,
    form_ratio: int = FORM_RATIO,
    symbols: int = SYMBOLS,
    words_per_reduced_word: int = WORDS_PER_REDUCED_WORD,
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, neighbour count ``n_near`` and form count ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. The canonical form is the
    most frequent neighbour, with ties broken by code point order, provided it is at least ``form_ratio`` times as
    frequent as the word; otherwise it is null. The root is the last word in the chain of canonical forms.
    """
    if form_ratio <= 1:
        raise ValueError(
            "form_ratio must be above 1, or forms could go round in circles"
        )
    by_word = vocabulary.filter("word != ''").groupBy("word")
    words = store(by_word.agg(*exprs("bigint(coalesce(sum(n), 0)) AS n")))
    pairs = find_one_edit_pairs(words, symbols, words_per_reduced_word)
    neighbours = pairs.selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    ).join(words.selectExpr("word AS other", "n AS other_n"), "other")
    best = neighbours.groupBy("word").agg(
        *exprs("count(*) AS n_near", "min(struct(-other_n, other, other_n)) AS best")
    )
    is_canonical = f"best.other_n >= {literal(form_ratio)} * n AND best.other_n > n"
    forms = store(
        words.join(best, "word", "left").selectExpr(
            "word",
            f"if({is_canonical}, best.other, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({is_canonical}, best.other_n, NULL) AS form_n",
        )
    )
    drop_materialized(words, pairs)
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame,
    symbols: int = SYMBOLS,
    words_per_reduced_word: int = WORDS_PER_REDUCED_WORD,
) -> DataFrame:
    """Return all pairs at edit distance 1, with ``word`` < ``other``. The input ``words`` must be distinct."""
    if min(symbols, words_per_reduced_word) < 1:
        raise ValueError(
            "there must be at least one symbol, and one word for a reduced word"
        )
    pair_dfs, remaining = [], words
    while True:
        reduced = store(_with_reduced_forms(remaining, symbols, words_per_reduced_word))
        pair_dfs.append(
            store(
                _generate_candidate_pairs(reduced, symbols).filter(
                    _is_one_edit_apart("word", "other")
                )
            )
        )
        # A pass only misses pairs in which both words have skewed reduced forms.
        remaining = reduced.filter("crowded")
        symbols = 2 * symbols + 1
        if remaining.isEmpty():
            break
    ordered = reduce(DataFrame.union, pair_dfs).selectExpr(
        "least(word, other) AS word", "greatest(word, other) AS other"
    )
    pairs = store(ordered.distinct())
    drop_materialized(*pair_dfs)
    return pairs


def _with_reduced_forms(
    words: DataFrame, symbols: int, words_per_reduced_word: int
) -> DataFrame:
    """Return each ``word`` with its ``reduced`` form, that form's hash (``shape``) and a skew flag (``crowded``)."""
    hash_udf = arrow_udf(
        lambda reduced: pa.array(ReducedWords(reduced).hashes()), "long"
    )
    forms = words.selectExpr(
        "word",
        f"transform(split(word, ''), letter -> ascii(letter) % {symbols} + 1) AS reduced",
    )
    skewed_forms = (
        forms.groupBy("reduced").count().filter(f"count > {words_per_reduced_word}")
    )
    flagged = forms.join(store(skewed_forms), "reduced", "left")
    return flagged.select(
        "word",
        "reduced",
        hash_udf("reduced").alias("shape"),
        *exprs("count IS NOT NULL AS crowded"),
    )


def _generate_candidate_pairs(reduced: DataFrame, symbols: int) -> DataFrame:
    """Pair each ``word`` with every ``other`` whose reduced form is not skewed and is within one edit of its own."""

    def generate_neighbourhoods(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = ReducedWords(batch["reduced"])
            for word_indices, neighbour_hashes in words.neighbourhoods(symbols):
                yield pa.record_batch(
                    {
                        "shape": words.hashes()[word_indices],
                        "neighbour": neighbour_hashes,
                    }
                )

    neighbourhoods = (
        reduced.select("reduced")
        .distinct()
        .mapInArrow(generate_neighbourhoods, "shape long, neighbour long")
    )
    vocabulary = reduced.filter("NOT crowded").groupBy(*exprs("shape AS neighbour"))
    matches = neighbourhoods.join(
        vocabulary.agg(*exprs("collect_list(word) AS others")), "neighbour"
    )
    return matches.join(reduced, "shape").selectExpr("word", "explode(others) AS other")


def _is_one_edit_apart(first: str, second: str) -> str:
    """Build a SQL predicate for whether two strings differ by exactly one inserted, deleted or replaced code point."""
    steps = "transform(sequence(30, 0), bit -> shiftleft(1, bit))"
    extend_prefix = f"if(left({first}, same + step) = left({second}, same + step), same + step, same)"
    suffixes_match = " OR ".join(
        f"substr({first}, same + {first_offset}) = substr({second}, same + {second_offset})"
        for first_offset, second_offset in ((2, 2), (1, 2), (2, 1))
    )
    return f"""
        CASE WHEN octet_length({first}) <= {_LONG_WORD} THEN levenshtein({first}, {second}, 1) = 1
             WHEN {first} = {second} THEN false
             ELSE aggregate({steps}, 0, (same, step) -> {extend_prefix}, same -> {suffixes_match}) END"""


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the path length per iteration."""
    roots = store(
        forms.filter("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS moved"
        )
    )
    while not roots.filter("moved").isEmpty():
        next_hop = roots.join(
            roots.selectExpr("word AS root", "root AS next"), "root", "left"
        )
        previous = roots
        roots = store(
            next_hop.selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
            )
        )
        drop_materialized(previous)
    return roots.drop("moved")
