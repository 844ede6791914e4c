"""Mine collocations: phrases whose words co-occur far more often than the frequencies of their parts would predict.

Tasks convert their texts into ``stripes``, which are shuffled by prefix and summed element-wise. The merged stripes
contain everything needed for scoring: a phrase's count is a stripe entry, the count of any subphrase is a stripe total,
and its most frequent continuation is the largest entry in its own stripe.

Texts are split into segments on ``stripes.PHRASE_DELIMITERS`` and into words on ``stripes.WORD_SEPARATORS``, with A-Z
lowercased. All counts are exact and per ``lang``, with a null language treated as 'und'. Every row is counted,
including duplicates, and other columns are ignored regardless of their names. A null or empty text has no words, a
very long text is processed in full by a single task, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs, literal
from polargrid.llm import stripes
from polargrid.llm.batches import TEXT_BYTES, chunk_by_bytes
from polargrid.llm.corpus import store
from polargrid.operators.hot_keys import with_running_count
from polargrid.session import drop_materialized

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is subsumed by a longer one that accounts for at least this percentage of its occurrences.
SUBSUMING_PERCENT = 50
MAX_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Stripes are split so that each part has at most this many entries in expectation.
ENTRIES_PER_PART = 100_000

# Number of most frequent words whose split counts are sent to the tasks. Other words are treated like the last of them.
_LISTED_WORDS = 50_000
_BYTES_PER_CHUNK = 4 << 20
# Each bucket is merged in one call and holds the stripes for about this many times ``entries_per_part`` words.
_PARTS_PER_BUCKET = 4


def mine_collocations(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsuming_percent: int = SUBSUMING_PERCENT,
    entries_per_part: int = ENTRIES_PER_PART,
) -> DataFrame:
    """Return every ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times, per ``lang``.

    ``a`` is the phrase count, including overlaps, and ``n`` is the language's total word count. Splitting the phrase
    in two gives subphrases with counts ``l`` and ``r``, and a ``score`` of ``MAX_SCORE * a * a / (l * r)``, rounded
    down. The lowest-scoring split is used, with ties going to the first. ``subsumed`` is true if a longer phrase in
    the result contains this one and has at least ``subsuming_percent`` of its count.
    """
    if max_words < 2 or min(min_count, entries_per_part) < 1:
        raise ValueError("a phrase needs two words, and the counts must be at least 1")
    lang_expr = f"coalesce(string(lang), {literal(UNKNOWN_LANGUAGE)}) AS lang"
    texts = documents.selectExpr(lang_expr, f"{TEXT_BYTES} AS text")
    word_counts = store(_count_words(texts))
    lang_totals = store(word_counts.groupBy("lang").agg(*exprs("sum(n) AS n")))
    n_buckets = (
        lang_totals.selectExpr("coalesce(sum(n), 0)").first()[0]
        // (_PARTS_PER_BUCKET * entries_per_part)
        + 1
    )
    merged = store(
        _merge_stripes(
            texts,
            max_words - 1,
            min_count,
            _plan_stripe_parts(word_counts, entries_per_part),
            n_buckets,
        )
    )
    drop_materialized(word_counts)

    prefixes = merged.groupBy("lang", "prefix").agg(
        *exprs("sum(total) AS total", "max(array_max(map_values(following))) AS longer")
    )
    prefixes = store(prefixes.filter(f"total >= {min_count}"))
    phrases = merged.selectExpr(
        "lang", "prefix", "explode(following) AS (word, a)"
    ).selectExpr(
        "lang",
        "concat(prefix, ' ', word) AS phrase",
        "a",
        "int(regexp_count(prefix, ' ') + 2) AS n_words",
    )
    subsumed_expr = f"(100 * longer >= {subsuming_percent} * a) IS TRUE AS subsumed"
    return (
        _find_weakest_splits(phrases, prefixes)
        .join(_max_superphrase_counts(phrases, prefixes), ["lang", "phrase"], "left")
        .join(lang_totals, "lang")
        .selectExpr("lang", "phrase", "a", "l", "r", "n", "score", subsumed_expr)
    )


def top_collocations(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` mined phrases per language that are not subsumed, with a 1-based ``rank``.

    Phrases are ordered by score descending, then count descending, then the phrase's UTF-8 bytes.
    """
    candidates = phrases.filter("NOT subsumed").selectExpr(
        "*", "-score AS by_score", "-a AS by_count"
    )
    ranked = with_running_count(
        store(candidates), ["lang"], ["by_score", "by_count", "phrase"]
    ).filter(f"position <= {top_n}")
    return ranked.selectExpr(
        "lang", "position AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def split_score(a: str, left: str, right: str) -> str:
    """Return a SQL expression for the score of one split. It is exact for counts of up to 16 digits."""
    a, left, right = (f"CAST({count} AS decimal(16, 0))" for count in (a, left, right))
    return f"({MAX_SCORE} * {a} * {a}) DIV ({left} * {right})"


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_by_bytes(batch["text"], _BYTES_PER_CHUNK)
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` per ``lang`` and word ``checksum``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            words = stripes.split_words(chunk["text"])
            checksums = stripes.checksums(words.vocabulary)[words.number]
            occurrences = pa.table(
                {"lang": chunk["lang"].take(words.text), "checksum": checksums}
            )
            by_word = occurrences.group_by(["lang", "checksum"], use_threads=False)
            yield from by_word.aggregate([([], "count_all")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, checksum long, count_all long"
    )
    return partial_counts.groupBy("lang", "checksum").agg(*exprs("sum(count_all) AS n"))


def _plan_stripe_parts(
    words: DataFrame, entries_per_part: int
) -> stripes.StripeSplitCounts:
    """Choose how many parts to split each word's stripe into, using the word's count as an upper bound on entries."""
    frequent = words.filter(f"n > {entries_per_part}").groupBy("checksum")
    required_parts = frequent.agg(*exprs(f"ceil(max(n) / {entries_per_part}) AS parts"))
    top_words = (
        required_parts.orderBy(required_parts["parts"].desc(), "checksum")
        .limit(_LISTED_WORDS)
        .toArrow()
        .sort_by("checksum")
    )
    part_counts = top_words["parts"].to_numpy()
    default_parts = int(part_counts.min()) if len(part_counts) == _LISTED_WORDS else 1
    return stripes.StripeSplitCounts(
        top_words["checksum"].to_numpy(), part_counts, default_parts
    )


def _merge_stripes(
    texts: DataFrame,
    max_prefix_words: int,
    min_count: int,
    parts: stripes.StripeSplitCounts,
    n_buckets: int,
) -> DataFrame:
    """Return one row per stripe part: ``lang``, ``prefix``, ``total`` and entries with a count >= ``min_count``."""

    def build_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            yield from stripes.build_bundles(
                chunk["lang"], chunk["text"], max_prefix_words, parts, n_buckets
            )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = stripes.merge_bundles(next(batches))
        for batch in batches:
            packed_acc = stripes.pack_bundles(acc, np.zeros_like(acc.part)).cast(
                batch.schema
            )
            acc = stripes.merge_bundles(pa.concat_batches([packed_acc, batch]))
        yield stripes.filter_frequent(acc, min_count)

    # Assign the few equal-sized buckets per task round-robin; hash partitioning would double the load on some tasks.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        texts.mapInArrow(build_stripes, stripes.BUNDLE_SCHEMA)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
    )
    merged = buckets.applyInArrow(
        merge_bucket,
        "lang string, prefix binary, total long, following map<binary, long>",
    )
    return merged.selectExpr(
        "lang",
        "string(prefix) AS prefix",
        "total",
        "CAST(following AS map<string, long>) AS following",
    )


def _find_weakest_splits(phrases: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``score``, ``l`` and ``r`` for each phrase's lowest-scoring split. Both sides are stripe prefixes."""
    sides_expr = "stack(2, 'l', substring_index(phrase, ' ', cut), 'r', substring_index(phrase, ' ', cut - n_words))"
    return (
        phrases.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr("lang", "phrase", "a", "cut", f"{sides_expr} AS (side, prefix)")
        .join(prefixes, ["lang", "prefix"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            *exprs(
                *(
                    f"max(total) FILTER (WHERE side = '{side}') AS {side}"
                    for side in "lr"
                )
            )
        )
        .groupBy("lang", "phrase", "a")
        .agg(
            *exprs(
                f"min(struct({split_score('a', 'l', 'r')} AS score, cut, l, r)) AS lowest"
            )
        )
        .select("lang", "phrase", "a", "lowest.score", "lowest.l", "lowest.r")
    )


def _max_superphrase_counts(phrases: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return, for each phrase, the highest count of any ``longer`` phrase that contains it.

    Counts never increase as a phrase grows, so only one-word extensions at either end need to be checked.
    """
    right_extensions = prefixes.filter("longer IS NOT NULL").selectExpr(
        "lang", "prefix AS phrase", "longer"
    )
    left_extensions = phrases.filter("n_words > 2").selectExpr(
        "lang", "substring_index(phrase, ' ', 1 - n_words)", "a"
    )
    return (
        right_extensions.union(left_extensions)
        .groupBy("lang", "phrase")
        .agg(*exprs("max(longer) AS longer"))
    )
