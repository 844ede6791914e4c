"""Detect and remove benchmark text in training documents, using only built-in Spark functions.

The hashes of the benchmark's word windows (n-grams) are broadcast, and each document window is looked up map-side.
Only the hits are shuffled, and each is verified against the benchmark text to rule out hash collisions.

Text is tokenized with ``corpus.normalized_words``. Null or empty text has no words, so such an item matches nothing
and such a document is clean. All documents are clean if the benchmark is empty. Duplicate items count once, and an
item with a null id still contaminates documents but is not listed. Null and duplicate document ids are handled by
``corpus.deduplicate_by_id``. Long texts are scanned in full, chunk by chunk. Other columns are ignored or passed
through, regardless of their names.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, lit, struct

from polargrid.functions.sql import exprs, index_range, literal
from polargrid.llm.corpus import (
    WORD_CHARACTERS,
    span_gaps,
    merge_spans,
    deduplicate_by_id,
    normalized_words,
    store,
)

WINDOW_WORDS = 10
# Each scan broadcasts two hash tables of about this many entries, roughly 100 MB each. A benchmark with more windows
# is partitioned by hash across several scans.
HASHES_PER_SCAN = 2_000_000
# Documents are split into chunks before windowing, so that no row carries all the words of a long document.
_WINDOWS_PER_CHUNK = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. ``spans`` are the maximal word ranges [``start``, ``end``) covered by matching
    windows, and ``item_ids`` lists the matching items in ascending order. Both are empty for a clean document.
    """
    results, item_sets = find_contamination_by_item_set(
        documents, benchmark, window_words, hashes_per_scan
    )
    return join_item_sets(results, item_sets).select(
        "doc_id", "n_words", "spans", "item_ids"
    )


def find_contamination_by_item_set(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> tuple[DataFrame, DataFrame]:
    """Like ``find_contamination``, but return an ``item_set`` key per document and a lookup table of its ``item_ids``.

    Many documents and many items may share one phrase, such as a question stem. To avoid a many-to-many join,
    documents with the same items share a key, whose item list is built once. The key is null for clean documents.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    windows = _build_benchmark_windows(benchmark, window_words)
    hits = _find_verified_hits(documents, windows, hashes_per_scan)
    phrase_items = windows.filter("item_id IS NOT NULL").select("phrase", "item_id")
    covering_phrases = _select_covering_phrases(hits, phrase_items)
    item_sets = (
        covering_phrases.select("item_set", "phrases")
        .distinct()
        .selectExpr("item_set", "explode(phrases) AS phrase")
        .join(phrase_items, "phrase")
        .groupBy("item_set")
        .agg(*exprs("sort_array(collect_set(item_id)) AS item_ids"))
    )
    word_regex = literal(f"[{WORD_CHARACTERS}]+")
    results = (
        documents.selectExpr(
            "doc_id",
            f"bigint(coalesce(regexp_count(text, {word_regex}), 0)) AS n_words",
        )
        .join(_compute_hit_spans(hits), "doc_id", "left")
        .join(covering_phrases, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_words", "coalesce(spans, array()) AS spans", "item_set"
        )
    )
    return store(results), item_sets.union(
        documents.sparkSession.sql("SELECT NULL, array()")
    )


def join_item_sets(results: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Join the two outputs of ``find_contamination_by_item_set``, or DataFrames derived from them row by row."""
    item_sets = store(item_sets)
    is_clean = col("item_set").isNull()
    null_set = item_sets.filter(is_clean).drop("item_set")
    defaults = (
        lit(value).cast(dtype).alias(name)
        for value, (name, dtype) in zip(null_set.first(), null_set.dtypes)
    )
    return results.join(item_sets, "item_set").unionByName(
        results.filter(is_clean).select("*", *defaults)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Return the documents that contain no benchmark window, keeping all columns."""
    documents = deduplicate_by_id(documents)
    hits = _find_verified_hits(
        documents, _build_benchmark_windows(benchmark, window_words), hashes_per_scan
    )
    contaminated = store(hits.select("doc_id").distinct())
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all columns."""
    documents = deduplicate_by_id(documents)
    hits = _find_verified_hits(
        documents, _build_benchmark_windows(benchmark, window_words), hashes_per_scan
    )
    word_regex = literal(f"[{WORD_CHARACTERS}]+[^{WORD_CHARACTERS}]*")
    prefix_regex = literal(f"^[^{WORD_CHARACTERS}]*")
    gaps = span_gaps("spans", "size(words)")
    clean_words = f"flatten(transform({gaps}, gap -> slice(words, gap.start + 1, gap.end - gap.start)))"
    text = f"if(spans IS NULL, row.text, regexp_extract(row.text, {prefix_regex}, 0) || array_join({clean_words}, ''))"
    return (
        documents.select("doc_id", struct("*").alias("row"))
        .join(store(_compute_hit_spans(hits)), "doc_id", "left")
        .selectExpr(
            "row",
            "spans",
            f"if(spans IS NULL, NULL, regexp_extract_all(row.text, {word_regex}, 0)) AS words",
        )
        .select(col("row").withField("text", expr(text)).alias("row"))
        .select("row.*")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``phrase``, with their ``length`` in words and their ``hash``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    starts = index_range(
        "1", f"greatest(size(words) - {window_words - 1}, least(size(words), 1))"
    )
    return store(
        benchmark.selectExpr("item_id", f"{normalized_words('text')} AS words")
        .selectExpr(
            "item_id",
            f"explode(transform({starts}, at -> slice(words, at, {window_words}))) AS words",
        )
        .selectExpr(
            "item_id",
            "array_join(words, ' ') AS phrase",
            "size(words) AS length",
            "xxhash64(words) AS hash",
        )
        .distinct()
    )


def _explode_window_starts(
    documents: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Return one row per possible window ``start``, with its chunk of ``words`` and its index ``at`` in that chunk."""
    step = _WINDOWS_PER_CHUNK
    chunk = f"named_struct('origin', at, 'words', slice(words, at + 1, {step + max_length - 1}))"
    return (
        documents.selectExpr("doc_id", f"{normalized_words('text')} AS words")
        .selectExpr(
            "doc_id",
            f"inline(transform(sequence(0, size(words), {step}), at -> {chunk}))",
        )
        .selectExpr(
            "*",
            f"explode({index_range('1', f'least({step}, size(words) - {min_length - 1})')}) AS at",
        )
        .selectExpr("doc_id", "origin + at - 1 AS start", "words", "at")
    )


def _find_verified_hits(
    documents: DataFrame, windows: DataFrame, hashes_per_scan: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length`` and ``phrase`` for each occurrence of a benchmark window.

    Windows are first joined on the hash of a prefix as long as the shortest window (``opening``). This determines
    which lengths to check at each position, so short items of many different lengths don't multiply the lookups.
    """
    n_hashes, min_length, max_length = windows.agg(
        count_distinct("hash"), F.min("length"), F.max("length")
    ).first()
    n_scans, min_length = max(1, math.ceil(n_hashes / hashes_per_scan)), min_length or 1
    starts = _explode_window_starts(documents, min_length, max_length or 1)

    def scan_shard(shard_id: int) -> DataFrame:
        shard = windows.filter(f"pmod(hash, {n_scans}) = {shard_id}")
        prefixes = shard.selectExpr(
            f"xxhash64(slice(split(phrase, ' '), 1, {min_length})) AS opening", "length"
        )
        matches = (
            starts.join(
                broadcast(prefixes.distinct()),
                expr(f"xxhash64(slice(words, at, {min_length})) = opening"),
            )
            .filter("at + length - 1 <= size(words)")
            .selectExpr(
                "doc_id", "start", "length", "slice(words, at, length) AS words"
            )
            .join(
                broadcast(shard.select("hash").distinct()),
                expr("xxhash64(words) = hash"),
                "left_semi",
            )
        )
        return store(
            matches.selectExpr(
                "doc_id", "start", "length", "array_join(words, ' ') AS phrase"
            )
        )

    candidates = reduce(lambda acc, df: acc.union(df), map(scan_shard, range(n_scans)))
    return candidates.join(windows.select("phrase"), "phrase", "left_semi")


def _select_covering_phrases(hits: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Return a small set of ``phrases`` covering each document's matched items, and its digest as ``item_set``.

    Phrases with the same items are reduced to one representative (``standing``). Each document keeps the phrase with
    the most items (``main``) and any other phrase with an item that ``main`` lacks. Documents with no items get no row.
    """
    digests = (
        f"bit_xor(xxhash64({seed}, item_id)) AS digest_{seed}" for seed in (1, 2)
    )
    stats = phrase_items.groupBy("phrase").agg(*exprs("count(*) AS n", *digests))
    keys = ["n", "digest_1", "digest_2"]
    representatives = store(
        stats.join(stats.groupBy(*keys).agg(*exprs("min(phrase) AS standing")), keys)
    )
    doc_phrases = store(
        hits.join(representatives, "phrase")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "max(struct(n, standing)).standing AS main",
                "collect_set(standing) AS phrases",
            )
        )
        .selectExpr("doc_id", "main", "explode(phrases) AS phrase")
    )
    uncovered = (
        doc_phrases.filter("phrase != main")
        .select("main", "phrase")
        .distinct()
        .join(phrase_items, "phrase")
        .join(
            phrase_items.withColumnRenamed("phrase", "main"),
            ["main", "item_id"],
            "left_anti",
        )
    )
    secondary = doc_phrases.join(
        store(uncovered.select("main", "phrase").distinct()),
        ["main", "phrase"],
        "left_semi",
    )
    per_document = secondary.unionByName(doc_phrases.filter("phrase = main")).groupBy(
        "doc_id"
    )
    phrase_lists = per_document.agg(
        *exprs("sort_array(collect_list(phrase)) AS phrases")
    )
    return store(
        phrase_lists.selectExpr("*", "sha2(array_join(phrases, ','), 256) AS item_set")
    )


def _compute_hit_spans(hits: DataFrame) -> DataFrame:
    return (
        hits.selectExpr(
            "doc_id", "explode(sequence(start, start + length - 1)) AS word"
        )
        .groupBy("doc_id")
        .agg(*exprs("sort_array(collect_set(word)) AS words"))
        .selectExpr(
            "doc_id",
            "transform(words, word -> named_struct('start', word, 'end', word + 1)) AS spans",
        )
        .selectExpr("doc_id", f"{merge_spans('spans')} AS spans")
    )
