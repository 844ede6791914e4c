"""Predefined corpus queries. Each takes ``(spark, folder)`` and runs an operator over full tables.

The folder contains the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``. Texts and token ids
are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.sql import literal
from polargrid.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    licenses,
    neighbours,
    packing,
    quality,
    simhash,
    spelling,
    suffix_dedup,
    toxicity,
)
from polargrid.llm.corpus import read_table, total_span_length
from polargrid.llm.rule_ensemble import RuleEnsemble
from polargrid.llm.token_counts import apply_edits, count_tokens
from polargrid.llm.token_shards import write_token_shards
from polargrid.llm.tokenizer import Tokenizer
from polargrid.session import new_temp_path

# Predicates selecting the documents that are held out from training for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
PACKING_END_ID = 2
PHRASES_PER_LANGUAGE = 2000


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count, the words covered by a benchmark 10-gram, and the matching benchmark items."""
    contamination, item_sets = decontamination.find_contamination_by_item_set(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    digests = item_sets.selectExpr(
        "item_set",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
    )
    return decontamination.join_item_sets(contamination, digests).selectExpr(
        "doc_id",
        "n_words",
        f"{total_span_length('spans')} AS n_hit",
        "n_items",
        "items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_copy_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards to a new temporary ``location`` and return one row per sequence."""
    location = new_temp_path(spark, "token-shards")
    index = write_token_shards(
        read_table(spark, folder, "documents"), location, Tokenizer(spark)
    )
    return index.selectExpr("*", f"{literal(location)} AS location")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the top 20 neighbours by inner product of each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality model on the folder's labels, excluding the held-out set."""
    labels = _read_training_labels(spark, folder, "quality", QUALITY_HELD_OUT)
    return quality.train_quality_model(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's held-out flag, probability of being high quality, and predicted label."""
    scores = quality.score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return _to_predictions(scores, QUALITY_HELD_OUT, quality.THRESHOLD)


def edited_token_counts(
    spark: SparkSession, folder: str, edits: DataFrame
) -> DataFrame:
    """Return each document's token counts before and after editing, edit count, and re-encoded character count."""
    tokenizer = Tokenizer(spark)
    return apply_edits(
        count_tokens(read_table(spark, folder, "documents"), tokenizer),
        edits,
        tokenizer,
    ).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_edits",
        "n_reencoded",
        "n_tokens AS n_tokens_edited",
        "sha2(text, 256) AS edited_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, and a digest of the remaining text."""
    return suffix_dedup.remove_duplicate_spans(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{total_span_length('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a sequence of at most 1024 tokens."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, folder, "documents"), Tokenizer(spark), PACKING_END_ID
    )
    return packing.pack(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's held-out flag, probability of being toxic, and predicted label."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(
        documents, _read_training_labels(spark, folder, "toxic", TOXICITY_HELD_OUT)
    )
    return _to_predictions(
        toxicity.score_toxicity(documents, model),
        TOXICITY_HELD_OUT,
        toxicity.TOXICITY_THRESHOLD,
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions and labels of each document's licence mentions, and their union with matched notice labels.

    ``score`` is the highest notice containment, 1 if a licence is mentioned by name, and 0 if nothing is found.
    """

    def join_labels_sql(labels_sql: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_sql})), ',')"

    return licenses.scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{join_labels_sql('mentions.label')} AS base_labels",
        f"{join_labels_sql('concat(mentions.label, matches.label)')} AS labels",
        "greatest(array_max(matches.containment), double(size(mentions) > 0)) AS score",
    )


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language, with the counts used to score them."""
    phrases = collocations.mine_collocations(read_table(spark, folder, "documents"))
    return collocations.top_collocations(phrases, PHRASES_PER_LANGUAGE)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the common form and the spelling root of each word that meets the length and frequency thresholds."""
    occurrences = spelling.extract_word_occurrences(
        read_table(spark, folder, "documents")
    )
    return spelling.group_spelling_variants(spelling.count_words(occurrences))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, near-duplicate group, and retention flag."""
    return embedding_dedup.group_near_duplicates(
        read_table(spark, folder, "embeddings")
    )


def _read_training_labels(
    spark: SparkSession, folder: str, column: str, held_out_sql: str
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(f"NOT ({held_out_sql})")
        .selectExpr("doc_id", f"{column} AS label")
    )


def _to_predictions(
    scores: DataFrame, held_out_sql: str, threshold: float
) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{held_out_sql} AS held_out",
        "score",
        f"int(score >= {literal(threshold)}) AS predicted",
    )
