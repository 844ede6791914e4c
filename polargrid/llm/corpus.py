"""Shared helpers for corpus operators: id deduplication, word tokenization, materialization and labelled sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json, xxhash64

from polargrid.functions.sql import literal
from polargrid.functions.text import ascii_lower
from polargrid.session import defaults_applied, materialize

# Digits, ASCII letters and all non-ASCII characters. Java matches this three times as fast as the negated class.
WORD_CHARACTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
# Upper limit on the labelled sample size, because the sampled ids are broadcast.
MAX_SAMPLE_ROWS = 2_000_000

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table in the shared directory and clean up its shuffle files."""
    with defaults_applied(df.sparkSession, _STORE_SETTINGS):
        return materialize(df)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, as required by operators that reference rows by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest ``content_col`` value is
    kept. In the common case of no duplicates, only the ids are shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    packed_df = keyed_df.select(key, content_col, struct("*").alias("row"))
    return (
        packed_df.groupBy(key)
        .agg(max_by("row", struct(content_col, to_json("row"))).alias("row"))
        .select("row.*")
    )


def normalized_words(text: str) -> str:
    """Return SQL that splits a text into words, dropping ASCII punctuation and lowercasing A-Z. Null has no words."""
    lowered = ascii_lower(f"coalesce({text}, '')")
    return f"regexp_extract_all({lowered}, {literal(f'[{WORD_CHARACTERS}]+')}, 0)"


def merge_spans(spans: str) -> str:
    """Return SQL that merges overlapping and adjacent (``start``, ``end``) spans. Starts and ends must be ascending."""
    first_spans = f"filter({spans}, (span, i) -> coalesce(get({spans}, i - 1).end < span.start, true))"
    last_spans = f"filter({spans}, (span, i) -> coalesce(get({spans}, i + 1).start > span.end, true))"
    return f"zip_with({first_spans}, {last_spans}, (first, last) -> named_struct('start', first.start, 'end', last.end))"


def span_gaps(spans: str, size: str) -> str:
    """Return SQL for the ranges between 0 and ``size`` that are not covered by the merged ``spans``."""
    starts = f"concat(array(0), {spans}.end)"
    ends = f"concat({spans}.start, array({size}))"
    return f"zip_with({starts}, {ends}, (first, last) -> named_struct('start', first, 'end', last))"


def total_span_length(spans: str) -> str:
    """Return SQL for the total length of ``spans``."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash and return their ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"max_rows must lie between 1 and {MAX_SAMPLE_ROWS}")
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = store(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return deduplicate_by_id(
        documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
