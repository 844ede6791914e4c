"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
columns of ``docs``; the last returns one row per document piece with its position in a sequence.

Null text is treated as empty, very long text is not truncated, and empty input yields empty output. From the second
stage on, rows with a null id are dropped and rows are deduplicated by id. See the operators in ``polargrid.llm`` for
how other edge cases are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce

from polargrid.llm import (
    decontamination,
    packing,
    quality,
    queries,
    simhash,
    suffix_dedup,
)
from polargrid.llm.corpus import read_table, store
from polargrid.llm.tokenizer import Tokenizer
from polargrid.session import build_session, drop_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash of 4-word shingles, Hamming distance <= 4), keeping each cluster's smallest id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of substrings of 100 bytes or more, and drop documents this leaves empty.

    An int or long ``n_chars`` column is assumed to hold the text length and is recomputed unless the text is null.
    An ``n_chars`` column of any other type is left unchanged.
    """
    deduped_df = suffix_dedup.deduplicate_text(docs)
    if dict(deduped_df.dtypes).get("n_chars") not in ("int", "bigint"):
        return deduped_df
    n_chars = char_length("text").cast(deduped_df.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces, with their ids, into sequences of at most 1024 tokens."""
    return packing.pack(
        packing.tokenize_into_pieces(docs, Tokenizer(spark), queries.PACKING_END_ID)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir))
        if stage_index:
            drop_materialized(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.input).write.parquet(options.output)
