"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from polargrid.llm.corpus import read_table, store
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
)


def select_clean_texts(
    sample_folder: str, sample_texts: dict[int, str], count: int
) -> list[str]:
    """Return long texts labelled high quality that share no passage with each other or with the benchmark."""
    seen_texts = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    n_items = len(seen_texts)
    for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist():
        text, seen_corpus = sample_texts[row["doc_id"]], "\n".join(seen_texts).lower()
        passages = [text[i : i + 30].lower() for i in range(0, len(text) - 30, 10)]
        if (
            row["quality"]
            and len(text) > 4000
            and all(
                (seen_corpus + text.lower()).count(passage) == 1 for passage in passages
            )
        ):
            seen_texts.append(text)
    return seen_texts[n_items : n_items + count]


def test_each_stage_processes_previous_stage_output(
    spark, sample_folder, sample_texts, plain_ids
):
    first, second, third, fourth, fifth = select_clean_texts(
        sample_folder, sample_texts, 5
    )
    benchmark_text = read_table(spark, sample_folder, "benchmark").first().text
    # Document 2 is deliberately corrupted so that it fails the quality filter.
    texts = {
        1: first,
        2: second.upper().replace(" ", "!! "),
        3: first,
        4: first.replace("\n", " \n"),
        7: fifth,
    }
    texts |= {5: f"{third}\t{first[1000:1500]}", 6: f"{fourth}\n{benchmark_text}"}
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    docs_df = spark.createDataFrame(
        rows, read_table(spark, sample_folder, "documents").schema
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, store(
            stage(spark, docs_df, sample_folder)
        )
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 5, 7],
    ]
    expected_texts = {1: first, 5: f"{third}\t", 7: fifth}
    assert sorted(docs_df.collect()) == [
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected_texts.items()
    ]

    pieces = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_folder).collect()
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
    assert token_ids == [
        i for text in expected_texts.values() for i in (*plain_ids(text), 2)
    ]


def test_every_stage_handles_edge_case_documents(spark, data_folder):
    docs_df = documents(spark, edge_case_documents())
    folder = f"{data_folder}/sf0.001"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert assert_extra_columns_preserved(
            stage(spark, docs_df, folder)
        ).items() <= set(edge_case_documents())
    assert (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
        .filter("piece = 0")
        .count()
        == 10
    )


def test_preserves_non_numeric_n_chars_column(spark):
    docs_df = documents(spark, [(1, "ab" * 100)]).selectExpr(
        "doc_id", "text", "array(7) AS n_chars"
    )
    assert corpus_pipeline.cut_repeated_passages(spark, docs_df, "").collect() == [
        (1, "ab", [7])
    ]


def test_pipeline_end_to_end(spark, data_folder):
    folder = f"{data_folder}/sf0.001"
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    }
    texts = [
        row.text
        for row in read_table(spark, folder, "documents").collect()
        if row.doc_id in packed_doc_ids
    ]
    assert 120 < len(packed_doc_ids) == len(set(texts)) < 180


def test_empty_tables(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_folder}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
