"""Tests for isolation between files written from the same Arrow batches."""

from __future__ import annotations

import pyarrow.parquet as pq

from polargrid.session import defaults_applied
from polargrid.sinks.single_files import write_file_per_key


def test_failures_are_isolated_between_files_sharing_arrow_batches(
    spark, tmp_path, capsys
):
    (tmp_path / "3").write_text("a file where a folder should be")
    df = spark.range(120, numPartitions=3).selectExpr(
        "id",
        "id % 12 AS file",
        f"concat('{tmp_path.as_uri()}/', file, '/rows.parquet') AS path",
        "if(id = 65, 'refused', NULL) AS reason",
    )
    results_df = write_file_per_key(df, ["file"], "path", summed=["id"], veto="reason")
    results_df.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out
    with defaults_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        results = sorted(results_df.collect())

    rejected = results.pop(5)
    unwritable = results.pop(3)
    assert rejected == (5, 0, None, "refused") and not list(tmp_path.glob("5/*"))
    assert unwritable.file == 3 and unwritable.error_text
    expected = {
        file_id: list(range(file_id, 120, 12))
        for file_id in range(12)
        if file_id not in (3, 5)
    }
    assert results == [
        (file_id, sum(ids), None, None) for file_id, ids in expected.items()
    ]
    for file_id, ids in expected.items():
        saved = pq.read_table(tmp_path / f"{file_id}/rows.parquet")
        assert sorted(saved["id"].to_pylist()) == ids and all(
            field.nullable for field in saved.schema
        )
