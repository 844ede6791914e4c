"""Tests for output location validation, row replacement in output tables, and atomic merges."""

from __future__ import annotations

import dataclasses

import pyarrow.parquet as pq
import pytest

from polargrid.functions.sql import exprs
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.merge_table import MergeTable
from polargrid.sinks.output_table import WRITE_ERRORS, OutputTable


@pytest.mark.parametrize(
    "location",
    [
        "s3://my-radar-results",
        "s3a://radar.data.2024/out",
        "hdfs://name/out",
        "out",
        "/data/Out_1",
    ],
)
def test_accepts_valid_locations(location):
    assert validate_output_location(location + "/") == location


@pytest.mark.parametrize(
    "location",
    [
        *(
            f"s3://{bucket}/out"
            for bucket in (
                "Upper-Case",
                "under_score",
                "ab",
                "a" * 64,
                "two..dots",
                "-dash",
                "dash-",
                "",
            )
        ),
        *("", " ", "/", "file:///", "out/*"),
    ],
)
def test_rejects_invalid_locations(location):
    with pytest.raises(ValueError):
        validate_output_location(location)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, values))} AS t(part, key, value)"
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_owned_overwrites_only_matching_keys(rows, tmp_path, file_format):
    table = OutputTable(str(tmp_path / "some table"), ["part"], format=file_format)
    initial_df = rows(
        ("a", 1, 10),
        ("a", 1, 11),
        ("a", 2, 20),
        ("b/c %", 3, 30),
        ("", 4, 40),
        ("007", 5, 50),
    )
    table.replace_owned(initial_df, initial_df, "key")
    untouched_files = list((tmp_path / "some table" / "part=007").iterdir())

    result = table.replace_owned(
        rows(("a", 1, 12)), rows(("a", 1, 0), ("b/c %", 3, 0)), "key"
    )
    assert collect_sorted_rows(result) == [
        ("", 4, 40),
        ("007", 5, 50),
        ("a", 1, 12),
        ("a", 2, 20),
    ]
    assert list((tmp_path / "some table" / "part=007").iterdir()) == untouched_files


def test_write_failure_is_isolated_to_its_partition(spark, rows, tmp_path):
    (tmp_path / "part=b").touch()
    table = OutputTable(str(tmp_path), ["part", "key"])
    updates = rows(("a", 1, 10), ("b", 2, 20), ("c", 3, 30))
    (failure,) = table.try_replace_owned(updates, updates, "key").collect()
    assert failure.key == 2 and failure.error_text
    assert collect_sorted_rows(table.read(spark, updates.schema)) == [
        ("a", 1, 10),
        ("c", 3, 30),
    ]


def test_compute_error_is_raised_instead_of_recorded_as_write_failure(rows, tmp_path):
    updates = rows(("a", 1, 10))
    failing_df = updates.repartition(1).selectExpr(
        "part", "key", "int(raise_error('bad input')) AS value"
    )
    with pytest.raises(WRITE_ERRORS, match="bad input"):
        OutputTable(str(tmp_path), ["part"]).try_replace_owned(
            failing_df, updates, "key"
        )


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(changes):
        return changes.groupBy("part", "key").agg(*exprs("int(sum(value)) AS value"))

    return MergeTable(
        spark, str(tmp_path), "part string, key int, value int", sum_by_key
    )


def test_merge_skips_replayed_batches_and_compacts_by_generation(
    totals, rows, tmp_path
):
    totals = dataclasses.replace(totals, folders_per_generation=2)
    assert totals.read().isEmpty()
    totals.merge(rows(("a", 1, 1), ("a", 2, 2)), batch_id=0)
    for batch_id in (1, 1, 0, 2, 3, 4):
        totals.merge(rows(("a", 1, 10)), batch_id)
    assert collect_sorted_rows(totals.read()) == [("a", 1, 41), ("a", 2, 2)]
    assert len(list(tmp_path.glob("data/*"))) - len(totals.superseded_folders()) == 2


def test_merge_write_size_is_independent_of_table_size(totals, rows, tmp_path):
    for batch_id in range(20):
        totals.merge(rows(("a", batch_id, 1), ("a", -1, 1), ("a", -1, 1)), batch_id)
    assert [pq.read_table(folder).num_rows for folder in tmp_path.glob("data/*")] == [
        2
    ] * 20
    assert collect_sorted_rows(totals.read())[:2] == [("a", -1, 40), ("a", 0, 1)]


def test_interrupted_merge_preserves_previous_state(totals, rows, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    totals.merge(rows(("a", 1, 1)), batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("polargrid.filesystem.publish_text", raise_interrupt)
        totals.merge(rows(("a", 1, 10)), batch_id=1)
    assert collect_sorted_rows(totals.read()) == [("a", 1, 1)]
    totals.merge(rows(("a", 1, 10)), batch_id=1)
    assert collect_sorted_rows(totals.read()) == [("a", 1, 11)]
