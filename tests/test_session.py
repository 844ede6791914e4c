"""Tests for the shared checkpoint folder, session config, SQL literals and grid validation."""

from __future__ import annotations

import math
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from polargrid import filesystem
from polargrid.functions.geometry import Grid
from polargrid.functions.sql import literal
from polargrid.session import (
    PERFORMANCE_DEFAULTS,
    defaults_applied,
    drop_materialized,
    materialize,
    get_shared_folder,
    short_lived_intermediates,
    apply_performance_defaults,
)
from polargrid.sources.tables import RadarTables


def make_stub_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs://name/work/"})
        )
        == "hdfs://name/work"
    )
    local_session = make_stub_session("local[4]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_only_scoped_intermediates_are_deleted_on_exit(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with short_lived_intermediates():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert [
        filesystem.exists(spark, files[0]) for files in (unscoped_files, scoped_files)
    ] == [True, False]


def test_performance_defaults_do_not_override_explicit_config(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(conf_key, "1m")
    try:
        assert apply_performance_defaults(spark).conf.get(conf_key) == "1m"
    finally:
        spark.conf.unset(conf_key)
    assert (
        apply_performance_defaults(spark).conf.get(conf_key)
        == PERFORMANCE_DEFAULTS[conf_key]
    )


def test_opening_tables_and_scoped_defaults_leave_session_config_unchanged(spark):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.compression.codec"
    original_conf = session.conf.getAll
    RadarTables(session, "tables")
    with defaults_applied(
        session, {conf_key: "zstd", "spark.sql.shuffle.partitions": "99"}
    ):
        assert session.conf.getAll == original_conf | {conf_key: "zstd"}
    assert session.conf.getAll == original_conf


def test_drop_materialized_deletes_files(spark):
    df = materialize(spark.range(3))
    drop_materialized(df)
    assert not filesystem.exists(spark, df.inputFiles()[0])


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -7,
        2**40,
        0.1,
        -math.inf,
        "it's \\n ${spark.master} ü",
        date(2024, 2, 29),
        [1.5, None],
    ]
    values.append(datetime(2024, 3, 10, 2, 30, 0, 5))
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    "fields", [{"ny": 1}, {"lat_min": 41.0}, {"lon_max": math.nan}]
)
def test_rejects_invalid_grids(fields):
    with pytest.raises(ValueError):
        Grid(**fields)
