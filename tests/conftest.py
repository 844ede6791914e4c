from __future__ import annotations

import os

import pytest

from polargrid.session import build_session
from polargrid.sources.schemas import SCHEMAS
from polargrid.sources.tables import RadarTables
from tests.odd_network import to_arrow_table, make_edge_case_network, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run the same plans repeatedly, so cache the generated code to compile it only once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        # A workload of many tiny queries runs faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("polargrid-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return make_edge_case_network()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def odd(spark, odd_folder) -> RadarTables:
    return RadarTables(spark, odd_folder)


@pytest.fixture
def written_plans(spark, monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame with an input table's schema from rows that may omit columns."""
    return lambda table, rows: spark.createDataFrame(
        to_arrow_table(table, rows), SCHEMAS[table]
    )
