"""Regridding small sweeps in batches must give the same results as regridding them individually."""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pytest
from polargrid.queries.regrid import regrid_linear
from tests.compare import assert_same_rows


def test_sweeps_can_share_and_span_arrow_batches(spark, odd_folder, capsys):
    cells = regrid_linear(spark, odd_folder)
    cells.explain()
    assert "CoGroups" not in capsys.readouterr().out
    expected = cells.toArrow()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_same_rows(regrid_linear(spark, odd_folder), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
