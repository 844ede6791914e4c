"""Tests that queries return the same rows as their equivalent SQL statements."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from polargrid.queries import all_queries, sql
from tests.compare import assert_same_rows, run_sql

SAMPLE_DATA_QUERIES = (
    "match_reply_requests",
    "parse_text_requests",
    "qc_report",
    "regrid_nearest_adaptive",
    "rechunk_grids",
)


@pytest.fixture(scope="module")
def results(request, spark, odd_folder):
    """Start the selected queries concurrently and yield their futures; each is too small to saturate the machine."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, odd_folder).toArrow(), all_queries()[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_data(name, spark, data_folder):
    sample_dir = f"{data_folder}/sf0.001"
    assert_same_rows(
        all_queries()[name](spark, sample_dir),
        run_sql(sql.build_statement(name), sample_dir),
    )
