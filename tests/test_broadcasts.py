"""Tables that are small on disk but large in memory must never be collected to the Spark driver."""

from __future__ import annotations

import re

import pytest
from polargrid.operators.sweeps import of_sweeps
from polargrid.plans import archive_batch


def get_broadcast_columns(plans: list[str]) -> set[str]:
    inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", "".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_scan_lookups_are_deduplicated_across_requests(
    odd, tmp_path, monkeypatch, written_plans
):
    lookup_ids = []

    def spy_of_sweeps(df, sweeps):
        lookup_ids.extend(row.sweep_id for row in sweeps.collect())
        return of_sweeps(df, sweeps)

    monkeypatch.setattr(archive_batch, "of_sweeps", spy_of_sweeps)
    duplicate_requests = odd.text_requests.selectExpr(
        "request_id + 100000 AS request_id", "* EXCEPT (request_id)"
    )
    archive_batch.run_text_requests(
        odd.text_requests.unionByName(duplicate_requests), odd, str(tmp_path)
    )
    assert len(lookup_ids) == len(set(lookup_ids)) > 0
    assert not {"sweep_numbers", "output_id"} & get_broadcast_columns(written_plans)
