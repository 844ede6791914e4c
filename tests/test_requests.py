"""Tests for rule-based and hosted-model request parsing. All request texts and replies are synthetic."""

from __future__ import annotations

import json

from polargrid.operators.hosted_parser import HostedModel, interpret_requests
from polargrid.operators.text_requests import parse_by_rule, with_stations
from tests.compare import assert_same_rows
from tests.odd_network import at_minute

MINUTES_PER_HOUR = 60
NOW = at_minute(20 * MINUTES_PER_HOUR)


def make_requests_df(frame, texts):
    return frame(
        "text_requests",
        [
            {"request_id": n, "submitted_at": NOW, "query_text": text}
            for n, text in enumerate(texts)
        ],
    )


def test_parses_typical_requests(frame, odd):
    expected = {
        "Process KBBB radar data from yesterday 2PM to 6PM": (["KBBB"], -10, -6, None),
        "Get KCCC data for the last 3 hours": (["KCCC"], 16.5, 19.5, None),
        "I need kbbb from today morning": (["KBBB"], 6, 12, None),
        "KAAA, KBBB, and KCCC from yesterday afternoon": (
            ["KAAA", "KBBB", "KCCC"],
            -12,
            -8,
            None,
        ),
        "Nørdby on 2024-11-01 6AM to noon": (["PDDD"], 6, 12, None),
        "KBBB 2024-11-01 at noon": (["KBBB"], 12, 12, "bad_order"),
        "KBBB, the last 192 hours": (["KBBB"], -172.5, 19.5, "too_long"),
        "Somewhere else for the past 4 hours": (["KAAA"], -10, -6, None),
    }
    rows = parse_by_rule(make_requests_df(frame, expected), odd.sites).collect()
    assert {
        row.raw_query: (row.stations, row.start_ts, row.end_ts, row.issue)
        for row in rows
    } == {
        text: (
            stations,
            at_minute(start * MINUTES_PER_HOUR),
            at_minute(end * MINUTES_PER_HOUR),
            issue,
        )
        for text, (stations, start, end, issue) in expected.items()
    }


def test_empty_sites_table_matches_no_stations(frame):
    (row,) = parse_by_rule(
        make_requests_df(frame, ["KAAA today"]), frame("radar_sites", [])
    ).collect()
    assert (row.stations, row.confidence, row.issue) == ([], 0.3, "no_stations")


def test_station_join_fallback_matches_inline_lookup(odd, frame):
    sites = odd.sites.union(
        frame("radar_sites", [{"station": "KYYY", "place": "ig", "is_common": True}])
    )
    assert_same_rows(
        with_stations(odd.text_requests, sites, max_inline=1),
        with_stations(odd.text_requests, sites),
    )


def test_model_calls_are_deduplicated_and_fall_back_to_rules_on_failure(
    frame, odd, tmp_path
):
    call_log = tmp_path / "calls"

    def fake_model(prompt: str) -> str:
        request = prompt.split("Request: ")[1]
        with call_log.open("a") as log_file:
            log_file.write(request + "\n")
        if request == "KBBB down" or (
            request == "flaky" and call_log.read_text().count("flaky") == 1
        ):
            raise TimeoutError("no answer")
        reply = {
            "stations": ["KEEE"],
            "start_time": "2024-11-01T01:00",
            "end_time": "2024-11-01T02:00",
        }
        return "Sorry?" if request == "KCCC vague" else json.dumps(reply)

    texts = ["Elmwick", "Elmwick", "flaky", "KBBB down", "KCCC vague", " "]
    parsed = interpret_requests(
        make_requests_df(frame, texts),
        odd.sites,
        HostedModel(fake_model, attempts=2, pause_seconds=0),
    )
    assert [
        (row.parsed_by, row.stations, row.fallback_reason)
        for row in sorted(parsed.collect())
    ] == [
        *[("model", ["KEEE"], None)] * 3,
        ("rules", ["KBBB"], "TimeoutError: no answer"),
        ("rules", ["KCCC"], "unusable reply"),
        ("rules", ["KAAA"], "no reply"),
    ]
    assert sorted(call_log.read_text().splitlines()) == [
        "Elmwick",
        "KBBB down",
        "KBBB down",
        "KCCC vague",
        "flaky",
        "flaky",
    ]
