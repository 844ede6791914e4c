"""Tests for resolving time expressions and parsing recorded model calls. All requests and replies are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, time

from polargrid.operators.hosted_parser import interpret_requests
from polargrid.operators.time_wording import resolve_times

NOW = datetime(2025, 3, 9, 2, 30, 15)


def make_model_calls_df(frame, query_texts):
    rows = [
        {"request_id": i, "submitted_at": NOW, "query_text": text}
        for i, text in enumerate(query_texts)
    ]
    return frame("model_calls", rows)


def windows(resolved_df) -> dict[str | None, tuple]:
    return {
        row.query_text: (row.time_rule, str(row.start_ts)[:16], str(row.end_ts)[:16])
        for row in resolved_df.collect()
    }


def test_resolves_time_expressions_to_windows(frame):
    default_window = ("default", "2024-11-01 00:00", "2024-11-01 06:00")
    expected = {
        "All radars from November 1st 2024": (
            "date",
            "2024-11-01 12:00",
            "2024-11-01 18:00",
        ),
        "MAY  22nd, 2023, noon to 1:05 PM today": (
            "date",
            "2023-05-22 12:00",
            "2023-05-22 13:05",
        ),
        "march 9 2:30, not 2024-1-2": ("date", "2025-03-09 02:30", "2025-03-09 06:30"),
        "2024-1-2 until midnight": ("date", "2024-01-01 20:00", "2024-01-02 00:00"),
        "October 31 10pm till 12am or 3am": (
            "date",
            "2025-10-31 22:00",
            "2025-11-01 00:00",
        ),
        "February 30 yesterday": ("date", "None", "None"),
        "the Past 26 hours of today": ("hours", "2025-03-08 00:30", "2025-03-09 02:30"),
        "last 1 hour.": ("hours", "2025-03-09 01:30", "2025-03-09 02:30"),
        "today or yesterday, 13pm 24:00 9:60 12pm": (
            "yesterday",
            "2025-03-08 12:00",
            "2025-03-08 16:00",
        ),
        "today afternoon": ("today", "2025-03-09 12:00", "2025-03-09 18:00"),
        "étoday_ 7:00 to 7 am": ("today", "2025-03-09 07:00", "2025-03-10 07:00"),
        "past 1234567 hours in November 2024, todays 5pm": default_window,
        None: default_window,
    }
    assert windows(resolve_times(make_model_calls_df(frame, expected))) == expected


def test_date_only_window_is_configurable(frame):
    resolved_df = resolve_times(
        make_model_calls_df(frame, ["today"]), (time(21, 30), time(3))
    )
    assert windows(resolved_df) == {
        "today": ("today", "2025-03-09 21:30", "2025-03-10 03:00")
    }


def test_ignores_reply_from_failed_call(frame, odd):
    reply = json.dumps(
        {
            "stations": ["KEEE"],
            "start_time": "2024-11-01T01:00",
            "end_time": "2024-11-01T02:00",
        }
    )
    base_call = {"submitted_at": NOW, "query_text": "KBBB today", "reply_text": reply}
    outcomes = [{"request_id": 1}, {"request_id": 2, "error_text": "overloaded"}] * 2
    model_calls = frame("model_calls", [base_call | outcome for outcome in outcomes])
    rows = sorted(interpret_requests(model_calls, odd.sites).collect())
    assert [(row.stations, row.fallback_reason) for row in rows] == [
        (["KEEE"], None),
        (["KBBB"], "overloaded"),
    ]
