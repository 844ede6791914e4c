"""Fuzz-test reply parsing against Python's JSON parser. The replies are synthetic and randomly corrupted."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime

import pytest

from polargrid.operators.replies import (
    DEFAULT_END,
    DEFAULT_START,
    read_replies,
    read_replies_in_prose,
)
from tests.odd_network import BASE_DATE

JSON_VALUES = [
    *(
        '["KAAA"]',
        '["KAAA", "", "a\\"b\\u00e9"]',
        "[]",
        '["KAAA", 2]',
        '[["KAAA"]]',
        '"[]"',
        '{"a": 1, "a": 2}',
    ),
    *(
        "0.5",
        "-0",
        "1E2",
        "12345678901234567890123456789012345678901234",
        "0.12345678901234567890",
        "1e-400",
    ),
    *("null", "true", '"null"', '"0.5"', "NaN", "-Infinity", "01", "1.", "+1"),
    *(
        '"2024-11-01-03:00"',
        '"2024-11-01T03:00:07"',
        '"2024-11-01 24:00"',
        '"\\u0032024-11-01-05:00"',
    ),
]
JSON_KEYS = [
    "stations",
    "confidence",
    "start_time",
    "end_time",
    "Stations",
    "reasoning",
    "seal",
    "st\\u0061tions",
    "",
]
NOISE_FRAGMENTS = [
    *"{}[]\",:\\ \t\n\r\f\0'/é",
    "```",
    "```json",
    "//",
    "/**/",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\xa0",
]


def make_malformed_reply(rng: random.Random) -> str:
    fields = [
        ("stations", '["KAAA"]'),
        ("start_time", '"2024-11-01-01:00"'),
        ("end_time", '"2024-11-01-04:00:30"'),
    ]
    for _ in range(rng.randrange(4)):
        fields.insert(
            rng.randint(0, len(fields)),
            (rng.choice(JSON_KEYS), rng.choice(JSON_VALUES)),
        )
    text = "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"
    text = rng.choice(["%s", "%s", " ```json\n%s\n``` done", "```%s", "See %s."]) % text
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        pos = rng.choice([0, len(text), rng.randrange(len(text))])
        text = text[:pos] + rng.choice(NOISE_FRAGMENTS) + text[pos + rng.randrange(2) :]
    return text


def parse_json_object(text: str) -> dict | None:
    try:
        # parse_constant=int rejects NaN and Infinity, which are invalid in standard JSON.
        value = json.loads(text, parse_constant=int, parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_time_window(fields: dict, separators: str) -> list[datetime] | None:
    texts = [fields.get("start_time"), fields.get("end_time")]
    pattern = rf"\d{{4}}-\d\d-\d\d[{separators}]([01]\d|2[0-3]):\d\d(:\d\d)?"
    if all(isinstance(text, str) and re.fullmatch(pattern, text) for text in texts):
        return [datetime.fromisoformat(text) for text in texts]
    return None


def is_string_list(value) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def expected_plain(reply: str) -> tuple:
    text = reply.strip(" \t\r\n")
    if text.startswith("```"):
        text = text[3:].removeprefix("json").split("```")[0]
    fields = parse_json_object(text) or {}
    stations = fields.get("stations")
    confidence = fields.get("confidence")
    times = parse_time_window(fields, "T -")
    if (
        times
        and (stations is None or is_string_list(stations))
        and isinstance(confidence, float | None)
    ):
        return True, stations, *times, 0.8 if confidence is None else confidence
    return False, None, DEFAULT_START, DEFAULT_END, 0.3


def expected_in_prose(reply: str) -> tuple:
    json_match = re.search(r"\{.*\}", reply, re.DOTALL)
    fields = parse_json_object(json_match[0]) if json_match else None
    if fields is None:
        return "bad_json", *[None] * 5
    stations = fields.get("stations")
    confidence = fields.get("confidence")
    times = parse_time_window(fields, "-")
    if not stations or not is_string_list(stations):
        return "no_stations", *[None] * 5
    if not times or times[0] >= times[1]:
        return "bad_order" if times else "bad_time", *[None] * 5
    extra_keys = sorted(
        fields.keys()
        - {"stations", "confidence", "start_time", "end_time", "reasoning"}
    )
    return (
        "ok",
        stations,
        *times,
        confidence if isinstance(confidence, float) else 0.0,
        extra_keys,
    )


@pytest.mark.parametrize(
    "read, expect",
    [(read_replies, expected_plain), (read_replies_in_prose, expected_in_prose)],
)
def test_malformed_reply_parsing_matches_standard_json(frame, read, expect):
    rng = random.Random(5)
    replies = [make_malformed_reply(rng) for _ in range(6000)]
    rows = [
        {"request_id": i, "submitted_at": BASE_DATE, "reply_text": text}
        for i, text in enumerate(replies)
    ]
    actual = {
        replies[row.request_id]: row[1:]
        for row in read(frame("text_requests", rows)).collect()
    }
    assert [
        (reply, actual[reply], expect(reply))
        for reply in replies
        if actual[reply] != expect(reply)
    ] == []
