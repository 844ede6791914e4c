"""Parse the JSON replies of a hosted request parser.

Replies are parsed on the map side before deduplication, so only the small parsed fields are shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from polargrid.functions.sql import literal
from polargrid.functions.text import trim
from polargrid.functions.times import (
    DASHED_TIME_PATTERN,
    REPLY_TIME_PATTERN,
    parse_time,
)

# Fallback request for an invalid reply: all stations in this time window, with this confidence.
DEFAULT_START = datetime(2024, 11, 1, 0, 0)
DEFAULT_END = datetime(2024, 11, 1, 6, 0)
DEFAULT_REQUEST_CONFIDENCE = 0.3
# Default confidence when a valid reply omits it, for plain JSON and for JSON embedded in prose respectively.
DEFAULT_REPLY_CONFIDENCE = 0.8
DEFAULT_PROSE_CONFIDENCE = 0.0

REPLY_FIELDS = ("stations", "start_time", "end_time", "confidence")
CODE_FENCE = "```"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _parse_json_object(
    requests: DataFrame, json_text: str, time_pattern: str
) -> DataFrame:
    """Parse text that must be exactly one standard JSON object, with strict type checks on the known fields.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel holding its MD5 hash. The sentinel is the second element only if the text is exactly one
    complete value.
    """
    json_with_sentinel = """concat('[', body, ',{"seal":"', md5(body), '"}]')"""
    last_value_exprs = (
        f"try_element_at(filter(map_entries(members), entry -> entry.key = '{field}'), -1).value AS {field}_text"
        for field in REPLY_FIELDS
    )
    is_string_array = "forall(try_cast(typed.stations AS array<variant>), item -> schema_of_variant(item) <=> 'STRING')"
    is_number = "schema_of_variant(typed.confidence) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return (
        requests.selectExpr("*", f"{json_text} AS body")
        .selectExpr(
            "*",
            f"from_json({json_with_sentinel}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS}) AS objects",
            f"from_json(body, 'stations variant, confidence variant', {_STRICT_JSON_OPTIONS}) AS typed",
        )
        .selectExpr("*", "get(objects, 0) AS members", *last_value_exprs)
        .selectExpr(
            *requests.columns,
            "(array_size(objects) = 2 AND get(objects, 1)['seal'] = md5(body) AND members IS NOT NULL) IS TRUE"
            " AS is_object",
            "map_keys(members) AS member_names",
            "stations_text IS NOT NULL AS states_stations",
            "confidence_text IS NOT NULL AS states_confidence",
            f"if({is_string_array}, from_json(stations_text, 'array<string>'), NULL) AS reply_stations",
            f"if({is_number}, try_cast(confidence_text AS double), NULL) AS reply_confidence",
            f"{parse_time('start_time_text', time_pattern)} AS reply_start",
            f"{parse_time('end_time_text', time_pattern)} AS reply_end",
        )
    )


def read_replies(requests: DataFrame) -> DataFrame:
    """Parse plain or code-fenced JSON replies into one structured request per ``request_id``.

    Null ``stations`` means all stations. An invalid reply falls back to the default request, with ``parsed`` false.
    """
    reply = trim("reply_text")
    opening_fence_length = f"if(startswith({reply}, '{CODE_FENCE}json'), {len(CODE_FENCE) + 4}, {len(CODE_FENCE)})"
    fenced_json = f"substring_index(substr({reply}, {opening_fence_length} + 1), '{CODE_FENCE}', 1)"
    is_valid_reply = """is_object AND reply_start IS NOT NULL AND reply_end IS NOT NULL
        AND (reply_stations IS NOT NULL OR NOT states_stations)
        AND (reply_confidence IS NOT NULL OR NOT states_confidence)"""
    confidence = f"coalesce(reply_confidence, {literal(DEFAULT_REPLY_CONFIDENCE)})"
    replies = requests.select("request_id", "reply_text")
    return (
        _parse_json_object(
            replies,
            f"if(startswith({reply}, '{CODE_FENCE}'), {fenced_json}, {reply})",
            REPLY_TIME_PATTERN,
        )
        .selectExpr(
            "request_id",
            f"{is_valid_reply} AS parsed",
            "if(parsed, reply_stations, NULL) AS stations",
            f"if(parsed, reply_start, {literal(DEFAULT_START)}) AS start_ts",
            f"if(parsed, reply_end, {literal(DEFAULT_END)}) AS end_ts",
            f"if(parsed, {confidence}, {literal(DEFAULT_REQUEST_CONFIDENCE)}) AS confidence",
        )
        .dropDuplicates(["request_id"])
    )


def read_replies_in_prose(requests: DataFrame) -> DataFrame:
    """Parse the JSON object embedded anywhere in each reply, returning one row per ``request_id``.

    There is no fallback request: for an invalid reply, ``outcome`` holds the failure reason. For a valid reply,
    ``extra_keys`` lists any additional settings.
    """
    # Two character searches run in linear time on a reply full of opening braces, whereas a regex would backtrack.
    up_to_last_brace = "left(reply_text, length(reply_text) - length(substring_index(reply_text, '}', -1)))"
    embedded_json = f"if(contains(reply_text, '{{'), substr({up_to_last_brace}, instr(reply_text, '{{')), NULL)"
    outcome = """
        CASE WHEN reply_text IS NULL THEN 'no_reply'
             WHEN NOT is_object THEN 'bad_json'
             WHEN coalesce(array_size(reply_stations), 0) = 0 THEN 'no_stations'
             WHEN reply_start IS NULL OR reply_end IS NULL THEN 'bad_time'
             WHEN reply_start >= reply_end THEN 'bad_order'
             ELSE 'ok' END"""
    fields = {
        "stations": "reply_stations",
        "start_ts": "reply_start",
        "end_ts": "reply_end",
        "confidence": f"coalesce(reply_confidence, {literal(DEFAULT_PROSE_CONFIDENCE)})",
        "extra_keys": f"sort_array(array_except(member_names, {literal([*REPLY_FIELDS, 'reasoning'])}))",
    }
    return (
        _parse_json_object(
            requests.select("request_id", "reply_text"),
            embedded_json,
            DASHED_TIME_PATTERN,
        )
        .selectExpr(
            "request_id",
            f"{outcome} AS outcome",
            *(
                f"if(outcome = 'ok', {value}, NULL) AS {name}"
                for name, value in fields.items()
            ),
        )
        .dropDuplicates(["request_id"])
    )
