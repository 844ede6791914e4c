"""Rule-based parsing of natural-language requests, used as a fallback when no hosted parser is available."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs, literal
from polargrid.functions.text import ascii_lower, ascii_upper, contains_any, matches
from polargrid.functions.times import try_parse_iso_time, floor_minutes, start_of_day
from polargrid.operators.batch_requests import WINDOW_WARNING_SQL

# Confidence scores for a complete parse (stations and both timestamps found) and an incomplete one.
COMPLETE_CONFIDENCE = 0.7
INCOMPLETE_CONFIDENCE = 0.3
# Default lookback when "the last hours" has no number, and the maximum accepted lookback.
DEFAULT_HOURS = 3
MAX_HOURS = 1000000
# Maximum number of known stations to inline as SQL literals; larger sets use a join.
MAX_INLINE_STATIONS = 500

WORD_PATTERN = r"[\p{L}\p{N}_]+"
STATION_CODE_PATTERN = "K[A-Z]{3}"
DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
LAST_HOURS_PATTERN = "last ([0-9]+) hour"
# Length of the name prefix used as the join key.
_JOIN_PREFIX_LENGTH = 4


def _with_explicit_codes(requests: DataFrame) -> DataFrame:
    words = f"regexp_extract_all(upper_text, {literal(WORD_PATTERN)}, 0)"
    return requests.selectExpr(
        "*",
        "coalesce(query_text, '') AS plain_text",
        f"{ascii_upper('plain_text')} AS upper_text",
        f"filter({words}, word -> {matches('word', STATION_CODE_PATTERN)}) AS spelled_codes",
    )


def _look_up_inline(
    requests: DataFrame, known_stations: list[tuple[str, str | None]]
) -> DataFrame:
    """Add ``known_codes`` and ``alias`` from a short sorted list of (station, place)."""
    codes = (
        f"CAST({literal([station for station, _ in known_stations])} AS array<string>)"
    )
    places = f"CAST({literal([place for _, place in known_stations])} AS array<string>)"
    matched_codes = f"filter({codes}, (code, i) -> contains(upper_text, code) OR contains(plain_text, get({places}, i)))"
    return requests.selectExpr(
        "*",
        f"filter(spelled_codes, code -> array_contains({codes}, code)) AS known_codes",
        f"if(array_size(known_codes) = 0, get({matched_codes}, 0), NULL) AS alias",
    )


def _look_up_by_join(requests: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Add ``known_codes`` and ``alias`` from a table of any size, using equi-joins on codes and name prefixes."""
    unique_requests = requests.dropDuplicates(["request_id"])
    code_matches = (
        unique_requests.selectExpr(
            "request_id", "explode(array_distinct(spelled_codes)) AS station"
        )
        .join(known_stations, "station", "left_semi")
        .groupBy("request_id")
        .agg(*exprs("collect_list(station) AS hits"))
    )
    station_names = known_stations.selectExpr(
        "station", "stack(2, true, station, false, place) AS (is_code, name)"
    ).selectExpr("*", f"left(name, {_JOIN_PREFIX_LENGTH}) AS anchor")
    ngrams = (
        f"regexp_extract_all(searched, '(?s)(?=(.{{1,{_JOIN_PREFIX_LENGTH}}})).', 1)"
    )
    prefixes = f"transform(sequence(1, {_JOIN_PREFIX_LENGTH}), n -> left(stretch, n))"
    candidates = (
        unique_requests.selectExpr(
            "request_id",
            "stack(2, true, upper_text, false, plain_text) AS (is_code, searched)",
        )
        .selectExpr(
            "request_id",
            "is_code",
            f"explode(array_union(array(''), flatten(transform({ngrams}, stretch -> {prefixes})))) AS anchor",
        )
        .join(station_names, ["is_code", "anchor"])
    )
    alias_matches = (
        candidates.join(unique_requests, "request_id")
        .filter("contains(if(is_code, upper_text, plain_text), name)")
        .groupBy("request_id")
        .agg(*exprs("min(station) AS alias"))
    )
    return (
        requests.join(code_matches, "request_id", "left")
        .join(alias_matches, "request_id", "left")
        .selectExpr(
            "*",
            "filter(spelled_codes, code -> array_contains(hits, code)) AS known_codes",
        )
    )


def with_stations(
    requests: DataFrame, sites: DataFrame, max_inline: int = MAX_INLINE_STATIONS
) -> DataFrame:
    """Match ``query_text`` against the common sites, adding ``stations`` and the match type ``found_by``.

    Whole-word code matches take precedence ('code'), followed by the first station whose code or place appears as a
    substring ('alias'), and finally the first station in sort order ('default'). All rows are preserved, including
    duplicates.
    """
    known_stations = sites.filter("is_common").selectExpr(
        "station", "nullif(place, '') AS place"
    )
    collected_stations = [
        tuple(row)
        for row in known_stations.orderBy("station").limit(max_inline + 1).collect()
    ]
    requests_with_codes = _with_explicit_codes(requests)
    lookup_results = (
        _look_up_inline(requests_with_codes, collected_stations)
        if len(collected_stations) <= max_inline
        else _look_up_by_join(requests_with_codes, known_stations)
    )
    default_stations = literal([station for station, _ in collected_stations[:1]])
    return lookup_results.selectExpr(
        *requests.columns,
        "CASE WHEN array_size(known_codes) > 0 THEN 'code' WHEN alias IS NOT NULL THEN 'alias' ELSE 'default' END"
        " AS found_by",
        f"CASE found_by WHEN 'code' THEN known_codes WHEN 'alias' THEN array(alias) ELSE {default_stations} END AS stations",
    )


def _contains_phrase(*phrases: str) -> str:
    return contains_any("wording", *phrases)


def _timestamp_at(day: str, clock_time: str) -> str:
    return f"{day} + INTERVAL '{clock_time}' HOUR TO MINUTE"


def _hours_interval(hours: int | str) -> str:
    return f"INTERVAL '1' HOUR * {hours}"


def with_time_window(requests: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts``, relative to ``submitted_at``, and the ``time_rule`` that matched.

    An invalid date or an hour count above ``MAX_HOURS`` yields null timestamps.
    """
    mentions_six_pm = _contains_phrase("6pm", "6 pm")
    lookback_end = "submitted_at - INTERVAL '30' MINUTE"
    # Each case is (rule, additional condition, start, end). The first match wins.
    cases = [
        (
            "yesterday",
            "true",
            f"if({_contains_phrase('2pm', '2 pm', '14:00')}, {_timestamp_at('yesterday', '14:00')}, {_timestamp_at('yesterday', '12:00')})",
            f"if({mentions_six_pm} OR {_contains_phrase('18:00')}, {_timestamp_at('yesterday', '18:00')}, start_ts + {_hours_interval(4)})",
        ),
        (
            "today",
            _contains_phrase("morning"),
            _timestamp_at("today", "06:00"),
            _timestamp_at("today", "12:00"),
        ),
        (
            "today",
            _contains_phrase("afternoon"),
            _timestamp_at("today", "12:00"),
            _timestamp_at("today", "18:00"),
        ),
        (
            "today",
            "true",
            _timestamp_at("today", "12:00"),
            _timestamp_at("today", "16:00"),
        ),
        (
            "last",
            _contains_phrase("hour"),
            f"{lookback_end} - {_hours_interval('n_hours')}",
            f"start_ts + {_hours_interval('n_hours')}",
        ),
        (
            "last",
            _contains_phrase("night"),
            _timestamp_at("yesterday", "18:00"),
            _timestamp_at("yesterday", "23:59"),
        ),
        (
            "last",
            "true",
            f"submitted_at - {_hours_interval(7)}",
            f"submitted_at - {_hours_interval(1)}",
        ),
        (
            "date",
            "true",
            f"if({_contains_phrase('6am', '6 am')}, {_timestamp_at('named_day', '06:00')}, {_timestamp_at('named_day', '12:00')})",
            f"CASE WHEN {_contains_phrase('noon')} THEN {_timestamp_at('named_day', '12:00')} "
            f"WHEN {mentions_six_pm} THEN {_timestamp_at('named_day', '18:00')} ELSE start_ts + {_hours_interval(6)} END",
        ),
        (
            "default",
            "true",
            _timestamp_at("yesterday", "14:00"),
            _timestamp_at("yesterday", "18:00"),
        ),
    ]
    start_clauses = " ".join(
        f"WHEN time_rule = '{rule}' AND {condition} THEN {start}"
        for rule, condition, start, _ in cases
    )
    end_clauses = " ".join(
        f"WHEN time_rule = '{rule}' AND {condition} THEN {end}"
        for rule, condition, _, end in cases
    )
    keyword_clauses = " ".join(
        f"WHEN {_contains_phrase(keyword)} THEN '{keyword}'"
        for keyword in ("yesterday", "today", "last")
    )
    return requests.selectExpr(
        "*",
        f"coalesce({ascii_lower('query_text')}, '') AS wording",
        f"{start_of_day('submitted_at')} AS today",
        "today - INTERVAL '1' DAY AS yesterday",
        f"regexp_extract(wording, '{DATE_PATTERN}', 0) AS spelled_date",
        f"{try_parse_iso_time('spelled_date')} AS named_day",
        f"coalesce(try_cast(regexp_extract(wording, '{LAST_HOURS_PATTERN}', 1) AS double), {DEFAULT_HOURS}) AS said_hours",
        f"if(said_hours <= {MAX_HOURS}, try_cast(said_hours AS int), NULL) AS n_hours",
        f"CASE {keyword_clauses} WHEN spelled_date != '' THEN 'date' ELSE 'default' END AS time_rule",
    ).selectExpr(
        *requests.columns,
        "time_rule",
        f"CASE {start_clauses} END AS start_ts",
        f"CASE {end_clauses} END AS end_ts",
    )


def parse_by_rule(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one structured request per ``request_id``, with a ``confidence`` and the first ``issue`` found, if any."""
    is_complete = (
        "array_size(stations) > 0 AND start_ts IS NOT NULL AND end_ts IS NOT NULL"
    )
    issue = f"""
        CASE WHEN array_size(stations) = 0 THEN 'no_stations'
             WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
             WHEN start_ts >= end_ts THEN 'bad_order'
             ELSE {WINDOW_WARNING_SQL} END"""
    return (
        with_time_window(
            with_stations(
                requests.select("request_id", "submitted_at", "query_text"), sites
            )
        )
        .dropDuplicates(["request_id"])
        .selectExpr(
            "request_id",
            "query_text AS raw_query",
            "stations",
            "start_ts",
            "end_ts",
            f"if({is_complete}, {literal(COMPLETE_CONFIDENCE)}, {literal(INCOMPLETE_CONFIDENCE)}) AS confidence",
            f"{issue} AS issue",
            "time_rule",
        )
    )


def compute_parser_agreement(
    rule_results: DataFrame, reply_results: DataFrame
) -> DataFrame:
    """Count, per time rule, how often the rules and parsed replies agree on stations and window (to the minute)."""
    replies = reply_results.selectExpr(
        "request_id",
        "parsed",
        "stations AS reply_stations",
        "start_ts AS reply_start",
        "end_ts AS reply_end",
    )
    return (
        rule_results.join(replies, "request_id")
        .selectExpr(
            "time_rule",
            "parsed",
            "parsed AND sort_array(array_distinct(stations)) = sort_array(array_distinct(reply_stations))"
            " AS same_stations",
            f"parsed AND {floor_minutes('start_ts')} = {floor_minutes('reply_start')}"
            f" AND {floor_minutes('end_ts')} = {floor_minutes('reply_end')} AS same_window",
        )
        .groupBy("time_rule")
        .agg(
            *exprs(
                "count(*) AS n_requests",
                "count_if(parsed) AS n_compared",
                "count_if(same_stations) AS n_same_stations",
                "count_if(same_window) AS n_same_window",
                "count_if(same_stations AND same_window) AS n_same_both",
            )
        )
    )
