"""Rule-based parsing of natural-language time expressions: relative hours, dates with month names, and clock times.

Matching is ASCII case-insensitive and allows multiple spaces between words. A phrase matches only if it is not
adjacent to an ASCII letter or digit.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame

from polargrid.functions.sql import literal
from polargrid.functions.text import ascii_lower
from polargrid.functions.times import try_parse_iso_time, start_of_day
from polargrid.operators.replies import DEFAULT_END, DEFAULT_START

DAY_WINDOW = (time(12), time(18))
# Window duration when only the start or the end is specified.
OPEN_WINDOW_MINUTES = 240
MONTHS = "january february march april may june july august september october november december".split()

_MINUTES_PER_DAY = 24 * 60
_HOURS_PATTERN = "(?:last|past) +([0-9]{1,6}) +hours?"
_NUMERIC_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_NAMED_DATE_PATTERN = (
    f"(?:{'|'.join(MONTHS)}) +[0-9]{{1,2}}(?:st|nd|rd|th)?(?:,? +[0-9]{{4}})?"
)
_CLOCK_TIME_PATTERN = "noon|midnight|(?:1[0-2]|0?[1-9])(?::[0-5][0-9])? *[ap]m|(?:2[0-3]|[01]?[0-9]):[0-5][0-9]"


def resolve_times(
    requests: DataFrame, day_window: tuple[time, time] = DAY_WINDOW
) -> DataFrame:
    """Add ``start_ts`` and ``end_ts`` for ``query_text``, relative to ``submitted_at``, and the ``time_rule`` used.

    The first matching rule wins: 'hours' ("past 3 hours", ending at ``submitted_at``), 'date' ("2024-11-1",
    "November 1st"), 'yesterday', 'today', then 'default' (the default request window).

    A day without a clock time uses ``day_window``. A single clock time is the window start, or the end if it follows
    "till" or "until". With multiple clock times, the first two are the start and end, and the end may roll over to
    the next day. Invalid clock times are ignored, and an invalid date yields null timestamps.
    """
    rule = f"""
        CASE WHEN n_hours IS NOT NULL THEN 'hours' WHEN named_date != '' THEN 'date'
             WHEN wording RLIKE {_whole_phrase_pattern("yesterday")} THEN 'yesterday'
             WHEN wording RLIKE {_whole_phrase_pattern("today")} THEN 'today' ELSE 'default' END"""
    day = f"""
        CASE time_rule WHEN 'date' THEN {_parse_date("named_date")}
             WHEN 'yesterday' THEN {start_of_day("submitted_at")} - INTERVAL '1' DAY ELSE {start_of_day("submitted_at")} END"""
    default_offsets = [
        clock_time.hour * 60 + clock_time.minute for clock_time in day_window
    ]
    window_offsets = f"""
        CASE WHEN array_size(minutes) = 0 THEN {literal(default_offsets)} WHEN array_size(minutes) > 1 THEN minutes
             WHEN wording RLIKE {_whole_phrase_pattern(f"(?:till|until) +(?:{_CLOCK_TIME_PATTERN})")}
                  THEN array(minutes[0] - {OPEN_WINDOW_MINUTES}, minutes[0])
             ELSE array(minutes[0], minutes[0] + {OPEN_WINDOW_MINUTES}) END"""

    def build_window_bound(hours_ago: str, default: str, offset_minutes: str) -> str:
        return f"""
            CASE time_rule WHEN 'hours' THEN submitted_at - INTERVAL '1' HOUR * {hours_ago}
                 WHEN 'default' THEN {default} ELSE named_day + INTERVAL '1' MINUTE * ({offset_minutes}) END"""

    start = build_window_bound("n_hours", literal(DEFAULT_START), "span[0]")
    end = build_window_bound(
        "0",
        literal(DEFAULT_END),
        f"span[1] + if(span[1] > span[0], 0, {_MINUTES_PER_DAY})",
    )
    return requests.selectExpr(
        "*",
        f"coalesce({ascii_lower('query_text')}, '') AS wording",
        f"try_cast(regexp_extract(wording, {_whole_phrase_pattern(_HOURS_PATTERN)}, 1) AS int) AS n_hours",
        f"regexp_extract(wording, {_whole_phrase_pattern(f'{_NUMERIC_DATE_PATTERN}|{_NAMED_DATE_PATTERN}')}, 0) AS named_date",
        f"transform(regexp_extract_all(wording, {_whole_phrase_pattern(_CLOCK_TIME_PATTERN)}, 0), clock -> {_minutes_since_midnight('clock')}) AS minutes",
        f"{rule} AS time_rule",
        f"{day} AS named_day",
        f"{window_offsets} AS span",
    ).selectExpr(
        *requests.columns, "time_rule", f"{start} AS start_ts", f"{end} AS end_ts"
    )


def _whole_phrase_pattern(pattern: str) -> str:
    return literal(f"(?<![a-z0-9])(?:{pattern})(?![a-z0-9])")


def _extract_int(text: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS int)"


def _parse_date(text: str) -> str:
    month = f"array_position({literal(MONTHS)}, substring_index({text}, ' ', 1))"
    year = f"lpad(coalesce({_extract_int(text, '([0-9]{4})')}, year(submitted_at)), 4, '0')"
    return try_parse_iso_time(
        f"if({month} = 0, {text}, concat_ws('-', {year}, {month}, {_extract_int(text, '([0-9]+)')}))"
    )


def _minutes_since_midnight(clock_time: str) -> str:
    """Return a SQL expression that converts a clock time phrase to minutes since midnight."""
    hour = f"coalesce({_extract_int(clock_time, '([0-9]+)')}, if({clock_time} = 'noon', 12, 0))"
    hour_24 = f"CASE right({clock_time}, 2) WHEN 'am' THEN {hour} % 12 WHEN 'pm' THEN {hour} % 12 + 12 ELSE {hour} END"
    return f"{hour_24} * 60 + coalesce({_extract_int(clock_time, ':([0-9]+)')}, 0)"
