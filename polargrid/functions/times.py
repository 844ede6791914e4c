"""Arithmetic and parsing for ``TIMESTAMP_NTZ`` values in UTC.

``date_trunc``, ``to_timestamp`` and ``unix_timestamp`` depend on the session time zone and give wrong results around
daylight-saving transitions. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from polargrid.functions.text import matches

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
NOW = f"{EPOCH} + INTERVAL '0.000001' SECOND * unix_micros(current_timestamp())"
EPOCH_MILLISECONDS = "milliseconds since 1970-01-01"
MAX_RAY_TIME_MS = 4_000_000_000_000

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Accepted timestamp formats, in order: job options, parser replies, legacy parser replies, and volume headers.
OPTION_TIME_PATTERN = _DATE_PATTERN + "-[0-9]{2}:[0-9]{2}"
REPLY_TIME_PATTERN = _DATE_PATTERN + "[T -][0-9]{2}:[0-9]{2}(:[0-9]{2})?"
DASHED_TIME_PATTERN = _DATE_PATTERN + "-[0-9]{2}:[0-9]{2}(:[0-9]{2})?"
HEADER_TIME_PATTERN = _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

# A ray's timestamp, truncated to milliseconds; null if the recorded value is out of range.
RAY_TIME = (
    f"CASE WHEN time_ms >= 0 AND time_ms <= {MAX_RAY_TIME_MS} "
    f"THEN {EPOCH} + INTERVAL '0.001' SECOND * floor(time_ms) END"
)


def try_parse_iso_time(iso_text: str) -> str:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` as a timestamp, returning null for an invalid date or time."""
    return f"CASE WHEN NOT startswith({iso_text}, '0000') THEN try_cast({iso_text} AS timestamp_ntz) END"


def parse_time(text: str, pattern: str) -> str:
    """Parse a string as a timestamp if it fully matches ``pattern``, one of this module's formats; otherwise null."""
    iso_text = f"concat(left({text}, 10), ' ', substr({text}, 12, 8))"
    return f"CASE WHEN {matches(text, pattern)} THEN {try_parse_iso_time(iso_text)} END"


def date_of(timestamp: str) -> str:
    """Return the date part of a timestamp."""
    return f"CAST({timestamp} AS date)"


def start_of_day(timestamp: str) -> str:
    """Truncate a timestamp to midnight."""
    return f"CAST({date_of(timestamp)} AS timestamp_ntz)"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS bigint)"


def to_epoch_millis(timestamp: str) -> str:
    """Convert a timestamp to milliseconds since the Unix epoch (``EPOCH_MILLISECONDS``), as a double."""
    return f"double(CAST({timestamp} - {EPOCH} AS decimal(20, 6)) * 1000)"


def floor_minutes(timestamp: str, minutes: int = 1) -> str:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    if minutes < 1:
        raise ValueError("minutes must be at least 1")
    interval_index = f"((hour({timestamp}) * 60 + minute({timestamp})) DIV {minutes})"
    return (
        f"({start_of_day(timestamp)} + INTERVAL '{minutes}' MINUTE * {interval_index})"
    )


def format_compact_time(timestamp: str) -> str:
    """Format a timestamp as ``YYYYMMDD_HHMMSS``."""
    return (
        f"translate(substring_index(CAST({timestamp} AS string), '.', 1), ' -:', '_')"
    )
