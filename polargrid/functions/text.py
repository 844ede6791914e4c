"""String expressions that are independent of locale and writing system."""

from __future__ import annotations

import string

from polargrid.functions.sql import literal

STATION_CODE_PATTERN = "[A-Z]{4}"
WHITESPACE = " \t\r\n"


def trim(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def ascii_upper(text: str) -> str:
    """Upper-case the letters a-z, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def ascii_lower(text: str) -> str:
    """Lower-case the letters A-Z, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    anchored_pattern = literal(rf"(?s)\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def contains_any(text: str, *substrings: str) -> str:
    """Check whether the string contains any of the substrings."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )
