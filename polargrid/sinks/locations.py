"""Validate output locations before any processing starts."""

from __future__ import annotations

import re

OBJECT_STORE_SCHEMES = ("s3", "s3a")
# A bucket name: 3 to 63 lower-case letters, digits, dots or dashes, alphanumeric at both ends, without "..".
BUCKET_NAME_PATTERN = re.compile(r"(?!.*\.\.)[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]")
# Spark treats these as glob characters, so data written to a path containing them can't be read back.
WILDCARD_PATTERN = re.compile(r"[*?\[\]{}]")


def validate_output_location(location: str) -> str:
    """Return the location without trailing slashes. Raises ``ValueError`` if it isn't a valid output location."""
    location = str(location)
    scheme, separator, rest = location.partition("://")
    if (
        separator
        and scheme in OBJECT_STORE_SCHEMES
        and not BUCKET_NAME_PATTERN.fullmatch(rest.split("/")[0])
    ):
        raise ValueError(f"invalid bucket name in output location {location!r}")
    if not (rest if separator else location).strip(
        "/ \t\r\n"
    ) or WILDCARD_PATTERN.search(location):
        raise ValueError(f"output location {location!r} must name a folder")
    return location.rstrip("/")
