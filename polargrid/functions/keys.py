"""Expressions that parse the ``object_key`` column, formatted as ``YYYY/MM/DD/SSSS/SSSSYYYYMMDD_HHMMSS[_suffix]``.

Every field has a fixed offset, so keys are validated with a single regex and then parsed with plain substrings.
"""

from polargrid.functions.text import STATION_CODE_PATTERN, matches
from polargrid.functions.times import date_of, try_parse_iso_time

_DATE_PREFIX_PATTERN = "[0-9]{4}/[0-9]{2}/[0-9]{2}/"

HAS_STATION_FOLDER = matches("object_key", _DATE_PREFIX_PATTERN + "[^/]{4}/.*")
HAS_VOLUME_NAME = matches(
    "object_key",
    f"{_DATE_PREFIX_PATTERN}{STATION_CODE_PATTERN}/{STATION_CODE_PATTERN}"
    + "[0-9]{8}_[0-9]{6}(_[^/]*)?",
)

FILE_NAME = "substring_index(object_key, '/', -1)"
FOLDER_STATION = "get(split(object_key, '/', 5), 3)"
_FOLDER_DATE = "translate(left(object_key, 10), '/', '-')"
FOLDER_DATE = f"CASE WHEN {matches('left(object_key, 11)', _DATE_PREFIX_PATTERN)} THEN {date_of(try_parse_iso_time(_FOLDER_DATE))} END"

# The following expressions assume HAS_VOLUME_NAME is true.
FILE_NAME_STATION = "substr(object_key, 17, 4)"
FILE_NAME_TIME = try_parse_iso_time(
    "concat(substr(object_key, 21, 4), '-', substr(object_key, 25, 2), '-', substr(object_key, 27, 2), ' ', "
    "substr(object_key, 30, 2), ':', substr(object_key, 32, 2), ':', substr(object_key, 34, 2))"
)
IS_VERSIONED = matches("substr(object_key, 36, 4)", "_V[0-9]{2}")
VERSION = f"CASE WHEN {IS_VERSIONED} THEN substr(object_key, 37, 3) END"
FOLDERS_MATCH_FILE_NAME = "(concat(substr(object_key, 12, 4), replace(left(object_key, 10), '/', '')) = substr(object_key, 17, 12))"

IS_VOLUME_FILE = f"({HAS_VOLUME_NAME} AND {FOLDERS_MATCH_FILE_NAME} AND {FILE_NAME_TIME} IS NOT NULL)"
KEY_STATUS = f"""
    CASE WHEN NOT {HAS_VOLUME_NAME} THEN 'bad_name'
         WHEN {FILE_NAME_TIME} IS NULL THEN 'bad_time'
         WHEN NOT {FOLDERS_MATCH_FILE_NAME} THEN 'misfiled'
         ELSE 'ok' END"""
