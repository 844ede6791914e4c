"""Radar moment definitions and validity checks for readings.

Spark orders NaN above every number, so NaN can pass a plain comparison. Every predicate here accounts for that.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from polargrid.functions.sql import literal

MOMENTS = ("dbzh", "rhohv", "zdr", "phidp", "vradh", "ccorh")
# Subsets, in order: bounds-checked; regridded from valid gates; regridded unmasked; used to identify radar sweeps.
CORE_MOMENTS = ("dbzh", "rhohv", "zdr")
ADAPTIVE_MOMENTS = ("dbzh", "rhohv", "zdr", "phidp")
NEAREST_MOMENTS = ("dbzh", "rhohv", "zdr", "phidp", "ccorh")
RADAR_MOMENTS = ("dbzh", "rhohv", "zdr", "phidp", "vradh")

# The "no echo" sentinel value, the physical bounds per moment, and the correlation threshold for a clean signal.
NO_ECHO = -33.0
PHYSICAL_BOUNDS = {"dbzh": (-40.0, 70.0), "rhohv": (0.0, 1.0), "zdr": (-5.0, 8.0)}
HIGH_CORRELATION = 0.9

# Extra moments are those not in ``MOMENTS``. Their names are arbitrary strings, so column names hex-encode them.
_EXTRA_MOMENT_PREFIX = "further_moment_"


def moment_column(name: str) -> str:
    """Return the column name for a stored moment name."""
    return (
        name.lower()
        if name in map(str.upper, MOMENTS)
        else _EXTRA_MOMENT_PREFIX + name.encode().hex()
    )


def moment_name(column: str) -> str:
    """Return the stored name for a moment column: upper case for standard moments, the original for extra ones."""
    return (
        bytes.fromhex(column.removeprefix(_EXTRA_MOMENT_PREFIX)).decode()
        if column.startswith(_EXTRA_MOMENT_PREFIX)
        else column.upper()
    )


def get_moment_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return ``MOMENTS`` followed by any extra moment columns in ``columns``."""
    return (
        *MOMENTS,
        *(column for column in columns if column.startswith(_EXTRA_MOMENT_PREFIX)),
    )


def max_array_size(moments: Sequence[str]) -> str:
    """Return the size of the longest moment array, or 0 if all are null."""
    return f"greatest(0, {', '.join(f'array_size({moment})' for moment in moments)})"


# A ray's gate count is the size of its longest moment array.
GATE_COUNT = max_array_size(MOMENTS)


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < {literal(math.inf)})"


def is_valid(value: str) -> str:
    """Check whether a reading is a valid echo: finite and not the ``NO_ECHO`` sentinel."""
    return f"({value} != {literal(NO_ECHO)} AND {is_finite(value)})"


def is_highly_correlated(rhohv: str) -> str:
    """Check whether a correlation is finite and above the clean-signal threshold."""
    return f"({rhohv} > {literal(HIGH_CORRELATION)} AND {is_finite(rhohv)})"


def is_physical(moment: str, value: str) -> str:
    """Check whether a value is within the moment's physical bounds, inclusive."""
    low, high = PHYSICAL_BOUNDS[moment]
    return f"({value} >= {literal(low)} AND {value} <= {literal(high)})"


def is_out_of_bounds(moment: str, value: str) -> str:
    """Check whether a reading is outside the physical bounds. Never true for missing readings, always for infinities."""
    return f"({value} != {literal(NO_ECHO)} AND NOT {is_physical(moment, value)} AND NOT isnan({value}))"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Return the value if it is finite, otherwise ``default``."""
    return f"if({is_finite(value)}, {value}, {default})"


def valid_or_null(value: str) -> str:
    """Return the reading if it is a valid echo, otherwise null."""
    return f"if({is_valid(value)}, {value}, NULL)"


def gate_reading(moment: str, gate_index: str = "gate_idx") -> str:
    """Return the reading at a gate, or null if the array is null or too short."""
    return f"get({moment}, {gate_index})"


def length(values: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({values}), 0)"


def total(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (so_far, element) -> so_far + element)"


def has_any_moment(moments: Sequence[str]) -> str:
    """Check whether at least one of the moment arrays is non-null, regardless of its contents."""
    return "(" + " OR ".join(f"{moment} IS NOT NULL" for moment in moments) + ")"


def moment_names(
    predicate: Callable[[str], str], moments: Sequence[str] = MOMENTS
) -> str:
    """Return a sorted array of the stored names of the moments for which ``predicate(moment)`` is true."""
    sorted_moments = sorted(moments, key=moment_name)
    names = ", ".join(
        f"if({predicate(moment)}, {literal(moment_name(moment))}, NULL)"
        for moment in sorted_moments
    )
    return f"array_compact(array({names}))"


def unpivot_moments(moments: Sequence[str], **columns: str) -> str:
    """Unpivot to one row per moment, with its stored name as ``moment`` plus the given columns.

    In each column expression, ``{}`` is a placeholder for the moment.
    """
    stack_args = []
    for moment in moments:
        stack_args += [
            literal(moment_name(moment)),
            *(template.format(moment) for template in columns.values()),
        ]
    return f"stack({len(moments)}, {', '.join(stack_args)}) AS (moment, {', '.join(columns)})"
