"""Predefined queries: functions that take ``(spark, folder)`` and run an operator or job on full tables.

Queries use the default settings. Any output is written to a new location inside the shared folder.
``sql`` contains the equivalent plain SQL queries, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from polargrid.queries import (
    catalog,
    chunks,
    jobs,
    learning,
    outputs,
    quality,
    regrid,
    requests,
    streams,
)


def all_queries() -> dict[str, Callable]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            requests,
            regrid,
            chunks,
            quality,
            outputs,
            jobs,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }
