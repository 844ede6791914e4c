"""Spark SQL expressions shared by the operators.

Each function takes and returns SQL expression strings, for use in ``selectExpr``, ``where`` and ``agg``.
None of them performs I/O or triggers a shuffle.
"""
