"""Ranking, running counts and join hints for skewed keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from polargrid.session import materialize


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    counted: str = "true",
    section: str | None = None,
) -> DataFrame:
    """Add each key's inclusive running count (``position``) and total (``group_size``) of rows matching ``counted``.

    A window partitioned by the keys alone would sort a hot key in one task. Instead, each key is split into sections
    that are counted in parallel, and only the section totals are combined. ``section`` is an expression that must be
    non-decreasing along ``order_by``. By default the sections are range partitions, which stay balanced under skew;
    they are materialized first so that a task retry can't change their boundaries. Keys must not be null.
    """
    partitioned_df = df if section else df.repartitionByRange(*keys, *order_by)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    window_prefix = f"{partition_clause}, section ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING"
    running_window = f"OVER ({window_prefix} AND CURRENT ROW)"
    full_window = f"OVER ({window_prefix} AND UNBOUNDED FOLLOWING)"
    numbered_df = partitioned_df.selectExpr(
        "*", f"{section or 'spark_partition_id()'} AS section"
    ).selectExpr(
        "*",
        f"count_if({counted}) {running_window} AS in_section",
        f"count(*) {running_window} = count(*) {full_window} AS is_last",
    )
    if not section:
        numbered_df = materialize(numbered_df)
    section_offsets = numbered_df.filter("is_last").selectExpr(
        *keys,
        "section",
        f"sum(in_section) OVER ({partition_clause} ORDER BY section) - in_section AS earlier",
        f"sum(in_section) OVER ({partition_clause}) AS group_size",
    )
    return numbered_df.join(section_offsets, [*keys, "section"]).selectExpr(
        *df.columns, "earlier + in_section AS position", "group_size"
    )


def limit_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key. Spark also applies the limit before the shuffle, which reduces skew."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{rank_expr} AS row_rank")
        .filter(f"row_rank <= {limit}")
        .drop("row_rank")
    )


def prepare_for_skewed_join(df: DataFrame) -> DataFrame:
    """Rebalance the smaller side of a skewed join when it has just been grouped by the join key.

    Spark would otherwise reuse its partitioning, and skew join optimization applies only when both sides are
    shuffled for the join.
    """
    return df.hint("rebalance")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force the next join to use a sort-merge join instead of a broadcast join.

    Spark estimates a table's size from its files. Sequential numbers, paths and repeated arrays can be a hundred times
    larger in memory, so Spark could otherwise try to broadcast a table that is far too large for the driver.
    """
    return df.hint("merge")
