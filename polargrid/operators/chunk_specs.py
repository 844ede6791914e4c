"""Parse chunk specs: 'auto', 'optimal', a number of time steps, or a list such as 'time:10,range:500'."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.text import matches, trim

DIMENSIONS = ("time", "azimuth", "range", "y", "x")
# The 'optimal' strategy uses a fixed number of time steps. The chunk size of a spatial dimension is its full extent
# up to MAX_SINGLE_CHUNK_EXTENT, half its extent up to MAX_TWO_CHUNK_EXTENT, and LARGE_CHUNK_SIZE above that.
OPTIMAL_TIME_STEPS = 10
MAX_SINGLE_CHUNK_EXTENT = 100
MAX_TWO_CHUNK_EXTENT = 1000
LARGE_CHUNK_SIZE = 500

_SIZE_PATTERN = "0*[1-9][0-9]{0,8}"


def with_chunk_spec(df: DataFrame, spec_col: str) -> DataFrame:
    """Parse ``spec_col`` into ``strategy`` and one ``<dimension>_chunk`` column per dimension, null if unset."""
    name_expr = trim("substring_index(piece, ':', 1)")
    size_expr = trim("substr(piece, instr(piece, ':') + 1)")
    list_entries_expr = f"""transform(filter(split({spec_col}, ','), piece -> contains(piece, ':')),
                           piece -> named_struct('name', {name_expr}, 'size', {size_expr}))"""
    kind_expr = f"""
        CASE WHEN {spec_col} IS NULL OR {spec_col} = 'auto' THEN 'auto'
             WHEN {spec_col} = 'optimal' THEN 'optimal'
             WHEN {matches(spec_col, "[0-9]+")} THEN 'time'
             WHEN {spec_col} RLIKE '[,:]' THEN 'listed'
             ELSE 'fallback' END"""
    entries_expr = f"""
        CASE kind WHEN 'listed' THEN {list_entries_expr}
                  WHEN 'time' THEN array(named_struct('name', 'time', 'size', {spec_col}))
                  WHEN 'fallback' THEN array(named_struct('name', 'time', 'size', '1')) END"""
    chunk_size_exprs = (
        f"if(strategy = 'invalid', NULL, int(try_element_at(filter(entries, e -> e.name = '{dimension}'), -1).size))"
        f" AS {dimension}_chunk"
        for dimension in DIMENSIONS
    )
    return df.selectExpr(
        "*", f"{kind_expr} AS kind", f"{entries_expr} AS entries"
    ).selectExpr(
        *df.columns,
        f"if(exists(entries, e -> NOT {matches('e.size', _SIZE_PATTERN)}), 'invalid', kind) AS strategy",
        *chunk_size_exprs,
    )


@dataclass(frozen=True)
class ChunkSpec:
    """A parsed chunk spec: its strategy and per-dimension chunk sizes."""

    strategy: str = "auto"
    sizes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, spark: SparkSession, text: str | None) -> ChunkSpec:
        """Parse a single spec string using the same rules as ``with_chunk_spec``."""
        spec_df = spark.sql(
            "SELECT * FROM VALUES (CAST(? AS string)) AS given(spec)", args=[text]
        )
        row = with_chunk_spec(spec_df, "spec").first()
        return cls(
            row.strategy,
            {name: row[f"{name}_chunk"] for name in DIMENSIONS if row[f"{name}_chunk"]},
        )

    def size(self, dimension: str, extent: str, current_size: str | None = None) -> str:
        """Return a SQL expression for the chunk size along a dimension of ``extent`` points.

        'auto' and invalid specs keep ``current_size``. A dimension that the spec omits is a single chunk.
        """
        if self.strategy in ("auto", "invalid"):
            target_size = current_size or extent
        elif self.strategy != "optimal":
            target_size = self.sizes.get(dimension, extent)
        elif dimension == "time":
            target_size = OPTIMAL_TIME_STEPS
        else:
            target_size = (
                f"CASE WHEN {extent} <= {MAX_SINGLE_CHUNK_EXTENT} THEN {extent} "
                f"WHEN {extent} <= {MAX_TWO_CHUNK_EXTENT} THEN {extent} DIV 2 ELSE {LARGE_CHUNK_SIZE} END"
            )
        return f"int(greatest(least({target_size}, {extent}), 1))"


OPTIMAL_SPEC = ChunkSpec("optimal")


def chunk_lengths(extent: str, chunk_size: str) -> str:
    """Return a SQL array of the chunk lengths covering ``extent``: the full chunks, then any remainder."""
    full_chunks = f"array_repeat({chunk_size}, int({extent} DIV {chunk_size}))"
    return f"array_remove(array_append({full_chunks}, int({extent} % {chunk_size})), 0)"
