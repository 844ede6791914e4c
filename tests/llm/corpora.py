"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "spans",
    "bytes",
    "count",
    "label",
    "score",
    "fingerprint",
    "statistics",
    "start",
    "length",
)
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "vor", "ñi", "das", "el", "qui", "zo")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, extreme and null IDs, and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, "x"),
        (904, generate_text(904, 30_000)),
        (905, "ÉCOLE École 東京 😀 \x00 nul\u00a0space"),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (907, "a first text under this id"),
        (907, "the second text under this id"),
        (907, None),
        (None, generate_text(908, 40)),
        (-(2**63), generate_text(909, 30)),
        (2**63 - 1, generate_text(910, 30)),
    ]


def deduplicate_texts(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text per non-null ID, sorted by ID, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            [[row[i] for row in rows] for i in range(len(types))], pa.schema(types)
        )
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).selectExpr(
        *extra_columns, "*"
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_consecutive_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open (start, end) ranges."""
    ordered = sorted(positions)
    return list(
        zip(
            (pos for pos in ordered if pos - 1 not in positions),
            (pos + 1 for pos in ordered if pos + 1 not in positions),
        )
    )


def assert_extra_columns_preserved(result: DataFrame) -> dict[int, str | None]:
    """Assert that the extra columns are unchanged, then return the texts keyed by document ID."""
    assert result.columns == [*CONFLICTING_COLUMNS, "doc_id", "text"]
    rows = result.collect()
    assert all(row[: len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS for row in rows)
    return {row.doc_id: row.text for row in rows}
