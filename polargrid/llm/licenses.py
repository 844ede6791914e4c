"""Detect licence notices with an exact set-similarity join, using only built-in Spark functions.

Each text is split into overlapping blocks of words, sized according to the template's length. *Containment* is the
fraction of a template's distinct words that appear in a block. Words are ordered by corpus frequency, rarest first.
Blocks and templates are joined on their prefix tokens only, pruned with the length and positional filters
(Xiao et al., 2008) and then verified. The filters have no false negatives: every block that reaches the threshold is
found.

Text is tokenized with ``corpus.normalized_words``. Rows are scanned independently, so duplicate rows and rows with a
null id each get a result. Null or empty text has no words and no labels, long texts are scanned in full in linear
time, and empty input gives empty output. Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.sql import exprs, filter_without_pushdown, literal
from polargrid.llm.corpus import normalized_words, store
from polargrid.llm.license_notices import LICENSE_NAMES, TEMPLATES, Notice

THRESHOLD = 0.9
# A notice up to this many times the length of its template is guaranteed to fit entirely within some block.
MAX_LENGTH_RATIO = 1.25
# Capped because the notice words are embedded in the query plan and broadcast.
MAX_NOTICE_WORDS = 100_000


def get_block_size(template: Notice) -> int:
    """Return the block size, in words, used to search for a template. It is a power of two; blocks overlap by half."""
    return (
        2
        << (
            math.ceil(MAX_LENGTH_RATIO * len(_tokenize(template.text))) - 1
        ).bit_length()
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Notice] = TEMPLATES,
    names: Sequence[Notice] = LICENSE_NAMES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted, possibly empty arrays ``mentions`` and ``matches`` for each row.

    A mention is an exact occurrence of one of the ``names``, given as its 0-based ``word`` offset and its ``label``.
    A match is a block whose containment of one of the ``templates`` is at least ``threshold``, given as the block's
    starting ``word`` offset, the ``template`` index, its ``label`` and the ``containment``.
    """
    template_words, name_words = (
        [_tokenize(notice.text) for notice in notices] for notices in (templates, names)
    )
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    if not (templates and names and all(template_words + name_words)):
        raise ValueError("there must be templates and names, each with a word")
    if sum(map(len, template_words + name_words)) > MAX_NOTICE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_NOTICE_WORDS} words of notices at a time"
        )

    vocabulary = sorted({word for words in template_words for word in words})
    tokenized = store(
        documents.selectExpr(
            "doc_id", f"{normalized_words('text')} AS words"
        ).selectExpr(
            "monotonically_increasing_id() AS row_id",
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"sort_array(concat({', '.join(map(_mention_positions, names))})) AS mentions",
            f"transform(words, word -> if({_is_in('word', vocabulary)}, word, NULL)) AS tokens",
        )
    )
    token_counts = dict(
        tokenized.selectExpr("explode(tokens) AS token")
        .dropna()
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    entries = _build_prefix_entries(templates, token_order, threshold)
    matches = (
        _match_templates(
            _find_candidate_blocks(tokenized, entries, token_order),
            _create_entries_df(documents.sparkSession, entries),
        )
        .groupBy("row_id")
        .agg(
            *exprs(
                "sort_array(collect_set(struct(word, template, label, containment))) AS matches"
            )
        )
    )
    return tokenized.join(matches, "row_id", "left").selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(matches, array()) AS matches"
    )


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ]


def _is_in(column: str, tokens: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(map(literal, tokens))})"


def _mention_positions(name: Notice) -> str:
    """Return a SQL expression for the offsets in ``words`` at which a licence name occurs, each with its label."""
    phrase = _tokenize(name.text)
    offsets = f"filter(sequence(0, size(words) - 1), at -> slice(words, at + 1, {len(phrase)}) = {literal(phrase)})"
    mentions = f"transform({offsets}, at -> named_struct('word', bigint(at), 'label', {literal(name.label)}))"
    return f"if(array_contains(words, {literal(phrase[-1])}), {mentions}, array())"


def _build_prefix_entries(
    templates: Sequence[Notice], token_order: list[str], threshold: float
) -> list[dict]:
    """Build a prefix-filter entry for each template.

    ``wanted`` lists the template's distinct tokens, rarest first, and ``needed`` is the minimum overlap. A matching
    block must contain at least one token from ``prefix``.
    """
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    entries = []
    for index, template in enumerate(templates):
        tokens = sorted(set(_tokenize(template.text)), key=token_ranks.get)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        metadata = {
            "template": index,
            "label": template.label,
            "block_words": get_block_size(template),
        }
        entries.append(
            metadata
            | {
                "wanted": tokens,
                "needed": min_overlap,
                "prefix": tokens[: len(tokens) - min_overlap + 1],
            }
        )
    return entries


def _create_entries_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    fields = "template int, label string, block_words int, wanted array<string>, needed int, prefix array<string>"
    return spark.sql(
        f"SELECT inline(from_json({literal(json.dumps(entries))}, 'array<struct<{fields}>>'))"
    )


def _find_candidate_blocks(
    tokenized: DataFrame, entries: list[dict], token_order: list[str]
) -> DataFrame:
    """Return the blocks of each size that contain a prefix token and enough tokens for some template of that size.

    Each block has its starting ``word`` offset, its distinct tokens ordered rarest first (``held``), and the smallest
    overlap required by any template of that size (``least_needed``).
    """
    block_exprs = []
    for size in sorted({entry["block_words"] for entry in entries}):
        size_entries = [entry for entry in entries if entry["block_words"] == size]
        in_prefix = f"token -> {_is_in('token', sorted({token for entry in size_entries for token in entry['prefix']}))}"
        starts = (
            f"sequence(0, greatest(size(tokens) - {size // 2 + 1}, 0), {size // 2})"
        )
        tokens = f"slice(tokens, at + 1, {size})"
        min_overlap = min(entry["needed"] for entry in size_entries)
        block = f"struct(bigint(at), {size}, {min_overlap}, array_compact(array_distinct({tokens})))"
        blocks = f"transform(filter({starts}, at -> exists({tokens}, {in_prefix})), at -> {block})"
        block_exprs.append(f"if(exists(present, {in_prefix}), {blocks}, array())")
    return (
        tokenized.selectExpr("row_id", "tokens", "array_distinct(tokens) AS present")
        .selectExpr(
            "row_id",
            f"inline(concat({', '.join(block_exprs)})) AS (word, block_words, least_needed, held)",
        )
        .filter("size(held) >= least_needed")
        .selectExpr(
            "* EXCEPT (held)", f"array_intersect({literal(token_order)}, held) AS held"
        )
    )


def _match_templates(blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the block-template pairs that reach the containment threshold."""
    prefixes = entries.selectExpr(
        "template", "block_words", "posexplode(prefix) AS (template_at, token)"
    )
    length_filter = "size(held) >= needed"
    # Evaluate each pair only at its rarest shared token, so all other shared tokens come later in both lists.
    is_first_match = (
        "NOT arrays_overlap(slice(held, 1, block_at), slice(wanted, 1, template_at))"
    )
    positional_filter = (
        "least(size(held) - block_at, size(wanted) - template_at) >= needed"
    )
    candidates = (
        blocks.selectExpr(
            "*",
            "posexplode(slice(held, 1, size(held) - least_needed + 1)) AS (block_at, token)",
        )
        .join(prefixes.hint("broadcast"), ["block_words", "token"])
        .join(entries.drop("block_words").hint("broadcast"), "template")
        .filter(f"{length_filter} AND {positional_filter} AND {is_first_match}")
        .selectExpr("*", "size(array_intersect(held, wanted)) AS overlap")
    )
    verified = filter_without_pushdown(candidates, "overlap >= needed")
    return verified.selectExpr(
        "row_id", "word", "template", "label", "overlap / size(wanted) AS containment"
    )
