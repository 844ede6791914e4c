"""Parse requests with a hosted language model, falling back to the rule-based parser.

The model is any callable that maps a prompt to a reply. It runs on the executors, so it must be picklable and load
its own credentials there.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from polargrid.functions.text import trim
from polargrid.functions.times import floor_minutes
from polargrid.operators.replies import read_replies
from polargrid.operators.text_requests import parse_by_rule
from polargrid.session import materialize

PROMPT_INSTRUCTIONS = (
    "Work out which weather-radar data the request below asks for. Answer with one JSON object and nothing else. "
    'Its members are "stations" (a list of four-letter codes, or null for the whole network), "start_time" and '
    '"end_time" (UTC, as YYYY-MM-DDTHH:MM:SS) and "confidence" (from 0 to 1). '
    "A day without a time of day means 12:00 to 18:00.\n"
)


@dataclass(frozen=True)
class HostedModel:
    """Model client with at most ``parallel_calls`` concurrent calls and exponential backoff between ``attempts``."""

    ask: Callable[[str], str]
    parallel_calls: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies, errors = zip(*map(self._answer, batch["prompt"].to_pylist()))
            batch_with_replies = batch.append_column(
                "answer", pa.array(replies, pa.string())
            )
            yield batch_with_replies.append_column(
                "call_error", pa.array(errors, pa.string())
            )

    def _answer(self, prompt: str) -> tuple[str | None, str | None]:
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                return self.ask(PROMPT_INSTRUCTIONS + prompt), None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error


def fetch_missing_replies(requests: DataFrame, model: HostedModel) -> DataFrame:
    """Call the model for requests that have query text but no reply, recording failures in ``call_error``.

    Prompts are deduplicated, and the replies are materialized so that downstream actions don't repeat the calls.
    """
    prompt_expr = (
        f"concat('Now: ', {floor_minutes('submitted_at')}, '. Request: ', query_text)"
    )
    requests_with_prompts = requests.selectExpr(
        "*",
        f"if(reply_text IS NULL AND {trim('query_text')} != '', {prompt_expr}, NULL) AS prompt",
    )
    pending_requests = requests_with_prompts.filter("prompt IS NOT NULL")
    prompts = (
        pending_requests.select("prompt")
        .distinct()
        .repartition(model.parallel_calls, "prompt")
    )
    replies = materialize(
        prompts.mapInArrow(
            model.answer_all, "prompt string, answer string, call_error string"
        )
    )
    processed_requests = pending_requests.drop("reply_text").join(
        replies.withColumnRenamed("answer", "reply_text"), "prompt"
    )
    return (
        requests_with_prompts.filter("prompt IS NULL")
        .unionByName(processed_requests, allowMissingColumns=True)
        .drop("prompt")
    )


def interpret_requests(
    requests: DataFrame, sites: DataFrame, model: HostedModel | None = None
) -> DataFrame:
    """Parse each request into structured fields, with ``parsed_by`` 'model' if its reply is usable, else 'rules'.

    Recorded replies are reused, and missing ones are fetched only if a ``model`` is given. If the requests have an
    ``error_text`` column, any reply recorded for a failed call is ignored.
    """
    if "error_text" not in requests.columns:
        requests = requests.selectExpr("*", "string(NULL) AS error_text")
    requests = requests.selectExpr(
        "* EXCEPT (reply_text)",
        "if(error_text IS NULL, reply_text, NULL) AS reply_text",
    )
    requests_with_replies = (
        fetch_missing_replies(requests, model)
        if model
        else requests.selectExpr("*", "string(NULL) AS call_error")
    )
    fields = ("stations", "start_ts", "end_ts", "confidence")
    model_results = read_replies(requests_with_replies).selectExpr(
        "request_id", "parsed", f"struct({', '.join(fields)}) AS reply"
    )
    fallback_reason_expr = "if(reply_text IS NULL, coalesce(call_error, error_text, 'no reply'), 'unusable reply') AS why_not"
    return (
        parse_by_rule(requests, sites)
        .join(model_results, "request_id")
        .join(
            requests_with_replies.selectExpr(
                "request_id", fallback_reason_expr
            ).dropDuplicates(["request_id"]),
            "request_id",
        )
        .selectExpr(
            "request_id",
            "if(parsed, 'model', 'rules') AS parsed_by",
            *(f"if(parsed, reply.{name}, {name}) AS {name}" for name in fields),
            "if(parsed, NULL, why_not) AS fallback_reason",
        )
    )
