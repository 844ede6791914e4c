"""Predict which station a request refers to, using past replies as labels.

A word is predictive if requests containing it refer to one station far more often than that station's base rate.
This picks up codes, place names and nicknames without a predefined list. The prediction is the station of the first
predictive word, falling back to the most requested station. The model is a DataFrame, so it can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs, literal
from polargrid.functions.text import STATION_CODE_PATTERN, ascii_upper, matches
from polargrid.operators.replies import read_replies
from polargrid.operators.text_requests import WORD_PATTERN

# Minimum increase of P(station | word) over the station's prior, as a fraction of (1 - prior).
MIN_LIFT = 0.35
# Added to each word's request count, so a word seen only once is not considered predictive.
SMOOTHING_COUNT = 2

_WORDS = f"array_distinct(regexp_extract_all({ascii_upper('query_text')}, {literal(WORD_PATTERN)}, 0))"


def label_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``reply_station``: the reply's first station, or null if not a well-formed code."""
    labels = read_replies(requests).selectExpr(
        "request_id",
        f"if({matches('get(stations, 0)', STATION_CODE_PATTERN)}, get(stations, 0), NULL) AS reply_station",
    )
    return (
        requests.select("request_id", "query_text")
        .dropDuplicates(["request_id"])
        .join(labels, "request_id")
    )


def train(labelled_requests: DataFrame) -> DataFrame:
    """Return a lookup table from each predictive ``word`` to its ``station``, plus a fallback row with a null word."""
    examples = labelled_requests.filter("reply_station IS NOT NULL").withColumnRenamed(
        "reply_station", "station"
    )
    priors = examples.groupBy("station").agg(
        *exprs(f"count(*) / {examples.count()} AS share")
    )
    predictive_words = (
        examples.selectExpr("station", f"explode({_WORDS}) AS word")
        .groupBy("word", "station")
        .agg(*exprs("count(*) AS n"))
        .join(priors, "station")
        .groupBy("word")
        .agg(
            *exprs(
                "sum(n) AS n_texts",
                "max(struct(n, -share AS rarity, station, share)) AS top",
            )
        )
        .filter(
            f"top.n / (n_texts + {SMOOTHING_COUNT}) >= top.share + {literal(MIN_LIFT)} * (1 - top.share)"
        )
        .select("word", "top.station")
    )
    top_station = priors.orderBy(["share", "station"], ascending=[False, True]).limit(1)
    return predictive_words.unionByName(
        top_station.selectExpr("string(NULL) AS word", "station")
    )


def predict_station(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_station``. Requests must be unique by ``request_id``."""
    fallback = model.filter("word IS NULL").selectExpr("min(station)").first()[0]
    matched = (
        requests.selectExpr("request_id", f"posexplode({_WORDS}) AS (place, word)")
        .join(model, "word")
        .groupBy("request_id")
        .agg(*exprs("min_by(station, place) AS named"))
    )
    return requests.join(matched, "request_id", "left").selectExpr(
        *requests.columns, f"coalesce(named, {literal(fallback)}) AS predicted_station"
    )
