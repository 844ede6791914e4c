"""Queries for natural-language requests and structured batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.operators import matching, text_requests
from polargrid.operators.batch_requests import split_station_codes, validate_jobs
from polargrid.operators.catalog import get_default_stations, get_volume_files
from polargrid.operators.hosted_parser import interpret_requests
from polargrid.operators.replies import read_replies, read_replies_in_prose
from polargrid.operators.time_wording import resolve_times
from polargrid.plans.catalog import validate_and_save_jobs
from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables


def extract_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each request's stations by code or place name, falling back to the default."""
    tables = RadarTables(spark, folder)
    parsed_df = text_requests.with_stations(tables.text_requests, tables.sites)
    return parsed_df.select("request_id", "stations", "found_by").distinct()


def extract_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the time window from each request's text."""
    parsed_df = text_requests.with_time_window(RadarTables(spark, folder).text_requests)
    return parsed_df.select("request_id", "time_rule", "start_ts", "end_ts").distinct()


def resolve_time_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the time window of each request sent to the model, with rules that handle month names and clock times."""
    parsed_df = resolve_times(RadarTables(spark, folder).model_calls)
    return parsed_df.select("request_id", "time_rule", "start_ts", "end_ts").distinct()


def parse_text_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each request with the rule-based parser, flagging invalid and suspicious time windows."""
    tables = RadarTables(spark, folder)
    return text_requests.parse_by_rule(tables.text_requests, tables.sites).drop(
        "time_rule"
    )


def parse_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each request's parameters from its reply, falling back to the default request."""
    return read_replies(RadarTables(spark, folder).text_requests)


def parse_replies_in_prose(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each request's parameters from the JSON object embedded in its reply, or report why parsing failed."""
    return read_replies_in_prose(RadarTables(spark, folder).text_requests)


def interpret_recorded_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each request from its recorded model call, falling back to the rule-based parser on failure."""
    tables = RadarTables(spark, folder)
    return interpret_requests(tables.model_calls, tables.sites)


def request_parser_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the rule-based parser agrees with the replies, per type of time expression."""
    tables = RadarTables(spark, folder)
    rule_parsed_df = text_requests.parse_by_rule(tables.text_requests, tables.sites)
    return text_requests.compute_parser_agreement(
        rule_parsed_df, read_replies(tables.text_requests)
    )


def validate_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each job's station list and split it into valid and invalid codes."""
    return split_station_codes(RadarTables(spark, folder).batch_requests).select(
        "job_id", "valid_codes", "invalid_codes"
    )


def validate_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's validation errors and warning, saving accepted and rejected jobs separately."""
    validated_df = validate_and_save_jobs(
        RadarTables(spark, folder).batch_requests, new_temp_path(spark, "jobs")
    )
    return validated_df.select(
        "job_id", "start_ts", "end_ts", "errors", "accepted", "warning"
    )


def match_reply_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Select the first three files per station in each request's time window."""
    tables = RadarTables(spark, folder)
    requests = read_replies(tables.text_requests)
    return matching.select_files_for_requests(
        requests, get_volume_files(tables.listing), get_default_stations(tables.listing)
    ).drop("size_bytes")


def match_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Select the first files per station in each accepted job's time window, up to the job's limit."""
    tables = RadarTables(spark, folder)
    accepted_df = validate_jobs(tables.batch_requests).filter("accepted")
    return matching.select_files_for_jobs(
        accepted_df, get_volume_files(tables.listing, versioned_only=True)
    )
