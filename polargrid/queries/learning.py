"""Queries that train a model, save it, and apply the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.learning import echo_types, missing_zdr, quality_regimes, request_station
from polargrid.learning.holdout import is_held_out
from polargrid.operators.gates import RAY_KEY
from polargrid.session import new_temp_path, materialize
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables


def learn_echo_types(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and classify every echo gate as rain, clutter or biological."""
    tables = RadarTables(spark, folder)
    held_out = is_held_out("sweep_id")
    trained = echo_types.train(
        tables.rays, tables.sweeps, tables.echo_labels.filter(f"NOT {held_out}")
    )
    model = OutputTable(new_temp_path(spark, "echo-type-model")).replace(trained)
    return echo_types.classify(tables.rays, tables.sweeps, model).selectExpr(
        *RAY_KEY, "gate_idx", f"{held_out} AS held_out", "predicted_type", "confidence"
    )


def learn_missing_zdr(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate differential reflectivity for rain gates that are missing it or are in the holdout set."""
    gates = missing_zdr.select_rain_gates(RadarTables(spark, folder).rays)
    held_out = is_held_out("sweep_id")
    model = missing_zdr.train(gates.filter(f"NOT {held_out}"))
    if model:
        model.save(new_temp_path(spark, "zdr-model"))
    role_expr = "if(zdr IS NULL, 'missing', 'held_out') AS gate_role"
    predictions = missing_zdr.add_zdr_estimate(
        gates.filter(f"zdr IS NULL OR {held_out}"), model
    )
    return predictions.selectExpr(
        *RAY_KEY, "gate_idx", role_expr, "zdr AS zdr_observed", "zdr_estimate"
    )


def learn_quality_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sweeps into quality regimes and return each sweep's regime and its distance from that regime."""
    features = materialize(
        quality_regimes.compute_sweep_features(RadarTables(spark, folder).rays)
    )
    model = OutputTable(new_temp_path(spark, "regime-model")).replace(
        quality_regimes.train(features)
    )
    return quality_regimes.assign_regimes(features, model)


def learn_request_station(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the station from each request's text and return it alongside the label from the reply."""
    labelled = request_station.label_requests(RadarTables(spark, folder).text_requests)
    requests = materialize(
        labelled.selectExpr("*", f"{is_held_out('request_id')} AS held_out")
    )
    trained = request_station.train(requests.filter("NOT held_out"))
    model = OutputTable(new_temp_path(spark, "station-model")).replace(trained)
    return request_station.predict_station(requests, model).drop("query_text")
