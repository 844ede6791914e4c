"""Validate sketches against exact results and trained models against held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel

from polargrid.functions.readings import NO_ECHO
from polargrid.learning import echo_types, missing_zdr, quality_regimes, request_station
from polargrid.queries import learning, quality, sql
from tests.compare import assert_same_rows, run_sql

GATE_KEYS = ["sweep_id", "ray_idx", "gate_idx"]


@pytest.fixture(scope="module")
def sample(data_folder) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(params=["odd_folder", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_valid(readings: pd.Series) -> pd.Series:
    return np.isfinite(readings) & (readings != NO_ECHO)


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    return run_sql(sql.build_statement(name), folder).to_pandas()


def test_approx_footprint_is_within_five_percent_at_every_grouping_level(spark, folder):
    gates = run_reference_sql("placed_gates", folder)
    gates = gates[is_valid(gates.dbzh) & gates.ray_ts.notna()]
    cell_ids = np.floor(100 * gates.lat_flat) * 1e6 + np.floor(100 * gates.lon_flat)
    days = gates.ray_ts.dt.date
    rows = quality.approx_echo_footprint(spark, folder).collect()
    assert (
        len(rows)
        == len(set(zip(gates.station, days)))
        + gates.station.nunique()
        + days.nunique()
        + 1
    )
    for station, day, n_gates, estimate in rows:
        group_cell_ids = cell_ids[
            ((gates.station == station) | (station is None))
            & ((days == day) | (day is None))
        ]
        assert n_gates == len(group_cell_ids)
        assert estimate == pytest.approx(group_cell_ids.nunique(), rel=0.05, abs=2)


def test_echo_type_accuracy_on_held_out_labels(spark, sample):
    predictions = (
        learning.learn_echo_types(spark, sample).where("held_out").toArrow().to_pandas()
    )
    labeled = predictions.merge(
        pd.read_parquet(f"{sample}/echo_labels.parquet").dropna(), on=GATE_KEYS
    )
    assert len(labeled) >= 200
    assert (labeled.predicted_type == labeled.echo_type).mean() >= 0.8


@pytest.mark.parametrize(
    "rows",
    [[(20.0, 0.95, 1.5)], [(20.0, 0.95, 1.5), (1e300, 7.0, 1.5)]],
    ids=["one gate", "constant"],
)
def test_zdr_model_trained_on_few_gates_predicts_after_reload(spark, rows, tmp_path):
    gates = spark.createDataFrame(rows, "dbzh double, rhohv double, zdr double")
    missing_zdr.train(gates).save(str(tmp_path / "model"))
    estimates = missing_zdr.add_zdr_estimate(
        gates, LinearRegressionModel.load(str(tmp_path / "model"))
    ).collect()
    assert [row.zdr_estimate for row in estimates] == pytest.approx([1.5] * len(rows))


def test_regime_clustering_converges(spark, folder):
    sweeps = learning.learn_quality_regimes(spark, folder).toArrow().to_pandas()
    features = sweeps[list(quality_regimes.FEATURE_COLUMNS)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(sweeps.regime).mean()
    distances = np.linalg.norm(standardized.values[:, None] - centroids.values, axis=2)
    np.testing.assert_array_equal(
        centroids.index[distances.argmin(axis=1)], sweeps.regime
    )
    np.testing.assert_allclose(sweeps.distance, distances.min(axis=1), atol=1e-6)


def test_regimes_explain_at_least_75_percent_of_sample_variance(spark, sample):
    residual_variance = (
        learning.learn_quality_regimes(spark, sample)
        .selectExpr("avg(distance * distance)")
        .first()[0]
    )
    assert residual_variance <= 0.25 * len(quality_regimes.FEATURE_COLUMNS)


def test_regimes_ignore_row_order_partitioning_and_constant_features(spark):
    features = spark.range(200).selectExpr(
        "id AS sweep_id",
        "sin(id) AS dbzh_coverage",
        "0.1D AS mean_correlation",
        "cos(3 * id) AS high_correlation_fraction",
    )
    models = [
        quality_regimes.train(df)
        for df in (features, features.orderBy("dbzh_coverage").repartition(5))
    ]
    assert_same_rows(*models)
    assert {row.centre[1] for row in models[0].collect()} == {0}
    with pytest.raises(ArithmeticError, match="settled"):
        quality_regimes.train(features, max_iterations=1)


def test_station_prediction_accuracy_on_held_out_requests(spark, data_folder):
    requests = (
        learning.learn_request_station(spark, f"{data_folder}/sf0.1")
        .toArrow()
        .to_pandas()
    )
    holdout = requests[requests.held_out & requests.reply_station.notna()]
    assert (holdout.predicted_station == holdout.reply_station).mean() >= 0.6
    assert set(requests.predicted_station) <= set(
        requests[~requests.held_out].reply_station.dropna()
    )


def test_learned_place_names_are_case_insensitive(spark):
    # Synthetic request texts.
    examples = [("rain near Alderton", "KAAA")] * 9 + [
        ("rain near Elmwick", "KEEE")
    ] * 4
    examples += [(None, "KAAA"), ("rain", None)]
    model = request_station.train(
        spark.createDataFrame(examples, "query_text string, reply_station string")
    )
    requests = spark.createDataFrame(
        enumerate(["rain, ELMWICK or alderton", "nowhere", None]),
        "request_id bigint, query_text string",
    )
    predictions = sorted(request_station.predict_station(requests, model).collect())
    assert [row.predicted_station for row in predictions] == ["KEEE", "KAAA", "KAAA"]


def test_empty_training_data_yields_null_predictions(odd):
    empty_echo_model = echo_types.train(odd.rays, odd.sweeps, odd.echo_labels.limit(0))
    assert (
        echo_types.classify(odd.rays, odd.sweeps, empty_echo_model)
        .first()
        .predicted_type
        is None
    )
    gates = missing_zdr.select_rain_gates(odd.rays)
    assert (
        missing_zdr.add_zdr_estimate(gates, missing_zdr.train(gates.limit(0)))
        .first()
        .zdr_estimate
        is None
    )
    requests = request_station.label_requests(odd.text_requests)
    empty_station_model = request_station.train(requests.limit(0))
    assert (
        request_station.predict_station(requests, empty_station_model)
        .first()
        .predicted_station
        is None
    )
