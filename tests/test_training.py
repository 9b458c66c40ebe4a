"""Validation by folds, drift and recordings from requests on small tables."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from conftest import T0
from pyspark.sql import functions as F

from vitalspark.plans import exports, jobs, training
from vitalspark.sources.model_store import ForestModel, load_models, read_model_tables

READINGS = "timestamp timestamp, patient_id bigint, heart_rate double, spo2 double, sbp double, dbp double, motion_vibration double, scenario string, event_time_sec double"


def recording(patient, scenario, n, offset=0.0, seed=0):
    """Made-up vitals around usual values, ``offset`` away in heart rate."""
    draw = np.random.default_rng([patient, seed])
    noise = draw.normal(0, 1, (n, 4))
    return [
        (T0 + timedelta(seconds=i), patient, 75 + offset + a, 97 + b / 4, 120 + c, 80 + d, 0.5, scenario, None)
        for i, (a, b, c, d) in enumerate(noise.tolist())
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vitals"))
    rows = recording(0, "normal_transport", 150) + recording(1, "normal_transport", 120) + recording(3, "normal_transport", 140)
    rows += recording(2, "acute_cardiac", 90, 60.0) + recording(5, "deterioration_shock", 60, 50.0)
    spark.createDataFrame(rows, READINGS).write.parquet(f"{path}/vitals.parquet")
    return path


def test_folds_never_score_their_training_patients(spark, folder, tmp_path):
    out = str(tmp_path / "folds")
    got = {r["fold"]: r for r in training.q_cross_validate_model(spark, folder, folds=3, out=out).collect()}
    # Patients 0 and 3 are fold 0, patient 1 fold 1, patients 2 and 5 fold 2.
    assert {k: (r["train_rows"], r["test_patients"], r["test_rows"], r["positives"]) for k, r in got.items()} == {
        0: (120, 2, 290, 0), 1: (290, 1, 120, 0), 2: (410, 2, 150, 140)}
    for r in got.values():
        assert r["true_positives"] + r["false_negatives"] == r["positives"]
        assert sum(r[k] for k in ("true_positives", "true_negatives", "false_positives", "false_negatives")) == r["test_rows"]
    assert got[2]["recall"] > 0.9
    models = load_models(*read_model_tables(spark, f"{out}/models"), ["fold_0", "fold_1", "fold_2"])
    assert [m.n_trees for m in models.values()] == [100] * 3
    # The root's training rows: all 120 of patient 1, else a sample of 256.
    assert [set(m.rows[:, 1]) for m in models.values()] == [{120}, {256}, {256}]
    want = spark.read.parquet(f"{folder}/vitals.parquet").where("patient_id = 1 AND heart_rate IS NOT NULL").agg(F.avg("heart_rate")).first()[0]
    assert models["fold_0"].mean[0] == pytest.approx(want, abs=0.5)
    again = training.q_cross_validate_model(spark, folder, folds=3)
    assert sorted(again.collect()) == sorted(got.values())


def test_fold_without_training_rows(spark, folder):
    got = {r["fold"]: r for r in training.q_cross_validate_model(spark, folder, folds=1).collect()}
    assert (got[0]["train_rows"], got[0]["test_rows"], got[0]["positives"], got[0]["recall"], got[0]["true_negatives"]) == (0, 560, 140, None, None)


def test_drift_in_units_of_the_trained_scale(spark):
    zeros = np.zeros((1, 2))
    model = ForestModel("v", zeros, zeros, zeros, zeros, np.array([78.0, 1.0]), np.array([5.0, 1.0]), ("rate", "other"), 0.0, 1, 60, 0.05, None, 1)
    rows = [(datetime(2025, 1, 31, 23), "a", [80.0, None]), (datetime(2025, 1, 1), "a", [86.0, None]), (datetime(2025, 2, 1), "a", [78.0, 3.0])]
    got = training.feature_drift(spark.createDataFrame(rows, "timestamp timestamp, scenario string, features array<double>"), model)
    assert {(r["month"], r["feature"]): tuple(r)[3:] for r in got.collect()} == {
        (date(2025, 1, 1), "rate"): (2, 1.0, 0.6),
        (date(2025, 1, 1), "other"): (0, None, None),
        (date(2025, 2, 1), "rate"): (1, 0.0, 0.0),
        (date(2025, 2, 1), "other"): (1, 2.0, 0.0),
    }


def test_recordings_hold_each_reading_once(spark, tmp_path):
    # Made-up requests: resent readings, a retry, readings without a time and broken ones.
    at = lambda s: datetime(2025, 1, 1, 12) + timedelta(seconds=s)
    first = {"patient_id": 1, "timestamp": "2025-01-01T11:59:00", "heart_rate": 76, "spo2": 97, "sbp": 120, "dbp": 80}
    same = first | {"timestamp": "2025-01-01 11:59:00.000Z", "heart_rate": "76.0", "motion_vibration": 0.5}
    other = first | {"heart_rate": 77}
    undated = {k: v for k, v in first.items() if k != "timestamp"}
    batch = lambda *r: ("/predict_batch", json.dumps({"vitals": r}))
    bodies = [batch(first, other), batch(same, undated), batch(same, undated), ("/predict", json.dumps(undated)), ("/predict", json.dumps(undated)), ("/predict", json.dumps(first | {"spo2": 900})), ("/predict", "{")]
    rows = [(i, at(-i), *b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, "request_id bigint, received_at timestamp, endpoint string, body string").write.parquet(f"{tmp_path}/vital_requests.parquet")
    got = training.q_recordings_from_requests(spark, str(tmp_path), out=f"{tmp_path}/out").collect()
    found = {(r["timestamp"], r["heart_rate"]): (r["first_received_at"], r["times_received"]) for r in got}
    taken = datetime(2025, 1, 1, 11, 59)
    assert found == {(taken, 76.0): (at(-2), 3), (taken, 77.0): (at(0), 1), (at(-3), 76.0): (at(-3), 1), (at(-4), 76.0): (at(-4), 1)}
    aside = spark.read.parquet(f"{tmp_path}/out/set_aside").collect()
    assert sorted((r["request_id"], r["position"]) for r in aside) == [(1, 1), (2, 1), (5, 0)]
    parsed = jobs.q_parse_messages(spark, str(tmp_path)).count()
    assert parsed == sum(n for _, n in found.values()) + len(aside)
    assert jobs.readings(spark, f"{tmp_path}/out").count() == len(got)
    assert spark.read.parquet(f"{tmp_path}/out/broken").count() == 1


def test_exports_are_scored_like_readings(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    got = exports.q_score_exports(spark, folder, out=f"{tmp_path}/one")
    parsed = jobs.q_ingest_exports(spark, folder)
    assert got.count() == parsed.count() > 0
    # Files in another order, with other names and line ends, give the same scores.
    name = F.concat(F.lit("z"), F.reverse("path"))
    lines.select(name.alias("path"), "line_no", F.concat(F.regexp_replace("text", "\r+$", ""), F.lit("\r")).alias("text")).write.parquet(f"{tmp_path}/export_lines.parquet")
    again = exports.q_score_exports(spark, str(tmp_path), model_dir=folder)
    values = ["patient_id", "timestamp", "heart_rate", "risk_score", "is_anomaly", "should_alert", "alert_reason"]
    assert again.select(*values).exceptAll(got.select(*values)).isEmpty()
    # The same readings from a table give the same result.
    parsed.select(*jobs.READING_COLUMNS).write.parquet(f"{tmp_path}/vitals.parquet")
    table = jobs.q_score_with_model(spark, folder, source=f"{tmp_path}/vitals.parquet")
    shared = ["patient_id", "timestamp", "heart_rate", "anomaly_score", "is_anomaly", "risk_score", "confidence"]
    assert table.select(*shared).exceptAll(got.select(*shared)).isEmpty()
