"""Jobs and reports on small tables and on the smallest data folder."""

import numpy as np
import pytest
from conftest import series

from vitalspark.config import ForestConfig
from vitalspark.operators import reports
from vitalspark.operators.forest import fit_forest
from vitalspark.plans import jobs
from vitalspark.sources.readings import write_stage


def test_explanations_hold_all_six_signals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    key = ["patient_id", "seq", "signal"]
    got = {tuple(r[k] for k in key): r["abnormality"] for r in jobs.q_explain_predictions(spark, folder).collect()}
    want = {tuple(r[k] for k in key): r["abnormality"] for r in jobs.q_abnormality_grid(spark, folder).collect()}
    assert got == want
    for signal in ("shock_index", "map"):
        assert any(v for (_, _, s), v in got.items() if s == signal)


def test_channels_without_values_are_described(spark):
    df = series(spark, hr=[80.0, None, 90.0], spo2=[float("nan"), None, None])
    got = {r["channel"]: r for r in reports.describe_by_scenario(df).collect()}
    assert len(got) == 4
    assert (got["spo2"]["count"], got["spo2"]["p50"]) == (0, None)
    assert (got["heart_rate"]["count"], got["heart_rate"]["p50"]) == (2, 85.0)


def test_selected_patient_keeps_its_row_numbers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    one = jobs.q_select_patient(spark, folder).collect()
    patient = one[0]["patient_id"]
    every = jobs.q_number_series(spark, folder).where(f"patient_id = {patient}").collect()
    assert sorted((r["seq"], r["timestamp"]) for r in one) == sorted((r["seq"], r["timestamp"]) for r in every)


def test_forest_over_neighbouring_doubles(spark):
    # No double lies between the two values, so nothing can be split.
    rows = [(1, i, [1.0 if i % 2 else float(np.nextafter(1.0, 2.0))]) for i in range(8)]
    training = spark.createDataFrame(rows, "patient_id long, seq long, x array<double>")
    nodes = fit_forest(training, 8, ForestConfig(n_trees=3, sample_size=8)).collect()
    assert len(nodes) == 3 and all(r["split"] is None for r in nodes)


def test_own_model_csv_readings_and_saved_scores(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    jobs.q_fit_forest(spark, folder, out=f"{tmp_path}/model")
    write_stage(jobs.readings(spark, folder), f"{tmp_path}/vitals.csv", "csv")
    own = {"version": "fitted", "model_dir": f"{tmp_path}/model"}
    want = jobs.q_score_with_model(spark, folder, out=f"{tmp_path}/scored", **own)
    got = jobs.q_score_with_model(spark, "no-such-folder", source=f"{tmp_path}/vitals.csv", **own)
    assert want.count() == got.count() > 0
    key = ["patient_id", "seq", "anomaly_score"]
    assert got.select(*key).exceptAll(want.select(*key)).isEmpty()
    # Saved scores are evaluated without the folder they came from.
    metrics = jobs.q_evaluate_model(spark, "no-such-folder", scored_table=f"{tmp_path}/scored").first()
    assert 0 < metrics["recall"] <= 1
    assert jobs.q_explain_predictions(spark, "no-such-folder", scored_table=f"{tmp_path}/scored").count() > 0


def test_audit_of_cleaned_readings(spark, tmp_path):
    # One patient with a missing and an impossible value, one without any diastolic pressure.
    hr = [80.0] * 10 + [300.0] + [80.0] * 9
    one = series(spark, hr=hr, spo2=[97.0] * 5 + [None] + [97.0] * 14)
    two = series(spark, dbp=[None] * 20, patient=2)
    one.unionByName(two).write.parquet(f"{tmp_path}/vitals.parquet")
    got = jobs.q_verify_cleaning(spark, str(tmp_path), out=f"{tmp_path}/audit").collect()
    # Every reading of the second patient is flagged, so nothing is left to repair it from.
    assert {tuple(r) for r in got} == {(c, 20, 50.0, 0) for c in ("heart_rate", "spo2", "sbp", "dbp")}
    rate = spark.read.parquet(f"{tmp_path}/audit/artifact_rate").first()
    # The gap, the jump and the way back.
    assert tuple(rate) == (23, pytest.approx(57.5))
    kept = {r["patient_id"]: (r["artifact_count"], r["warning"]) for r in spark.read.parquet(f"{tmp_path}/audit/signal_preservation").collect()}
    assert kept == {1: (3, True), 2: (20, False)}
