"""Scores and reports whose rules are tables of thresholds, against plain Python."""

from datetime import timedelta
from itertools import product

import pytest
from conftest import T0

from vitalspark.config import FeatureConfig
from vitalspark.operators import explain, reports
from vitalspark.operators.evaluation import failure_cases
from vitalspark.operators.features import derived_indices, impute_features, prefer_cleaned, threshold_anomalies
from vitalspark.operators.forest import fit_scaler
from vitalspark.operators.risk import combination_score, risk_columns, trend_score, vital_severity
from vitalspark.sources.readings import read_patients, write_by_patient

CLEANED = "patient_id bigint, seq bigint, timestamp timestamp, scenario string, heart_rate double, heart_rate_cleaned double, spo2_cleaned double, sbp_cleaned double, dbp_cleaned double, artifact_any boolean"


def first(value, *rules):
    """Points of the first rule that holds; nothing holds for a missing value."""
    for sign, limit, points in rules:
        if value is not None and (value > limit if sign == ">" else value < limit):
            return points
    return 0


def expected(hr, spo2, sbp, dbp, slopes, score):
    """All scores of one reading."""
    shock = hr / sbp if hr is not None and sbp else None
    pressure = (sbp + 2 * dbp) / 3 if None not in (sbp, dbp) else None
    above, below = (lambda v, x: v is not None and v > x), (lambda v, x: v is not None and v < x)
    severity = first(hr, (">", 140, 3), (">", 120, 2), (">", 100, 1), ("<", 40, 3), ("<", 50, 2)) + first(spo2, ("<", 85, 3), ("<", 90, 2), ("<", 94, 1))
    severity += first(sbp, ("<", 80, 3), ("<", 90, 2), (">", 200, 3), (">", 180, 2)) + first(pressure, ("<", 65, 3), ("<", 70, 2))
    trend = 2 * (above(hr, 100) and slopes[0] > 0.1) + 2 * (below(hr, 60) and slopes[0] < -0.1) + 3 * (slopes[1] < -0.05) + 3 * (slopes[2] < -0.2)
    groups = [above(hr, 120) or below(hr, 50), below(spo2, 94), below(sbp, 90) or above(sbp, 180), above(shock, 1), below(pressure, 70)]
    anomaly = min(10, max(0, 10 * (1 - (score + 0.5))))
    parts = [first(hr, (">", 140, 3), (">", 120, 2), (">", 100, 1), ("<", 50, 3)), first(spo2, ("<", 85, 3), ("<", 90, 2), ("<", 94, 1)), first(sbp, ("<", 80, 3), ("<", 90, 2), (">", 180, 2))]
    centres = [(hr, 80, 40), (spo2, 98, 10), (sbp, 120, 30), (dbp, 80, 20), (shock, 0.7, 0.3), (pressure, 90, 20)]
    return {
        "severity": min(10, severity),
        "trend": min(10, trend),
        "combination": min(10, 2.5 * sum(groups)),
        "risk_score": min(10, 0.4 * min(10, severity) + 0.3 * min(10, trend) + 0.2 * anomaly + 0.1 * min(10, 2.5 * sum(groups))),
        "statistical_anomaly": groups[0] or below(spo2, 90) or groups[2] or groups[3] or groups[4],
        "hr_contribution": parts[0],
        "spo2_contribution": parts[1],
        "bp_contribution": parts[2],
        "total_contribution": sum(parts),
        "simple_severity": 3 * (above(hr, 120) + below(spo2, 90) + below(sbp, 90)),
        **{f"ab_{s}": None if v is None else min(2, abs((v - c) / d)) for s, (v, c, d) in zip(explain.SIGNALS, centres, strict=True)},
    }


def test_scores_of_single_readings(spark):
    rates = [None, 39.0, 40.0, 49.0, 50.0, 59.0, 80.0, 100.0, 101.0, 120.0, 121.0, 141.0]
    oxygen, pressures = [None, 84.0, 85.0, 90.0, 94.0, 98.0], [(None, 80.0), (79.0, 60.0), (80.0, 62.0), (90.0, 60.0), (120.0, 80.0), (181.0, 90.0), (201.0, None)]
    slopes = [(0.0, 0.0, 0.0), (0.2, -0.06, -0.3), (-0.2, -0.05, -0.2)]
    cases = [(hr, o, *p, s, -0.4 - 0.05 * (i % 5)) for i, (hr, o, p, s) in enumerate(product(rates, oxygen, pressures, slopes))]
    rows = [(i, hr, o, sbp, dbp, *s, score) for i, (hr, o, sbp, dbp, s, score) in enumerate(cases)]
    df = derived_indices(spark.createDataFrame(rows, "id int, heart_rate double, spo2 double, sbp double, dbp double, heart_rate_slope double, spo2_slope double, sbp_slope double, anomaly_score double"))
    df = df.withColumns({"severity": vital_severity(), "trend": trend_score(), "combination": combination_score(df.columns)})
    df = explain.abnormality_scores(explain.simple_severity(explain.vital_contributions(threshold_anomalies(risk_columns(df)))), prefix="ab_")
    got = df.collect()
    assert len(got) == len(cases)
    for r in got:
        want = expected(*cases[r["id"]])
        assert {k: r[k] for k in want} == pytest.approx(want), cases[r["id"]]


@pytest.fixture(scope="module")
def cleaned(spark):
    # Patient 1 was repaired by 10 bpm on average, patient 2 not at all.
    rows = [(1, i, T0 + timedelta(seconds=i), "acute_cardiac", 70.0 + 20 * (i % 2), 90.0, None if i == 0 else 59.0, 260.0, 161.0, i % 2 == 0) for i in range(4)]
    rows += [(2, i, T0 + timedelta(seconds=60 * i), "normal_transport", 80.0, 80.0, 97.0, float("nan") if i else 120.0, None, False) for i in range(2)]
    return spark.createDataFrame(rows, CLEANED)


def test_reports_on_cleaned_readings(cleaned):
    by = lambda df, key: {r[key]: tuple(r)[1:] for r in df.collect()}
    assert by(reports.residual_nulls(cleaned), "channel") == {
        "heart_rate": (0, 0.0), "spo2": (1, pytest.approx(100 / 6)), "sbp": (1, pytest.approx(100 / 6)), "dbp": (2, pytest.approx(200 / 6))}
    # Only values beyond the bounds are invalid, and 260 is on one.
    found = reports.residual_invalid(cleaned.where("NOT isnan(sbp_cleaned)"))
    assert by(found, "channel") == {"heart_rate": (0,), "spo2": (3,), "sbp": (0,), "dbp": (4,)}
    assert by(reports.signal_preservation(cleaned), "patient_id") == {
        1: ("acute_cardiac", 2, 50.0, 80.0, 90.0, 10.0, True), 2: ("normal_transport", 0, 0.0, 80.0, 80.0, 0.0, False)}
    manifest = reports.dataset_manifest(cleaned).first()
    assert (manifest["first_timestamp"], manifest["last_timestamp"]) == (T0, T0 + timedelta(seconds=60))
    assert (manifest["num_patients"], manifest["total_records"]) == (2, 6)
    assert manifest["scenarios"] == {"acute_cardiac": 4, "normal_transport": 2}
    repaired = prefer_cleaned(cleaned.selectExpr("*", "99D AS spo2", "1D AS sbp", "1D AS dbp")).where("patient_id = 1").orderBy("seq").collect()
    assert [(r["heart_rate"], r["spo2"]) for r in repaired] == [(90.0, None)] + [(90.0, 59.0)] * 3


def test_patients_and_failures(spark):
    # (patient, seq, scenario, flag, truth, risk, level, confidence)
    rows = [(1, 0, "a", True, 0, 2.0, "LOW", 1.0), (1, 1, "b", True, 1, 9.0, "CRITICAL", 0.7), (1, 2, "b", False, 1, 7.0, "HIGH", 0.6), (1, 3, "b", True, 0, 7.0, "HIGH", 0.7)]
    rows += [(0, i, "a", True, 0, 8.5, "CRITICAL", 0.9) for i in range(5)] + [(2, 0, "a", False, 0, 1.0, "LOW", 1.0)]
    schema = "patient_id bigint, seq bigint, scenario string, is_anomaly boolean, ground_truth int, risk_score double, risk_level string, confidence double"
    df = spark.createDataFrame(rows, schema).selectExpr("*", f"timestamp'{T0}' + make_interval(0, 0, 0, 0, 0, 0, 2 * seq + patient_id) AS timestamp", "80D AS heart_rate", "97D AS spo2", "120D AS sbp")
    got = {r["patient_id"]: tuple(r)[1:] for r in reports.patient_risk_summary(df).collect()}
    assert got == {0: ("a", 100.0, 8.5, 8.5, 5), 1: ("a", 75.0, 6.25, 9.0, 1), 2: ("a", 0.0, 1.0, 1.0, 0)}
    cases = failure_cases(df, n=3).collect()
    assert [(r["kind"], r["total"], r["rank"], r["patient_id"]) for r in sorted(cases, key=lambda r: (r["kind"], r["rank"]))] == [
        ("false_negative", 1, 1, 1), *(("false_positive", 7, k, 0) for k in (1, 2, 3))]
    alerting = df.withColumn("simple_alert", explain.is_true(df["risk_level"].isin("HIGH", "CRITICAL") & (df["confidence"] > 0.6)))
    alerts = sorted((r["patient_id"], r["rank"], r["elapsed_sec"], r["label"]) for r in explain.first_alerts(alerting).collect())
    assert alerts == [(0, k, 2.0 * k - 2, "High risk detected...") for k in (1, 2, 3)] + [(1, 1, 2.0, "High risk detected..."), (1, 2, 6.0, "High risk detected...")]


def test_gaps_and_scaler(spark):
    names = FeatureConfig().names()
    series = [None, 2.0, None, 4.0]
    rows = [(1, i, *([v] + [None] * 18 + [float("inf")])) for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "patient_id bigint, seq bigint, " + ", ".join(f"{n} double" for n in names))
    fit, score = ({r["seq"]: r["features"] for r in impute_features(df, mode=m).collect()} for m in ("fit", "score"))
    assert [fit[i][0] for i in range(4)] == [score[i][0] for i in range(4)] == [2.0, 2.0, 2.0, 4.0]
    assert fit[0][1] is None and score[0][1:] == [0.0] * 19
    table = spark.createDataFrame([([1.0, 5.0, None],), ([3.0, 5.0, None],)], "features array<double>")
    assert [tuple(r) for r in fit_scaler(table, ["a", "b", "c"]).orderBy("position").collect()] == [(0, "a", 2.0, 1.0), (1, "b", 5.0, 1.0), (2, "c", None, 1.0)]


def test_one_folder_per_patient(spark, cleaned, tmp_path):
    write_by_patient(cleaned.select("patient_id", "seq"), str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").glob("patient_id=*")} == {"patient_id=1", "patient_id=2"}
    one = spark.read.parquet(str(tmp_path / "out" / "patient_id=2"))
    assert sorted(r["seq"] for r in one.collect()) == [0, 1]
    assert read_patients(spark, str(tmp_path / "out")).count() == 6
