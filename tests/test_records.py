"""Hospital records of hand-made scored readings."""

from datetime import timedelta

from conftest import T0

from vitalspark.plans.records import minute_records

SCORED = "patient_id bigint, timestamp timestamp, heart_rate double, spo2 double, sbp double, dbp double, artifact_any boolean, risk_score double, risk_level string, should_alert boolean, alert_reason string"


def test_minutes_hold_observed_vitals(spark):
    low, high = "Hypotension (SBP < 90)", "Severe tachycardia (HR > 140)"
    at = lambda s: T0 + timedelta(seconds=s)
    rows = [
        (1, at(0), 80.0, 97.0, 120.0, 80.0, False, 2.0, "LOW", False, None),
        (1, at(59.9), 90.0, 95.0, 110.0, 70.0, False, 7.0, "HIGH", True, low),
        (1, at(59.9), 99.0, 99.0, 99.0, 99.0, True, 8.5, "CRITICAL", True, f"{high}; {low}"),
        (1, at(60), 70.0, 90.0, 100.0, 60.0, True, 3.0, "LOW", False, None),
        (2, at(0), 60.0, 98.0, 130.0, 85.0, False, 1.0, "LOW", False, None),
    ]
    got = {(r["patient_id"], r["minute"]): tuple(r)[2:] for r in minute_records(spark.createDataFrame(rows, SCORED)).collect()}
    assert got == {
        (1, at(0)): (3, 2, 85.0, 96.0, 115.0, 75.0, 8.5, "CRITICAL", 2, f"{high}; {low}"),
        (1, at(60)): (1, 0, None, None, None, None, 3.0, "LOW", 0, None),
        (2, at(0)): (1, 1, 60.0, 98.0, 130.0, 85.0, 1.0, "LOW", 0, None),
    }
