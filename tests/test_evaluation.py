from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import T0, column, series
from vitalspark.config import SeriesSpec
from vitalspark.operators import evaluation
from vitalspark.plans.series import number_series


def test_ground_truth_vectors(spark):
    det = series(spark, hr=[80.0] * 12, patient=1, scenario="deterioration_shock")
    acute = series(spark, hr=[80.0] * 5, patient=2, scenario="acute_cardiac", event=2.5)
    normal = series(spark, hr=[80.0] * 3, patient=3)
    df = number_series(det.unionByName(acute).unionByName(normal), SeriesSpec(chunk_rows=4))
    out = evaluation.ground_truth(df, SeriesSpec(chunk_rows=4))
    assert column(out, "ground_truth", 1) == [0, 0] + [1] * 10
    assert column(out, "ground_truth", 2) == [0, 0, 0, 1, 1]
    assert column(out, "ground_truth", 3) == [0, 0, 0]


def test_metrics_vector(spark):
    rows = [(1, True), (1, True), (1, False), (0, True), (0, False)]
    df = spark.createDataFrame(rows, "ground_truth int, is_anomaly boolean")
    m = evaluation.classification_metrics(df).first()
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3)
    assert m.f1_score == pytest.approx(2 / 3) and m.false_positive_rate == 0.5
    assert m.true_positives + m.true_negatives + m.false_positives + m.false_negatives == m.total_samples == 5
    cm = {(r.ground_truth, r.predicted): r["count"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, False): 1, (0, True): 1, (1, False): 1, (1, True): 2}


def test_single_class_metrics(spark):
    df = spark.createDataFrame([(0, False), (0, False)], "ground_truth int, is_anomaly boolean").withColumn(
        "scenario", F.lit("normal_transport")
    )
    m = evaluation.classification_metrics(df).first()
    assert m.precision == 0.0 and m.recall == 0.0 and m.specificity == 1.0
    s = evaluation.metrics_by_scenario(df).first()
    assert s.recall is None and s.precision == 0.0


@pytest.mark.parametrize(
    "flag_row,latency,status",
    [
        (1, -2.0, "EARLY - Alert 2s before event"),
        (3, 0.0, "IMMEDIATE - Alert at event start"),
        (5, 2.0, "DELAYED - Alert 2s after event"),
        (None, None, "MISSED - No alert triggered"),
    ],
)
def test_latency_vectors(spark, flag_row, latency, status):
    rows = [
        (T0 + timedelta(seconds=i), 1, i, "acute_cardiac", 1 if i >= 3 else 0, i == flag_row) for i in range(8)
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id bigint, seq bigint, scenario string, ground_truth int, is_anomaly boolean")
    r = evaluation.alert_latency(df).first()
    assert r.latency_seconds == latency and r.status == status
