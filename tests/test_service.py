import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vitalspark.config import FeatureConfig, ForestConfig
from vitalspark.operators.forest import params_frame
from vitalspark.plans import jobs
from vitalspark.plans.service import format_predictions, in_small_parts, score_single
from vitalspark.sources import model_store

NOW = datetime(2025, 1, 1, 12, 0, 0)
REQ = "request_id bigint, received_at timestamp, endpoint string, body string"


def _requests(spark, items):
    return spark.createDataFrame([(i + 1, NOW, e, b) for i, (e, b) in enumerate(items)], REQ)


def test_readings_without_a_time_are_dated_by_their_own_request(spark, tmp_path):
    # Made-up requests an hour apart.
    reading = {"patient_id": 1, "heart_rate": 76, "spo2": 97, "sbp": 120, "dbp": 80}
    bodies = [("/predict", json.dumps(reading)), ("/predict_batch", json.dumps({"vitals": [reading | {"timestamp": t} for t in (None, "", "2025-01-01T10:00:00")]}))]
    arrived = [NOW, NOW + timedelta(hours=1)]
    rows = [(2 * i + k, at, *body) for i, at in enumerate(arrived) for k, body in enumerate(bodies)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, REQ).write.parquet(f"{folder}/vital_requests.parquet")
    nodes, scaler, params = _flat_tables(spark)
    model_store.save_model_tables(nodes, scaler, params, folder, "v2")

    own = {(2 * i + k, p): at for i, at in enumerate(arrived) for k, p in ((0, 0), (1, 0), (1, 1))}
    own |= {(k, 2): datetime(2025, 1, 1, 10) for k in (1, 3)}
    text = {k: v.isoformat() for k, v in own.items()}
    read = lambda df: {(r["request_id"], r["position"]): r["timestamp"] for r in df.collect()}
    assert read(jobs.q_parse_messages(spark, folder)) == own
    assert read(jobs.q_score_batches(spark, folder)) == {k: v for k, v in text.items() if k[0] % 2}
    assert read(jobs.q_format_predictions(spark, folder)) == text
    for job in (jobs.q_score_readings, jobs.q_stream_score):
        assert read(job(spark, folder)) == {k: v for k, v in text.items() if k[0] % 2 == 0}


def _flat_tables(spark, score_leaf_rows=1):
    nodes = spark.createDataFrame(
        [("v2", 0, 1, 0, None, None, score_leaf_rows)],
        "model_version string, tree_id int, node_id int, depth int, feature int, split double, n_rows int",
    )
    scaler = spark.createDataFrame(
        [("v2", i, name, 0.0, 1.0) for i, name in enumerate(FeatureConfig().names())], "model_version string, position int, feature string, mean double, scale double"
    )
    params = params_frame(spark, "v2", 60, 0.05, -0.9, ForestConfig(n_trees=1), 256, 30)
    return nodes, scaler, params


def _flat_model(spark):
    return model_store.load_model(*_flat_tables(spark), "v2")


@pytest.mark.parametrize(
    "vitals,confidence,alert,level_ok",
    [
        ((75.0, 98.0, 120.0, 80.0, 0.5), 1.0, False, {"LOW"}),
        ((150.0, 85.0, 85.0, 55.0, 2.5), 0.8, True, {"MODERATE", "HIGH"}),
    ],
)
def test_single_readings(spark, vitals, confidence, alert, level_ok):
    hr, spo2, sbp, dbp, motion = vitals
    df = spark.createDataFrame(
        [(1, 0, 101, NOW, hr, spo2, sbp, dbp, motion)],
        "request_id bigint, position int, patient_id bigint, timestamp timestamp, heart_rate double, spo2 double, sbp double, dbp double, motion_vibration double",
    )
    out = format_predictions(score_single(df, _flat_model(spark))).first()
    assert out.confidence == confidence and out.should_alert is alert and out.risk_level in level_ok
    assert out.timestamp == "2025-01-01T12:00:00"
    if alert:
        assert out.alert_reason.split("; ") == [
            "Severe tachycardia (HR > 140)",
            "Critical hypoxia (SpO2 < 90%)",
            "Hypotension (SBP < 90)",
            "Shock index > 1.0",
            "Critical MAP < 70",
        ]
    else:
        assert out.alert_reason is None


def test_prediction_records_are_saved_compressed(spark, tmp_path):
    # A made-up request.
    body = json.dumps({"patient_id": 1, "heart_rate": 76, "spo2": 97, "sbp": 120, "dbp": 80})
    folder, out = str(tmp_path), tmp_path / "records"
    _requests(spark, [("/predict", body)]).write.parquet(f"{folder}/vital_requests.parquet")
    model_store.save_model_tables(*_flat_tables(spark), folder, "v2")
    assert jobs.q_format_predictions(spark, folder, out=str(out)).count() == 1
    files = list(out.glob("part-*"))
    assert files and all(f.name.endswith(".json.gz") for f in files)


def test_parts_of_batch_scoring_stay_small_and_keep_requests_whole(spark):
    rows = spark.range(4000).selectExpr("id div 10 AS request_id", "1L AS patient_id", "id % 10 AS position")
    parts = in_small_parts(rows, readings=100).withColumn("part", F.spark_partition_id())
    assert parts.rdd.getNumPartitions() == 41
    assert parts.groupBy("request_id").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0
    assert parts.groupBy("part").count().agg(F.max("count")).first()[0] < 400
