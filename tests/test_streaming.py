import json
import tempfile
from dataclasses import replace
from datetime import datetime, timedelta

import pandas as pd

from vitalspark import session
from vitalspark.config import FeatureConfig, ForestConfig
from vitalspark.operators.forest import params_frame
from vitalspark.plans import jobs
from vitalspark.plans.service import score_batch_requests
from vitalspark.sources import model_store

T = datetime(2025, 1, 1, 8, 0, 0)
REQ = "request_id bigint, received_at timestamp, endpoint string, body string"


def _model(spark):
    nodes = spark.createDataFrame(
        [("v2", 0, 1, 0, 0, 80.0, 10), ("v2", 0, 2, 1, None, None, 9), ("v2", 0, 3, 1, None, None, 1)],
        "model_version string, tree_id int, node_id int, depth int, feature int, split double, n_rows int",
    )
    scaler = spark.createDataFrame(
        [("v2", i, f"f{i}", 0.0, 1.0) for i in range(20)], "model_version string, position int, feature string, mean double, scale double"
    )
    params = params_frame(spark, "v2", 60, 0.05, -0.7, ForestConfig(n_trees=1), 10, 30)
    return model_store.load_model(nodes, scaler, params, "v2")


def _reading(pid, i, hr):
    # Made-up readings of one monitored patient.
    return {"patient_id": pid, "timestamp": (T + timedelta(seconds=i)).isoformat(), "heart_rate": hr, "spo2": 97.0, "sbp": 120.0, "dbp": 80.0}


def _write_requests(spark, folder, groups, first_id=1):
    rid = first_id - 1
    for n, group in enumerate(groups):
        rows = []
        for endpoint, body in group:
            rid += 1
            rows.append((rid, T, endpoint, json.dumps(body)))
        spark.createDataFrame(rows, REQ).coalesce(1).write.parquet(f"{folder}/part{n:03d}")


def _requests(pid_hrs):
    out = []
    for i, hr in enumerate(pid_hrs):
        out.append(("/predict", _reading(7, i, hr)))
    # A batch that resends the last three readings and adds two new ones.
    out.append(("/predict_batch", {"vitals": [_reading(7, i, pid_hrs[i]) for i in range(len(pid_hrs) - 3, len(pid_hrs))] + [_reading(7, len(pid_hrs), 150.0), _reading(7, len(pid_hrs) + 1, 155.0)]}))
    return out


class _State:
    """One patient's state between micro-batches."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, ms):
        pass


def test_streams_read_a_table_of_several_files(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("forest_nodes", "forest_scaler", "forest_params"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    requests = spark.read.parquet(f"{data_root}/sf0.001/vital_requests.parquet")
    requests.repartitionByRange(3, "request_id").write.parquet(f"{root}/vital_requests.parquet")
    key = ["request_id", "position"]
    want = jobs.q_score_readings(spark, root).select(*key).collect()
    assert sorted(jobs.q_stream_score(spark, root).select(*key).collect()) == sorted(want)


def test_batch_scoring_saves_only_the_parsed_requests(spark):
    requests = spark.createDataFrame([(1, T, "/predict_batch", json.dumps({"vitals": [_reading(7, i, 80.0) for i in range(3)]}))], REQ)
    model = replace(_model(spark), feature_names=tuple(FeatureConfig().names()))
    saved = []
    token = session._stages.set(saved)
    try:
        assert score_batch_requests(requests, model)[0].count() == 3
    finally:
        session._stages.reset(token)
    assert len(saved) == 1
