import json
from datetime import datetime, timedelta

import pytest
from test_service import REQ, _flat_tables
from vitalspark.plans.training import compare_retrained
from vitalspark.sources import model_store

NOON = datetime(2025, 1, 1, 12)


def reading(patient, seconds=None, **values):
    """A made-up reading, taken some seconds after noon."""
    taken = {} if seconds is None else {"timestamp": (NOON + timedelta(seconds=seconds)).isoformat()}
    return {"patient_id": patient, "heart_rate": 76, "spo2": 97, "sbp": 120, "dbp": 80} | taken | values


def batch(*readings):
    return "/predict_batch", json.dumps({"vitals": readings})


def folder_with(spark, path, requests):
    """``requests`` are (seconds after noon, endpoint, body)."""
    rows = [(i, NOON + timedelta(seconds=s), endpoint, body) for i, (s, endpoint, body) in enumerate(requests)]
    spark.createDataFrame(rows, REQ).write.parquet(f"{path}/vital_requests.parquet")
    model_store.save_model_tables(*_flat_tables(spark), path, "v2")
    return rows


def test_retrained_model_is_recommended_unless_it_misses_more(spark):
    served = model_store.load_model(*_flat_tables(spark), "v2")
    table = lambda found: spark.createDataFrame([(1, True, i < found) for i in range(100)] + [(0, True, False)], "ground_truth int, served boolean, retrained boolean")
    both = {"served": served, "retrained": served}
    read = lambda df: {r["model"]: r for r in df.collect()}
    good = read(compare_retrained(table(99), both, 7))
    assert good["retrained"]["recommended"] and not good["served"]["recommended"]
    assert (good["served"]["training_rows"], good["retrained"]["training_rows"]) == (None, 7)
    assert (good["served"]["false_positives"], good["retrained"]["recall"], good["served"]["recall"]) == (1, 0.99, 1.0)
    assert read(compare_retrained(table(97), both, 7))["served"]["recommended"]
    alone = read(compare_retrained(table(0).drop("retrained"), {"served": served}, 0))
    assert alone["served"]["recommended"] and not alone["retrained"]["recommended"]
    assert tuple(alone["retrained"])[1:7] == (0, None, None, None, None, None)
