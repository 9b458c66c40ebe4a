"""Explanations, episodes, rhythm and alarm settings on hand-made series."""

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from conftest import T0, column, series

from vitalspark.config import ForestConfig, SeriesSpec
from vitalspark.operators import attribution
from vitalspark.operators.attribution import explain_scores
from vitalspark.operators.episodes import alert_episodes
from vitalspark.operators.forest import params_frame, score_column
from vitalspark.operators.rhythm import heart_rate_variability
from vitalspark.plans.series import number_series
from vitalspark.sources.model_store import average_path, load_model

SMALL = SeriesSpec(chunk_rows=64)


@pytest.fixture(scope="module")
def forest(spark):
    """Two trees over five features; the first splits twice on feature 0, feature 4 is unused."""
    nodes = [
        (0, 1, 0, 0, 0.0, 10), (0, 2, 1, 1, 1.0, 7), (0, 3, 1, 0, 2.0, 3), (0, 4, 2, None, None, 5),
        (0, 5, 2, 2, 0.5, 2), (0, 6, 2, None, None, 1), (0, 7, 2, None, None, 2), (0, 10, 3, None, None, 1), (0, 11, 3, None, None, 1),
        (1, 1, 0, 3, -1.0, 10), (1, 2, 1, None, None, 1), (1, 3, 1, 0, 1.0, 9), (1, 6, 2, None, None, 8), (1, 7, 2, None, None, 1),
    ]
    nodes = spark.createDataFrame([("v", *n) for n in nodes], "model_version string, tree_id int, node_id int, depth int, feature int, split double, n_rows int")
    scaler = spark.createDataFrame([("v", i, f"f{i}", 1.0, 2.0) for i in range(5)], "model_version string, position int, feature string, mean double, scale double")
    params = params_frame(spark, "v", 60, 0.05, -0.5, ForestConfig(n_trees=2), 10, None)
    return load_model(nodes, scaler, params, "v")


def length(model, x, followed):
    """Mean path length, going down both branches of features not ``followed``."""

    def below(t, node):
        f = model.feature[t, node]
        if f < 0:
            return model.leaf_path[t, node]
        left, right = below(t, 2 * node), below(t, 2 * node + 1)
        if f in followed:
            return left if x[f] <= model.split[t, node] else right
        a, b = model.rows[t, 2 * node], model.rows[t, 2 * node + 1]
        return (a * left + b * right) / (a + b)

    return sum(below(t, 1) for t in range(model.n_trees)) / model.n_trees


def test_contributions_are_shapley_values(spark, forest):
    rows = [[1.0, 1.0, 1.0, 1.0, 1.0], [9.0, 0.0, 3.0, -5.0, 7.0], [0.0, 9.0, 9.0, 9.0, 9.0], [4.0, 2.0, 1.5, -1.0, 0.0]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "id int, features array<double>")
    got = explain_scores(df.withColumn("score", score_column(forest)), forest).collect()
    assert len(got) == len(rows)
    for r in got:
        x = (np.array(rows[r["id"]]) - 1) / 2
        want = []
        for f in range(5):
            others = [g for g in range(5) if g != f]
            weight = lambda s: math.factorial(len(s)) * math.factorial(4 - len(s)) / math.factorial(5)
            want.append(sum(weight(s) * (length(forest, x, {*s, f}) - length(forest, x, s)) for k in range(5) for s in combinations(others, k)))
        assert r["contributions"] == pytest.approx(want, abs=1e-12)
        assert r["contributions"][4] == 0
        assert r["base_length"] == pytest.approx(length(forest, x, ()))
        assert r["path_length"] == pytest.approx(r["base_length"] + sum(r["contributions"]))
        assert r["score"] == pytest.approx(-(2 ** (-r["path_length"] / average_path(10))))
        assert r["main_feature"] == f"f{int(np.argmin(r['contributions']))}"


def test_variability_of_usable_heart_rates(spark):
    short = number_series(series(spark, hr=[80.0, 90.0, None, 80.0]))
    assert column(heart_rate_variability(short), "hr_variability") == [None, 10, 10, 10]
    rates = [None if i % 7 == 3 else 300.0 if i % 11 == 5 else 60.0 + (i * i) % 23 for i in range(400)]
    want = []
    for i in range(400):
        seen = [r for r in rates[max(0, i - 59) : i + 1] if r is not None and 40 <= r <= 200]
        steps = [(b - a) ** 2 for a, b in zip(seen, seen[1:])]
        want.append(math.sqrt(sum(steps) / len(steps)) if steps else None)
    got = column(heart_rate_variability(number_series(series(spark, hr=rates)), spec=SMALL), "hr_variability")
    assert got == pytest.approx(want)


ALERTS = "patient_id bigint, seq bigint, timestamp timestamp, should_alert boolean, alert_reason string, risk_score double, risk_level string, ground_truth int"


def test_alerts_merge_into_episodes(spark):
    low, high = "Hypotension (SBP < 90)", "Severe tachycardia (HR > 140)"
    # (seconds, alert, reason, risk, truth); a row without an alert ends nothing.
    rows = [(0, True, low, 7.0, 0), (10, False, None, 9.0, 1), (30, True, f"{high}; {low}", 8.5, 0), (60.5, True, None, 6.5, 1), (60.5, True, None, 6.5, 1), (91, True, None, 6.5, 0)]
    level = lambda risk: "CRITICAL" if risk > 8 else "HIGH"
    table = [(1, i, T0 + timedelta(seconds=s), a, why, risk, level(risk), t) for i, (s, a, why, risk, t) in enumerate(rows)]
    # A long alarm, and a patient without any.
    table += [(2, i, T0 + timedelta(seconds=i), True, low, 7.0, "HIGH", 0) for i in range(300)] + [(3, 0, T0, False, None, 1.0, "LOW", 0)]
    got = {(r["patient_id"], r["episode"]): r for r in alert_episodes(spark.createDataFrame(table, ALERTS), spec=SMALL).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, 3), (2, 1)}
    assert [got[1, k]["alert_count"] for k in (1, 2, 3)] == [2, 2, 1]
    assert (got[1, 1]["duration_seconds"], got[1, 1]["peak_risk"], got[1, 1]["peak_level"]) == (30.0, 8.5, "CRITICAL")
    assert got[1, 1]["reasons"] == f"{high}; {low}" and got[1, 2]["reasons"] is None
    assert [got[1, k]["false_alarm"] for k in (1, 2, 3)] == [True, False, True]
    assert (got[2, 1]["alert_count"], got[2, 1]["duration_seconds"]) == (300, 299.0)


def test_long_paths_are_explained_without_a_list_of_cases(spark, forest, monkeypatch):
    df = spark.createDataFrame([([9.0, 0.0, 3.0, -5.0, 7.0],), ([4.0, 2.0, 1.5, -1.0, 0.0],)], "features array<double>")
    listed = explain_scores(df, forest).collect()
    monkeypatch.setattr(attribution, "LISTED", 0)
    for a, b in zip(listed, explain_scores(df, forest).collect(), strict=True):
        assert a["contributions"] == pytest.approx(b["contributions"], abs=1e-12)
