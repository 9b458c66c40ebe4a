import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.config import ForestConfig
from vitalspark.operators.forest import add_scores, fit_forest, params_frame, score_column
from vitalspark.sources import model_store


def _tables(spark, nodes, n_features=2, threshold=-0.5, sample_size=4):
    nodes_df = spark.createDataFrame(
        [("t", *n) for n in nodes],
        "model_version string, tree_id int, node_id int, depth int, feature int, split double, n_rows int",
    )
    scaler = spark.createDataFrame(
        [("t", i, f"f{i}", 0.0, 1.0) for i in range(n_features)],
        "model_version string, position int, feature string, mean double, scale double",
    )
    params = params_frame(spark, "t", 60, 0.1, threshold, ForestConfig(n_trees=1), sample_size, None)
    return nodes_df, scaler, params


def test_hand_built_tree_scores(spark):
    # Root splits feature 0 at 0.5; the left leaf holds 1 row, the right leaf 3.
    nodes = [(0, 1, 0, 0, 0.5, 4), (0, 2, 1, None, None, 1), (0, 3, 1, None, None, 3)]
    m = model_store.load_model(*_tables(spark, nodes), "t")
    df = spark.createDataFrame([([0.0, 9.0],), ([1.0, 9.0],)], "features array<double>")
    got = [r[0] for r in df.select(score_column(m)).collect()]
    c4 = 2 * (math.log(3) + 0.5772156649) - 2 * 3 / 4
    c3 = 2 * (math.log(2) + 0.5772156649) - 2 * 2 / 3
    assert got[0] == pytest.approx(-(2 ** (-1.0 / c4)))
    assert got[1] == pytest.approx(-(2 ** (-(1.0 + c3) / c4)))
    flagged = add_scores(df, m).select("is_anomaly", "anomaly_prediction").collect()
    assert [r.anomaly_prediction for r in flagged] == [-1 if s < -0.5 else 1 for s in got]


def test_unfitted_version_fails(spark):
    nodes, scaler, params = _tables(spark, [(0, 1, 0, None, None, 1)])
    with pytest.raises(ValueError):
        model_store.load_model(nodes, scaler, params, "other")
    with pytest.raises(ValueError):
        model_store.save_model_tables(nodes, scaler, params, "/nonexistent/never-written", "other")


def test_fit_isolates_planted_outliers(spark, tmp_path):
    rng = random.Random(5)
    rows = [(1, i, [rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)]) for i in range(2000)]
    rows += [(2, i, [8.0 + i, -8.0, 8.0]) for i in range(5)]
    train = spark.createDataFrame(rows, "patient_id bigint, seq bigint, x array<double>")
    cfg = ForestConfig(n_trees=30, sample_size=128)
    nodes = fit_forest(train, train.count(), cfg)
    node_rows = nodes.collect()
    roots = [r for r in node_rows if r.node_id == 1]
    assert len(roots) == 30 and all(r.n_rows == 128 for r in roots)
    by_tree = {}
    for r in node_rows:
        by_tree.setdefault(r.tree_id, {})[r.node_id] = r
    for tree in by_tree.values():
        for k, r in tree.items():
            if r.feature is not None:
                assert tree[2 * k].n_rows + tree[2 * k + 1].n_rows == r.n_rows
    # The same seed and data give the same forest.
    again = {(r.tree_id, r.node_id, r.feature, r.split) for r in fit_forest(train, train.count(), cfg).collect()}
    assert again == {(r.tree_id, r.node_id, r.feature, r.split) for r in node_rows}

    v = F.lit("f").alias("model_version")
    nodes_df = nodes.select(v, "*")
    scaler = spark.createDataFrame([("f", i, f"x{i}", 0.0, 1.0) for i in range(3)], "model_version string, position int, feature string, mean double, scale double")
    params = params_frame(spark, "f", 60, 0.1, -0.6, cfg, 128, None)
    m = model_store.load_model(nodes_df, scaler, params, "f")
    scored = train.withColumn("features", F.col("x")).withColumn("s", score_column(m))
    worst = [r.patient_id for r in scored.orderBy("s").limit(5).collect()]
    assert worst == [2] * 5

    model_store.save_model_tables(nodes_df, scaler, params, str(tmp_path), "f")
    back = model_store.load_model(*model_store.read_model_tables(spark, str(tmp_path)), "f")
    assert np.array_equal(back.split, m.split) and np.array_equal(back.leaf_path, m.leaf_path)


def test_a_filter_on_flags_scores_each_row_once(spark, capsys):
    nodes = [(0, 1, 0, 0, 0.5, 4), (0, 2, 1, None, None, 1), (0, 3, 1, None, None, 3)]
    m = model_store.load_model(*_tables(spark, nodes), "t")
    df = spark.createDataFrame([([0.0, 9.0],), ([1.0, 9.0],)], "features array<double>")
    add_scores(df, m).where("is_anomaly").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_a_node_without_a_feature_ends_the_walk(spark):
    # The left child has lost its feature, but the nodes below it are still there.
    nodes = [(0, 1, 0, 0, 0.5, 4), (0, 2, 1, None, 0.2, 3), (0, 3, 1, None, None, 1), (0, 4, 2, 0, 0.1, 2), (0, 5, 2, None, None, 1), (0, 8, 3, None, None, 1), (0, 9, 3, None, None, 1)]
    whole = model_store.load_model(*_tables(spark, nodes), "t")
    cut = model_store.load_model(*_tables(spark, nodes[:3]), "t")
    df = spark.createDataFrame([([0.0, 9.0],), ([1.0, 9.0],)], "features array<double>")
    assert df.select(score_column(whole)).collect() == df.select(score_column(cut)).collect()
