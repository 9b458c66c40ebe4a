"""Fitted isolation-forest models stored as three tables.

``nodes``  (model_version, tree_id, node_id, depth, feature, split, n_rows):
node 1 is a root, the children of k are 2k and 2k+1, a leaf has NULL
feature and split.  ``scaler`` (model_version, position, feature, mean,
scale) and ``params`` (model_version, window_size, contamination, threshold,
n_trees, sample_size, seed, smoothing_window, trained_at).

A model is a few tens of thousands of nodes, so it is the one thing that is
collected to the driver and shipped to executors with the scoring function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest node table accepted for one version by default: 100 trees of depth 8 hold at
# most 51,100 nodes; the bound leaves room for larger forests.
MAX_NODES = 2_000_000
EULER_GAMMA = 0.5772156649


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


@dataclass(frozen=True)
class ForestModel:
    """A model version as dense per-tree arrays indexed by node id."""

    version: str
    feature: np.ndarray  # (trees, slots) int32, -1 at leaves and unused slots
    split: np.ndarray  # (trees, slots) float64
    leaf_path: np.ndarray  # (trees, slots) float64: depth + c(n_rows) at leaves
    rows: np.ndarray  # (trees, slots) int64: training rows that reached the node, 0 at unused slots
    mean: np.ndarray  # (features,)
    scale: np.ndarray  # (features,), 0 read as 1
    feature_names: tuple
    threshold: float
    sample_size: int
    window_size: int
    contamination: float
    smoothing_window: int | None
    n_nodes: int

    @property
    def n_trees(self) -> int:
        return int(self.feature.shape[0])


def versions_with_nodes(nodes: DataFrame) -> set:
    return {r[0] for r in nodes.select("model_version").distinct().collect()}


def load_model(nodes: DataFrame, scaler: DataFrame, params: DataFrame, version: str, max_nodes: int = MAX_NODES) -> ForestModel:
    """Collect one version's tables into a :class:`ForestModel`.

    Fails when the version has no trees or more than ``max_nodes`` nodes.
    """
    return load_models(nodes, scaler, params, [version], max_nodes)[version]


def load_models(
    nodes: DataFrame, scaler: DataFrame, params: DataFrame, versions: Sequence[str], max_nodes: int = MAX_NODES
) -> dict[str, ForestModel]:
    """Like :func:`load_model` for several versions, reading each table once."""
    wanted = F.col("model_version").isin(*versions)
    nodes = nodes.where(wanted)
    counts = {r["model_version"]: r["count"] for r in nodes.groupBy("model_version").count().collect()}
    for version in versions:
        count = counts.get(version, 0)
        if count == 0:
            raise ValueError(f"model version {version!r} has no trees; it is not fitted")
        if count > max_nodes:
            raise ValueError(f"model version {version!r} has {count} nodes, above the {max_nodes} limit")
    rows = [t.where(wanted).collect() for t in (nodes, scaler, params)]
    return {v: _model(v, *([r for r in part if r["model_version"] == v] for part in rows)) for v in versions}


def _model(version: str, node_rows: list, scaler_rows: list, param_rows: list) -> ForestModel:
    if len(param_rows) != 1:
        raise ValueError(f"model version {version!r} needs exactly one parameter row, found {len(param_rows)}")
    p = param_rows[0].asDict()
    sc = sorted(scaler_rows, key=lambda r: r["position"])

    tree_ids = sorted({r["tree_id"] for r in node_rows})
    tree_index = {t: i for i, t in enumerate(tree_ids)}
    slots = 2
    while slots <= max(r["node_id"] for r in node_rows):
        slots *= 2
    # Unused slots act as leaves of path 0; a well-formed tree never reaches them.
    feature = np.full((len(tree_ids), slots), -1, dtype=np.int64)
    split = np.zeros((len(tree_ids), slots))
    leaf_path = np.zeros((len(tree_ids), slots))
    rows = np.zeros((len(tree_ids), slots), dtype=np.int64)
    for r in node_rows:
        t, k = tree_index[r["tree_id"]], r["node_id"]
        rows[t, k] = r["n_rows"]
        if r["feature"] is None:
            leaf_path[t, k] = r["depth"] + average_path(r["n_rows"])
        else:
            feature[t, k] = r["feature"]
            split[t, k] = r["split"]
    scale = np.array([row["scale"] if row["scale"] not in (None, 0.0) else 1.0 for row in sc])
    smoothing = p.get("smoothing_window")
    return ForestModel(
        version=version,
        feature=feature,
        split=split,
        leaf_path=leaf_path,
        rows=rows,
        mean=np.array([row["mean"] for row in sc], dtype=float),
        scale=scale,
        feature_names=tuple(row["feature"] for row in sc),
        threshold=float(p["threshold"]),
        sample_size=int(p["sample_size"]),
        window_size=int(p["window_size"]),
        contamination=float(p["contamination"]),
        smoothing_window=int(smoothing) if smoothing is not None else None,
        n_nodes=len(node_rows),
    )


def load_served(nodes: DataFrame, scaler: DataFrame, params: DataFrame, preferred=("v2", "v1")) -> ForestModel:
    """Load the first version in ``preferred`` that has nodes."""
    fitted = versions_with_nodes(nodes)
    for v in preferred:
        if v in fitted:
            return load_model(nodes, scaler, params, v)
    raise ValueError(f"none of the versions {preferred} is fitted")


def read_model_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ``forest_nodes``, ``forest_scaler`` and ``forest_params`` from a folder."""
    return tuple(spark.read.parquet(f"{location}/{name}.parquet") for name in ("forest_nodes", "forest_scaler", "forest_params"))


def save_model_tables(nodes: DataFrame, scaler: DataFrame, params: DataFrame, location: str, version: str) -> None:
    """Save one version's three tables under ``location``.

    Refuses, writing nothing, when the version has no nodes.
    """
    v_nodes = nodes.where(F.col("model_version") == F.lit(version))
    if v_nodes.limit(1).count() == 0:
        raise ValueError(f"model version {version!r} has no trees; refusing to save an unfitted model")
    of_version = F.col("model_version") == F.lit(version)
    write_model_tables(v_nodes, scaler.where(of_version), params.where(of_version), location)


def write_model_tables(nodes: DataFrame, scaler: DataFrame, params: DataFrame, location: str) -> None:
    """Write the tables of all their versions, as :func:`read_model_tables` reads them."""
    for name, table in (("forest_nodes", nodes), ("forest_scaler", scaler), ("forest_params", params)):
        table.write.mode("overwrite").parquet(f"{location}/{name}.parquet")
