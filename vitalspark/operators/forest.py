"""Isolation forest (Liu, Ting and Zhou, 2008): fit, score, calibrate.

* Scoring ships the model's dense arrays with an Arrow-batched pandas UDF;
  each batch walks all trees one level at a time in NumPy.
* Fitting draws each tree's rows with hashes of ``(seed, tree, row)`` from
  all training rows, so the work per tree is ``sample_size`` rows whatever the
  size of the training set, and grows the trees in parallel, one group per
  tree.  Random draws come from ``(seed, tree_id, node_id)``, so the forest
  does not depend on partitioning.
* The threshold is an exact quantile (``operators.quantiles``); no step
  gathers the training scores in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vitalspark.config import ForestConfig
from vitalspark.functions.columns import hashed_uniform
from vitalspark.session import materialize
from vitalspark.sources.model_store import ForestModel, average_path

DEFAULT_FOREST = ForestConfig()

NODE_SCHEMA = StructType(
    [
        StructField("tree_id", IntegerType()),
        StructField("node_id", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("split", DoubleType()),
        StructField("n_rows", IntegerType()),
    ]
)


def _scorer(feature, split, leaf_path, mean, scale, norm):
    """A NumPy-only scoring function over raw feature rows.

    It closes over plain arrays only, so it ships to Python workers by value
    and needs nothing of this package there.  Leaves hand their path length
    down to the deepest level, so that all rows take the same number of steps.
    """
    n_trees, slots = feature.shape
    levels = slots.bit_length() - 2
    length, ended = leaf_path.copy(), feature < 0
    for level in range(levels):
        nodes = np.arange(1 << level, 2 << level)
        for below in (2 * nodes, 2 * nodes + 1):
            length[:, below] = np.where(ended[:, nodes], length[:, nodes], length[:, below])
            ended[:, below] |= ended[:, nodes]
    column = np.maximum(feature, 0).astype(np.int64)

    def block_scores(x):
        z = (x - mean) / scale
        values, first = z.ravel(), np.arange(len(z)) * z.shape[1]
        h = np.empty((n_trees, len(z)))
        for t in range(n_trees):
            node = np.ones(len(z), dtype=np.int64)
            for _ in range(levels):
                left = values.take(first + column[t].take(node)) <= split[t].take(node)
                node += node
                node += ~left
            h[t] = length[t].take(node)
        return -np.power(2.0, -np.ascontiguousarray(h.T).mean(axis=1) / norm)

    def scores(x):
        # Blocks of rows that fit in a processor's cache.
        return np.concatenate([block_scores(x[at : at + 4096]) for at in range(0, max(len(x), 1), 4096)])

    return scores


def _scores(model: ForestModel):
    """A scoring function over an Arrow array of feature lists."""
    norm = average_path(model.sample_size)
    scores = _scorer(model.feature, model.split, model.leaf_path, model.mean, model.scale, norm)
    width = len(model.mean)
    return lambda lists: scores(lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), width))


def score_column(model: ForestModel, features: str = "features"):
    """A column of anomaly scores of the ``features`` arrays under ``model``."""
    scores = _scores(model)

    @F.arrow_udf(DoubleType())
    def _score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for s in batches:
            yield pa.array(scores(s), from_pandas=True)

    # Otherwise a filter on the score would compute it a second time.
    return _score.asNondeterministic()(F.col(features))


def score_by(models: dict[int, ForestModel], which: str, features: str = "features"):
    """Like :func:`score_column`, with the model that each row names in ``which``.

    NULL where ``models`` has no such model.
    """
    scores = {k: _scores(m) for k, m in models.items()}

    @F.arrow_udf(DoubleType())
    def _score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for s, k in batches:
            out = np.full(len(s), np.nan)
            for model in k.unique().to_pylist():
                if model in scores:
                    rows = np.flatnonzero(k.to_numpy(zero_copy_only=False) == model)
                    out[rows] = scores[model](s.take(pa.array(rows)))
            yield pa.array(out, from_pandas=True)

    return _score(F.col(features), F.col(which))


def add_scores(df: DataFrame, model: ForestModel) -> DataFrame:
    """Append ``anomaly_score``, ``is_anomaly`` and ``anomaly_prediction``."""
    return flag_scores(df.withColumn("anomaly_score", score_column(model)), model)


def same_scores(a: ForestModel, b: ForestModel) -> bool:
    """Whether two versions differ in their thresholds at most."""
    parts = ("feature", "split", "leaf_path", "mean", "scale", "sample_size")
    return all(np.array_equal(getattr(a, p), getattr(b, p), equal_nan=True) for p in parts)


def flag_scores(df: DataFrame, model: ForestModel) -> DataFrame:
    """``is_anomaly`` and ``anomaly_prediction`` of rows with an ``anomaly_score``."""
    flag = F.col("anomaly_score") < F.lit(model.threshold)
    return df.withColumns(
        {
            "is_anomaly": flag,
            "anomaly_prediction": F.when(flag, F.lit(-1)).otherwise(F.lit(1)).cast("int"),
        }
    )


# --- fitting -----------------------------------------------------------------


def fit_scaler(training: DataFrame, names, features: str = "features", by: tuple[str, ...] = ()) -> DataFrame:
    """Mean and population std of each feature over present values; 0 or none -> 1.

    One scaler for each group of rows equal in the columns ``by``.
    """
    aggs = []
    for i in range(len(names)):
        x = F.element_at(F.col(features), i + 1)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = training.groupBy(*by).agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(n).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}").isNull() | (F.col(f"s{i}") == F.lit(0.0)), F.lit(1.0))
            .otherwise(F.col(f"s{i}"))
            .alias("scale"),
        )
        for i, n in enumerate(names)
    ]
    return stats.select(*by, F.explode(F.array(*rows)).alias("r")).select(*by, "r.*")


def sample_trees(
    training: DataFrame, n: int, cfg: ForestConfig = DEFAULT_FOREST, key=("patient_id", "seq"), by: tuple[str, ...] = ()
) -> DataFrame:
    """Each tree's ``min(sample_size, n)`` distinct rows, as ``(tree_id, x)``.

    Groups of rows that differ in the columns ``by`` have trees of their own;
    ``n`` is then the number of rows in the smallest.

    A tree keeps the rows with the lowest hash of ``(seed, tree, row)`` among
    all training rows.  Only hashes below a rate that leaves each tree about
    eight times as many rows as it needs leave the scan; should a tree still
    fall short, the rate is doubled.
    """
    size = min(cfg.sample_size, n)
    keys = [F.col(k) for k in key]
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(cfg.n_trees - 1)),
        lambda t: F.struct(t.alias("tree_id"), hashed_uniform(F.lit(cfg.seed), t, *keys).alias("_u")),
    )
    rate = 8.0 * size / n
    while True:
        drawn = F.filter(draws, lambda d: d["_u"] < rate) if rate < 1.0 else draws
        pairs = materialize(training.select(*by, *key, "x", F.inline(drawn)), "tree-rows")
        counts = pairs.groupBy(*by, "tree_id").count().groupBy(*by).agg(F.count_if(F.col("count") >= size).alias("enough"))
        if rate >= 1.0 or all(r["enough"] == cfg.n_trees for r in counts.collect()):
            break
        rate *= 2
    nth = F.row_number().over(Window.partitionBy(*by, "tree_id").orderBy("_u", *key))
    return pairs.withColumn("_nth", nth).where(F.col("_nth") <= cfg.sample_size).select(*by, F.col("tree_id").cast("int"), "x")


def fit_forest(
    training: DataFrame, n: int, cfg: ForestConfig = DEFAULT_FOREST, key=("patient_id", "seq"), by: tuple[str, ...] = ()
) -> DataFrame:
    """Grow the node table from training rows carrying scaled ``x`` arrays.

    ``by`` and ``n`` as in :func:`sample_trees`: each group grows a forest.
    """
    if n < 1:
        raise ValueError("no training rows")
    samples = sample_trees(training, n, cfg, key, by)
    seed = cfg.seed

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        x = np.stack(pdf["x"].to_numpy()).astype(float)
        max_depth = math.ceil(math.log2(len(x)))
        out = []
        stack = [(1, 0, np.arange(len(x)))]
        while stack:
            node, depth, idx = stack.pop()
            part = x[idx]
            lo, hi = part.min(axis=0), part.max(axis=0)
            # A split has to lie strictly between two values.
            candidates = np.flatnonzero(np.nextafter(lo, hi) < hi)
            if depth >= max_depth or len(idx) <= 1 or len(candidates) == 0:
                out.append((tree_id, node, depth, None, None, len(idx)))
                continue
            rng = np.random.default_rng([seed, tree_id, node])
            f = int(candidates[rng.integers(len(candidates))])
            split = float(rng.uniform(lo[f], hi[f]))
            if not lo[f] < split < hi[f]:
                split = float(np.nextafter(lo[f], hi[f]))
            out.append((tree_id, node, depth, f, split, len(idx)))
            left = part[:, f] <= split
            stack.append((2 * node + 1, depth + 1, idx[~left]))
            stack.append((2 * node, depth + 1, idx[left]))
        frame = pd.DataFrame(out, columns=["tree_id", "node_id", "depth", "feature", "split", "n_rows"])
        frame["feature"] = frame["feature"].astype("Int32")
        return frame.assign(**{c: pdf[c].iloc[0] for c in by})

    schema = StructType([*NODE_SCHEMA.fields, *(samples.schema[c] for c in by)])
    return samples.groupBy(*by, "tree_id").applyInPandas(grow, schema=schema)


def params_frame(
    spark: SparkSession,
    version: str,
    window_size: int,
    contamination: float,
    threshold: float,
    cfg: ForestConfig,
    sample_size: int,
    smoothing_window,
) -> DataFrame:
    schema = StructType(
        [
            StructField("model_version", StringType()),
            StructField("window_size", IntegerType()),
            StructField("contamination", DoubleType()),
            StructField("threshold", DoubleType()),
            StructField("n_trees", IntegerType()),
            StructField("sample_size", IntegerType()),
            StructField("seed", LongType()),
            StructField("smoothing_window", IntegerType()),
            StructField("trained_at", TimestampType()),
        ]
    )
    row = (
        version,
        window_size,
        float(contamination),
        float(threshold),
        cfg.n_trees,
        sample_size,
        cfg.seed,
        smoothing_window,
        datetime.now(timezone.utc),
    )
    return spark.createDataFrame([row], schema)
