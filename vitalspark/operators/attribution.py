"""Shapley values of anomaly scores: what each feature adds to the path length.

A feature that is left out sends a reading down both branches of its splits,
weighted by the training rows in each.  A leaf is then reached with a weight
that is a product over the features on its path: 1 or 0 where the reading is
followed, a share of the rows where it is not.  Shapley's average over all sets
of features equals an integral over how likely each other feature is followed.
The integrand is a polynomial no longer than the path, so a few points of
Gauss-Legendre quadrature give it exactly, without going through any sets.

What a leaf adds depends only on which of its features are followed.  A path
has few features, so all cases are worked out once per model and looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.sources.model_store import ForestModel

# Readings explained at a time.
ROWS = 4096
# Leaves with more features on their path have too many cases to list.
LISTED = 10


def leaf_paths(model: ForestModel) -> list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, features, shares, lows, highs) of the leaves of all trees.

    The arrays hold the features on the way to a leaf: the share of training
    rows that went this way at their splits, and the range of values that
    follows it.
    """
    leaves = []
    for feature, split, rows, length in zip(model.feature, model.split, model.rows, model.leaf_path, strict=True):
        for leaf in np.flatnonzero((feature < 0) & (rows > 0)):
            way: dict[int, list[float]] = {}
            node = int(leaf)
            while node > 1:
                above = node // 2
                step = way.setdefault(int(feature[above]), [1.0, -np.inf, np.inf])
                step[0] *= rows[node] / (rows[2 * above] + rows[2 * above + 1])
                if node % 2:
                    step[1] = max(step[1], split[above])
                else:
                    step[2] = min(step[2], split[above])
                node = above
            ranges = np.array(list(way.values())).reshape(-1, 3).T
            leaves.append((float(length[leaf]), np.array(list(way), dtype=int), *ranges))
    return leaves


def explainer(leaves: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]], n_trees: int):
    """A function from scaled rows to (length without features, lengths with
    all, contributions).  It closes over plain arrays, like the scoring function."""

    def effects(follows, share, length):
        """What each feature (row) adds in each case (column)."""
        share = share[:, None]
        gain = follows - share
        others = np.zeros(gain.shape)
        points, weights = np.polynomial.legendre.leggauss(len(share) // 2 + 1)
        for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
            each = share + point * gain
            others += weight * np.divide(each.prod(axis=0), each, out=np.zeros(each.shape), where=each > 0)
        return gain * others * length

    def cases(share, length):
        n = len(share)
        return effects(np.arange(1 << n) >> np.arange(n)[:, None] & 1, share, length) if n <= LISTED else None

    listed = [(*leaf, cases(leaf[2], leaf[0])) for leaf in leaves]
    base = sum(length * share.prod() for length, _, share, _, _ in leaves) / n_trees

    def explained(x):
        columns = np.ascontiguousarray(x.T)
        lengths, parts = np.zeros(len(x)), np.zeros(columns.shape)
        for length, feature, share, low, high, table in listed:
            follows = [(columns[f] > a) & (columns[f] <= b) for f, a, b in zip(feature, low, high, strict=True)]
            if table is None:
                found = effects(np.array(follows), share, length)
            else:
                case = np.zeros(len(x), dtype=np.int64)
                for i, follow in enumerate(follows):
                    case += follow.astype(np.int64) << i
                found = (row.take(case) for row in table)
            for f, part in zip(feature, found, strict=True):
                # A node below one without a feature has no feature to credit.
                if f >= 0:
                    parts[f] += part
            lengths += length * np.logical_and.reduce(follows) if follows else length
        return base, lengths / n_trees, parts.T / n_trees

    return explained


def explain_scores(df: DataFrame, model: ForestModel, features: str = "features") -> DataFrame:
    """Appends what makes up each reading's mean path length under ``model``.

    ``base_length`` is the length no matter what the features are and
    ``path_length`` the reading's own; ``contributions``, one per feature in
    model order, add up to the difference.  Short paths are anomalous, so
    ``main_feature`` is the one with the lowest contribution, the first of
    equal ones.
    """
    explained, mean, scale, size = explainer(leaf_paths(model), model.n_trees), model.mean, model.scale, ROWS

    @F.pandas_udf("base_length double, path_length double, contributions array<double>")
    def explain(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in batches:
            found = [pd.DataFrame({"base_length": [], "path_length": [], "contributions": []})] if len(s) == 0 else []
            for at in range(0, len(s), size):
                x = (np.stack(s.iloc[at : at + size].to_numpy()).astype(float) - mean) / scale
                base, lengths, parts = explained(x)
                found.append(pd.DataFrame({"base_length": base, "path_length": lengths, "contributions": list(parts)}))
            yield pd.concat(found, ignore_index=True)

    names = F.array(*(F.lit(n) for n in model.feature_names))
    lowest = F.array_position("contributions", F.array_min("contributions")).cast("int")
    out = df.withColumn("_explained", explain(features)).select(*df.columns, "_explained.*")
    return out.withColumn("main_feature", F.element_at(names, lowest))
