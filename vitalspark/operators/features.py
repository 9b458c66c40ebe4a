"""Model features: rolling statistics, rate of change, z-scores, indices.

All windows count rows, not seconds, and stay inside one patient.  Rolling
statistics reach ``window - 1`` rows back, so they run on chunks framed with
that reach; the z-score needs whole-series statistics, which come from a
per-series aggregate (partially aggregated on the map side) joined back by
chunk.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.config import STATISTICAL_RULES, VITALS, FeatureConfig, SeriesSpec
from vitalspark.functions.columns import any_of
from vitalspark.plans.series import (
    CHUNK,
    DEFAULT_SPEC,
    ChunkStep,
    attach_per_series,
    chunked,
    forward_fill,
    forward_fill_saved,
    in_chunk,
    spread_over_chunks,
    trailing,
    with_arrays,
    with_window,
)
from vitalspark.session import materialize

DEFAULT_FEATURES = FeatureConfig()
INDICES = ("shock_index", "map", "pulse_pressure", "hr_spo2_ratio")


def prefer_cleaned(df: DataFrame) -> DataFrame:
    """Overwrite each vital with ``{v}_cleaned`` where that column exists.

    A NULL cleaned value stays NULL; the raw value is not used in its place.
    """
    present = set(df.columns)
    return df.withColumns({v: F.col(f"{v}_cleaned") for v in VITALS if f"{v}_cleaned" in present})


def derived_indices(df: DataFrame) -> DataFrame:
    """Shock index, mean arterial pressure, pulse pressure, HR/SpO2 ratio.

    A NULL operand or a zero divisor gives NULL.
    """
    hr, spo2, sbp, dbp = (F.col(v) for v in VITALS)
    return df.withColumns(
        {
            "shock_index": F.try_divide(hr, sbp),
            "map": (sbp + F.lit(2.0) * dbp) / F.lit(3.0),
            "pulse_pressure": sbp - dbp,
            "hr_spo2_ratio": F.try_divide(hr, spo2),
        }
    )


def trailing_stats(cfg: FeatureConfig, extremes: bool = True) -> ChunkStep:
    """Trailing mean, sample std, min and max of each vital; without ``extremes`` mean and std only.

    All rows of a chunk add their window's values at once, oldest first.
    """
    window, vitals = cfg.window, list(VITALS)
    kinds = ("mean", "std", "min", "max") if extremes else ("mean", "std")

    def summary(x, there):
        rows, before = len(x), np.zeros(window - 1)
        x, there = np.append(before, x), np.append(before, there)
        count, total, mean, squares = (np.zeros(rows) for _ in range(4))
        low, high = np.full(rows, np.nan), np.full(rows, np.nan)
        gaps = np.where(there == 1.0, x, np.nan)
        for k in range(window):
            value, present = x[k : k + rows], there[k : k + rows]
            total += value
            count += present
            # Squared distances from the mean so far (Welford): no cancellation.
            delta = (value - mean) * present
            step = delta / np.maximum(count, 1.0)
            mean += step
            squares += delta * (delta - step)
            if extremes:
                np.fmin(low, gaps[k : k + rows], out=low)
                np.fmax(high, gaps[k : k + rows], out=high)
        return count, total, squares, low, high

    def compute(column):
        out = {}
        for v in vitals:
            n, total, squares, low, high = summary(*column(v))
            std = np.sqrt(squares / np.maximum(n - 1.0, 1.0))
            found = ((total / np.maximum(n, 1.0), n >= 1), (std, n >= 2), (low, n >= 1), (high, n >= 1))
            out |= {f"{v}_{kind}_{window}s": f for kind, f in zip(kinds, found)}
        return out

    return {f"{v}_{kind}_{window}s": "double" for v in vitals for kind in kinds}, compute


def changes() -> ChunkStep:
    """``{v}_roc``: value minus the previous row's value."""
    vitals = list(VITALS)

    def compute(column):
        out = {}
        for v in vitals:
            x, there = column(v)
            out[f"{v}_roc"] = (np.diff(x, prepend=0.0), there & np.append(False, there[:-1]))
        return out

    return {f"{v}_roc": "double" for v in vitals}, compute


def rolling_framed(df: DataFrame, spec: SeriesSpec, cfg: FeatureConfig, extremes: bool = True) -> DataFrame:
    """:func:`trailing_stats` by windows, for bounded series: their rows go on
    to further windows without a shuffle."""
    w = trailing(list(spec.keys), cfg.window)
    find = {"mean": F.avg, "std": F.stddev_samp} | ({"min": F.min, "max": F.max} if extremes else {})
    return df.withColumns({f"{v}_{k}_{cfg.window}s": find[k](v).over(w) for v in VITALS for k in find})


def roc_framed(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """:func:`changes` by windows, for bounded series; rows framed with reach 1."""
    w = in_chunk(list(spec.keys))
    return df.withColumns({f"{v}_roc": F.col(v) - F.lag(F.col(v), 1).over(w) for v in VITALS})


def rolling_stats(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    if spec.bounded:
        return with_window(df, cfg.window - 1, 0, lambda f: rolling_framed(f, spec, cfg), spec)
    return with_arrays(df, cfg.window - 1, 0, [trailing_stats(cfg)], spec).drop(CHUNK)


def rate_of_change(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    if spec.bounded:
        return with_window(df, 1, 0, lambda f: roc_framed(f, spec), spec)
    return with_arrays(df, 1, 0, [changes()], spec).drop(CHUNK)


def zscore_chunked(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, saved: bool = False) -> DataFrame:
    """``{v}_zscore`` of the forward-filled value against the whole series.

    Population standard deviation; NULL when it is 0.  Input carries ``_chunk``.
    A ``saved`` table is not shuffled: its statistics are saved too, and small.
    """
    keys = list(spec.keys)
    tmp = [f"_zf_{v}" for v in VITALS]
    fill = forward_fill_saved if saved else forward_fill
    out = fill(df.withColumns({t: F.col(v) for t, v in zip(tmp, VITALS)}), tmp, spec)
    if spec.bounded:
        whole = Window.partitionBy(*keys)
        out = out.withColumns(
            {
                **{f"{t}_mean": F.avg(t).over(whole) for t in tmp},
                **{f"{t}_sd": F.stddev_pop(t).over(whole) for t in tmp},
            }
        )
    else:
        aggs = []
        for t in tmp:
            aggs += [F.avg(t).alias(f"{t}_mean"), F.stddev_pop(t).alias(f"{t}_sd")]
        stats = out.groupBy(*keys).agg(*aggs)
        if saved:
            per_chunk = materialize(spread_over_chunks(df, stats, spec), "statistics")
            out = out.join(per_chunk, [*keys, CHUNK], "left")
        else:
            out = attach_per_series(out, stats, spec)
    out = out.withColumns(
        {
            f"{v}_zscore": F.try_divide(F.col(t) - F.col(f"{t}_mean"), F.col(f"{t}_sd"))
            for t, v in zip(tmp, VITALS)
        }
    )
    return out.drop(*tmp, *[f"{t}_mean" for t in tmp], *[f"{t}_sd" for t in tmp])


def zscore(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return zscore_chunked(chunked(df, spec), spec).drop(CHUNK)


def extract_features(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Append the 28 features (rolling, rate of change, z-score, indices).

    Vitals are first replaced by their cleaned values where those exist.
    """
    df = rolling_stats(rate_of_change(prefer_cleaned(df), spec), spec, cfg)
    out = zscore_chunked(chunked(df, spec), spec).drop(CHUNK)
    return derived_indices(out)


def without_gaps(features: str) -> Column:
    """Model features as the forest scores them: NULL and infinity become 0."""
    return F.transform(features, lambda v: F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(F.coalesce(v, F.lit(0.0))))


def impute_chunked(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: FeatureConfig = DEFAULT_FEATURES, mode: str = "score", saved: bool = True) -> DataFrame:
    """``features``: the 20 model features as an array, gaps filled.

    Each gap takes the last earlier present value, else the first later one.
    In ``score`` mode what is still NULL, and any infinity, becomes 0.  The
    feature columns themselves are unchanged.  Input carries ``_chunk`` and is
    a saved table unless ``saved`` is unset.
    """
    if mode not in ("score", "fit"):
        raise ValueError(f"mode must be 'score' or 'fit', not {mode!r}")
    names = cfg.names()
    tmp = [f"_imp_{i}" for i in range(len(names))]
    out = df.withColumns({t: F.col(n) for t, n in zip(tmp, names)})
    fill = forward_fill_saved if saved else forward_fill
    out = fill(out, tmp, spec, backward=True).withColumn("features", F.array(*tmp))
    out = out.withColumn("features", without_gaps("features")) if mode == "score" else out
    return out.drop(*tmp)


def impute_features(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: FeatureConfig = DEFAULT_FEATURES, mode: str = "score") -> DataFrame:
    return impute_chunked(chunked(df, spec), spec, cfg, mode, saved=False).drop(CHUNK)


def threshold_anomalies(df: DataFrame) -> DataFrame:
    """``statistical_anomaly``: any fixed vital threshold is crossed.

    Needs the vitals and ``shock_index`` and ``map``.
    """
    return df.withColumn("statistical_anomaly", any_of(STATISTICAL_RULES))
