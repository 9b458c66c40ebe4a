"""0-10 risk score: severity, trend, anomaly and combination points.

Weights and thresholds come from ``config`` and are DOUBLE literals evaluated
in the stated order: one rounding step decides whether confidence falls
below the alert threshold, so nothing is rounded before alerts are decided.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.config import RISK_LEVELS, SEVERITY_LADDERS, RiskConfig, SeriesSpec
from vitalspark.functions.columns import clip, is_true, ladder
from vitalspark.plans.series import CHUNK, DEFAULT_SPEC, SEQ, ChunkStep, in_chunk, with_arrays, with_window

DEFAULT_RISK = RiskConfig()
SLOPE_VITALS = ("heart_rate", "spo2", "sbp")


def vital_severity() -> Column:
    """Sum of the four severity ladders, capped at 10."""
    total = None
    for signal, rules in SEVERITY_LADDERS.items():
        points = ladder(signal, rules).cast("double")
        total = points if total is None else total + points
    return F.least(total, F.lit(10.0))


def slopes_framed(df: DataFrame, spec: SeriesSpec, cfg: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Least-squares slope of each of HR, SpO2 and SBP on seq over the last rows.

    Built from running sums over the chunk and their differences ``rows``
    apart, so each row costs O(1) instead of refitting the whole frame.
    Positions are taken relative to the chunk to keep the sums small.  Only
    present values count; fewer than two give 0.  Rows framed with reach
    ``slope_window - 1``.
    """
    keys = list(spec.keys)
    n = cfg.slope_window
    w = in_chunk(keys)
    past = Window.partitionBy(*keys, CHUNK).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, 0)
    x = (F.col(SEQ) - F.col(CHUNK) * F.lit(spec.chunk_rows)).cast("double")
    sums = {}
    for v in SLOPE_VITALS:
        present = F.col(v).isNotNull()
        y = F.col(v)
        parts = {
            "n": F.when(present, F.lit(1.0)).otherwise(F.lit(0.0)),
            "x": F.when(present, x).otherwise(F.lit(0.0)),
            "y": F.when(present, y).otherwise(F.lit(0.0)),
            "xx": F.when(present, x * x).otherwise(F.lit(0.0)),
            "xy": F.when(present, x * y).otherwise(F.lit(0.0)),
        }
        for k, e in parts.items():
            sums[f"_rs_{v}_{k}"] = F.sum(e).over(past)
    df = df.withColumns(sums)
    cols = {}
    for v in SLOPE_VITALS:
        d = {}
        for k in ("n", "x", "y", "xx", "xy"):
            c = F.col(f"_rs_{v}_{k}")
            d[k] = c - F.coalesce(F.lag(c, n).over(w), F.lit(0.0))
        num = d["n"] * d["xy"] - d["x"] * d["y"]
        den = d["n"] * d["xx"] - d["x"] * d["x"]
        cols[f"{v}_slope"] = F.when((d["n"] >= F.lit(2.0)) & (den != F.lit(0.0)), num / den).otherwise(F.lit(0.0))
    df = df.withColumns(cols)
    return df.drop(*sums.keys())


def slopes(spec: SeriesSpec = DEFAULT_SPEC, cfg: RiskConfig = DEFAULT_RISK) -> ChunkStep:
    """:func:`slopes_framed` for one chunk at a time, from the same sums."""
    rows, chunk_rows, vitals, seq, chunk = cfg.slope_window, spec.chunk_rows, SLOPE_VITALS, SEQ, CHUNK

    def last(values):
        run = np.cumsum(values)
        return run - np.concatenate([np.zeros(min(rows, len(run))), run[: max(len(run) - rows, 0)]])

    def compute(column):
        place = column(seq)[0] - column(chunk)[0] * chunk_rows
        out = {}
        for v in vitals:
            y, there = column(v)
            x = np.where(there, place, 0.0)
            n, sx, sy, sxx, sxy = (last(values) for values in (there.astype(float), x, y, x * x, x * y))
            num, den = n * sxy - sx * sy, n * sxx - sx * sx
            known = (n >= 2.0) & (den != 0.0)
            out[f"{v}_slope"] = (np.where(known, num / np.where(known, den, 1.0), 0.0), np.ones(len(y), dtype=bool))
        return out

    return {f"{v}_slope": "double" for v in vitals}, compute


def rolling_slope(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: RiskConfig = DEFAULT_RISK) -> DataFrame:
    if not spec.bounded:
        return with_arrays(df, cfg.slope_window - 1, 0, [slopes(spec, cfg)], spec).drop(CHUNK)
    return with_window(df, cfg.slope_window - 1, 0, lambda f: slopes_framed(f, spec, cfg), spec)


def trend_score() -> Column:
    """Points for worsening trends; needs the three ``{v}_slope`` columns."""
    hr, s_hr, s_spo2, s_sbp = (F.col(c) for c in ("heart_rate", "heart_rate_slope", "spo2_slope", "sbp_slope"))
    pts = (
        F.when(is_true((hr > F.lit(100.0)) & (s_hr > F.lit(0.1))), F.lit(2.0)).otherwise(F.lit(0.0))
        + F.when(is_true((hr < F.lit(60.0)) & (s_hr < F.lit(-0.1))), F.lit(2.0)).otherwise(F.lit(0.0))
        + F.when(is_true(s_spo2 < F.lit(-0.05)), F.lit(3.0)).otherwise(F.lit(0.0))
        + F.when(is_true(s_sbp < F.lit(-0.2)), F.lit(3.0)).otherwise(F.lit(0.0))
    )
    return F.least(pts, F.lit(10.0))


def anomaly_component(columns) -> Column:
    """``clip(10*(1-(anomaly_score+0.5)), 0, 10)``; 0 without a score column."""
    if "anomaly_score" not in columns:
        return F.lit(0.0)
    raw = F.lit(10.0) * (F.lit(1.0) - (F.col("anomaly_score") + F.lit(0.5)))
    return clip(raw, 0.0, 10.0)


def combination_score(columns) -> Column:
    """2.5 points for each abnormal group among HR, SpO2, SBP, shock index, MAP."""
    conds = [
        (F.col("heart_rate") > F.lit(120.0)) | (F.col("heart_rate") < F.lit(50.0)),
        F.col("spo2") < F.lit(94.0),
        (F.col("sbp") < F.lit(90.0)) | (F.col("sbp") > F.lit(180.0)),
    ]
    if "shock_index" in columns:
        conds.append(F.col("shock_index") > F.lit(1.0))
    if "map" in columns:
        conds.append(F.col("map") < F.lit(70.0))
    total = F.lit(0.0)
    for c in conds:
        total = total + F.when(is_true(c), F.lit(2.5)).otherwise(F.lit(0.0))
    return F.least(total, F.lit(10.0))


def risk_level(score) -> Column:
    """Right-closed bins: <=3 LOW, <=6 MODERATE, <=8 HIGH, else CRITICAL."""
    score = F.col(score) if isinstance(score, str) else score
    expr = None
    for upper, name in RISK_LEVELS[:-1]:
        cond = score <= F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(score.isNotNull(), F.lit(RISK_LEVELS[-1][1]))


def confidence_framed(df: DataFrame, spec: SeriesSpec, cfg: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """``confidence = 1 - (k/60)*0.3 - high*0.2``, clipped to [0, 1].

    k counts ``artifact_any`` over the last 60 rows (divided by 60 even near
    the start of a series); high is current motion above the threshold.
    k is a running count minus the running count 60 rows earlier, exact
    for integers and O(1) per row.  Rows framed with reach
    ``confidence_window - 1``.
    """
    if "artifact_any" not in df.columns:
        return df.withColumn("confidence", _confidence(F.lit(0.0), df.columns, cfg))
    keys = list(spec.keys)
    past = Window.partitionBy(*keys, CHUNK).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_art_run", F.sum(F.col("artifact_any").cast("long")).over(past))
    earlier = F.coalesce(F.lag("_art_run", cfg.confidence_window).over(in_chunk(keys)), F.lit(0))
    k = (F.col("_art_run") - earlier).cast("double")
    return df.withColumn("confidence", _confidence(k, df.columns, cfg)).drop("_art_run")


def recent_artifacts(cfg: RiskConfig = DEFAULT_RISK) -> ChunkStep:
    """``_recent_artifacts``: how many of the last rows have ``artifact_any``."""
    rows = cfg.confidence_window

    def compute(column):
        run = np.cumsum(column("artifact_any")[0])
        count = run - np.concatenate([np.zeros(min(rows, len(run))), run[: max(len(run) - rows, 0)]])
        return {"_recent_artifacts": (count, np.ones(len(run), dtype=bool))}

    return {"_recent_artifacts": "double"}, compute


def with_confidence(df: DataFrame, cfg: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """``confidence`` of rows with :func:`recent_artifacts`, or without any flags."""
    k = F.col("_recent_artifacts") if "_recent_artifacts" in df.columns else F.lit(0.0)
    return df.withColumn("confidence", _confidence(k, df.columns, cfg)).drop("_recent_artifacts")


def data_confidence(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: RiskConfig = DEFAULT_RISK) -> DataFrame:
    if not spec.bounded and "artifact_any" in df.columns:
        return with_confidence(with_arrays(df, cfg.confidence_window - 1, 0, [recent_artifacts(cfg)], spec).drop(CHUNK), cfg)
    return with_window(df, cfg.confidence_window - 1, 0, lambda f: confidence_framed(f, spec, cfg), spec)


def _confidence(k: Column, columns, cfg: RiskConfig) -> Column:
    if "motion_vibration" in columns:
        high = F.when(is_true(F.col("motion_vibration") > F.lit(cfg.motion_threshold)), F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        high = F.lit(0.0)
    raw = (
        F.lit(1.0)
        - (k / F.lit(float(cfg.confidence_window))) * F.lit(cfg.artifact_penalty)
        - high * F.lit(cfg.motion_penalty)
    )
    return clip(raw, 0.0, 1.0)


def single_reading_confidence(columns, cfg: RiskConfig = DEFAULT_RISK) -> Column:
    """Confidence of a reading scored alone: only the motion penalty applies."""
    return _confidence(F.lit(0.0), columns, cfg)


def risk_columns(df: DataFrame, cfg: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Append the four parts, ``risk_score`` and ``risk_level``.

    Needs the vitals, ``shock_index``, ``map`` and the three slopes (or a
    ``trend_score`` column); ``anomaly_score`` is optional.
    """
    cols = df.columns
    parts = {
        "vital_severity": vital_severity(),
        "anomaly_component": anomaly_component(cols),
        "combination_score": combination_score(cols),
    }
    if "trend_score" not in cols:
        parts["trend_score"] = trend_score()
    df = df.withColumns(parts)
    total = (
        F.lit(cfg.w_severity) * F.col("vital_severity")
        + F.lit(cfg.w_trend) * F.col("trend_score")
        + F.lit(cfg.w_anomaly) * F.col("anomaly_component")
        + F.lit(cfg.w_combination) * F.col("combination_score")
    )
    df = df.withColumn("risk_score", clip(total, 0.0, 10.0))
    return df.withColumn("risk_level", risk_level("risk_score"))
