"""Artifact flags: range, spike, dropout and motion, and their OR.

Flags belong to the reading, not to a channel: each is the OR over the four
vitals.  None is ever NULL; a comparison with a missing value is false.
The spike and motion rules look at most three rows back and three ahead, so
they run on chunks framed with that reach (see ``plans.series``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.config import VITALS, ArtifactConfig, SeriesSpec
from vitalspark.functions.columns import is_true
from vitalspark.plans.series import DEFAULT_SPEC, SEQ, in_chunk, with_window

DEFAULT_ARTIFACTS = ArtifactConfig()

FLAGS = ("artifact_range", "artifact_spike", "artifact_dropout", "artifact_motion")

# Rows a flag may look back and ahead.
REACH_BEFORE = 3
REACH_AFTER = 3


def range_flag(cfg: ArtifactConfig = DEFAULT_ARTIFACTS) -> Column:
    """True when any vital is strictly outside its physiological range."""
    out = F.lit(False)
    for v in VITALS:
        lo, hi = cfg.ranges[v]
        out = out | is_true((F.col(v) < F.lit(lo)) | (F.col(v) > F.lit(hi)))
    return out


def dropout_flag() -> Column:
    """True when any vital is missing."""
    out = F.lit(False)
    for v in VITALS:
        out = out | F.col(v).isNull()
    return out


def _spike_columns(df: DataFrame, keys, cfg: ArtifactConfig) -> DataFrame:
    """Per-vital spike seeds and their reversal extension, then the row flag.

    Row i is a seed when |x[i]-x[i-1]| * rate exceeds the channel limit.  A
    seed also flags rows i+1 and i+2 when row i+3 exists and the present steps
    x[j]-x[j-1], j = i+1..i+3, include one rising and one non-rising step.
    """
    w = in_chunk(keys)
    stage1 = {}
    for v in VITALS:
        x = F.col(v)
        limit = cfg.max_rate[v]
        seed = is_true(F.abs((x - F.lag(x, 1).over(w)) * F.lit(cfg.sampling_rate)) > F.lit(limit))
        steps = [F.lead(x, j).over(w) - (F.lead(x, j - 1).over(w) if j > 1 else x) for j in (1, 2, 3)]
        rising = F.lit(False)
        falling = F.lit(False)
        for d in steps:
            rising = rising | is_true(d > F.lit(0.0))
            falling = falling | is_true(d <= F.lit(0.0))
        has_third = F.lead(F.col(SEQ), 3).over(w).isNotNull()
        stage1[f"_seed_{v}"] = seed
        stage1[f"_ext_{v}"] = seed & has_third & rising & falling
    df = df.withColumns(stage1)
    flag = F.lit(False)
    for v in VITALS:
        ext = F.col(f"_ext_{v}")
        flag = (
            flag
            | F.col(f"_seed_{v}")
            | F.coalesce(F.lag(ext, 1).over(w), F.lit(False))
            | F.coalesce(F.lag(ext, 2).over(w), F.lit(False))
        )
    df = df.withColumn("artifact_spike", flag)
    return df.drop(*[f"_seed_{v}" for v in VITALS], *[f"_ext_{v}" for v in VITALS])


def _motion_column(df: DataFrame, keys, cfg: ArtifactConfig) -> DataFrame:
    if "motion_vibration" not in df.columns:
        return df.withColumn("artifact_motion", F.lit(False))
    high = is_true(F.col("motion_vibration") > F.lit(cfg.motion_threshold)).cast("int")
    r = cfg.motion_radius
    near = F.max(high).over(in_chunk(keys).rowsBetween(-r, r))
    return df.withColumn("artifact_motion", F.coalesce(near == F.lit(1), F.lit(False)))


def add_flags_framed(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: ArtifactConfig = DEFAULT_ARTIFACTS) -> DataFrame:
    """Append the four flags and ``artifact_any`` to rows framed with reach 3/3."""
    keys = list(spec.keys)
    df = df.withColumns({"artifact_range": range_flag(cfg), "artifact_dropout": dropout_flag()})
    df = _spike_columns(df, keys, cfg)
    df = _motion_column(df, keys, cfg)
    anyf = F.col("artifact_range") | F.col("artifact_spike") | F.col("artifact_dropout") | F.col("artifact_motion")
    return df.withColumn("artifact_any", anyf)


def detect_artifacts(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: ArtifactConfig = DEFAULT_ARTIFACTS) -> DataFrame:
    """Append ``artifact_range``, ``artifact_spike``, ``artifact_dropout``,
    ``artifact_motion`` and ``artifact_any`` to numbered readings."""
    return with_window(df, REACH_BEFORE, REACH_AFTER, lambda f: add_flags_framed(f, spec, cfg), spec)
