"""Batch flows over many patients: clean, featurize, score, rate risk.

Shuffles of full rows, all keyed so that no patient lands in one task:

1. numbering, by ``(patient, hour bucket)``;
2. flags and repair, by ``(patient, chunk)`` with a reach of 3 rows; the
   repair's cross-chunk anchors join on the same keys, so only their small
   summary table moves;
3. rolling features, slopes and confidence, by ``(patient, chunk)`` with a
   reach of 299 rows; z-score statistics and imputation anchors again join
   on the same keys, and the forest scores each Arrow batch in place;
4. smoothing of anomaly flags (only for models with a smoothing window),
   with a reach of ``window - 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.config import VITALS, ArtifactConfig, FeatureConfig, RiskConfig, SeriesSpec
from vitalspark.operators.artifacts import DEFAULT_ARTIFACTS, FLAGS, REACH_AFTER, REACH_BEFORE, add_flags_framed
from vitalspark.operators.features import (
    DEFAULT_FEATURES,
    changes,
    derived_indices,
    impute_chunked,
    prefer_cleaned,
    roc_framed,
    rolling_framed,
    trailing_stats,
    zscore_chunked,
)
from vitalspark.operators.forest import add_scores
from vitalspark.operators.repair import blank_flagged, interpolate_chunked
from vitalspark.operators.risk import DEFAULT_RISK, confidence_framed, recent_artifacts, risk_columns, slopes, slopes_framed, with_confidence
from vitalspark.plans.series import CHUNK, DEFAULT_SPEC, SEQ, chunked, framed, home_rows, in_chunk, number_series, with_arrays, with_window
from vitalspark.session import materialize
from vitalspark.sources.model_store import ForestModel


def flag_and_clean(
    numbered: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    cfg: ArtifactConfig = DEFAULT_ARTIFACTS,
    checkpoint: bool = True,
) -> DataFrame:
    """Numbered readings plus the five flags and the four ``{v}_cleaned``.

    With ``checkpoint`` the flagged rows are materialized, and only those with
    a flag and the rows beside them go through the repair: the nearest valid
    value of a flagged row stands right beside one.
    """
    flagged = add_flags_framed(framed(numbered, REACH_BEFORE, REACH_AFTER, spec), spec, cfg)
    if not checkpoint or spec.bounded:
        flagged = materialize(home_rows(flagged), "flagged") if checkpoint else home_rows(flagged)
        return interpolate_chunked(blank_flagged(flagged), spec).drop(CHUNK)
    # Copied rows have no exact flags, so the ends of a chunk always count.
    place = F.col(SEQ) % F.lit(spec.chunk_rows)
    beside = F.max("artifact_any").over(in_chunk(list(spec.keys)).rowsBetween(-1, 1))
    flagged = flagged.withColumn("_beside", beside | place.isin(0, spec.chunk_rows - 1))
    flagged = blank_flagged(materialize(home_rows(flagged), "flagged"))
    repaired = interpolate_chunked(flagged.where("_beside"), spec).where("artifact_any")
    return flagged.where(~F.col("artifact_any")).unionByName(repaired).drop(CHUNK, "_beside")


def clean_recordings(
    readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, cfg: ArtifactConfig = DEFAULT_ARTIFACTS, checkpoint: bool = True
) -> DataFrame:
    """Number, flag and repair raw readings."""
    return flag_and_clean(number_series(readings, spec), spec, cfg, checkpoint)


def featurize(
    cleaned: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    fcfg: FeatureConfig = DEFAULT_FEATURES,
    rcfg: RiskConfig = DEFAULT_RISK,
    checkpoint: bool = True,
    risk: bool = True,
    narrow: bool = False,
) -> DataFrame:
    """Cleaned rows to the 28 features, slopes and confidence; keeps ``_chunk``.

    Without ``risk``, slopes and confidence are left out; ``narrow`` leaves
    out what neither model nor risk reads: rolling minima and maxima, and the
    ``{v}_cleaned``, which equal the vitals from here on.

    Vitals are replaced by their cleaned values first.  With ``checkpoint``
    these rows, which the z-scores read twice, and the result are
    materialized.  Bounded series read their rows once and need neither.
    """
    checkpoint = checkpoint and not spec.bounded
    df = prefer_cleaned(cleaned)
    df = df.drop(*(f"{v}_cleaned" for v in VITALS)) if narrow else df
    df = materialize(df, "repaired") if checkpoint else df
    count = df.count() if checkpoint else None
    df = zscore_chunked(chunked(df, spec), spec, saved=checkpoint).drop(CHUNK)
    reach = (max(fcfg.window, rcfg.slope_window, rcfg.confidence_window) if risk else fcfg.window) - 1

    if spec.bounded:
        f = roc_framed(framed(df, reach, 0, spec), spec)
        f = confidence_framed(slopes_framed(f, spec, rcfg), spec, rcfg) if risk else f
        return derived_indices(home_rows(rolling_framed(f, spec, fcfg, extremes=not narrow)))
    steps = [changes(), trailing_stats(fcfg, extremes=not narrow)]
    if risk:
        steps += [slopes(spec, rcfg), *([recent_artifacts(rcfg)] if "artifact_any" in df.columns else [])]
    out = with_arrays(df, reach, 0, steps, spec, count)
    out = derived_indices(with_confidence(out, rcfg) if risk else out)
    return materialize(out, "features") if checkpoint else out


def smooth_columns(df: DataFrame, wanted: dict[str, tuple[str, int]], spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Add columns "more than half of a flag's last ``window`` values are set".

    ``wanted`` names the flag and window of each column.  Rows with fewer than
    ``window // 2`` rows in the frame keep their flag.  The count of set flags
    is a running count minus the running count ``window`` rows earlier, and
    "more than half" is ``2*set > rows``, all in integers.
    """
    runs = {flag: f"_set_run_{i}" for i, flag in enumerate(dict.fromkeys(flag for flag, _ in wanted.values()))}

    def smooth(f: DataFrame) -> DataFrame:
        keys = list(spec.keys)
        past = Window.partitionBy(*keys, CHUNK).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, 0)
        f = f.withColumns({run: F.sum(F.col(flag).cast("long")).over(past) for flag, run in runs.items()})
        cols = {}
        for name, (flag, window) in wanted.items():
            earlier = F.coalesce(F.lag(runs[flag], window).over(in_chunk(keys)), F.lit(0))
            set_count = F.col(runs[flag]) - earlier
            rows = F.least(F.col(SEQ) + F.lit(1), F.lit(window))
            cols[name] = F.when(rows >= F.lit(window // 2), F.lit(2) * set_count > rows).otherwise(F.col(flag))
        return f.withColumns(cols).drop(*runs.values())

    return with_window(df, max(window for _, window in wanted.values()) - 1, 0, smooth, spec)


def smooth_flags(df: DataFrame, window: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace ``is_anomaly`` by its smoothed value (see :func:`smooth_columns`)."""
    return smooth_columns(df, {"is_anomaly": ("is_anomaly", window)}, spec)


def score_features(
    features: DataFrame,
    model: ForestModel,
    spec: SeriesSpec = DEFAULT_SPEC,
    fcfg: FeatureConfig = DEFAULT_FEATURES,
    smooth: bool = True,
) -> DataFrame:
    """Impute, score and flag featurized rows (which carry ``_chunk``).

    Smooths the flag when the model has a smoothing window and ``smooth``.
    Nothing is saved here: whoever reads the result more than once saves the
    columns that it needs.
    """
    if fcfg.names() != list(model.feature_names):
        raise ValueError(f"model {model.version} expects features {model.feature_names}")
    scored = add_scores(impute_chunked(features, spec, fcfg, "score"), model).drop(CHUNK)
    if smooth and model.smoothing_window:
        scored = smooth_flags(scored, model.smoothing_window, spec)
    return scored


def score_readings_table(
    readings: DataFrame,
    model: ForestModel,
    spec: SeriesSpec = DEFAULT_SPEC,
    acfg: ArtifactConfig = DEFAULT_ARTIFACTS,
    fcfg: FeatureConfig = DEFAULT_FEATURES,
    rcfg: RiskConfig = DEFAULT_RISK,
    smooth: bool = True,
) -> DataFrame:
    """The full batch scoring flow; every intermediate column is kept."""
    cleaned = clean_recordings(readings, spec, acfg)
    scored = score_features(featurize(cleaned, spec, fcfg, rcfg), model, spec, fcfg, smooth)
    return risk_columns(scored, rcfg)


SCORED_COLUMNS = (
    "patient_id",
    "seq",
    "timestamp",
    "scenario",
    *VITALS,
    *FLAGS,
    "artifact_any",
    "anomaly_score",
    "anomaly_prediction",
    "is_anomaly",
    "risk_score",
    "risk_level",
    "confidence",
)
