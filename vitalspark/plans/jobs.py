"""Queries and jobs over a folder of tables.

Every function takes ``(spark, data_dir)`` (plus optional parameters) and
reads ``vitals``, ``vital_requests``, ``export_lines``, ``bump_schedule`` or
the ``forest_*`` model tables from that folder as ``{name}.parquet``.  Jobs
that save tables write them under ``out`` or, when it is not given, a new
folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.config import NORMAL_SCENARIO, VITALS, FeatureConfig, RiskConfig
from vitalspark.operators import evaluation, explain, faults, reports
from vitalspark.operators.alerts import alert_reason, should_alert, simple_alert
from vitalspark.operators.artifacts import FLAGS, detect_artifacts
from vitalspark.operators.features import (
    DEFAULT_FEATURES,
    derived_indices,
    impute_chunked,
    prefer_cleaned,
    rate_of_change,
    rolling_stats,
    threshold_anomalies,
    without_gaps,
    zscore,
)
from vitalspark.operators.forest import (
    DEFAULT_FOREST,
    NODE_SCHEMA,
    fit_forest,
    fit_scaler,
    flag_scores,
    params_frame,
    same_scores,
    score_column,
)
from vitalspark.operators.quantiles import exact_quantile
from vitalspark.operators.repair import clean_median, clean_remove, fill_gaps
from vitalspark.operators.risk import (
    anomaly_component,
    combination_score,
    data_confidence,
    risk_columns,
    rolling_slope,
    trend_score,
    vital_severity,
)
from vitalspark.plans.batch import (
    SCORED_COLUMNS,
    clean_recordings,
    featurize,
    flag_and_clean,
    score_features,
    smooth_flags,
)
from vitalspark.plans.series import CHUNK, SEQ, chunked, elapsed_seconds, number_series
from vitalspark.plans.service import format_predictions, score_batch_requests, score_single_requests, split_requests
from vitalspark.session import materialize, new_location, saves_result, writes_result
from vitalspark.sources import model_store
from vitalspark.sources.exports import parse_export_lines
from vitalspark.sources.messages import parse_messages, validate_readings
from vitalspark.sources.readings import (
    READING_SCHEMA,
    read_patients,
    read_readings,
    read_stage,
    write_by_patient,
    write_stage,
)
from vitalspark.streaming.scoring import read_stream_output, stream_single, stream_with_history

KEY = ["patient_id", SEQ]
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]
NUMBERED_COLUMNS = ["patient_id", SEQ, "timestamp", *VITALS, "motion_vibration", "scenario", "event_time_sec"]
CLEANED = [f"{v}_cleaned" for v in VITALS]


SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each query that SQL can state.

    Each ``sql/{name}.sql`` runs over the tables registered as views under
    their names and is used as an independent check of the Spark query.
    """
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()
    return out


# --- loading --------------------------------------------------------------


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """The folder's readings, or those of ``source``: Parquet, or CSV if it ends in .csv."""
    path = source or f"{data_dir}/vitals.parquet"
    return read_readings(spark, path, fmt="csv" if path.rstrip("/").endswith(".csv") else "parquet")


def numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_series(readings(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered readings with flags and interpolated ``{v}_cleaned``."""
    return clean_recordings(readings(spark, data_dir))


def model(spark: SparkSession, data_dir: str, version: str = "v2") -> model_store.ForestModel:
    return model_store.load_model(*model_store.read_model_tables(spark, data_dir), version)


def served_model(spark: SparkSession, data_dir: str) -> model_store.ForestModel:
    return model_store.load_served(*model_store.read_model_tables(spark, data_dir))


def scored(
    spark: SparkSession,
    data_dir: str,
    version: str = "v2",
    smooth: bool = True,
    model_dir: str | None = None,
    source: str | None = None,
    risk: bool = True,
) -> DataFrame:
    """Readings flagged, repaired, scored with a stored version and rated.

    The flag is smoothed when the version has a smoothing window and
    ``smooth`` is set; risk always uses the unsmoothed score.  The model comes
    from ``model_dir`` and the readings from ``source`` where these are given.
    Without ``risk`` there are scores and flags only.
    """
    m = model(spark, model_dir or data_dir, version)
    s = score_features(featurize(clean_recordings(readings(spark, data_dir, source)), risk=risk, narrow=True), m, smooth=smooth)
    return risk_columns(s) if risk else s


def labelled(spark: SparkSession, data_dir: str, version: str = "v2", risk: bool = False) -> DataFrame:
    return evaluation.ground_truth(scored(spark, data_dir, version, risk=risk))


def output_path(spark: SparkSession, out: str | None, name: str) -> str:
    return out or new_location(spark, name)


# --- scans, sources and sinks ---------------------------------------------------


def q_read_readings(spark, data_dir):
    return readings(spark, data_dir)


def q_number_series(spark, data_dir):
    return numbered(spark, data_dir).select(*NUMBERED_COLUMNS)


def q_write_stage(spark, data_dir, out=None, fmt="parquet"):
    path = output_path(spark, out, "stage")
    write_stage(readings(spark, data_dir), path, fmt)
    return read_stage(spark, path, fmt=fmt)


def q_write_by_patient(spark, data_dir, out=None):
    path = output_path(spark, out, "by_patient")
    write_by_patient(readings(spark, data_dir), path)
    back = read_patients(spark, path)
    return back.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def q_ingest_exports(spark, data_dir, out=None):
    good, bad = parse_export_lines(table(spark, data_dir, "export_lines"))
    path = output_path(spark, out, "ingest_exports")
    good.write.mode("overwrite").parquet(f"{path}/readings")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/readings")


def q_parse_messages(spark, data_dir, now=None):
    return parse_messages(table(spark, data_dir, "vital_requests"), now)


def q_validate_readings(spark, data_dir, now=None):
    checked = validate_readings(parse_messages(table(spark, data_dir, "vital_requests"), now))
    return checked.select("request_id", "position", "accepted", "violations")


def q_select_patient(spark, data_dir, patient_id=None):
    df = readings(spark, data_dir)
    if patient_id is None:
        # The patient with the most readings, found by an aggregate.
        patient_id = df.groupBy("patient_id").count().orderBy(F.desc("count"), "patient_id").first()[0]
    # Filtered first, so that only this patient's rows are numbered.
    return number_series(df.where(F.col("patient_id") == F.lit(patient_id))).select(*NUMBERED_COLUMNS)


def q_split_cohorts(spark, data_dir):
    df = readings(spark, data_dir)
    return df.withColumn("is_normal", F.coalesce(F.col("scenario") == F.lit(NORMAL_SCENARIO), F.lit(False)))


def q_elapsed_seconds(spark, data_dir):
    out = elapsed_seconds(chunked(numbered(spark, data_dir))).drop(CHUNK)
    return out.select("patient_id", SEQ, "timestamp", "elapsed_sec")


# --- artifacts and repair ---------------------------------------------------------


def _flags(spark, data_dir):
    return detect_artifacts(numbered(spark, data_dir))


def q_flag_range(spark, data_dir):
    return _flags(spark, data_dir).select(*KEY, "artifact_range")


def q_flag_spike(spark, data_dir):
    return _flags(spark, data_dir).select(*KEY, "artifact_spike")


def q_flag_dropout(spark, data_dir):
    return _flags(spark, data_dir).select(*KEY, "artifact_dropout")


def q_flag_motion(spark, data_dir):
    return _flags(spark, data_dir).select(*KEY, "artifact_motion")


def q_detect_artifacts(spark, data_dir):
    return _flags(spark, data_dir).select(*KEY, *FLAGS, "artifact_any")


def q_fill_gaps(spark, data_dir):
    return fill_gaps(numbered(spark, data_dir)).select(*KEY, *[f"{v}_filled" for v in VITALS])


@saves_result
def q_clean_interpolate(spark, data_dir):
    return cleaned(spark, data_dir).select(*KEY, *CLEANED)


def q_clean_median(spark, data_dir):
    return clean_median(numbered(spark, data_dir)).select(*KEY, *CLEANED)


def q_clean_remove(spark, data_dir):
    return clean_remove(_flags(spark, data_dir)).select(*KEY, *CLEANED)


CLEAN_COLUMNS = [*NUMBERED_COLUMNS, *FLAGS, "artifact_any", *CLEANED]


@writes_result
def q_clean_recordings(spark, data_dir, out=None):
    """Clean raw readings; save the cleaned table and per-patient artifact summaries."""
    path = output_path(spark, out, "clean_recordings")
    cleaned(spark, data_dir).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{path}/cleaned")
    result = spark.read.parquet(f"{path}/cleaned")
    reports.artifact_summary(result).write.mode("overwrite").parquet(f"{path}/artifact_summary")
    return result


# --- features ---------------------------------------------------------------------


def _prefer(spark, data_dir):
    return derived_indices(prefer_cleaned(cleaned(spark, data_dir)))


@saves_result
def q_prefer_cleaned(spark, data_dir):
    return prefer_cleaned(cleaned(spark, data_dir)).select(*KEY, *VITALS)


def _features(spark, data_dir):
    return featurize(cleaned(spark, data_dir), risk=False)


@saves_result
def q_rolling_stats(spark, data_dir):
    names = [c for c in FeatureConfig().all_names() if c.endswith("_60s")]
    return rolling_stats(prefer_cleaned(cleaned(spark, data_dir))).select(*KEY, *names)


@saves_result
def q_rate_of_change(spark, data_dir):
    return rate_of_change(prefer_cleaned(cleaned(spark, data_dir))).select(*KEY, *[f"{v}_roc" for v in VITALS])


@saves_result
def q_zscore(spark, data_dir):
    repaired = materialize(prefer_cleaned(cleaned(spark, data_dir)).select(*KEY, *VITALS), "repaired")
    return zscore(repaired).select(*KEY, *[f"{v}_zscore" for v in VITALS])


@saves_result
def q_derived_indices(spark, data_dir):
    return _prefer(spark, data_dir).select(*KEY, "shock_index", "map", "pulse_pressure", "hr_spo2_ratio")


@saves_result
def q_extract_features(spark, data_dir):
    return _features(spark, data_dir).select(*KEY, *FeatureConfig().all_names())


@saves_result
def q_impute_features(spark, data_dir, mode="score"):
    return impute_chunked(_features(spark, data_dir), mode=mode).select(*KEY, "features")


@saves_result
def q_threshold_anomalies(spark, data_dir):
    return threshold_anomalies(_prefer(spark, data_dir)).select(*KEY, "statistical_anomaly")


# --- model --------------------------------------------------------------------------


def _normal(feats):
    return feats.where(F.col("scenario") == F.lit(NORMAL_SCENARIO))


def _normal_features(spark, data_dir):
    """Features of the normal cohort; a patient's readings share one scenario,
    so the other patients are left out at the scan."""
    return featurize(clean_recordings(_normal(readings(spark, data_dir))), risk=False, narrow=True)


def _training(spark, data_dir, mode="fit"):
    return impute_chunked(_normal_features(spark, data_dir), mode=mode).drop(CHUNK)


@saves_result
def q_scale_features(spark, data_dir):
    return fit_scaler(_training(spark, data_dir), DEFAULT_FEATURES.names())


def _scaled(training, scaler_rows):
    x = F.array(
        *[
            F.coalesce((F.element_at("features", i + 1) - F.lit(r["mean"])) / F.lit(r["scale"]), F.lit(0.0))
            for i, r in enumerate(scaler_rows)
        ]
    )
    return training.select("patient_id", SEQ, x.alias("x"))


def fit_models(spark, feats, versions):
    """:func:`fit_on` the normal cohort of featurized rows."""
    return fit_on(spark, materialize(impute_chunked(_normal(feats), mode="fit").drop(CHUNK), "training"), versions)


def fit_on(spark, training, versions):
    """Fit scaler and forest once on all rows of ``training``, a saved table.

    Its ``features`` are imputed for fitting.  ``versions`` maps a version name
    to ``(contamination, smoothing_window)``; the same seed and rows give the same trees, so versions differ only in
    their thresholds, each an exact quantile of the training scores.
    Returns ``{version: (nodes, scaler, params)}``.
    """
    scaler = fit_scaler(training, DEFAULT_FEATURES.names()).orderBy("position")
    scaler_rows = scaler.collect()
    x = _scaled(training, scaler_rows)
    n = training.count()
    node_rows = fit_forest(x, n).collect()
    psi = min(DEFAULT_FOREST.sample_size, n)
    scored = training.withColumn("features", without_gaps("features"))
    out = {}
    scores = None
    for version, (contamination, smoothing) in versions.items():
        v = F.lit(version).alias("model_version")
        nodes_df = spark.createDataFrame(node_rows, NODE_SCHEMA).select(v, "*")
        scaler_df = spark.createDataFrame(scaler_rows, scaler.schema).select(v, "*")
        if scores is None:
            provisional = params_frame(spark, version, DEFAULT_FEATURES.window, contamination, 0.0, DEFAULT_FOREST, psi, smoothing)
            m = model_store.load_model(nodes_df, scaler_df, provisional, version)
            scores = materialize(scored.select(score_column(m).alias("s")), "training_scores")
        threshold, _ = exact_quantile(scores, "s", contamination)
        params = params_frame(spark, version, DEFAULT_FEATURES.window, contamination, threshold, DEFAULT_FOREST, psi, smoothing)
        out[version] = (nodes_df, scaler_df, params)
    return out


def fit_model(spark, data_dir, version="fitted", contamination=0.1, smoothing_window=None):
    """Fit scaler, forest and threshold on the normal cohort; returns the three tables."""
    return fit_models(spark, _normal_features(spark, data_dir), {version: (contamination, smoothing_window)})[version]


@writes_result
def q_fit_forest(spark, data_dir, out=None):
    """Fit a forest on the normal cohort and save its node, scaler and parameter tables."""
    nodes, scaler, params = fit_model(spark, data_dir)
    path = output_path(spark, out, "fit_forest")
    model_store.save_model_tables(nodes, scaler, params, path, "fitted")
    return spark.read.parquet(f"{path}/forest_nodes.parquet").select(
        "tree_id", "node_id", "depth", "feature", "split", "n_rows"
    )


@saves_result
def q_anomaly_scores(spark, data_dir, version="v2"):
    return scored(spark, data_dir, version, smooth=False, risk=False).select(*KEY, "anomaly_score")


def _calibration_scores(spark, data_dir, version):
    m = model(spark, data_dir, version)
    train = _training(spark, data_dir, "score")
    return m, train.select(score_column(m).alias("anomaly_score"))


@writes_result
def q_calibrate_threshold(spark, data_dir, version="v2", contamination=None):
    m, scores = _calibration_scores(spark, data_dir, version)
    c = m.contamination if contamination is None else contamination
    threshold, n = exact_quantile(scores, "anomaly_score", c)
    return spark.createDataFrame(
        [(version, float(c), int(n), threshold)],
        "model_version string, contamination double, training_rows bigint, threshold double",
    )


@saves_result
def q_approx_threshold(spark, data_dir, version="v2", contamination=None, accuracy=10_000):
    m, scores = _calibration_scores(spark, data_dir, version)
    c = m.contamination if contamination is None else contamination
    return scores.agg(
        F.lit(version).alias("model_version"),
        F.lit(float(c)).alias("contamination"),
        F.count(F.lit(1)).alias("training_rows"),
        F.percentile_approx("anomaly_score", F.lit(float(c)), accuracy).alias("threshold"),
    )


@saves_result
def q_predict_anomalies(spark, data_dir, version="v2"):
    return scored(spark, data_dir, version, smooth=False, risk=False).select(
        *KEY, "anomaly_score", "anomaly_prediction", "is_anomaly"
    )


@saves_result
def q_smooth_anomalies(spark, data_dir, version="v2", window=None):
    m = model(spark, data_dir, version)
    raw = scored(spark, data_dir, version, smooth=False, risk=False)
    w = window or m.smoothing_window or 30
    return smooth_flags(raw, w).select(*KEY, "is_anomaly")


@saves_result
def q_model_summary(spark, data_dir):
    nodes, scaler, params = model_store.read_model_tables(spark, data_dir)
    sizes = nodes.groupBy("model_version").agg(
        F.count_distinct("tree_id").alias("n_trees"), F.count(F.lit(1)).alias("n_nodes")
    )
    feats = scaler.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_features"))
    base = (
        params.select("model_version", "window_size", "contamination", "smoothing_window")
        .join(feats, "model_version", "left")
        .join(sizes, "model_version", "left")
    )
    fitted = model_store.versions_with_nodes(nodes)
    models = [model(spark, data_dir, r[0]) for r in params.select("model_version").collect() if r[0] in fitted]
    metric_rows = []
    if models:
        rows = impute_chunked(featurize(cleaned(spark, data_dir), risk=False, narrow=True)).drop(CHUNK)
        # Versions that share their trees share their scores.
        first_like = [next(j for j, other in enumerate(models) if same_scores(m, other)) for m in models]
        rows = rows.withColumns({f"_s{j}": score_column(models[j]) for j in sorted(set(first_like))})
        kept = [*KEY, "timestamp", "scenario", "event_time_sec", *(f"_s{j}" for j in sorted(set(first_like)))]
        rows = materialize(rows.select(*kept), "scores")
        for m, j in zip(models, first_like, strict=True):
            flagged = flag_scores(rows.withColumn("anomaly_score", F.col(f"_s{j}")), m)
            flagged = smooth_flags(flagged, m.smoothing_window) if m.smoothing_window else flagged
            metric_rows.append(
                evaluation.classification_metrics(evaluation.ground_truth(flagged)).select(
                    F.lit(m.version).alias("model_version"), "precision", "recall", "f1_score", "false_positive_rate"
                )
            )
    out = base
    if metric_rows:
        metrics = metric_rows[0]
        for m in metric_rows[1:]:
            metrics = metrics.unionByName(m)
        out = out.join(metrics, "model_version", "left")
    else:
        for c in ("precision", "recall", "f1_score", "false_positive_rate"):
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(
        "model_version",
        F.coalesce(F.col("n_features"), F.lit(0)).cast("long").alias("n_features"),
        "window_size",
        "contamination",
        F.col("n_nodes").isNotNull().alias("is_fitted"),
        F.coalesce(F.col("n_trees"), F.lit(0)).cast("long").alias("n_trees"),
        F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long").alias("n_nodes"),
        "precision",
        "recall",
        "f1_score",
        "false_positive_rate",
    )


def q_model_roundtrip(spark, data_dir, out=None):
    nodes, scaler, params = model_store.read_model_tables(spark, data_dir)
    fitted = model_store.versions_with_nodes(nodes)
    version = "v2" if "v2" in fitted else "v1"
    path = output_path(spark, out, "model_roundtrip")
    model_store.save_model_tables(nodes, scaler, params, path, version)
    back_nodes, _, _ = model_store.read_model_tables(spark, path)
    return back_nodes.select("model_version", "tree_id", "node_id", "depth", "feature", "split", "n_rows")


# --- risk and alerts -------------------------------------------------------------------


@saves_result
def q_vital_severity(spark, data_dir):
    return _prefer(spark, data_dir).select(*KEY, vital_severity().alias("vital_severity"))


@saves_result
def q_rolling_slope(spark, data_dir):
    return rolling_slope(prefer_cleaned(cleaned(spark, data_dir))).select(
        *KEY, "heart_rate_slope", "spo2_slope", "sbp_slope"
    )


@saves_result
def q_trend_score(spark, data_dir):
    return rolling_slope(prefer_cleaned(cleaned(spark, data_dir))).select(*KEY, trend_score().alias("trend_score"))


@saves_result
def q_combination_score(spark, data_dir):
    df = _prefer(spark, data_dir)
    return df.select(*KEY, combination_score(df.columns).alias("combination_score"))


@saves_result
def q_anomaly_component(spark, data_dir, version="v2"):
    df = scored(spark, data_dir, version, smooth=False, risk=False)
    return df.select(*KEY, anomaly_component(df.columns).alias("anomaly_component"))


@saves_result
def q_risk_level(spark, data_dir, version="v2"):
    return scored(spark, data_dir, version).select(*KEY, "risk_score", "risk_level")


@saves_result
def q_data_confidence(spark, data_dir):
    return data_confidence(prefer_cleaned(cleaned(spark, data_dir))).select(*KEY, "confidence")


@saves_result
def q_risk_score(spark, data_dir, version="v2"):
    return scored(spark, data_dir, version).select(*KEY, "risk_score", "risk_level", "confidence")


def _alerting(spark, data_dir, version="v2", suppress_threshold=0.5):
    df = scored(spark, data_dir, version).withColumn("should_alert", should_alert(suppress_threshold))
    return df.withColumn("alert_reason", alert_reason(df.columns))


@saves_result
def q_should_alert(spark, data_dir, version="v2", suppress_threshold=0.5):
    return _alerting(spark, data_dir, version, suppress_threshold).select(*KEY, "should_alert")


@saves_result
def q_alert_reasons(spark, data_dir, version="v2"):
    return _alerting(spark, data_dir, version).select(*KEY, "should_alert", "alert_reason")


@saves_result
def q_simple_alert(spark, data_dir, version="v2"):
    return scored(spark, data_dir, version).select(*KEY, simple_alert().alias("simple_alert"))


@writes_result
def q_score_with_model(spark, data_dir, version="v2", out=None, model_dir=None, source=None):
    """Score all readings with a stored version and save the scored table.

    ``model_dir`` is a folder that a fitting job wrote; ``source`` names other
    readings than the folder's.
    """
    path = output_path(spark, out, f"scored_{version}")
    scored(spark, data_dir, version, model_dir=model_dir, source=source).select(
        *SCORED_COLUMNS, "event_time_sec"
    ).write.mode("overwrite").parquet(path)
    # The onset of an event is saved for evaluation and is no part of the result.
    return spark.read.parquet(path).select(*SCORED_COLUMNS)


@writes_result
def q_train_and_score(spark, data_dir, out=None):
    """Fit v1 (contamination 0.10) and v2 (0.05, smoothing 30); save both prediction tables.

    Features are built once; both versions share the fitted trees and scaler.
    Returns the v2 predictions with their model version.
    """
    path = output_path(spark, out, "train_and_score")
    feats = featurize(cleaned(spark, data_dir), narrow=True)
    fitted = fit_models(spark, feats, {"v1": (0.10, None), "v2": (0.05, 30)})

    result, rows = None, None
    # Risk is rated without most of the model's features.
    unused = [c for c in FeatureConfig().names() if c not in ("shock_index", "map")]
    for version, (n, s, p) in fitted.items():
        model_store.save_model_tables(n, s, p, f"{path}/model_{version}", version)
        m = model_store.load_model(n, s, p, version)
        # Versions share their trees, so the rows are scored once.
        rows = materialize(score_features(feats, m, smooth=False).drop("features", *unused), "scores") if rows is None else rows
        preds = flag_scores(rows, m)
        preds = smooth_flags(preds, m.smoothing_window) if m.smoothing_window else preds
        preds = risk_columns(preds).select(*SCORED_COLUMNS)
        preds.write.mode("overwrite").parquet(f"{path}/predictions_{version}")
        result = spark.read.parquet(f"{path}/predictions_{version}").withColumn("model_version", F.lit(version))
    return result


# --- evaluation -------------------------------------------------------------------------


def q_ground_truth(spark, data_dir):
    return evaluation.ground_truth(numbered(spark, data_dir)).select(*KEY, "ground_truth")


@saves_result
def q_classification_metrics(spark, data_dir, version="v2"):
    return evaluation.classification_metrics(labelled(spark, data_dir, version))


@saves_result
def q_confusion_matrix(spark, data_dir, version="v2"):
    return evaluation.confusion_matrix(labelled(spark, data_dir, version))


@saves_result
def q_metrics_by_scenario(spark, data_dir, version="v2"):
    return evaluation.metrics_by_scenario(labelled(spark, data_dir, version))


@saves_result
def q_alert_latency(spark, data_dir, version="v2"):
    columns = [*KEY, "timestamp", "scenario", "is_anomaly", "ground_truth"]
    return evaluation.alert_latency(materialize(labelled(spark, data_dir, version).select(*columns), "labelled"))


@saves_result
def q_failure_cases(spark, data_dir, version="v2", n=3):
    rows = labelled(spark, data_dir, version, risk=True).select(*SCORED_COLUMNS, "ground_truth")
    return evaluation.failure_cases(materialize(rows, "labelled"), n)


@saves_result
def q_compare_models(spark, data_dir):
    """v1 against smoothed v2 on false alarms, precision and recall, from one feature pass."""
    m1, m2 = model(spark, data_dir, "v1"), model(spark, data_dir, "v2")
    feats = impute_chunked(featurize(cleaned(spark, data_dir), risk=False, narrow=True)).drop(CHUNK)
    both = feats.withColumn("_s1", score_column(m1))
    both = both.withColumn("_s2", F.col("_s1") if same_scores(m1, m2) else score_column(m2))
    kept = ["patient_id", SEQ, "timestamp", "scenario", "event_time_sec", "_s1", "_s2"]
    both = materialize(both.select(*kept), "scores")
    both = both.withColumn("_f1", F.col("_s1") < F.lit(m1.threshold)).withColumn(
        "is_anomaly", F.col("_s2") < F.lit(m2.threshold)
    )
    if m2.smoothing_window:
        both = smooth_flags(both, m2.smoothing_window)
    both = evaluation.ground_truth(both)
    counts = both.agg(
        *evaluation.confusion_aggs(flag="_f1", prefix="a_"), *evaluation.confusion_aggs(prefix="b_")
    )
    ma, mb = evaluation.metric_columns("a_"), evaluation.metric_columns("b_")
    fp1, fp2 = F.col("a_fp"), F.col("b_fp")
    red = fp1 - fp2
    prec_gain = F.coalesce(F.try_divide(F.lit(100.0) * (mb["precision"] - ma["precision"]), ma["precision"]), F.lit(0.0))
    recall_change = mb["recall"] - ma["recall"]
    return counts.select(
        fp1.alias("v1_false_positives"),
        fp2.alias("v2_false_positives"),
        red.alias("fp_reduction"),
        F.coalesce(F.try_divide(F.lit(100.0) * red, fp1.cast("double")), F.lit(0.0)).alias("fp_reduction_pct"),
        prec_gain.alias("precision_gain_pct"),
        recall_change.alias("recall_change"),
        F.when(recall_change < F.lit(-0.02), F.lit("v1")).otherwise(F.lit("v2")).alias("recommended"),
    )


@writes_result
def q_evaluate_model(spark, data_dir, version="v1", out=None, scored_table=None):
    """Score with v1 and report metrics; save latency, per-scenario metrics and failure cases.

    A ``scored_table`` that a scoring job saved is evaluated as it is.
    """
    path = output_path(spark, out, f"evaluate_{version}")
    labels_path = f"{path}/labelled"
    rows = evaluation.ground_truth(spark.read.parquet(scored_table)) if scored_table else labelled(spark, data_dir, version, risk=True)
    rows.select(*SCORED_COLUMNS, "event_time_sec", "ground_truth").write.mode("overwrite").parquet(labels_path)
    lab = spark.read.parquet(labels_path)
    evaluation.alert_latency(lab).write.mode("overwrite").parquet(f"{path}/alert_latency")
    evaluation.metrics_by_scenario(lab).write.mode("overwrite").parquet(f"{path}/metrics_by_scenario")
    evaluation.failure_cases(lab).write.mode("overwrite").parquet(f"{path}/failure_cases")
    return evaluation.classification_metrics(lab)


# --- explanations ---------------------------------------------------------------------------


def _explained(spark, data_dir):
    return scored(spark, data_dir, "v2")


@saves_result
def q_vital_contributions(spark, data_dir):
    cols = ["hr_contribution", "spo2_contribution", "bp_contribution", "total_contribution"]
    return explain.vital_contributions(_explained(spark, data_dir)).select(*KEY, *cols)


@saves_result
def q_simple_severity(spark, data_dir):
    return explain.simple_severity(_explained(spark, data_dir)).select(*KEY, "simple_severity")


@saves_result
def q_abnormality_scores(spark, data_dir):
    out = explain.abnormality_scores(_explained(spark, data_dir), prefix="_ab_")
    return out.select(*KEY, *[F.col(f"_ab_{s}").alias(s) for s in explain.SIGNALS])


@saves_result
def q_abnormality_grid(spark, data_dir):
    rows = _explained(spark, data_dir).select(*KEY, "timestamp", *explain.SIGNALS)
    return explain.abnormality_grid(materialize(rows, "signals"))


def _with_simple_alert(spark, data_dir, scored_table=None):
    rows = spark.read.parquet(scored_table) if scored_table else _explained(spark, data_dir)
    return rows.select(*SCORED_COLUMNS).withColumn("simple_alert", simple_alert())


@saves_result
def q_first_alerts(spark, data_dir):
    return explain.first_alerts(materialize(_with_simple_alert(spark, data_dir), "alerts"))


@writes_result
def q_explain_predictions(spark, data_dir, out=None, scored_table=None):
    """Abnormality grid of v2-scored readings, or of a saved ``scored_table``;
    saves contributions and first alerts."""
    path = output_path(spark, out, "explain")
    base_path = f"{path}/scored"
    _with_simple_alert(spark, data_dir, scored_table).write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    contrib = explain.vital_contributions(base).select(
        *KEY, "hr_contribution", "spo2_contribution", "bp_contribution", "total_contribution", "risk_score", "simple_alert"
    )
    contrib.write.mode("overwrite").parquet(f"{path}/contributions")
    explain.first_alerts(base).write.mode("overwrite").parquet(f"{path}/first_alerts")
    return explain.abnormality_grid(derived_indices(base))


# --- fault injection ---------------------------------------------------------------------------


def q_inject_outliers(spark, data_dir, channel="heart_rate", p=0.05, sigma=10.0, seed=7):
    return faults.inject_outliers(numbered(spark, data_dir), channel, p, sigma, seed).select(
        *KEY, "original", "value", "injected"
    )


def q_inject_dropouts(spark, data_dir, channel="spo2", p=0.02, seed=7):
    return faults.inject_dropouts(numbered(spark, data_dir), channel, p, seed).select(
        *KEY, "original", "value", "injected"
    )


def q_inject_bumps(spark, data_dir, channel="heart_rate"):
    bumps = table(spark, data_dir, "bump_schedule")
    return faults.inject_bumps(numbered(spark, data_dir), bumps, channel).select(*KEY, "value", "motion_vibration")


def q_fault_detection_recall(spark, data_dir, seed=11):
    """Inject outliers (heart rate) and dropouts (SpO2), detect artifacts, report recall per kind."""
    base = numbered(spark, data_dir)
    out = faults.inject_outliers(base, "heart_rate", 0.05, 10.0, seed).select(
        *base.columns, F.col("value").alias("_hr"), F.col("injected").alias("outlier")
    )
    out = out.withColumn("heart_rate", F.col("_hr")).drop("_hr")
    out = faults.inject_dropouts(out, "spo2", 0.02, seed).select(
        *out.columns, F.col("value").alias("_sp"), F.col("injected").alias("dropout")
    )
    out = out.withColumn("spo2", F.col("_sp")).drop("_sp")
    flagged = detect_artifacts(out)
    kinds = {"outlier": "outlier", "dropout": "dropout"}
    rows = flagged.agg(
        *[F.count_if(F.col(c)).alias(f"{k}_n") for k, c in kinds.items()],
        *[F.count_if(F.col(c) & F.col("artifact_any")).alias(f"{k}_d") for k, c in kinds.items()],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(k).alias("fault_kind"),
                F.col(f"{k}_n").alias("injected"),
                F.col(f"{k}_d").alias("detected"),
                F.coalesce(F.try_divide(F.col(f"{k}_d").cast("double"), F.col(f"{k}_n").cast("double")), F.lit(0.0)).alias(
                    "recall"
                ),
            )
            for k in kinds
        ]
    )
    return rows.select(F.explode(cells).alias("c")).select("c.*")


@saves_result
def q_repair_accuracy(spark, data_dir, p=0.05, seed=13):
    """Blank known values of every channel, repair by interpolation, report the error per channel."""
    # Values of flagged readings may be wrong themselves and are no measure.
    base = detect_artifacts(numbered(spark, data_dir))
    base = base.withColumn("_sound", ~F.col("artifact_any")).drop(*FLAGS, "artifact_any")
    out = base
    for v in VITALS:
        out = faults.inject_dropouts(out, v, p, seed).select(
            *out.columns, F.col("value").alias(f"_blank_{v}"), F.col("injected").alias(f"_inj_{v}"), F.col("original").alias(f"_orig_{v}")
        )
        out = out.withColumn(v, F.col(f"_blank_{v}")).drop(f"_blank_{v}")
    repaired = flag_and_clean(out)
    cells = F.array(
        *[
            F.struct(
                F.lit(v).alias("channel"),
                (F.col(f"_inj_{v}") & F.col("_sound")).alias("blanked"),
                F.col(f"_orig_{v}").alias("original"),
                F.col(f"{v}_cleaned").alias("repaired"),
            )
            for v in VITALS
        ]
    )
    long = repaired.select(F.explode(cells).alias("c")).select("c.*").where(F.col("blanked"))
    err = F.col("repaired") - F.col("original")
    return long.groupBy("channel").agg(
        F.count(F.lit(1)).alias("blanked"),
        F.count_if(F.col("repaired").isNull()).alias("unrepaired"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rms_error"),
        F.max(F.abs(err)).alias("max_abs_error"),
    )


# --- reports ------------------------------------------------------------------------------------


def q_artifact_summary(spark, data_dir):
    return reports.artifact_summary(_flags(spark, data_dir))


@saves_result
def q_patient_risk_summary(spark, data_dir, version="v2"):
    return reports.patient_risk_summary(scored(spark, data_dir, version))


@saves_result
def q_describe_by_scenario(spark, data_dir):
    return reports.describe_by_scenario(readings(spark, data_dir))


def q_dataset_manifest(spark, data_dir, out=None):
    """One-row description of the readings; saved as one JSON object."""
    m = reports.dataset_manifest(table(spark, data_dir, "vitals"))
    path = output_path(spark, out, "manifest")
    m.coalesce(1).write.mode("overwrite").json(path)
    return m


@saves_result
def q_residual_nulls(spark, data_dir):
    return reports.residual_nulls(cleaned(spark, data_dir))


@saves_result
def q_residual_invalid(spark, data_dir):
    return reports.residual_invalid(cleaned(spark, data_dir))


@saves_result
def q_signal_preservation(spark, data_dir):
    return reports.signal_preservation(cleaned(spark, data_dir))


@writes_result
def q_verify_cleaning(spark, data_dir, out=None):
    """Audit of the cleaned table; saves per-patient preservation and the overall artifact rate."""
    path = output_path(spark, out, "verify_cleaning")
    clean_path = f"{path}/cleaned"
    cleaned(spark, data_dir).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(clean_path)
    c = spark.read.parquet(clean_path)
    reports.signal_preservation(c).write.mode("overwrite").parquet(f"{path}/signal_preservation")
    c.agg(
        F.count_if("artifact_any").alias("artifact_count"),
        (F.lit(100.0) * F.avg(F.col("artifact_any").cast("double"))).alias("artifact_pct"),
    ).write.mode("overwrite").parquet(f"{path}/artifact_rate")
    return reports.residual_nulls(c).join(reports.residual_invalid(c), "channel")


# --- service scoring ---------------------------------------------------------------------------------


@writes_result
def q_score_readings(spark, data_dir, now=None, out=None):
    """Score single-reading requests; save predictions and the quarantines."""
    preds, rejected, broken = score_single_requests(table(spark, data_dir, "vital_requests"), served_model(spark, data_dir), now)
    path = output_path(spark, out, "score_readings")
    preds.write.mode("overwrite").parquet(f"{path}/predictions")
    rejected.write.mode("overwrite").parquet(f"{path}/rejected")
    broken.write.mode("overwrite").parquet(f"{path}/broken")
    return spark.read.parquet(f"{path}/predictions")


@writes_result
def q_score_batches(spark, data_dir, now=None, out=None):
    """Score batch requests, each with its own readings as history; save predictions and quarantines."""
    preds, rejected, broken = score_batch_requests(table(spark, data_dir, "vital_requests"), served_model(spark, data_dir), now)
    path = output_path(spark, out, "score_batches")
    preds.write.mode("overwrite").parquet(f"{path}/predictions")
    rejected.write.mode("overwrite").parquet(f"{path}/rejected")
    broken.write.mode("overwrite").parquet(f"{path}/broken")
    return spark.read.parquet(f"{path}/predictions")


@writes_result
def q_format_predictions(spark, data_dir, now=None, out=None):
    """Single and batch predictions as records; saved as JSON lines."""
    m = served_model(spark, data_dir)
    requests = table(spark, data_dir, "vital_requests")
    single, _, _ = score_single_requests(requests, m, now)
    batch, _, _ = score_batch_requests(requests, m, now)
    records = single.unionByName(batch)
    path = output_path(spark, out, "predictions_json")
    # Records repeat their field names and shrink to a fraction.
    records.write.mode("overwrite").json(path, compression="gzip")
    return spark.read.schema(records.schema).json(path)


def request_files(data_dir: str) -> str:
    """The requests as a pattern, which a stream reads whether the table is one
    file or a folder of them."""
    return f"{data_dir}/vital_requests.parque[t]"


def q_stream_score(spark, data_dir, now=None, out=None):
    """Run the stateless scoring stream over the requests table to completion."""
    path = output_path(spark, out, "stream_score")
    q = stream_single(
        spark, request_files(data_dir), served_model(spark, data_dir), f"{path}/out", f"{path}/checkpoint", now
    )
    q.awaitTermination()
    return read_stream_output(spark, f"{path}/out")


def q_stream_score_history(spark, data_dir, out=None, watermark="1 day"):
    """Run the stateful scoring stream (per-patient history, watermark) to completion."""
    path = output_path(spark, out, "stream_history")
    q = stream_with_history(
        spark, request_files(data_dir), served_model(spark, data_dir), f"{path}/predictions", f"{path}/checkpoint", watermark
    )
    q.awaitTermination()
    return spark.read.parquet(f"{path}/predictions")
