"""Jobs around the model's data: honest validation, drift, and new training data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.config import NORMAL_SCENARIO, REALTIME_SCENARIO, VITALS
from vitalspark.operators import evaluation
from vitalspark.operators.features import DEFAULT_FEATURES, impute_chunked, threshold_anomalies, without_gaps
from vitalspark.operators.forest import DEFAULT_FOREST, fit_forest, fit_scaler, flag_scores, params_frame, score_by, score_column
from vitalspark.operators.quantiles import grouped_quantiles
from vitalspark.plans.batch import clean_recordings, featurize, smooth_columns, smooth_flags
from vitalspark.plans.jobs import KEY, READING_COLUMNS, cleaned, fit_on, model, output_path, table
from vitalspark.plans.series import CHUNK
from vitalspark.session import materialize, writes_result
from vitalspark.sources import model_store
from vitalspark.sources.messages import SINGLE, parse_requests, validate_readings


def model_features(spark, data_dir) -> DataFrame:
    """Saved readings with their model features; gaps are filled as for fitting."""
    feats = impute_chunked(featurize(cleaned(spark, data_dir), risk=False, narrow=True), mode="fit").drop(CHUNK)
    return materialize(feats.select(*KEY, "timestamp", "scenario", "event_time_sec", "features"), "model-features")


def fold_models(tables, folds) -> dict[int, model_store.ForestModel]:
    found = model_store.load_models(*tables, [f"fold_{k}" for k in folds])
    return {k: found[f"fold_{k}"] for k in folds}


def fit_folds(training: DataFrame, folds: int, contamination: float) -> tuple[dict[int, int], tuple[DataFrame, DataFrame, DataFrame]]:
    """One model for each ``fold`` of ``training`` rows, named ``fold_<number>``.

    Returns the rows of each fold and the three tables of all its models.
    """
    spark = training.sparkSession
    names = DEFAULT_FEATURES.names()
    sizes = {r["fold"]: r["count"] for r in training.groupBy("fold").count().collect()}
    if not sizes:
        raise ValueError("no training rows")
    # 20 rows for each fold.
    scaler_rows = fit_scaler(training, names, by=("fold",)).orderBy("fold", "position").collect()
    scalers = {k: [(r["mean"], r["scale"]) for r in scaler_rows if r["fold"] == k] for k in sizes}
    pair = lambda mean, scale: F.struct(F.lit(mean).cast("double").alias("mean"), F.lit(scale).alias("scale"))
    listed = F.array(*(F.array(*(pair(*s) for s in scalers.get(k, [(0.0, 1.0)] * len(names)))) for k in range(folds)))
    scaled = F.zip_with("features", F.element_at(listed, F.col("fold") + 1), lambda v, s: F.coalesce((v - s["mean"]) / s["scale"], F.lit(0.0)))
    nodes = materialize(fit_forest(training.select("fold", *KEY, scaled.alias("x")), min(sizes.values()), by=("fold",)), "fold-trees")

    version = F.concat(F.lit("fold_"), "fold").alias("model_version")
    nodes = nodes.select(version, *(c for c in nodes.columns if c != "fold"))
    scaler = spark.createDataFrame(scaler_rows).select(version, "position", "feature", "mean", "scale")

    def params(thresholds: dict[int, float]) -> DataFrame:
        each = [
            params_frame(spark, f"fold_{k}", DEFAULT_FEATURES.window, contamination, thresholds.get(k, 0.0), DEFAULT_FOREST, min(DEFAULT_FOREST.sample_size, n), None)
            for k, n in sizes.items()
        ]
        return reduce(DataFrame.unionByName, each)

    models = fold_models((nodes, scaler, params({})), sizes)
    scores = training.select("fold", without_gaps("features").alias("features")).select("fold", score_by(models, "fold").alias("score"))
    found = grouped_quantiles(scores, ["fold"], "score", [contamination])
    return sizes, (nodes, scaler, params({r["fold"]: r["quantile"] for r in found.collect()}))


@writes_result
def q_cross_validate_model(spark, data_dir, folds=5, contamination=0.05, smoothing_window=30, out=None):
    """Detection quality on patients that the model has not seen.

    Patients are dealt to ``folds`` by their id.  A fold's readings are scored
    by a model fitted on the normal transports of all other folds; the models
    and all scored readings are saved.
    """
    path = output_path(spark, out, "cross_validation")
    rows = model_features(spark, data_dir).withColumn("fold", F.pmod("patient_id", F.lit(folds)).cast("int"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    training = rows.where(F.col("scenario") == NORMAL_SCENARIO).select(*KEY, "features", F.explode(others).alias("fold"))
    sizes, models = {}, {}
    if not training.isEmpty():
        sizes, tables = fit_folds(training, folds, contamination)
        model_store.write_model_tables(*tables, f"{path}/models")
        models = fold_models(model_store.read_model_tables(spark, f"{path}/models"), sizes)

    scored = rows.withColumn("features", without_gaps("features")).withColumn("anomaly_score", score_by(models, "fold")).drop("features")
    by_fold = lambda values: F.element_at(F.array(*(F.lit(values.get(k)) for k in range(folds))), F.col("fold") + 1)
    threshold = by_fold({k: m.threshold for k, m in models.items()}).cast("double")
    scored = materialize(scored.withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") < threshold, F.lit(False))), "fold-scores")
    evaluation.ground_truth(smooth_flags(scored, smoothing_window)).write.parquet(f"{path}/predictions")

    counts = spark.read.parquet(f"{path}/predictions").groupBy("fold").agg(
        F.count_distinct("patient_id").alias("test_patients"),
        F.count("*").alias("test_rows"),
        F.count_if(F.col("ground_truth") == 1).alias("positives"),
        *evaluation.confusion_aggs(),
    )
    train_rows = F.coalesce(by_fold(sizes).cast("long"), F.lit(0).cast("long"))
    fitted = lambda c: F.when(F.col("train_rows") > 0, c)
    metrics = evaluation.metric_columns()
    return counts.withColumn("train_rows", train_rows).select(
        "fold",
        "train_rows",
        "test_patients",
        "test_rows",
        "positives",
        fitted(F.col("tp")).alias("true_positives"),
        fitted(F.col("tn")).alias("true_negatives"),
        fitted(F.col("fp")).alias("false_positives"),
        fitted(F.col("fn")).alias("false_negatives"),
        *(fitted(metrics[k]).alias(k) for k in ("precision", "recall", "false_positive_rate")),
    )


def utc_month(timestamp: str) -> Column:
    """The first day of a time's calendar month in UTC."""
    return F.trunc(F.to_utc_timestamp(timestamp, F.current_timezone()), "month")


def feature_drift(rows: DataFrame, trained: model_store.ForestModel) -> DataFrame:
    """How far features have moved from the model's training, per month and scenario.

    ``shift`` is the move of the mean and ``spread_ratio`` the standard
    deviation, both in units of the trained scale.
    """
    aggs = []
    for i in range(len(trained.feature_names)):
        x = F.element_at("features", i + 1)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    each = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"n{i}").alias("value_count"),
            ((F.col(f"m{i}") - F.lit(float(trained.mean[i]))) / F.lit(float(trained.scale[i]))).alias("shift"),
            (F.col(f"s{i}") / F.lit(float(trained.scale[i]))).alias("spread_ratio"),
        )
        for i, name in enumerate(trained.feature_names)
    ]
    return rows.groupBy(utc_month("timestamp").alias("month"), "scenario").agg(*aggs).select("month", "scenario", F.inline(F.array(*each)))


@writes_result
def q_feature_drift(spark, data_dir, version="v2", out=None):
    """Drift of the model's features; also saves the share of flagged readings."""
    path = output_path(spark, out, "feature_drift")
    trained = model(spark, data_dir, version)
    rows = model_features(spark, data_dir)
    feature_drift(rows, trained).write.parquet(f"{path}/drift")
    flagged = flag_scores(rows.withColumn("features", without_gaps("features")).withColumn("anomaly_score", score_column(trained)), trained)
    share = F.avg(F.col("is_anomaly").cast("double")).alias("flagged_share")
    flagged.groupBy(utc_month("timestamp").alias("month"), "scenario").agg(F.count("*").alias("readings"), share).write.parquet(f"{path}/flagged")
    return spark.read.parquet(f"{path}/drift")


def recordings_from_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(recordings, readings set aside, broken bodies) of a request log.

    Clients resend readings and retry requests, so equal readings of a patient
    count as one.  A reading without a time is dated by its request's arrival
    only where it was sent alone: each resend of a batch would date it anew.
    """
    alone = F.when(F.col("endpoint") == SINGLE, F.col("received_at"))
    parsed, broken = parse_requests(requests, alone, keep=("received_at",), checkpoint=True)
    checked = validate_readings(parsed)
    values = ["patient_id", "timestamp", *VITALS, "motion_vibration"]
    recordings = checked.where("accepted").groupBy(*values).agg(F.min("received_at").alias("first_received_at"), F.count("*").alias("times_received"))
    aside = checked.where("NOT accepted").select("request_id", "position", *values, F.array_join("violations", "; ").alias("reason"))
    return recordings, aside, broken


def as_readings(recordings: DataFrame) -> DataFrame:
    """Recordings in the columns of raw readings."""
    blank = {"scenario": F.lit(REALTIME_SCENARIO), "event_time_sec": F.lit(None).cast("double")}
    return recordings.withColumns(blank).select(*READING_COLUMNS)


@writes_result
def q_recordings_from_requests(spark, data_dir, out=None):
    """Rebuild patients' recordings from the service's requests, each reading once.

    Saves them with the columns of raw readings, so that models can be
    retrained on them, beside what was set aside and why.
    """
    path = output_path(spark, out, "recordings")
    recordings, aside, broken = recordings_from_requests(table(spark, data_dir, "vital_requests"))
    recordings.write.parquet(f"{path}/received")
    aside.write.parquet(f"{path}/set_aside")
    broken.write.parquet(f"{path}/broken")
    result = spark.read.parquet(f"{path}/received")
    as_readings(result).write.parquet(f"{path}/vitals.parquet")
    return result


def compare_retrained(rows: DataFrame, models: dict[str, model_store.ForestModel], training_rows: int, tolerance: float = 0.02) -> DataFrame:
    """The ``served`` and the ``retrained`` model on the same labelled readings.

    ``rows`` has ``ground_truth`` and a smoothed flag named as each model.  The
    retrained model is recommended unless it is missing or its recall is more
    than ``tolerance`` lower.
    """
    names = ("served", "retrained")
    metrics = {m: evaluation.metric_columns(f"{m}_") for m in names}
    flags = rows.withColumns({m: F.lit(False) for m in names if m not in models})
    counts = flags.agg(*(agg for m in names for agg in evaluation.confusion_aggs(flag=m, prefix=f"{m}_")))
    worse = F.lit("retrained" not in models) | (metrics["retrained"]["recall"] - metrics["served"]["recall"] < -tolerance)
    each = []
    for m in names:
        there = lambda c, m=m: F.when(F.lit(m in models), c)
        each.append(
            F.struct(
                F.lit(m).alias("model"),
                F.lit(training_rows if m == "retrained" else None).cast("long").alias("training_rows"),
                F.lit(models[m].threshold if m in models else None).cast("double").alias("threshold"),
                there(F.col(f"{m}_fp")).alias("false_positives"),
                *(there(metrics[m][k]).alias(k) for k in ("precision", "recall", "false_positive_rate")),
                (worse if m == "served" else ~worse).alias("recommended"),
            )
        )
    return counts.select(F.inline(F.array(*each)))


@writes_result
def q_retrain_from_requests(spark, data_dir, contamination=0.05, smoothing_window=30, out=None):
    """Retrain the anomaly model on the patients that the service has seen.

    Requests carry no labels, so the model learns from readings within the
    fixed vital thresholds.  It is saved apart from the served model, and both
    are compared on the labelled recordings.
    """
    path = output_path(spark, out, "retrained")
    recordings, _, _ = recordings_from_requests(table(spark, data_dir, "vital_requests"))
    seen = clean_recordings(materialize(as_readings(recordings), "recordings"))
    seen = threshold_anomalies(impute_chunked(featurize(seen, risk=False, narrow=True), mode="fit").drop(CHUNK))
    training = materialize(seen.where(~F.col("statistical_anomaly")).select(*KEY, "features"), "training")

    models = {"served": model(spark, data_dir, "v2")}
    training_rows = training.count()
    if training_rows:
        fitted = fit_on(spark, training, {"retrained": (contamination, smoothing_window)})["retrained"]
        model_store.save_model_tables(*fitted, f"{path}/model", "retrained")
        models["retrained"] = model(spark, f"{path}/model", "retrained")

    rows = model_features(spark, data_dir).withColumn("features", without_gaps("features"))
    flags = {f"_{name}": F.coalesce(score_column(m) < F.lit(m.threshold), F.lit(False)) for name, m in models.items()}
    rows = materialize(rows.withColumns(flags).drop("features"), "flags")
    rows = smooth_columns(rows, {name: (f"_{name}", smoothing_window) for name in models}).drop(*flags)
    evaluation.ground_truth(rows).write.parquet(f"{path}/predictions")
    compare_retrained(spark.read.parquet(f"{path}/predictions"), models, training_rows).write.parquet(f"{path}/comparison")
    return spark.read.parquet(f"{path}/comparison")
