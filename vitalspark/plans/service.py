"""Scoring of service requests as table jobs.

Single readings are scored alone, with no history and no shuffle.  Batch
requests are scored with each request's own readings as history: the series
key is ``(request_id, patient_id)`` and the order is list position, so a
series is at most one request body long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.config import VITALS, FeatureConfig, RiskConfig, SeriesSpec
from vitalspark.operators.alerts import alert_reason, should_alert
from vitalspark.operators.features import DEFAULT_FEATURES, INDICES, derived_indices
from vitalspark.operators.forest import add_scores
from vitalspark.operators.risk import DEFAULT_RISK, risk_columns, single_reading_confidence
from vitalspark.plans.batch import featurize, score_features
from vitalspark.plans.series import number_series
from vitalspark.sources.messages import BATCH, SINGLE, parse_requests, validate_readings
from vitalspark.sources.model_store import ForestModel

REQUEST_SPEC = SeriesSpec(keys=("request_id", "patient_id"), order=("position",), bounded=True)

# Readings that one task sorts: compressed sizes say little about the memory it takes.
READINGS_PER_PART = 250_000

PREDICTION_COLUMNS = (
    "request_id",
    "position",
    "patient_id",
    "timestamp",
    "is_anomaly",
    "anomaly_score",
    "risk_score",
    "risk_level",
    "confidence",
    "should_alert",
    "alert_reason",
    "vitals_summary",
)


def iso_utc(ts: Column) -> Column:
    """ISO text of the UTC time; the fraction appears only when not zero."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    base = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    micros = F.when(micros < F.lit(0), micros + F.lit(1_000_000)).otherwise(micros)
    frac = F.when(micros != F.lit(0), F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac))


def format_predictions(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape scored readings into the ten-field prediction record.

    Columns named in ``keep`` follow it.  A NULL flag is false, a NULL score 0, and NULL map or shock index in the
    summary 0.
    """
    summary = F.struct(
        *[F.col(v).alias(v) for v in VITALS],
        F.coalesce(F.col("map"), F.lit(0.0)).alias("map"),
        F.coalesce(F.col("shock_index"), F.lit(0.0)).alias("shock_index"),
    )
    return df.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "patient_id",
        iso_utc(F.col("timestamp")).alias("timestamp"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
        F.coalesce(F.col("anomaly_score"), F.lit(0.0)).alias("anomaly_score"),
        "risk_score",
        "risk_level",
        "confidence",
        "should_alert",
        "alert_reason",
        summary.alias("vitals_summary"),
        *keep,
    )


def with_alerts(df: DataFrame, suppress_threshold: float) -> DataFrame:
    """Append ``should_alert`` and ``alert_reason``."""
    df = df.withColumn("should_alert", should_alert(suppress_threshold))
    return df.withColumn("alert_reason", alert_reason(df.columns))


def score_single(
    accepted: DataFrame,
    model: ForestModel,
    fcfg: FeatureConfig = DEFAULT_FEATURES,
    rcfg: RiskConfig = DEFAULT_RISK,
) -> DataFrame:
    """Score each accepted reading alone.

    Means equal the value; standard deviations, rates of change and z-scores
    are 0; indices are computed, NULL read as 0.  Trend is 0 and confidence
    has only the motion penalty, so the level is never CRITICAL.
    """
    df = derived_indices(accepted)
    feats = (
        [F.col(v) for v in VITALS]
        + [F.lit(0.0)] * 12
        + [F.coalesce(F.col(i), F.lit(0.0)) for i in INDICES]
    )
    df = df.withColumn("features", F.array(*feats))
    df = add_scores(df, model)
    df = df.withColumn("trend_score", F.lit(0.0))
    df = risk_columns(df, rcfg).withColumn("confidence", single_reading_confidence(df.columns, rcfg))
    return with_alerts(df, rcfg.suppress_threshold)


def in_small_parts(accepted: DataFrame, readings: int = READINGS_PER_PART) -> DataFrame:
    """Whole requests in parts that are sorted in memory, however many there are."""
    parts = max(accepted.sparkSession.sparkContext.defaultParallelism, accepted.count() // readings + 1)
    return accepted.repartition(parts, *REQUEST_SPEC.keys)


def score_batch_readings(
    accepted: DataFrame,
    model: ForestModel,
    fcfg: FeatureConfig = DEFAULT_FEATURES,
    rcfg: RiskConfig = DEFAULT_RISK,
    checkpoint: bool = True,
) -> DataFrame:
    """Score batch readings with their own request as history (list order).

    No artifact detection, repair or smoothing; confidence has no artifact
    penalty.
    """
    numbered = number_series(accepted, REQUEST_SPEC, bounded=True)
    feats = featurize(numbered, REQUEST_SPEC, fcfg, rcfg, checkpoint=checkpoint, narrow=True)
    scored = score_features(feats, model, REQUEST_SPEC, fcfg, smooth=False)
    return with_alerts(risk_columns(scored, rcfg), rcfg.suppress_threshold)


def split_requests(requests: DataFrame, now=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse and check requests: ``(accepted, rejected, broken)``.

    ``now`` dates readings without a time instead of their request's arrival.

    Rejected readings keep their violations; broken bodies keep a reason.
    All three read one saved parse.
    """
    parsed, broken = parse_requests(requests, now, checkpoint=True)
    checked = validate_readings(parsed)
    accepted = checked.where(F.col("accepted")).drop("accepted", "violations")
    rejected = checked.where(~F.col("accepted"))
    return accepted, rejected, broken


def score_single_requests(requests: DataFrame, model: ForestModel, now=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``/predict`` requests to ``(predictions, rejected, broken)``."""
    single = requests.where(F.col("endpoint") == F.lit(SINGLE))
    accepted, rejected, broken = split_requests(single, now)
    return format_predictions(score_single(accepted, model)), rejected, broken


def score_batch_requests(requests: DataFrame, model: ForestModel, now=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``/predict_batch`` requests to ``(predictions, rejected, broken)``."""
    batch = requests.where(F.col("endpoint") == F.lit(BATCH))
    accepted, rejected, broken = split_requests(batch, now)
    return format_predictions(score_batch_readings(in_small_parts(accepted), model)), rejected, broken


def assess_requests(requests: DataFrame, model: ForestModel) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requests of both endpoints to ``(predictions, checked readings, broken)``.

    All three keep ``received_at`` and ``sent_to``, the endpoint; readings and
    predictions also ``own_time``, the time that a reading carries itself.
    """
    sent = requests.withColumn("sent_to", F.col("endpoint"))
    parsed, broken = parse_requests(sent, keep=("received_at", "sent_to"), checkpoint=True, own_time="own_time")
    checked = validate_readings(parsed)
    accepted = checked.where("accepted").drop("accepted", "violations")
    single = score_single(accepted.where(F.col("sent_to") == F.lit(SINGLE)), model)
    batch = score_batch_readings(in_small_parts(accepted.where(F.col("sent_to") == F.lit(BATCH))), model)
    keep = ("received_at", "sent_to", "own_time")
    return format_predictions(single, keep).unionByName(format_predictions(batch, keep)), checked, broken
