"""Labels and detection quality: ground truth, confusion counts, latency.

Every report is one aggregation (partially aggregated on the map side), so a
patient or scenario with many rows costs no more than its share of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.config import (
    ABNORMAL_PATTERN,
    ACUTE_PATTERN,
    DETERIORATION_PATTERN,
    LATENCY_DELAYED,
    LATENCY_EARLY,
    LATENCY_IMMEDIATE,
    LATENCY_MISSED,
    ONSET_FRACTION,
    SeriesSpec,
)
from vitalspark.plans.series import CHUNK, DEFAULT_SPEC, SEQ, at_seq0, attach_per_series, chunked, rank_in_series


def ground_truth(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, fraction: float = ONSET_FRACTION) -> DataFrame:
    """Append ``ground_truth``: 1 on the abnormal part of an abnormal scenario.

    A row is abnormal when its scenario contains 'deterioration' or 'acute'.
    The first ``floor(n*fraction)`` of a patient's n deterioration rows are
    reset to 0, and so are acute rows earlier (in seconds since the patient's
    first row) than the onset ``event_time_sec`` of the patient's first row.
    """
    keys = list(spec.keys)
    det = F.coalesce(F.col("scenario").contains(DETERIORATION_PATTERN), F.lit(False))
    acute = F.coalesce(F.col("scenario").contains(ACUTE_PATTERN), F.lit(False))
    out = chunked(df.withColumn("_det", det), spec)
    out = rank_in_series(out, "_det", "_det_rank", spec)
    per_patient = out.groupBy(*keys).agg(F.count_if(F.col("_det")).alias("_det_n"))
    first = at_seq0(out, ["timestamp", "event_time_sec"], spec).select(
        *keys, F.col("timestamp").alias("_t0"), F.col("event_time_sec").alias("_onset")
    )
    out = attach_per_series(out, per_patient.join(first, keys, "full"), spec)
    elapsed = F.expr("timestampdiff(MICROSECOND, _t0, timestamp)") / F.lit(1e6)
    abnormal = F.coalesce(F.col("scenario").rlike(ABNORMAL_PATTERN), F.lit(False))
    early_det = det & (F.col("_det_rank") < F.floor(F.col("_det_n") * F.lit(fraction)))
    early_acute = acute & F.coalesce(elapsed < F.col("_onset"), F.lit(False))
    label = F.when(abnormal & ~early_det & ~early_acute, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return out.withColumn("ground_truth", label).drop("_det", "_det_rank", "_det_n", "_t0", "_onset", CHUNK)


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_aggs(truth: str = "ground_truth", flag: str = "is_anomaly", prefix: str = "") -> list[Column]:
    t = F.col(truth) == F.lit(1)
    p = F.coalesce(F.col(flag), F.lit(False))
    return [
        F.count_if(t & p).alias(f"{prefix}tp"),
        F.count_if(~t & ~p).alias(f"{prefix}tn"),
        F.count_if(~t & p).alias(f"{prefix}fp"),
        F.count_if(t & ~p).alias(f"{prefix}fn"),
    ]


def metric_columns(prefix: str = "") -> dict[str, Column]:
    tp, tn, fp, fn = (F.col(f"{prefix}{k}") for k in ("tp", "tn", "fp", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {
        "precision": precision,
        "recall": recall,
        "f1_score": _ratio(F.lit(2.0) * precision * recall, precision + recall),
        "false_positive_rate": _ratio(fp, fp + tn),
        "false_negative_rate": _ratio(fn, fn + tp),
        "specificity": _ratio(tn, tn + fp),
    }


def classification_metrics(df: DataFrame, truth: str = "ground_truth", flag: str = "is_anomaly") -> DataFrame:
    """One row: precision, recall, F1, error rates and the four counts."""
    counts = df.agg(*confusion_aggs(truth, flag), F.count(F.lit(1)).alias("total_samples"))
    m = metric_columns()
    return counts.select(
        *[m[k].alias(k) for k in m],
        F.col("tp").alias("true_positives"),
        F.col("tn").alias("true_negatives"),
        F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"),
        "total_samples",
    )


def confusion_matrix(df: DataFrame, truth: str = "ground_truth", flag: str = "is_anomaly") -> DataFrame:
    """Exactly four rows of (ground_truth, predicted, count); absent pairs give 0."""
    counts = df.agg(*confusion_aggs(truth, flag))
    cells = F.array(
        *[
            F.struct(F.lit(g).cast("int").alias("ground_truth"), F.lit(p).alias("predicted"), F.col(c).alias("count"))
            for g, p, c in ((0, False, "tn"), (0, True, "fp"), (1, False, "fn"), (1, True, "tp"))
        ]
    )
    return counts.select(F.explode(cells).alias("c")).select("c.*")


def metrics_by_scenario(df: DataFrame, truth: str = "ground_truth", flag: str = "is_anomaly") -> DataFrame:
    """Per scenario: precision (0 when nothing flagged), recall (NULL without positives), counts."""
    g = df.groupBy("scenario").agg(*confusion_aggs(truth, flag))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return g.select(
        "scenario",
        _ratio(tp, tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        "tp",
        "tn",
        "fp",
        "fn",
    )


def alert_latency(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per abnormal patient: onset, latency of the first flag, and a status text.

    ``latency_seconds`` uses the first flag anywhere in the series, so a
    false alarm before onset counts as an early warning;
    ``latency_after_onset_seconds`` uses the first flag at or after onset.
    """
    keys = list(spec.keys)
    df = chunked(df, spec)
    firsts = df.groupBy(*keys).agg(
        F.min(F.when(F.col("ground_truth") == F.lit(1), F.col("timestamp"))).alias("onset_time"),
        F.min(F.when(F.col("is_anomaly"), F.col("timestamp"))).alias("_first_flag"),
    )
    scen = at_seq0(df, ["scenario"], spec)
    onset = firsts.join(scen, keys, "left")
    after = (
        attach_per_series(df, onset.select(*keys, "onset_time"), spec)
        .where(F.col("is_anomaly") & (F.col("timestamp") >= F.col("onset_time")))
        .groupBy(*keys)
        .agg(F.min("timestamp").alias("_first_after"))
    )
    out = onset.join(after, keys, "left").where(
        F.col("scenario").rlike(ABNORMAL_PATTERN) & F.col("onset_time").isNotNull()
    )

    def seconds(t: str) -> Column:
        return F.expr(f"timestampdiff(MICROSECOND, onset_time, {t})") / F.lit(1e6)

    lat = seconds("_first_flag")
    n = F.bround(F.abs(F.col("latency_seconds")), 0).cast("long").cast("string")
    status = (
        F.when(F.col("latency_seconds").isNull(), F.lit(LATENCY_MISSED))
        .when(F.col("latency_seconds") < F.lit(0.0), F.format_string(LATENCY_EARLY.replace("{n}", "%s"), n))
        .when(F.col("latency_seconds") == F.lit(0.0), F.lit(LATENCY_IMMEDIATE))
        .otherwise(F.format_string(LATENCY_DELAYED.replace("{n}", "%s"), n))
    )
    out = out.withColumn("latency_seconds", lat).withColumn("latency_after_onset_seconds", seconds("_first_after"))
    return out.select(*keys, "scenario", "onset_time", "latency_seconds", "latency_after_onset_seconds", status.alias("status"))


def failure_cases(df: DataFrame, n: int = 3, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Count and first ``n`` examples (by patient, then seq) of each error kind."""
    keys = list(spec.keys)
    kinds = {
        "false_positive": F.col("is_anomaly") & (F.col("ground_truth") == F.lit(0)),
        "false_negative": ~F.col("is_anomaly") & (F.col("ground_truth") == F.lit(1)),
    }
    totals = df.agg(*[F.count_if(c).alias(k) for k, c in kinds.items()]).first()
    cols = [*keys, "timestamp", "scenario", "heart_rate", "spo2", "sbp", "risk_score"]
    parts = []
    for kind, cond in kinds.items():
        # A bounded top-n: each partition keeps its first n rows.
        first = df.where(cond).select(*cols, SEQ).orderBy(*keys, SEQ).limit(n)
        rank = F.row_number().over(Window.orderBy(*keys, SEQ)).cast("int")
        parts.append(
            first.select(
                F.lit(kind).alias("kind"),
                F.lit(totals[kind]).cast("long").alias("total"),
                rank.alias("rank"),
                *cols,
            )
        )
    return parts[0].unionByName(parts[1])
