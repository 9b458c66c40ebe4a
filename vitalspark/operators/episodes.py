"""Alarm episodes: alerting readings that follow each other closely."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.config import ALERT_REASONS, SeriesSpec
from vitalspark.plans.series import CHUNK, DEFAULT_SPEC, SEQ, chunked, in_chunk, number_series, rank_in_series, with_window


def joined_reasons(reason: str = "alert_reason") -> Column:
    """An aggregate: each reason text in a group once, in the alert rules' order."""
    texts = [F.when(F.max(F.array_contains(F.split(reason, "; "), text)), F.lit(text)) for text, _ in ALERT_REASONS]
    return F.nullif(F.concat_ws("; ", *texts), F.lit(""))


def alert_episodes(df: DataFrame, gap: float = 30.0, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per episode of readings with ``should_alert``.

    Alerting readings of a patient belong together while each is at most
    ``gap`` seconds after the one before; others in between don't matter.
    ``df`` needs the alert columns, the risk and ``ground_truth``.
    """
    keys = list(spec.keys)
    # Alerts are numbered among themselves, so that the one before is one row away.
    alerts = number_series(df.where("should_alert"), replace(spec, order=("timestamp", SEQ)))

    def begins(f: DataFrame) -> DataFrame:
        before = F.unix_micros(F.lag("timestamp").over(in_chunk(keys)))
        near = F.unix_micros("timestamp") - before <= F.lit(int(gap * 1_000_000))
        return f.withColumn("_begins", ~F.coalesce(near, F.lit(False)))

    marked = rank_in_series(chunked(with_window(alerts, 1, 0, begins, spec), spec), "_begins", "_earlier", spec).drop(CHUNK)
    episode = (F.col("_earlier") + F.col("_begins").cast("int")).cast("int").alias("episode")
    return (
        marked.groupBy(*keys, episode)
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("alert_count"),
            F.max("risk_score").alias("peak_risk"),
            F.max_by("risk_level", "risk_score").alias("peak_level"),
            joined_reasons().alias("reasons"),
            (F.max("ground_truth") == 0).alias("false_alarm"),
        )
        .withColumn("duration_seconds", F.expr("timestampdiff(MICROSECOND, start_time, end_time)") / F.lit(1e6))
        .select(*keys, "episode", "start_time", "end_time", "duration_seconds", "alert_count", "peak_risk", "peak_level", "reasons", "false_alarm")
    )
