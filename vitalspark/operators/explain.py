"""Tables behind the explanation charts.

These use their own bands and alert rule, which differ from the risk scorer
on purpose; both rule sets are kept under separate names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.config import ABNORMALITY_CAP, ABNORMALITY_CENTRES, CONTRIBUTION_LADDERS, NO_REASON_TEXT, SeriesSpec
from vitalspark.functions.columns import is_true, ladder
from vitalspark.plans.series import CHUNK, DEFAULT_SPEC, SEQ, at_seq0, chunked, elapsed_seconds

SIGNALS = tuple(ABNORMALITY_CENTRES)


def vital_contributions(df: DataFrame) -> DataFrame:
    """Append HR, SpO2 and BP contributions (first matching band) and their total."""
    cols = {name: ladder(signal, rules).cast("int") for name, (signal, rules) in CONTRIBUTION_LADDERS.items()}
    df = df.withColumns(cols)
    total = None
    for name in CONTRIBUTION_LADDERS:
        total = F.col(name) if total is None else total + F.col(name)
    return df.withColumn("total_contribution", total.cast("int"))


def simple_severity(df: DataFrame) -> DataFrame:
    """Three points each for HR > 120, SpO2 < 90 and SBP < 90."""
    pts = F.lit(0)
    for cond in (F.col("heart_rate") > F.lit(120.0), F.col("spo2") < F.lit(90.0), F.col("sbp") < F.lit(90.0)):
        pts = pts + F.when(is_true(cond), F.lit(3)).otherwise(F.lit(0))
    return df.withColumn("simple_severity", pts.cast("int"))


def abnormality_scores(df: DataFrame, prefix: str = "") -> DataFrame:
    """``min(2, |(x - centre)/scale|)`` per signal, named ``prefix + signal``.

    A NULL value gives NULL; an absent shock_index or map column gives 0.
    """
    cols = {}
    for signal, (centre, scale) in ABNORMALITY_CENTRES.items():
        if signal not in df.columns:
            cols[prefix + signal] = F.lit(0.0)
            continue
        d = F.abs((F.col(signal) - F.lit(centre)) / F.lit(scale))
        cols[prefix + signal] = F.when(d > F.lit(ABNORMALITY_CAP), F.lit(ABNORMALITY_CAP)).otherwise(d)
    return df.withColumns(cols)


def abnormality_grid(df: DataFrame, every: int = 60, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Abnormality of six signals at every ``every``-th row, one row per signal."""
    keys = list(spec.keys)
    scored = abnormality_scores(df, prefix="_ab_")
    kept = elapsed_seconds(chunked(scored.where(F.col(SEQ) % F.lit(every) == F.lit(0)), spec), spec).drop(CHUNK)
    kept = kept.withColumn("minute", F.floor(F.col("elapsed_sec") / F.lit(60.0)).cast("long"))
    cells = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"_ab_{s}").alias("abnormality")) for s in SIGNALS])
    return kept.select(*keys, SEQ, "minute", F.explode(cells).alias("c")).select(*keys, SEQ, "minute", "c.*")


def first_alerts(df: DataFrame, n: int = 3, spec: SeriesSpec = DEFAULT_SPEC, width: int = 30) -> DataFrame:
    """Each patient's first ``n`` alerting rows (``simple_alert``) with a short label.

    The top-n is taken per chunk first and then per patient among at most n
    candidates per chunk, so a patient with many alerts never fills a task.
    """
    keys = list(spec.keys)
    alerts = chunked(df.where(F.col("simple_alert")), spec)
    per_chunk = Window.partitionBy(*keys, CHUNK).orderBy(SEQ)
    candidates = alerts.withColumn("_r", F.row_number().over(per_chunk)).where(F.col("_r") <= F.lit(n))
    per_patient = Window.partitionBy(*keys).orderBy(SEQ)
    top = candidates.withColumn("rank", F.row_number().over(per_patient).cast("int")).where(F.col("rank") <= F.lit(n))
    reason = F.col("alert_reason") if "alert_reason" in df.columns else F.lit(NO_REASON_TEXT)
    label = F.when(F.coalesce(reason, F.lit("")) != F.lit(""), F.concat(F.substring(reason, 1, width), F.lit("...")))
    # Only the chosen rows need their patient's first time.
    first = at_seq0(df, ["timestamp"], spec).withColumnRenamed("timestamp", "_t0")
    elapsed = F.expr("timestampdiff(MICROSECOND, _t0, timestamp)") / F.lit(1e6)
    top = top.join(first, keys, "left").withColumn("elapsed_sec", elapsed)
    return top.select(*keys, "rank", "timestamp", "elapsed_sec", "risk_score", label.alias("label"))
