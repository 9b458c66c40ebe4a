"""Data-quality and summary reports; each is one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.config import PLAUSIBLE_BOUNDS, VITALS, SeriesSpec
from vitalspark.operators.quantiles import grouped_quantiles
from vitalspark.plans.series import DEFAULT_SPEC, SEQ


def artifact_summary(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per patient and overall (patient NULL): rows, rows per flag, share flagged."""
    keys = list(spec.keys)
    g = df.rollup(*keys).agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.count_if("artifact_range").alias("range_artifacts"),
        F.count_if("artifact_spike").alias("spike_artifacts"),
        F.count_if("artifact_dropout").alias("dropout_artifacts"),
        F.count_if("artifact_motion").alias("motion_artifacts"),
        F.count_if("artifact_any").alias("total_artifacts"),
    )
    return g.withColumn(
        "artifact_percentage", F.lit(100.0) * F.col("total_artifacts") / F.col("total_samples")
    )


def patient_risk_summary(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per patient: scenario at seq 0, anomaly rate (%), mean and peak risk, CRITICAL rows."""
    keys = list(spec.keys)
    return df.groupBy(*keys).agg(
        F.min_by("scenario", SEQ).alias("scenario"),
        (F.lit(100.0) * F.avg(F.col("is_anomaly").cast("double"))).alias("anomaly_rate"),
        F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"),
        F.count_if(F.col("risk_level") == F.lit("CRITICAL")).alias("critical_count"),
    )


def _by_channel(df: DataFrame, suffix: str = "") -> DataFrame:
    cells = F.array(*[F.struct(F.lit(v).alias("channel"), F.col(v + suffix).alias("value")) for v in VITALS])
    return df.select(*[c for c in ("scenario",) if c in df.columns], F.explode(cells).alias("c")).select(
        *[c for c in ("scenario",) if c in df.columns], "c.*"
    )


def describe_by_scenario(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per scenario and channel.

    Quartiles are exact with linear interpolation (``operators.quantiles``).
    A channel without any value keeps its row, with a count of 0.
    """
    long = _by_channel(df).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    basic = long.groupBy("scenario", "channel").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = grouped_quantiles(long.where(F.col("value").isNotNull()), ["scenario", "channel"], "value", [0.25, 0.5, 0.75])
    wide = q.groupBy("scenario", "channel").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF("scenario", "channel", "p25", "p50", "p75")
    out = basic.join(wide, ["scenario", "channel"], "left")
    return out.select("scenario", "channel", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def dataset_manifest(df: DataFrame) -> DataFrame:
    """One row: time span, distinct patients, rows and rows per scenario."""
    per_scenario = df.groupBy("scenario").agg(F.count(F.lit(1)).alias("n"))
    scen = per_scenario.agg(F.map_from_entries(F.collect_list(F.struct("scenario", "n"))).alias("scenarios"))
    totals = df.agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("patient_id").alias("num_patients"),
        F.count(F.lit(1)).alias("total_records"),
    )
    one = F.lit(1).alias("_one")
    return totals.select("*", one).join(scen.select("*", one), "_one").drop("_one")


def residual_nulls(df: DataFrame) -> DataFrame:
    """Per channel: cleaned values still missing, count and share of rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for v in VITALS:
        c = F.col(f"{v}_cleaned")
        aggs.append(F.count_if(c.isNull() | F.isnan(c)).alias(v))
    g = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(v).alias("channel"), F.col(v).alias("missing_count")) for v in VITALS])
    out = g.select("_rows", F.explode(cells).alias("c")).select("_rows", "c.*")
    return out.select(
        "channel", "missing_count", F.try_divide(F.lit(100.0) * F.col("missing_count"), F.col("_rows")).alias("missing_pct")
    )


def residual_invalid(df: DataFrame) -> DataFrame:
    """Per channel: present cleaned values strictly outside the wide bounds."""
    aggs = []
    for v in VITALS:
        lo, hi = PLAUSIBLE_BOUNDS[v]
        c = F.col(f"{v}_cleaned")
        aggs.append(F.count_if((c < F.lit(lo)) | (c > F.lit(hi))).alias(v))
    g = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(v).alias("channel"), F.col(v).alias("invalid_count")) for v in VITALS])
    return g.select(F.explode(cells).alias("c")).select("c.*")


def signal_preservation(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, limit: float = 5.0) -> DataFrame:
    """Per patient: flagged rows and whether repair moved mean HR by more than ``limit``."""
    keys = list(spec.keys)
    g = df.groupBy(*keys).agg(
        F.min_by("scenario", SEQ).alias("scenario"),
        F.count_if("artifact_any").alias("artifact_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("heart_rate").alias("mean_hr_raw"),
        F.avg("heart_rate_cleaned").alias("mean_hr_cleaned"),
    )
    diff = F.abs(F.col("mean_hr_cleaned") - F.col("mean_hr_raw"))
    return g.select(
        *keys,
        "scenario",
        "artifact_count",
        (F.lit(100.0) * F.col("artifact_count") / F.col("_rows")).alias("artifact_pct"),
        "mean_hr_raw",
        "mean_hr_cleaned",
        diff.alias("abs_diff"),
        F.coalesce(diff > F.lit(limit), F.lit(False)).alias("warning"),
    )
