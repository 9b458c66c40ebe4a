"""Handover of transports to hospital records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.config import VITALS
from vitalspark.operators.episodes import joined_reasons
from vitalspark.operators.features import derived_indices
from vitalspark.plans.jobs import output_path, scored
from vitalspark.plans.service import with_alerts
from vitalspark.session import writes_result


def minute_records(rows: DataFrame) -> DataFrame:
    """One row for each patient and minute of scored readings with alerts.

    A record holds what was observed: vitals are means over readings without
    artifacts, whose values repair leaves as they are, and NULL without any.
    """
    minute = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 60_000_000) * 60).alias("minute")
    reliable = ~F.col("artifact_any")
    return rows.groupBy("patient_id", minute).agg(
        F.count("*").alias("readings"),
        F.count_if(reliable).alias("reliable_readings"),
        *(F.avg(F.when(reliable, F.col(v))).alias(v) for v in VITALS),
        F.max("risk_score").alias("peak_risk"),
        F.max_by("risk_level", "risk_score").alias("peak_level"),
        F.count_if("should_alert").alias("alerts"),
        joined_reasons().alias("reasons"),
    )


@writes_result
def q_hospital_records(spark, data_dir, version="v2", out=None):
    """Observed vitals, data quality, peak risk and alerts per minute.

    Saves them as a table and as one JSON record per patient, minutes in order.
    """
    path = output_path(spark, out, "hospital_records")
    minute_records(with_alerts(derived_indices(scored(spark, data_dir, version)), 0.5)).write.parquet(f"{path}/minutes")
    result = spark.read.parquet(f"{path}/minutes")
    minutes = F.sort_array(F.collect_list(F.struct(*(c for c in result.columns if c != "patient_id")))).alias("minutes")
    result.groupBy("patient_id").agg(minutes).write.json(f"{path}/patients")
    return result
