"""Alert decisions and their explanations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.config import ALERT_REASONS
from vitalspark.functions.columns import is_true


def should_alert(suppress_threshold: float = 0.5) -> Column:
    """Alert decision from ``risk_score``, ``risk_level`` and ``confidence``.

    False below the suppression threshold; otherwise CRITICAL always alerts,
    HIGH with confidence >= 0.6, MODERATE with confidence >= 0.8 and risk >= 5.
    """
    level, conf, risk = F.col("risk_level"), F.col("confidence"), F.col("risk_score")
    decision = (
        F.when(conf < F.lit(suppress_threshold), F.lit(False))
        .when(level == F.lit("CRITICAL"), F.lit(True))
        .when((level == F.lit("HIGH")) & (conf >= F.lit(0.6)), F.lit(True))
        .when((level == F.lit("MODERATE")) & (conf >= F.lit(0.8)) & (risk >= F.lit(5.0)), F.lit(True))
        .otherwise(F.lit(False))
    )
    return is_true(decision)


def alert_reason(columns) -> Column:
    """On alerting rows, the reasons that hold joined with '; '; else NULL."""
    parts = []
    for text, cond in ALERT_REASONS:
        needed = {"shock_index > 1.0": "shock_index", "map < 70": "map"}.get(cond)
        if needed and needed not in columns:
            continue
        parts.append(F.when(is_true(F.expr(cond)), F.lit(text)))
    joined = F.concat_ws("; ", *parts)
    return F.when(F.col("should_alert"), F.nullif(joined, F.lit("")))


def simple_alert() -> Column:
    """The explanation charts' rule: HIGH or CRITICAL with confidence > 0.6."""
    return is_true(F.col("risk_level").isin("HIGH", "CRITICAL") & (F.col("confidence") > F.lit(0.6)))
