"""Irregular heart rhythm from the variability of successive heart rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.config import ArtifactConfig, SeriesSpec
from vitalspark.operators.artifacts import DEFAULT_ARTIFACTS
from vitalspark.plans.series import DEFAULT_SPEC, trailing, with_window


def heart_rate_variability(
    df: DataFrame, window: int = 60, spec: SeriesSpec = DEFAULT_SPEC, cfg: ArtifactConfig = DEFAULT_ARTIFACTS
) -> DataFrame:
    """Append ``hr_variability``: the root mean square of heart-rate changes.

    Changes are those between successive usable values among the last
    ``window`` rows; missing rates and those outside the physiological range
    are passed over.  NULL with fewer than two usable values.
    """
    low, high = cfg.ranges["heart_rate"]
    usable = F.when(F.col("heart_rate").between(low, high), F.col("heart_rate"))

    def changes(f: DataFrame) -> DataFrame:
        return f.withColumn("_rates", F.collect_list(usable).over(trailing(list(spec.keys), window)))

    out = with_window(df, window - 1, 0, changes, spec)
    n = F.size("_rates")
    squares = F.zip_with(F.slice("_rates", 2, n), F.slice("_rates", 1, F.greatest(n - 1, F.lit(0))), lambda b, a: (b - a) * (b - a))
    total = F.aggregate(squares, F.lit(0.0), lambda t, x: t + x)
    return out.withColumn("hr_variability", F.when(n > 1, F.sqrt(total / (n - 1)))).drop("_rates")
