"""Slow decline: vitals that drift away from a patient's own baseline.

Each reading is compared with the patient's first minutes, in standard
deviations.  What exceeds a slack adds up, what stays below it wears the sum
off, down to 0 at the least.  A sum that keeps growing shows a change too
gradual to make any single reading stand out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.config import SeriesSpec
from vitalspark.plans.series import CHUNK, DEFAULT_SPEC, SEQ, attach_per_series, chunked, in_chunk, nearest_present

# The direction in which each watched vital gets worse.
WORSE = {"heart_rate": 1.0, "spo2": -1.0, "sbp": -1.0}


def cumulative_decline(
    df: DataFrame, baseline_rows: int = 300, slack: float = 0.5, spec: SeriesSpec = DEFAULT_SPEC, worse: dict[str, float] = WORSE
) -> DataFrame:
    """Append ``{v}_decline`` and ``{v}_onset`` for each vital in ``worse``.

    ``{v}_onset`` is ``struct(s, v)``: seq and time of the row where the last
    run of positive declines up to this row began.  A vital without values has
    no decline; a missing value among others leaves it as it was.
    """
    keys = list(spec.keys)
    baseline = [agg for v in worse for agg in (F.avg(v).alias(f"_mean_{v}"), F.stddev_pop(v).alias(f"_sd_{v}"))]
    rows = attach_per_series(chunked(df, spec), df.where(F.col(SEQ) < baseline_rows).groupBy(*keys).agg(*baseline), spec)

    # The decline is the running sum of steps less its lowest value so far, or
    # less 0 while it has not been below.  Both are kept per chunk and carried on.
    past = in_chunk(keys).rowsBetween(Window.unboundedPreceding, 0)
    step = lambda v, sign: F.lit(sign) * (F.col(v) - F.col(f"_mean_{v}")) / F.coalesce(F.nullif(f"_sd_{v}", F.lit(0.0)), F.lit(1.0)) - F.lit(slack)
    rows = rows.withColumns({f"_step_{v}": F.coalesce(step(v, sign), F.lit(0.0)) for v, sign in worse.items()})
    rows = rows.withColumns({f"_sum_{v}": F.sum(f"_step_{v}").over(past) for v in worse})
    rows = rows.withColumns({f"_low_{v}": F.min(f"_sum_{v}").over(past) for v in worse})

    ends = [agg for v in worse for agg in (F.max_by(f"_sum_{v}", SEQ).alias(f"_end_{v}"), F.min(f"_sum_{v}").alias(f"_least_{v}"))]
    chunks = rows.groupBy(*keys, CHUNK).agg(*ends)
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumns({f"_before_{v}": F.coalesce(F.sum(f"_end_{v}").over(earlier), F.lit(0.0)) for v in worse})
    lowest = {v: F.least(F.lit(0.0), F.min(F.col(f"_before_{v}") + F.col(f"_least_{v}")).over(earlier)) for v in worse}
    carried = chunks.select(*keys, CHUNK, *((F.col(f"_before_{v}") - lowest[v]).alias(f"_start_{v}") for v in worse))

    rows = rows.join(carried, [*keys, CHUNK])
    decline = {v: F.col(f"_sum_{v}") - F.least(-F.col(f"_start_{v}"), F.col(f"_low_{v}")) for v in worse}
    rows = rows.withColumns({f"{v}_decline": F.when(F.col(f"_mean_{v}").isNotNull(), decline[v]) for v in worse})
    before = {v: F.coalesce(F.lag(f"{v}_decline").over(in_chunk(keys)), F.col(f"_start_{v}")) for v in worse}
    begins = {f"_begin_{v}": F.when((F.col(f"{v}_decline") > 0) & (before[v] <= 0), F.struct("timestamp")) for v in worse}
    rows = nearest_present(rows.withColumns(begins), list(begins), spec, following=False)
    onset = lambda v: F.struct(F.col(f"_prev__begin_{v}.s").alias("s"), F.col(f"_prev__begin_{v}.v.timestamp").alias("v"))
    return rows.select(*df.columns, *(f"{v}_decline" for v in worse), *(onset(v).alias(f"{v}_onset") for v in worse))


def first_declines(rows: DataFrame, thresholds: dict[str, float | None], spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per series and vital of :func:`cumulative_decline`'s result.

    ``detected_at`` is the time of the first row whose decline exceeds the
    vital's threshold, ``onset_at`` when that decline began.
    """
    aggs, found = [], []
    for v, threshold in thresholds.items():
        limit = F.lit(threshold).cast("double")
        hit = F.struct(SEQ, "timestamp", F.col(f"{v}_onset.v").alias("onset"))
        aggs += [F.max(f"{v}_decline").alias(f"_peak_{v}"), F.min(F.when(F.col(f"{v}_decline") > limit, hit)).alias(f"_hit_{v}")]
        found.append(
            F.struct(
                F.lit(v).alias("vital"),
                F.col(f"_peak_{v}").alias("peak"),
                limit.alias("threshold"),
                F.col(f"_hit_{v}.onset").alias("onset_at"),
                F.col(f"_hit_{v}.timestamp").alias("detected_at"),
            )
        )
    return rows.groupBy(*spec.keys).agg(*aggs).select(*spec.keys, F.inline(F.array(*found)))
