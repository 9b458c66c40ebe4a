"""Signal repair: gap filling, limited interpolation, median filter, removal.

Interpolation and filling need the nearest present value however far away;
``plans.series.nearest_present`` finds it from per-chunk summaries, so a
long gap never forces a whole series into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.config import INTERPOLATION_LIMIT, VITALS, SeriesSpec
from vitalspark.plans.series import (
    CHUNK,
    DEFAULT_SPEC,
    SEQ,
    chunked,
    forward_fill,
    in_chunk,
    nearest_present,
    with_window,
)

METHODS = ("interpolate", "median_filter", "remove")


def fill_gaps(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Append ``{v}_filled``: the value, else the last earlier present one,
    else the first later one, within the series."""
    filled = chunked(df.withColumns({f"{v}_filled": F.col(v) for v in VITALS}), spec)
    out = forward_fill(filled, [f"{v}_filled" for v in VITALS], spec, backward=True)
    return out.drop(CHUNK)


def blank_flagged(df: DataFrame) -> DataFrame:
    """``{v}_cleaned`` is the raw value, or NULL on rows with ``artifact_any``."""
    return df.withColumns({f"{v}_cleaned": F.when(~F.col("artifact_any"), F.col(v)) for v in VITALS})


def clean_remove(df: DataFrame) -> DataFrame:
    """Blank all four vitals on flagged rows; every row is kept."""
    return blank_flagged(df)


def interpolate_chunked(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, limit: int = INTERPOLATION_LIMIT) -> DataFrame:
    """Fill blank ``{v}_cleaned`` by limited linear interpolation.

    A blank row between present rows i0 (value y0) and i1 (value y1) gets
    ``y0 + (y1-y0)*min(seq-i0, limit)/(i1-i0)``; blanks before the first
    present row take its value, blanks after the last take the last value.
    The input must carry ``_chunk``.
    """
    cols = [f"{v}_cleaned" for v in VITALS]
    out = nearest_present(df, cols, spec)
    repaired = {}
    for c in cols:
        s0, y0 = F.col(f"_prev_{c}.s"), F.col(f"_prev_{c}.v")
        s1, y1 = F.col(f"_next_{c}.s"), F.col(f"_next_{c}.v")
        between = y0 + (y1 - y0) * F.least(F.col(SEQ) - s0, F.lit(limit)) / (s1 - s0)
        repaired[c] = F.coalesce(
            F.col(c),
            F.when(F.col(f"_prev_{c}").isNotNull() & F.col(f"_next_{c}").isNotNull(), between),
            y0,
            y1,
        )
    out = out.withColumns(repaired)
    return out.drop(*[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def clean_interpolate(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Blank flagged rows, then repair by limited interpolation.

    Needs ``artifact_any``; appends the four ``{v}_cleaned``.
    """
    return interpolate_chunked(chunked(blank_flagged(df), spec), spec).drop(CHUNK)


def clean_median(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Centred five-point median of the forward-filled raw signal.

    Positions outside the series count as 0.0; a NULL inside the five
    positions (a leading gap) gives NULL.  Flags are ignored.
    """
    tmp = [f"_ff_{v}" for v in VITALS]
    filled = chunked(df.withColumns({t: F.col(v) for t, v in zip(tmp, VITALS)}), spec)
    filled = forward_fill(filled, tmp, spec).drop(CHUNK)

    def median(f: DataFrame) -> DataFrame:
        w = in_chunk(list(spec.keys))
        cols = {}
        for t, v in zip(tmp, VITALS):
            points = []
            for k in (-2, -1, 0, 1, 2):
                if k == 0:
                    points.append(F.col(t))
                    continue
                shift = F.lag if k < 0 else F.lead
                exists = shift(F.col(SEQ), abs(k)).over(w).isNotNull()
                points.append(F.when(exists, shift(F.col(t), abs(k)).over(w)).otherwise(F.lit(0.0)))
            any_null = F.lit(False)
            for p in points:
                any_null = any_null | p.isNull()
            cols[f"{v}_cleaned"] = F.when(~any_null, F.element_at(F.array_sort(F.array(*points)), 3))
        return f.withColumns(cols)

    return with_window(filled, 2, 2, median, spec).drop(*tmp)


def clean_signal(df: DataFrame, method: str = "interpolate", spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Append ``{v}_cleaned`` by the named method."""
    if method == "interpolate":
        return clean_interpolate(df, spec)
    if method == "median_filter":
        return clean_median(df, spec)
    if method == "remove":
        return clean_remove(df)
    raise ValueError(f"unknown cleaning method {method!r}; expected one of {METHODS}")
