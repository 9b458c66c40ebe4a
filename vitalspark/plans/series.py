"""Ordered series: numbering, chunked windows and values carried across chunks.

A series is the rows of one key (``patient_id`` by default) in a fixed order.
Windows over a series would put a whole patient into one task, and a single
long-stay patient may hold a large share of all rows.  So every series is cut
into chunks of ``chunk_rows`` consecutive rows:

* :func:`number_series` gives each row its 0-based ``seq`` without sorting a
  whole series in one task: rows are numbered inside hour buckets, and bucket
  offsets come from a prefix sum over a table of bucket counts.
* :func:`framed` copies the last ``before`` rows of each chunk into the next
  chunk and the first ``after`` rows into the previous one, so a window of
  bounded reach computes the same values on the chunk's own rows as it would
  over the whole series.  Windows are partitioned by ``(keys, chunk)``.
* :func:`nearest_present` finds, for every row, the nearest present value
  before and after it, however far away, from per-chunk summaries.

Nothing here collects data to the driver or holds an unbounded group in one
task: every shuffle is keyed by ``(keys, chunk)`` or works on the summaries,
which are ``chunk_rows`` times smaller than the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.config import SeriesSpec
from vitalspark.functions.columns import any_of
from vitalspark.session import materialize

SEQ = "seq"
CHUNK = "_chunk"
HOME = "_home"

# Rows that one task sorts: compressed sizes say little about the memory it takes.
ROWS_PER_PART = 100_000

# New columns with their types, and a function that finds them for one chunk.
# It looks a column up by name, as numbers and where these are present, in
# series order, and returns each new column likewise.
ChunkStep = tuple[dict[str, str], Callable[[Callable], dict]]

DEFAULT_SPEC = SeriesSpec()


def number_series(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Append ``seq``, the 0-based position of each row in its series.

    Rows are ordered by ``spec.order`` ascending with NULLs first; the first
    order column must be a timestamp unless ``bounded`` is set, and later
    order columns the input lacks are skipped.  Rows tied in
    every order column get consecutive positions in an arbitrary order.

    With ``bounded=True`` each series is numbered by one window; use it only
    where a series is small by construction (the readings of one request).
    """
    keys = list(spec.keys)
    # Optional order columns the input lacks are skipped.
    ordering = [F.col(c).asc_nulls_first() for c in spec.order if c in df.columns or c == spec.order[0]]
    if bounded:
        w = Window.partitionBy(*keys).orderBy(*ordering)
        return df.withColumn(SEQ, F.row_number().over(w) - F.lit(1))

    micros = spec.bucket_seconds * 1_000_000
    b = df.withColumn("_bucket", F.expr(f"unix_micros(`{spec.order[0]}`) div {micros}"))

    # Offsets of each bucket: rows in earlier groups of buckets, plus rows in
    # earlier buckets of the same group.  Both tables are small.
    counts = (
        b.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_group", F.expr(f"_bucket div {spec.buckets_per_group}"))
    )
    earlier = Window.unboundedPreceding
    w_bucket = Window.partitionBy(*keys, "_group").orderBy("_bucket").rowsBetween(earlier, -1)
    counts = counts.withColumn("_in_group", F.coalesce(F.sum("_n").over(w_bucket), F.lit(0)))
    groups = counts.groupBy(*keys, "_group").agg(F.sum("_n").alias("_group_n"))
    w_group = Window.partitionBy(*keys).orderBy("_group").rowsBetween(earlier, -1)
    groups = groups.withColumn("_before_group", F.coalesce(F.sum("_group_n").over(w_group), F.lit(0)))
    offsets = counts.join(groups, [*keys, "_group"]).select(
        *keys, "_bucket", (F.col("_before_group") + F.col("_in_group")).alias("_offset")
    )

    w_rows = Window.partitionBy(*keys, "_bucket").orderBy(*ordering)
    numbered = b.withColumn("_rn", F.row_number().over(w_rows))
    out = numbered.join(offsets, [*keys, "_bucket"], "left")
    return out.withColumn(SEQ, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long")).drop(
        "_bucket", "_rn", "_offset"
    )


def framed(df: DataFrame, before: int, after: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Assign rows to chunks, copying ``before``/``after`` neighbours across edges.

    Adds ``_chunk`` (the chunk the copy belongs to) and ``_home`` (true on the
    copy in the row's own chunk).  Results are exact on home rows for any
    window that reaches at most ``before`` rows back and ``after`` rows ahead.
    """
    if spec.bounded:
        return df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOME, F.lit(True))
    size = spec.chunk_rows
    if before >= size or after >= size:
        raise ValueError(f"chunk_rows {size} must exceed the window reach ({before}, {after})")
    own = F.expr(f"{SEQ} div {size}")
    pos = F.col(SEQ) - own * F.lit(size)
    chunks = F.array_compact(
        F.array(
            own,
            F.when(pos >= F.lit(size - before), own + F.lit(1)) if before > 0 else F.lit(None).cast("long"),
            F.when((pos < F.lit(after)) & (own > F.lit(0)), own - F.lit(1))
            if after > 0
            else F.lit(None).cast("long"),
        )
    )
    return (
        df.withColumn("_own", own)
        .withColumn(CHUNK, F.explode(chunks))
        .withColumn(HOME, F.col(CHUNK) == F.col("_own"))
        .drop("_own")
    )


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row's copy in its own chunk; ``_chunk`` stays for later joins."""
    return df.where(F.col(HOME)).drop(HOME)


def chunked(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Assign each row to its own chunk, without copies."""
    if spec.bounded:
        return df.withColumn(CHUNK, F.lit(0).cast("long"))
    return df.withColumn(CHUNK, F.expr(f"{SEQ} div {spec.chunk_rows}"))


def in_chunk(keys: Sequence[str]) -> WindowSpec:
    """Rows of one chunk in series order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(SEQ)


def trailing(keys: Sequence[str], rows: int) -> WindowSpec:
    """The current row and the ``rows - 1`` rows before it."""
    return in_chunk(keys).rowsBetween(-(rows - 1), 0)


def with_window(
    df: DataFrame,
    before: int,
    after: int,
    compute: Callable[[DataFrame], DataFrame],
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run ``compute`` over chunks framed with the given reach; return home rows."""
    return home_rows(compute(framed(df, before, after, spec))).drop(CHUNK)


def with_arrays(df: DataFrame, before: int, after: int, steps: Sequence[ChunkStep], spec: SeriesSpec = DEFAULT_SPEC, count: int | None = None) -> DataFrame:
    """Append the columns of all ``steps``, found for one chunk at a time.

    Chunks are framed with the given reach and sorted once for all steps, whose
    NumPy functions take a fraction of the time of as many windows.  Only home
    rows return, with ``_chunk``.  Where the ``count`` of rows is known, they are
    sorted in parts that fit in memory however many there are.
    """
    keys = list(spec.keys)
    rows = framed(df, before, after, spec)
    if count is not None:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, count // ROWS_PER_PART + 1)
        rows = rows.repartition(parts, *keys, CHUNK)
    functions = [compute for _, compute in steps]
    seq, home = SEQ, HOME

    def find(chunk: pa.Table) -> pa.Table:
        order = np.argsort(chunk[seq].to_numpy(), kind="stable")
        own = np.flatnonzero(chunk[home].to_numpy()[order])

        def column(name: str) -> tuple[np.ndarray, np.ndarray]:
            c = chunk[name]
            return c.cast(pa.float64()).fill_null(0.0).to_numpy()[order], c.is_valid().to_numpy()[order]

        out = chunk.drop_columns([home]).take(order[own])
        for compute in functions:
            with np.errstate(all="ignore"):
                found = compute(column)
            for name, (values, present) in found.items():
                out = out.append_column(name, pa.array(values[own], mask=~present[own]))
        return out

    new = ", ".join(f"`{name}` {kind}" for columns, _ in steps for name, kind in columns.items())
    schema = StructType([*rows.drop(HOME).schema.fields, *StructType.fromDDL(new).fields])
    return rows.groupBy(*keys, CHUNK).applyInArrow(find, schema)


def nearest_present(
    df: DataFrame,
    columns: Sequence[str],
    spec: SeriesSpec = DEFAULT_SPEC,
    *,
    previous: bool = True,
    following: bool = True,
) -> DataFrame:
    """For each column ``c`` add ``_prev_c`` and/or ``_next_c``.

    ``_prev_c`` is ``struct(s, v)``: the seq and value of the nearest row at or
    before this one where ``c`` is not NULL; ``_next_c`` the nearest at or
    after.  NULL when there is none in the series.

    The input must carry ``_chunk`` (from :func:`chunked` or
    :func:`home_rows`).  Each chunk is summarised by its first and last present
    value; a running window over the summaries carries them across chunks,
    and the per-row search runs inside each chunk.
    """
    keys = list(spec.keys)
    if spec.bounded:
        return _nearest_in_chunk(df, columns, keys, previous, following, {})
    summary_aggs = []
    # Places and values apart: an aggregate of structs would sort all rows.
    for c in columns:
        at = F.when(F.col(c).isNotNull(), F.col(SEQ))
        if previous:
            summary_aggs += [F.max(at).alias(f"_last_s_{c}"), F.max_by(c, at).alias(f"_last_v_{c}")]
        if following:
            summary_aggs += [F.min(at).alias(f"_first_s_{c}"), F.min_by(c, at).alias(f"_first_v_{c}")]
    ends = [f"_{end}" for end, wanted in (("last", previous), ("first", following)) if wanted]
    found = lambda end, c: F.when(F.col(f"{end}_s_{c}").isNotNull(), F.struct(F.col(f"{end}_s_{c}").alias("s"), F.col(f"{end}_v_{c}").alias("v")))
    summaries = df.groupBy(*keys, CHUNK).agg(*summary_aggs)
    summaries = summaries.select(*keys, CHUNK, *(found(end, c).alias(f"{end}_{c}") for end in ends for c in columns))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for c in columns:
        if previous:
            carried.append(F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_cprev_{c}"))
        if following:
            carried.append(F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_cnext_{c}"))
    carry = summaries.select(*keys, CHUNK, *carried)

    out = df.join(carry, [*keys, CHUNK], "left")
    carried_cols = {}
    for c in columns:
        if previous:
            carried_cols[f"_prev_{c}"] = F.col(f"_cprev_{c}")
        if following:
            carried_cols[f"_next_{c}"] = F.col(f"_cnext_{c}")
    out = _nearest_in_chunk(out, columns, keys, previous, following, carried_cols)
    drop = [f"_cprev_{c}" for c in columns if previous] + [f"_cnext_{c}" for c in columns if following]
    return out.drop(*drop)


def _nearest_in_chunk(out, columns, keys, previous, following, carried_cols):
    """Nearest present value inside each chunk, else the carried one."""
    past = in_chunk(keys).rowsBetween(Window.unboundedPreceding, 0)
    # Looking ahead in the same order spares a second sort.
    frame = ", ".join(f"`{k}`" for k in (*keys, CHUNK))
    cols: dict[str, Column] = {}
    for c in columns:
        here = F.when(F.col(c).isNotNull(), F.struct(F.col(SEQ).alias("s"), F.col(c).alias("v")))
        if previous:
            found = F.last(here, ignorenulls=True).over(past)
            cols[f"_prev_{c}"] = F.coalesce(found, carried_cols[f"_prev_{c}"]) if carried_cols else found
        if following:
            later = F.expr(f"lead(if(`{c}` IS NULL, NULL, struct(`{SEQ}` AS s, `{c}` AS v))) IGNORE NULLS OVER (PARTITION BY {frame} ORDER BY `{SEQ}`)")
            found = F.coalesce(here, later)
            cols[f"_next_{c}"] = F.coalesce(found, carried_cols[f"_next_{c}"]) if carried_cols else found
    return out.withColumns(cols)


def forward_fill(
    df: DataFrame, columns: Sequence[str], spec: SeriesSpec = DEFAULT_SPEC, *, backward: bool = False
) -> DataFrame:
    """Replace NULLs by the last earlier present value of the series.

    With ``backward=True`` what is still NULL then takes the first later
    present value, which is the first of the whole series.  The input must
    carry ``_chunk``.
    """
    keys = list(spec.keys)
    past = in_chunk(keys).rowsBetween(Window.unboundedPreceding, 0)
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    if spec.bounded:
        first = lambda c: [F.first(c, ignorenulls=True).over(in_chunk(keys).rowsBetween(*whole))] if backward else []
        return df.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(past), *first(c)) for c in columns})

    ends = []
    for c in columns:
        at = F.when(F.col(c).isNotNull(), F.col(SEQ))
        ends.append(F.max_by(c, at).alias(f"_last_{c}"))
        if backward:
            ends.append(F.min_by(c, at).alias(f"_first_{c}"))
    chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    carried = {}
    for c in columns:
        found = [F.last(f"_last_{c}", ignorenulls=True).over(chunks.rowsBetween(Window.unboundedPreceding, -1))]
        if backward:
            found.append(F.first(f"_first_{c}", ignorenulls=True).over(chunks.rowsBetween(*whole)))
        carried[f"_carried_{c}"] = F.coalesce(*found)
    carry = df.groupBy(*keys, CHUNK).agg(*ends).select(*keys, CHUNK, *(v.alias(k) for k, v in carried.items()))
    out = df.join(carry, [*keys, CHUNK], "left")
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(past), F.col(f"_carried_{c}")) for c in columns}
    return out.withColumns(filled).drop(*carried)


def forward_fill_saved(
    df: DataFrame, columns: Sequence[str], spec: SeriesSpec = DEFAULT_SPEC, *, backward: bool = False
) -> DataFrame:
    """:func:`forward_fill` of a saved table, which sorts only the rows around gaps.

    The nearest present value of a gap stands right beside a row with a gap, so
    these rows and their neighbours are filled apart and the others pass as
    they are.  The table is read several times and each time has to give its
    rows the same ``seq``.
    """
    if spec.bounded:
        return forward_fill(df, columns, spec, backward=backward)
    keys = list(spec.keys)
    gap = any_of([F.col(c).isNull() for c in columns])
    places = F.explode(F.array(*(F.col(SEQ) + F.lit(step) for step in (-1, 0, 1)))).alias(SEQ)
    near = materialize(df.where(gap).select(*keys, places).distinct(), "near-gaps")
    if near.count() > df.count() // 4:
        return forward_fill(df, columns, spec, backward=backward)
    rows = materialize(df.join(near, [*keys, SEQ], "left_semi").withColumn("_gap", gap), "gaps")
    filled = forward_fill(rows, columns, spec, backward=backward).where("_gap").drop("_gap")
    return df.where(~gap).unionByName(filled)


def attach_per_series(df: DataFrame, per_series: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Left-join one row per series onto every row of it.

    The join runs on ``(keys, chunk)``: the per-series table is first spread
    over the series' chunks (a table ``chunk_rows`` times smaller than the
    data), so the rows keep their chunk partitioning and a long series is
    never sent to one task.  ``df`` must carry ``_chunk``.
    """
    keys = list(spec.keys)
    return df.join(spread_over_chunks(df, per_series, spec), [*keys, CHUNK], "left")


def spread_over_chunks(df: DataFrame, per_series: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """A row of ``per_series`` for each chunk of its series in ``df``."""
    keys = list(spec.keys)
    return df.select(*keys, CHUNK).distinct().join(per_series, keys, "left")


def at_seq0(df: DataFrame, columns: Sequence[str], spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per series with the given columns of its row at seq 0."""
    keys = list(spec.keys)
    first = df.where(F.col(SEQ) == F.lit(0)).select(*keys, *columns)
    # Rows tied in every order column are identical, so any seq-0 row will do.
    return first.dropDuplicates(keys)


def elapsed_seconds(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ts: str = "timestamp") -> DataFrame:
    """Append ``elapsed_sec``: seconds since the series' row at seq 0.

    ``df`` must carry ``_chunk``.
    """
    t0 = at_seq0(df, [ts], spec).withColumnRenamed(ts, "_t0")
    out = attach_per_series(df, t0, spec)
    return out.withColumn(
        "elapsed_sec", F.expr(f"timestampdiff(MICROSECOND, _t0, `{ts}`)") / F.lit(1e6)
    ).drop("_t0")


def rank_in_series(df: DataFrame, predicate: str, out: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Append ``out``: how many earlier rows of the series satisfy ``predicate``.

    Counts of earlier chunks come from a running sum over per-chunk counts;
    the input must carry ``_chunk``.
    """
    keys = list(spec.keys)
    flag = F.col(predicate).cast("long")
    per_chunk = df.groupBy(*keys, CHUNK).agg(F.sum(flag).alias("_pc"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*keys, CHUNK, F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_before"))
    out_df = df.join(per_chunk, [*keys, CHUNK], "left")
    within = in_chunk(keys).rowsBetween(Window.unboundedPreceding, -1)
    return out_df.withColumn(out, F.col("_before") + F.coalesce(F.sum(flag).over(within), F.lit(0))).drop("_before")
