"""Compresses vectors to short codes: each part becomes the number of its
nearest codebook entry.

Codebooks are refined by k-means.  After the first round most parts keep their
entry, and bounds prove it without comparing all of them.  A part remembers the
distance of its second-nearest entry and the round of that look.  Since then
each entry has moved by one net displacement, the norm of the sum of its moves,
which is less than the sum of their norms.  While the own entry is nearer than
the second-nearest was, less the longest displacement, no other can be nearest.
The history of the codebooks gives these displacements for every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize

# Vectors compared with the codebooks at a time.
VECTORS = 2048
# Covers the rounding of square roots and sums, whose inputs are exact.
MARGIN = 1e-9


def whole(vectors: DataFrame, id_col: str, vec_col: str, scale: int) -> DataFrame:
    """(``row``, ``v``): the other columns, and vectors as floor(scale * x).

    Null and empty vectors and those with null or non-finite components are left out.
    """
    x = F.transform(vec_col, lambda c: c.cast("double"))
    good = (F.size(vec_col) > 0) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    others = [F.col(c) for c in vectors.columns if c != vec_col]
    return vectors.where(F.col(vec_col).isNotNull() & good).select(
        F.col(id_col).alias("id"), F.struct(*others).alias("row"), F.transform(x, lambda c: F.floor(c * scale)).alias("v")
    )


def squared(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances (vector, part, entry) of whole-number parts."""
    cross = np.einsum("npw,pkw->npk", x, book, optimize=True)
    return (x * x).sum(axis=2)[:, :, None] - 2 * cross + (book * book).sum(axis=2)[None]


def two_nearest(distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry, the lowest of equal ones, and the next one's distance."""
    entry = distance.argmin(axis=-1)
    others = distance.copy()
    np.put_along_axis(others, entry[..., None], np.inf, axis=-1)
    return entry, np.sqrt(others.min(axis=-1))


def displacements(history: np.ndarray) -> np.ndarray:
    """(round, part, entry): how far any other entry has moved since a round."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=3))
    out = np.empty_like(moved)
    for k in range(moved.shape[2]):
        out[:, :, k] = np.delete(moved, k, axis=2).max(axis=2, initial=0)
    return out


def assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Gives every part its nearest entry in the last codebook of ``history``.

    ``state`` has ``row`` and ``v`` and, after the first round, what this
    function added: ``entry``, ``second`` (distance of the next entry),
    ``stamp`` (the round of that look), the squared distance ``error`` summed
    over parts and ``looks``, how many parts were compared with all entries.
    """
    sent = state.sparkSession.sparkContext.broadcast(history)
    known = "entry" in state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = sent.value
        now, book = len(history) - 1, history[-1]
        _, parts, _, width = history.shape
        moved = displacements(history)
        each = np.arange(parts)[None, :]
        rows = lambda c, shape, kind: np.asarray(c.flatten()).astype(kind).reshape(-1, *shape)
        lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, VECTORS):
                b = whole_batch.slice(at, VECTORS)
                x = rows(b.column(1), (parts, width), float)
                if known:
                    entry, second, stamp = (rows(b.column(c), (parts,), kind) for c, kind in ((2, int), (3, float), (4, int)))
                    own = ((x - book[each, entry]) ** 2).sum(axis=2)
                    bound = second - moved[stamp, each, entry]
                    unsure = np.sqrt(own) * (1 + MARGIN) + MARGIN * second >= bound
                else:
                    entry, second, stamp = (np.zeros(x.shape[:2], dtype=kind) for kind in (int, float, int))
                    own, unsure = np.zeros(x.shape[:2]), np.ones(x.shape[:2], dtype=bool)
                for p in range(parts):
                    n = np.flatnonzero(unsure[:, p])
                    distance = squared(x[n, p : p + 1], book[p : p + 1])[:, 0]
                    entry[n, p], second[n, p] = two_nearest(distance)
                    own[n, p] = distance[np.arange(len(n)), entry[n, p]]
                stamp[unsure] = now
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1), lists(entry.astype(np.int16)), lists(second), lists(stamp.astype(np.int16))]
                    + [pa.array(own.sum(axis=1).astype(np.int64)), pa.array(unsure.sum(axis=1).astype(np.int64))],
                    names=["row", "v", "entry", "second", "stamp", "error", "looks"],
                )

    row = state.schema["row"].dataType.simpleString()
    columns = ["row", "v", *(["entry", "second", "stamp"] if known else [])]
    schema = f"row {row}, v array<long>, entry array<smallint>, second array<double>, stamp array<smallint>, error long, looks long"
    return state.select(*columns).mapInArrow(assign, schema)


def refined(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """``book`` with every entry moved to the floored mean of its parts.

    Tasks send one sum per entry and component, and unused entries stay.
    """
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width), dtype=np.int64)
        count = np.zeros(parts * entries, dtype=np.int64)
        for b in batches:
            place = np.asarray(b.column(0).flatten()).reshape(-1, parts) + entries * np.arange(parts)
            np.add.at(total, place.ravel(), np.asarray(b.column(1).flatten()).reshape(-1, width))
            count += np.bincount(place.ravel(), minlength=len(count))
        used = np.flatnonzero(count)
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * width), pa.array(total[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), sums], names=["place", "n", "total"])

    sums = state.select("entry", "v").mapInArrow(add, "place long, n long, total array<long>")
    means = sums.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)))
    out = book.reshape(-1, width).copy()
    for r in means.collect():
        out[r["place"]] = [r[f"t{i}"] // r["n"] for i in range(width)]
    return out.reshape(book.shape)


def compress(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks, as (part, entry, component).

    Components become floor(scale * x), and vectors ``parts`` equal parts.  The
    codebooks start as the parts of the ``entries`` vectors with the smallest
    ids (equal ids: the smallest vectors) and are refined ``rounds`` times.

    Returns the columns of ``vectors`` but the vector, with ``codes`` (the
    entry of each part), ``code_error`` (squared distances summed over parts)
    and ``looks``.  Vectors that are null or empty, hold null or non-finite
    components or have another length than the first have no code and no row.
    Sums are exact while squared distances stay below 2**53.
    """
    rows = whole(vectors, id_col, vec_col, scale)
    # One row for each entry reaches the driver.
    first = [r["v"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "v").select("v").limit(entries).collect()]
    size = len(first[0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    start = np.array([v for v in first if len(v) == size], dtype=np.int64).reshape(-1, parts, size // parts)
    history = start.transpose(1, 0, 2)[None]
    state = rows.where(F.size("v") == size).select("row", "v")
    for _ in range(rounds if first else 0):
        state = materialize(assigned(state, history.astype(float)), "codes")
        history = np.concatenate([history, refined(state, history[-1])[None]])
    coded = assigned(state, history.astype(float))
    return coded.select("row.*", F.col("entry").alias("codes"), F.col("error").alias("code_error"), "looks"), history[-1]
