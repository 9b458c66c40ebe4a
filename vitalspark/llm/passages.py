"""Removes long passages that occur more than once in a corpus.

A suffix array would put equal passages side by side.  Here its buckets are
refined without sorting every suffix.  Each position's first bucket is its
next eight bytes; a bucket of twice the length is named by the buckets of a
position and of the one that many bytes later, so names are reused from step
to step.  Only sampled positions leave a task: in every window of the wanted
length the one with the smallest name, which equal windows have in common.
Positions whose short bucket holds nothing else drop out; the rest is refined
to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import materialize, saves_result

# Length of the buckets that are exchanged first, in bytes.
GRAM = 32
# Longer texts are named in pieces of this length that overlap.
PIECE = 4_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Windows that are refined together before single ones are compared.
STEP = 16


def joined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of longer buckets from those of two neighbouring stretches."""
    out = (first ^ (first >> np.uint64(32))) * ODD + later
    out = (out ^ (out >> np.uint64(29))) * MIX
    return out ^ (out >> np.uint64(32))


def grams(data: bytes) -> np.ndarray:
    """Name of the GRAM bytes from each position on."""
    names = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    names = joined(names, np.uint64(len(ODD.tobytes())))
    length = 8
    while length < GRAM:
        names = joined(names[:-length], names[length:])
        length *= 2
    return names


def refined(names: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Name of the ``length`` bytes from each place in ``at`` on."""
    out = names[at]
    for step in range(GRAM, length - GRAM, GRAM):
        out = joined(out, names[at + step])
    return joined(out, names[at + length - GRAM])


def anchors(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled places and the windows each stands for: (place, first, count).

    A window of ``length`` bytes is represented by its smallest bucket name,
    the leftmost if several are equal.
    """
    width = length - GRAM + 1
    places = np.arange(len(names), dtype=np.uint64)
    low = np.uint64((1 << 23) - 1)
    key = (names & ~low) | places
    # Smallest of each stretch of ``width``: from block ends and block starts.
    blocks = -(-len(key) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(key)] = key
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(key) - width + 1
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    return (least[first] & low).astype(np.int64), first, np.diff(np.append(first, n))


def pieces(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offsets and bucket names of a text's overlapping pieces."""
    data = (text or "").encode("utf-8", "replace")
    for at in range(0, max(0, len(data) - length) + 1, PIECE):
        part = data[at : at + PIECE + length - 1]
        if len(part) >= length:
            yield at, grams(part)


def sampled(docs: DataFrame, length: int) -> DataFrame:
    """(``id``, ``gram``, ``reach``, ``first``, ``count``, ``ahead``) of every sampled
    place: its short bucket, the name of all text its windows cover, the windows
    and how far the place lies behind the first."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, gram, reach, begin, count, ahead = [], [], [], [], [], []
            for i in range(b.num_rows):
                for at, names in pieces(b.column(1)[i].as_py(), length):
                    place, first, n = anchors(names, length)
                    last = first + n - 1
                    whole = joined(refined(names, first, length), refined(names, last, length))
                    whole = joined(whole, ((place - first) * (length + 1) + n).astype(np.uint64))
                    row.append(np.full(len(n), i))
                    gram.append(names[place])
                    reach.append(whole)
                    begin.append(first + at)
                    count.append(n)
                    ahead.append(place - first)
            if row:
                columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (gram, reach)]
                columns += [pa.array(np.concatenate(begin)), *(pa.array(np.concatenate(x).astype(np.int32)) for x in (count, ahead))]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(np.concatenate(row))), *columns], names=["id", "gram", "reach", "first", "count", "ahead"]
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sample, f"id {id_type}, gram long, reach long, first long, count int, ahead int")


def groups(asked: DataFrame, length: int) -> DataFrame:
    """Up to STEP neighbouring windows of the ``asked`` stretches in a row.

    ``gram`` names the text they have in common, ``reach`` all they cover and
    ``names`` each single one.  Groups are counted from the sampled place, so
    that they begin alike in equal texts.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, gram, reach, begin, count, single = [], [], [], [], [], []
            for i in range(b.num_rows):
                stretches = [(s["first"], s["count"], s["ahead"]) for s in b.column(2)[i].as_py()]
                first, n, ahead = np.array(stretches, dtype=np.int64).T
                wanted = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place = np.repeat(first + ahead, n)
                group = (place - wanted) // STEP
                edge = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(np.repeat(first, n), prepend=-1))
                for at, names in pieces(b.column(1)[i].as_py(), length):
                    here = edge[(wanted[edge] >= at) & (wanted[edge] < at + PIECE)]
                    if not len(here):
                        continue
                    last = np.append(edge, len(wanted))[np.searchsorted(edge, here) + 1]
                    last = np.minimum(last, here + np.maximum(1, at + PIECE - wanted[here]))
                    k = last - here
                    one = refined(names, np.concatenate([wanted[a:z] for a, z in zip(here, last, strict=True)]) - at, length)
                    start = np.cumsum(k) - k
                    # Text that a full group has in common, also if this one
                    # lacks windows at either end.
                    core = refined(names, place[here] - STEP * group[here] - at, length - STEP)
                    row.append(np.full(len(k), i))
                    gram.append(core)
                    reach.append(joined(joined(one[start], one[start + k - 1]), k.astype(np.uint64)))
                    begin.append(wanted[here])
                    count.append(k)
                    single.append(one)
            if row:
                k = np.concatenate(count)
                names = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(k)).astype(np.int32)), pa.array(np.concatenate(single).view(np.int64)))
                columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (gram, reach)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(np.concatenate(row))), *columns, pa.array(np.concatenate(begin)), pa.array(k.astype(np.int32)), names],
                    names=["id", "gram", "reach", "first", "count", "names"],
                )

    id_type = asked.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, gram long, reach long, first long, count int, names array<long>"
    return asked.select("id", "text", "stretches").mapInArrow(name, schema)


def refine(places: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Splits groups of windows into known repeats and what is still open.

    Groups whose ``gram`` is unique hold no repeat.  Where ``reach`` repeats,
    all windows do: their stretches (``id``, ``start``, ``end``) are the first
    result.  The second has one group of each ``reach`` that shares its
    ``gram`` with another, whose single windows may be equal.
    """
    twice = places.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    # A saved table leaves Spark free to split or broadcast the join's sides
    # where one bucket holds many places.
    places = materialize(places.join(materialize(twice, "bucket-names"), "gram"), "shared-buckets")
    kept = [c for c in places.columns if c not in ("gram", "reach")]
    kinds = places.groupBy("gram", "reach").agg(F.count("*").alias("n"), F.min(F.struct(*kept)).alias("one"))
    kinds = materialize(kinds, "surroundings")
    known = places.join(kinds.where("n > 1").select("gram", "reach"), ["gram", "reach"]).select(
        "id", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + length).alias("end")
    )
    several = kinds.groupBy("gram").agg(F.count("*").alias("k")).where("k > 1").select("gram")
    return known, kinds.join(several, "gram", "left_semi").select("one.*")


@saves_result
def coarse(spark: SparkSession, docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Known repeats, and per text the ``stretches`` that need a closer look."""
    known, opened = refine(materialize(sampled(docs, length), "places"), length)
    return known, opened.groupBy("id").agg(F.collect_list(F.struct("first", "count", "ahead")).alias("stretches"))


@saves_result
def fine(spark: SparkSession, docs: DataFrame, asked: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Repeats among the windows of the ``asked`` stretches."""
    finer, opened = refine(materialize(groups(docs.join(asked, "id"), length), "groups"), length)
    named = materialize(opened.select("id", "first", F.posexplode("names").alias("k", "name")), "windows")
    again = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    start = F.col("first") + F.col("k")
    single = named.join(materialize(again, "window-names"), "name").select("id", start.alias("start"), (start + length).alias("end"))
    return finer, single


@saves_result
def repeated_stretches(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """(``id``, ``spans``): bytes of each text that repeated windows cover.

    Every step's tables go as soon as its result is saved.
    """
    known, asked = coarse(spark, docs, length)
    found = reduce(DataFrame.unionByName, fine(spark, docs, asked, length), known)
    return found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same text or another.

    Strings are judged on the input, and all their copies go.  Returns
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes that stay, in order.  A null text is empty.  Ids have
    to be unique but for wholly repeated rows, which count as one; an empty
    table gives an empty result.
    """
    if length < 2 * GRAM + STEP:
        raise ValueError(f"repeated strings have to be at least {2 * GRAM + STEP} bytes long")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = repeated_stretches(docs.sparkSession, texts, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size, gone, runs, kept = [], [], [], []
            for i in range(b.num_rows):
                data = (b.column(1)[i].as_py() or "").encode("utf-8", "replace")
                size.append(len(data))
                listed = b.column(2)[i]
                if not listed.is_valid:
                    gone.append(0)
                    runs.append(0)
                    kept.append(data)
                    continue
                start, end = (np.asarray(x) for x in listed.values.flatten())
                change = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                covered = np.cumsum(change)[:-1] > 0
                gone.append(int(covered.sum()))
                runs.append(int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1)))
                kept.append(np.frombuffer(data, dtype=np.uint8)[~covered].tobytes())
            columns = [pa.array(x, pa.int64()) for x in (size, gone, runs)] + [pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        texts.join(spans, "id", "left")
        .select("id", "text", "spans")
        .mapInArrow(cut, f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
