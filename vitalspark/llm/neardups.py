"""Finds near-duplicate documents with MinHash and odd sketches.

Texts become sets of word shingles.  Bands of MinHash values bring similar
sets into common buckets.  The same values are folded into a parity bitmap (an
odd sketch): the number of differing bits of two bitmaps estimates a high
similarity precisely, which sorts out most chance meetings before the full
sets are compared.  Inside a bucket everything is compared with one centre
first; only what is still unconnected afterwards is compared with the rest,
block by block, so that no list of all pairs arises.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.components import components
from vitalspark.session import materialize

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# Shingles of a bucket that are compared in one block.
BLOCK_SHINGLES = 100_000


@dataclass(frozen=True)
class Similarity:
    """Documents are linked from ``percent`` of common shingles on, each of
    ``shingle`` words.  Of two sets that similar, ``bands`` of ``rows`` values
    miss (1 - s**rows)**bands: 7e-6 for 30 bands of 5 at 80 percent."""

    shingle: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5

    def most_differing(self) -> int:
        """Bits in which sketches of linked sets can differ.

        Five standard deviations below the threshold still pass, so the
        sketch loses about one link in a million.
        """
        n, s = self.bands * self.rows, self.percent / 100
        low = s - 5 * math.sqrt(s * (1 - s) / n)
        return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * n * (1 - low) / SKETCH_BITS))) + 5 * int(math.sqrt(SKETCH_BITS) / 4)


def shingles(text: str | None, k: int) -> np.ndarray:
    """Sorted 64-bit names of the distinct k-word shingles.

    A-Z are lower-cased; words are what ASCII white space separates.  With
    fewer than k words, all of them are one shingle; without words, none.
    """
    from xxhash import xxh3_64_intdigest

    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    names = np.fromiter(map(xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    k = min(k, len(found))
    out = np.full(len(names) - k + 1, k, dtype=np.uint64)
    for j in range(k):
        out = (out ^ names[j : len(names) - k + 1 + j]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signatures(docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Per document ``id``, ``n`` (size of its set), ``same`` (a digest that
    equal sets share), ``buckets`` and the odd sketch ``s0`` to ``s7``."""
    n_hashes = like.bands * like.rows
    id_type = docs.schema[id_col].dataType.simpleString()
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        draw = np.random.default_rng(7)
        factor = (draw.integers(0, 1 << 32, (n_hashes, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
        shift = draw.integers(0, 1 << 32, (n_hashes, 1), dtype=np.uint64).astype(np.uint32)
        nth = np.arange(n_hashes, dtype=np.uint64)
        band = np.arange(like.bands, dtype=np.uint64)
        mix = np.uint64(0xD6E8FEB86659FD93)
        for b in batches:
            n, same, buckets, bits = [], [], [], np.zeros((b.num_rows, SKETCH_WORDS), dtype=np.uint64)
            for i in range(b.num_rows):
                names = shingles(b.column(1)[i].as_py(), like.shingle)
                n.append(len(names))
                same.append(blake2b(names.tobytes(), digest_size=16).digest())
                if not len(names):
                    buckets.append([])
                    continue
                low = (names >> np.uint64(32)).astype(np.uint32)
                least = np.full(n_hashes, 0xFFFFFFFF, dtype=np.uint32)
                for at in range(0, len(low), 2048):
                    np.minimum(least, (low[at : at + 2048] * factor + shift).min(axis=1), out=least)
                drawn = (least.astype(np.uint64) + (nth << np.uint64(32)) + np.uint64(1)) * mix
                drawn ^= drawn >> np.uint64(32)
                flips = (drawn * mix) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
                odd = np.flatnonzero(np.bincount(flips.astype(np.int64), minlength=SKETCH_BITS) & 1)
                np.bitwise_or.at(bits[i], odd // 64, np.uint64(1) << (odd % 64).astype(np.uint64))
                rows = drawn.reshape(like.bands, like.rows)
                key = band.copy()
                for j in range(like.rows):
                    key = (key ^ rows[:, j]) * mix
                    key ^= key >> np.uint64(31)
                buckets.append(key.view(np.int64))
            columns = [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
            columns += [pa.array(np.ascontiguousarray(bits[:, j]).view(np.int64)) for j in range(SKETCH_WORDS)]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names=["id", "n", "same", "buckets", *sketch])

    schema = f"id {id_type}, n long, same binary, buckets array<long>, " + ", ".join(f"{s} long" for s in sketch)
    return docs.select(id_col, text_col).mapInArrow(sign, schema)


def alike(like: Similarity) -> Column:
    """Whether the odd sketches of sides x and y allow a link, sizes included."""
    differing = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = 100 * F.least("x.n", "y.n") >= like.percent * F.greatest("x.n", "y.n")
    return sizes & (differing <= like.most_differing())


def confirmed(pairs: DataFrame, docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Those (a, b) whose full shingle sets are similar enough."""
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                text = batch.column(3)[i].as_py()
                if right is None or text != last:
                    last, right = text, shingles(text, like.shingle)
                left = shingles(batch.column(2)[i].as_py(), like.shingle)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= like.percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
    with_b = with_a.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {id_type}, b {id_type}")


def links_between(members: DataFrame, docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Links (a, b) between different components that meet in a bucket.

    ``members`` has ``bucket``, ``id``, ``component``, ``apart`` (outside the
    bucket's main component), ``n`` and the sketch.  Both kinds of members are
    dealt into blocks.  Every block of members apart meets each other block in a
    task of its own, which compares full sets and passes on one link per document
    and component.  Two blocks of the main component never meet, so a few
    members apart cost few copies of a large bucket.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    kinds = {"apart_blocks": F.col("apart"), "main_blocks": ~F.col("apart")}
    blocks = members.groupBy("bucket").agg(
        *[F.greatest(F.lit(1), F.ceil(F.sum(F.when(k, F.col("n"))) / BLOCK_SHINGLES)).alias(c) for c, k in kinds.items()]
    )
    # Blocks of the main component are numbered after those apart.
    draw, met = F.xxhash64("id"), F.col("apart_blocks") + F.when(F.col("apart"), F.col("main_blocks")).otherwise(0)
    block = F.when(F.col("apart"), F.pmod(draw, "apart_blocks")).otherwise(F.col("apart_blocks") + F.pmod(draw, "main_blocks"))
    other = F.explode(F.sequence(F.lit(0), met - 1)).alias("other")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dealt = (
        members.join(blocks, "bucket")
        .withColumn("block", block)
        .join(texts, "id")
        .select("*", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def compare(table: pa.Table) -> pa.Table:
        sets = [shingles(t.as_py(), like.shingle) for t in table["text"]]
        n = np.array([len(x) for x in sets])
        vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(n)[:-1])
        bits = np.stack([table[s].to_numpy().view(np.uint64) for s in sketch], axis=1)
        component = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        apart, block = table["apart"].to_numpy(), table["block"].to_numpy()
        alone = table["low"][0] == table["high"][0]
        marked = np.zeros(len(vocabulary), dtype=np.int64)
        a, b = [], []
        for x in np.flatnonzero(apart):
            may = (component != component[x]) & (~apart | (component < component[x]))
            may &= 100 * np.minimum(n, n[x]) >= like.percent * np.maximum(n, n[x])
            if not alone:
                may &= block != block[x]
            y = np.flatnonzero(may)
            y = y[np.bitwise_count(bits[y] ^ bits[x]).sum(axis=1) <= like.most_differing()]
            if not len(y):
                continue
            marked[codes[x]] = 1
            both = np.add.reduceat(marked[np.concatenate([codes[i] for i in y])], np.cumsum(n[y]) - n[y])
            marked[codes[x]] = 0
            y = y[100 * both >= like.percent * (n[x] + n[y] - both)]
            y = y[np.unique(component[y], return_index=True)[1]]
            a.append(np.full(len(y), x))
            b.append(y)
        a, b = (pa.array(np.concatenate([np.empty(0, dtype=np.int64), *i])) for i in (a, b))
        return pa.table({"a": table["id"].take(a), "b": table["id"].take(b)})

    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents that are linked directly or through others.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept``, true for that smallest one.  Null texts and texts
    without words are linked with nothing.  Ids should be unique: rows that
    repeat an id are one document to the grouping.  An empty table gives an
    empty result.
    """
    signed = materialize(signatures(docs, like, id_col, text_col), "signatures")
    # Equal sets are one node, named by their smallest id.
    first = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("first"))
    first = materialize(first, "classes")
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    nodes = materialize(
        signed.join(first, (signed["id"] == first["first"]) & (signed["same"] == first["same"]), "left_semi").select("id", "n", "buckets", *sketch),
        "nodes",
    )
    sketches = nodes.select("id", "n", *sketch)
    rows = nodes.select("id", F.explode("buckets").alias("bucket"))
    # Centres are drawn anew in each bucket.
    centre = F.min(F.struct(F.xxhash64("id", "bucket"), "id"))["id"]
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size"), centre.alias("centre")).where("size > 1")
    members = materialize(rows.join(materialize(shared, "buckets"), "bucket"), "members")

    def plausible(pairs: DataFrame) -> DataFrame:
        x = sketches.select(*[F.col(c).alias(f"x_{c}") for c in sketches.columns])
        y = sketches.select(*[F.col(c).alias(f"y_{c}") for c in sketches.columns])
        both = pairs.join(x, F.col("a") == F.col("x_id")).join(y, F.col("b") == F.col("y_id"))
        packed = both.select("a", "b", *[F.struct(*[F.col(f"{s}_{c}").alias(c) for c in sketches.columns]).alias(s) for s in "xy"])
        return packed.where(alike(like)).select("a", "b")

    stars = members.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = materialize(confirmed(plausible(stars), docs, like, id_col, text_col), "links")
    found = materialize(components(links), "components")
    # Buckets that still hold several components: whatever isn't in the
    # centre's component is compared with everything outside its own.
    of = found.select(F.col("node").alias("_n"), F.col("component"))
    at = members.where("size > 2").join(of, F.col("id") == F.col("_n"), "left").select("bucket", "id", "centre", F.coalesce("component", "id").alias("component"))
    main = at.where("id = centre").select("bucket", F.col("component").alias("main"))
    at = materialize(at.drop("centre").join(main, "bucket").withColumn("apart", F.col("component") != F.col("main")), "places")
    open_ = at.where("apart").select("bucket").distinct()
    more = materialize(links_between(at.join(open_, "bucket", "left_semi").join(nodes.drop("buckets"), "id"), docs, like, id_col, text_col), "links")
    if more.limit(1).count():
        found = materialize(components(links.unionByName(more)), "components")
    named = first.join(found, F.col("first") == F.col("node"), "left").select("same", F.coalesce("component", "first").alias("component"))
    out = signed.select("id", "n", F.when(F.col("n") > 0, F.col("same")).alias("same")).join(named, "same", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
