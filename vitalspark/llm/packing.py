"""Packs token sequences into as few fixed-length training sequences as possible.

The number of pieces of each length is all the packing needs to know, and it
has at most ``capacity`` entries.  On these counts, sets of lengths that are
provably the best company for the longest piece left are fixed for good (the
dominance criterion of Martello and Toth), which leaves a smaller instance;
best-fit decreasing packs that.  The resulting plan gives ranges of ranks per
length, and every piece finds its place by its own rank.
"""

from __future__ import annotations

import base64
import bisect
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.tables import ranked
from vitalspark.session import materialize

# Ids that a worker gathers before it hands a batch on.
BATCH_IDS = 2_000_000

PIECES = "piece int, start long, length long, ids binary"


# How byte-level BPE cuts texts before it merges bytes.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Stands for the id after the vocabulary's last one, also inside a text.
CONTROL = "<|endoftext|>"


def encoder(rank_file: str, id_bytes: int = 4) -> Callable[[str], bytes]:
    """Encodes texts with a byte-level BPE rank file as little-endian unsigned
    ids of ``id_bytes`` bytes, 2 or 4."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    last = max(ranks.values()) + 1
    if last >= 1 << 8 * id_bytes:
        raise ValueError(f"ids up to {last} need more than {id_bytes} bytes")
    encoding = tiktoken.Encoding("bpe", pat_str=UNITS, mergeable_ranks=ranks, special_tokens={CONTROL: last})
    kind = "H" if id_bytes == 2 else "I"

    def encode(text: str) -> bytes:
        ids = encoding.encode(text, allowed_special="all") if CONTROL in text else encoding.encode_ordinary(text)
        return array(kind, ids).tobytes()

    return encode


def token_pieces(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = 4,
) -> DataFrame:
    """Token ids of every text by a byte-level BPE rank file, cut into pieces of at most ``capacity`` ids.

    One row per piece: the id column, ``piece`` from 0, ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned, ``id_bytes`` each).
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Only longer documents are cut, and only the first piece may be shorter
    than ``capacity``.  Repeated rows yield repeated pieces; other columns of
    ``docs`` are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(id_bytes, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file, id_bytes)

        def batch(ids, rows):
            piece, start, length, data = zip(*rows, strict=True)
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())]
            return pa.RecordBatch.from_arrays([ids, *columns], names=[id_col, "piece", "start", "length", "ids"])

        for b in batches:
            keys, texts = b.column(0), b.column(1)
            rows, of, held = [], [], 0
            for i in range(b.num_rows):
                data = encode(texts[i].as_py() or "") + end
                n = len(data) // id_bytes
                at, piece = 0, 0
                while at < n:
                    size = (n - at) % capacity or capacity
                    rows.append((piece, at, size, data[id_bytes * at : id_bytes * (at + size)]))
                    of.append(i)
                    at, piece = at + size, piece + 1
                held += n
                if held >= BATCH_IDS:
                    yield batch(keys.take(pa.array(of)), rows)
                    rows, of, held = [], [], 0
            if rows:
                yield batch(keys.take(pa.array(of)), rows)

    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {id_type}, {PIECES}")


Block = tuple[int, tuple[tuple[int, int], ...]]


def fix_dominating(counts: dict[int, int], capacity: int) -> tuple[list[Block], dict[int, int]]:
    """Sequences that some best packing contains, and the counts left over.

    For the longest piece left, a set that holds it dominates all others if
    each of them could be exchanged for it without loss.  That is proven when
    nothing else fits, when one piece fills the rest exactly, when only one
    more piece fits, and when at most two more fit and the longest one that
    fits is at least as long as any two together or belongs to a pair whose
    both members are the longest possible.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    order = sorted(left)
    blocks: list[Block] = []

    def longest(room: int, taken: dict[int, int]) -> int | None:
        i = bisect.bisect_right(order, room) - 1
        while i >= 0 and left[order[i]] <= taken.get(order[i], 0):
            i -= 1
        return order[i] if i >= 0 else None

    def shortest(k: int, taken: dict[int, int], above: int = 0) -> list[int]:
        out: list[int] = []
        i = bisect.bisect_right(order, above)
        while i < len(order) and len(out) < k:
            out += [order[i]] * min(k - len(out), left[order[i]] - taken.get(order[i], 0))
            i += 1
        return out

    def company(n: int) -> list[int] | None:
        """The pieces that should join one of length n; None if unproven."""
        room, taken = capacity - n, {n: 1}
        one = longest(room, taken)
        if one is None:
            return []
        least = shortest(3, taken)
        if one == room or len(least) < 2 or sum(least[:2]) > room:
            return [one]
        if len(least) == 3 and sum(least) <= room:
            return None
        # At most two more pieces fit.  The longest pair by total length:
        best = (0, 0, 0)
        for a in reversed(order[: bisect.bisect_right(order, room)]):
            if 2 * a < best[0]:
                break
            if left[a] - (a == n) <= 0:
                continue
            b = longest(min(a, room - a), {n: 1} | {a: 1 + (a == n)})
            if b is not None and a + b > best[0]:
                best = (a + b, a, b)
        if one >= best[0]:
            return [one]
        _, a, b = best
        rivals = shortest(2, taken, above=b)
        if a == one and (len(rivals) < 2 or sum(rivals) > room):
            return [a, b]
        return None

    i = len(order) - 1
    while i >= 0:
        n = order[i]
        if left[n] == 0:
            order.pop(i)
            i -= 1
            continue
        others = company(n)
        if others is None:
            i -= 1
            continue
        together = defaultdict(int)
        for x in (n, *others):
            together[x] += 1
        times = min(left[x] // k for x, k in together.items())
        blocks.append((times, tuple(sorted(together.items(), reverse=True))))
        for x, k in together.items():
            left[x] -= times * k
    return blocks, {n: c for n, c in left.items() if c}


def best_fit(counts: dict[int, int], capacity: int) -> list[Block]:
    """Best-fit decreasing over counts: each piece goes where least room is left.

    Sequences with equal contents are handled together, so the work depends
    on the number of lengths and not on the number of pieces.
    """
    opened: dict[int, list[Block]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, block: Block) -> None:
        if not opened[room]:
            bisect.insort(rooms, room)
        opened[room].append(block)

    for n in sorted(counts, reverse=True):
        c = counts[n]
        while c:
            i = bisect.bisect_left(rooms, n)
            if i == len(rooms):
                room, times, inside = capacity, c, ()
            else:
                room = rooms[i]
                times, inside = opened[room].pop()
                if not opened[room]:
                    rooms.pop(i)
            k = min(room // n, c)
            full = min(times, c // k)
            put(room - k * n, (full, (*inside, (n, k))))
            c -= full * k
            if inside and times > full:
                put(room, (times - full, inside))
    return [b for room in rooms for b in opened[room]]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, per sequence, offset)."""
    blocks, rest = fix_dominating(counts, capacity)
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, inside in [*blocks, *best_fit(rest, capacity)]:
        offset = 0
        for n, k in inside:
            rows.append((n, used[n], used[n] + times * k, sequence, k, offset))
            used[n] += times * k
            offset += n * k
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 2048, id_cols: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Every piece stays whole, offsets of a sequence are gapless from 0 and its
    lengths sum to at most ``capacity``.  Lengths have to be 1 to
    ``capacity``.  Repeated rows are packed each on their own; an empty table
    gives an empty result.  Other columns stay, but for those named like the new ones.
    """
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    boxed = pieces.select(F.struct(*others).alias("_piece"), "length", *(F.col(c).alias(f"_by{i}") for i, c in enumerate(id_cols)))
    pieces = materialize(boxed, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths have to be 1 to {capacity}")
    starts, total = [], 0
    for n in sorted(counts):
        starts.append(total)
        total += counts[n]
    start = dict(zip(sorted(counts), starts, strict=True))
    # Ranks run over all lengths in order; the plan's ranks count from each
    # length's first.  Its rows depend on the capacity, not on the data's size.
    places = pieces.sparkSession.createDataFrame(
        [(n, start[n] + a, start[n] + b, *rest) for n, a, b, *rest in plan(counts, capacity)],
        "length long, _from long, _to long, _sequence long, _k long, _offset long",
    )
    order = [F.col("length"), *(F.col(f"_by{i}") for i in range(len(id_cols)))]
    nth = F.col("rank") - F.col("_from")
    return (
        ranked(pieces, order, "ranked-pieces")
        .join(F.broadcast(places), "length")
        .where((F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")))
        .select(
            "_piece.*",
            (F.col("_sequence") + F.floor(nth / F.col("_k"))).alias("sequence_id"),
            (F.col("_offset") + nth % F.col("_k") * F.col("length")).alias("offset"),
        )
    )
