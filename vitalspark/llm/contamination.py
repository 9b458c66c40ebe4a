"""Finds documents that repeat passages of benchmark items.

The search for many passages at once follows Wu and Manber, on words instead
of letters.  A cursor reads the last few words of where a passage could end.  A
shift table says how far the next possible end is, so most positions are never
looked at; where the shift is zero, the hash of these words selects a bucket of
passages, the hash of the words before them narrows it, and what is left is
compared letter by letter.  Every batch moves many cursors at once, each over
its own stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitalspark.llm.textbytes import closed, eights, mixed, slices, word_hashes

# Words in the blocks that the shift table knows.
BLOCK = 3
# Possible ends that one cursor passes at most.
STRETCH = 64
# Letters of items that are searched for in one pass over the documents.
ITEM_BYTES = 8_000_000

# Letters and digits in lower case, and all bytes beyond ASCII; 0 separates words.
LETTERS = np.array([b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0 for b in range(256)], dtype=np.uint8)


def ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start to before its stop in a row, and how many each gave."""
    n = stop - start
    return np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n), n


class Words:
    """The words of some texts, each of which ends with a separator."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        low = LETTERS[data]
        inside = low != 0
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
        begins, lengths = edges[::2], edges[1::2] - edges[::2]
        letters = low[inside]
        self.letters = letters.tobytes()
        # Where each word begins among the letters, and each text among the words.
        self.start = np.concatenate([[0], np.cumsum(lengths)])
        self.text = np.searchsorted(begins, offsets)
        self.hashes = word_hashes(eights(letters), self.start[:-1], lengths)

    def hashed(self, last: np.ndarray, skip: int, count: int) -> np.ndarray:
        """Hash of ``count`` words that end ``skip`` words before each ``last``."""
        out = np.zeros(len(last), dtype=np.uint64)
        for k in range(skip, skip + count):
            out = mixed(out, self.hashes[last - k])
        return out

    def passage(self, last: int, length: int) -> bytes:
        return self.letters[self.start[last - length + 1] : self.start[last + 1]]

    def lengths(self, last: np.ndarray, length: int) -> np.ndarray:
        """Lengths of the ``length`` words up to each ``last``, as rows."""
        place = last[:, None] + np.arange(2 - length, 2)
        return self.start[place] - self.start[place - 1]


class Passages:
    """All passages of ``length`` words that end at ``last`` in the items."""

    def __init__(self, words: Words, length: int, last: np.ndarray, item: np.ndarray):
        self.words, self.length, self.block = words, length, min(BLOCK, length)
        self.bits = max(12, int(4 * len(last)).bit_length())
        # Distance from a block to the nearest end of a passage that holds it.
        self.shift = np.full(1 << self.bits, min(length - self.block + 1, 255), dtype=np.uint8)
        for back in range(min(length - self.block, 254), -1, -1):
            self.shift[self.slot(words.hashed(last, back, self.block))] = back
        key = self.key(words, last)
        order = np.argsort(key, kind="stable")
        key, last, item = key[order], last[order], item[order]
        # Equal passages of several items are kept once, with all their items.
        kind = np.arange(len(key))
        shared = np.zeros(len(key) + 1, dtype=bool)
        shared[1:-1] = key[1:] == key[:-1]
        seen: dict[tuple, int] = {}
        for i in np.flatnonzero(shared[1:] | shared[:-1]):
            text = words.passage(last[i], length), words.lengths(last[i : i + 1], length).tobytes()
            kind[i] = seen.setdefault(text, i)
        kept, kind = np.unique(kind, return_inverse=True)
        self.keys, self.last = key[kept], last[kept]
        of = np.unique(np.stack([kind, item], axis=1), axis=0)
        self.items, self.first_item = of[:, 1], np.searchsorted(of[:, 0], np.arange(len(kept) + 1))

    def slot(self, hashed: np.ndarray) -> np.ndarray:
        return (hashed >> np.uint64(64 - self.bits)).astype(np.int64)

    def key(self, words: Words, last: np.ndarray) -> np.ndarray:
        """The bucket by the last words, then the hash of those before them."""
        before = words.hashed(last, self.block, self.length - self.block)
        return (words.hashed(last, 0, self.block) & np.uint64(0xFFFFFFFF << 32)) | (before >> np.uint64(32))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(last word, passage) of every occurrence in ``words``."""
        count = np.maximum(np.diff(words.text) - self.length + 1, 0)
        cursors = -(-count // STRETCH)
        nth, _ = ranges(np.zeros_like(cursors), cursors)
        at = np.repeat(words.text[:-1] + self.length - 1, cursors) + nth * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(words.text[1:], cursors))
        found = [at[:0]]
        while len(at):
            shift = self.shift[self.slot(words.hashed(at, 0, self.block))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        last = np.concatenate(found)
        key = self.key(words, last)
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, side="right")
        which, n = ranges(low, high)
        last = np.repeat(last, n)
        same = (words.lengths(last, self.length) == self.words.lengths(self.last[which], self.length)).all(axis=1)
        for i in np.flatnonzero(same):
            same[i] = words.passage(last[i], self.length) == self.words.passage(self.last[which[i]], self.length)
        return last[same], which[same]


def index_items(texts: list[str], window: int) -> list[Passages]:
    """The passages of some items, by their number of words."""
    data = [(t + "\n").encode("utf-8", "replace") for t in texts]
    words = Words(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
    count = np.diff(words.text)
    out = []
    for length in np.unique(np.minimum(count[count > 0], window)).tolist():
        chosen = np.flatnonzero(count >= window if length == window else count == length)
        last, n = ranges(words.text[chosen] + length - 1, words.text[chosen + 1])
        out.append(Passages(words, length, last, np.repeat(chosen, n)))
    return out


def listed(rows: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """``values`` as ``n`` lists, the value's list given by the sorted ``rows``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def search(docs: DataFrame, ids: pa.Array, index: list[Passages], id_type: str) -> DataFrame:
    """(``row``, ``n_words``, ``hits``, ``items``) of every document in ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast((ids, index))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = sent.value
        for b in batches:
            for at, offsets, data in slices(b.column(1)):
                n, words = len(offsets) - 1, Words(data, offsets)
                change = np.zeros(len(words.start), dtype=np.int64)
                pairs = [np.empty((0, 2), dtype=np.int64)]
                for passages in index:
                    last, which = passages.occurrences(words)
                    np.add.at(change, last - passages.length + 1, 1)
                    np.add.at(change, last + 1, -1)
                    text = np.searchsorted(words.text, last, side="right") - 1
                    text, which = np.unique(np.stack([text, which], axis=1), axis=0).T
                    place, many = ranges(passages.first_item[which], passages.first_item[which + 1])
                    pairs.append(np.stack([np.repeat(text, many), passages.items[place]], axis=1))
                item = np.unique(np.concatenate(pairs), axis=0)
                hit = np.cumsum(change)[:-1] > 0
                # Runs of hit words end with their text.
                edge = np.zeros(len(change), dtype=bool)
                edge[words.text] = True
                begins = np.flatnonzero(hit & (edge[:-1] | np.diff(hit, prepend=False)))
                ends = np.flatnonzero(hit & (edge[1:] | np.diff(hit, append=False)))
                text = np.searchsorted(words.text, begins, side="right") - 1
                runs = [pa.array(x - words.text[text]) for x in (begins, ends)]
                columns = [b.column(0).slice(at, n), pa.array(np.diff(words.text))]
                columns.append(listed(text, n, pa.StructArray.from_arrays(runs, names=["first", "last"])))
                columns.append(listed(item[:, 0], n, ids.take(pa.array(item[:, 1]))))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "hits", "items"])

    row_type = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(scan, f"row {row_type}, n_words long, hits array<struct<first: long, last: long>>, items array<{id_type}>")


def item_blocks(items: DataFrame, limit: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of the items in blocks of bounded size."""
    id_type = to_arrow_type(items.schema["id"].dataType)
    ids, texts, held = [], [], 0
    for item in items.toLocalIterator():
        if texts and held + len(item["text"]) > limit:
            yield pa.array(ids, id_type), texts
            ids, texts, held = [], [], 0
        ids.append(item["id"])
        texts.append(item["text"])
        held += len(item["text"])
    yield pa.array(ids, id_type), texts


def joined_runs(some: str, more: str) -> Column:
    """Runs of words that lie in a run of either list; ``more`` may be null."""
    runs = F.array_sort(F.concat(some, F.coalesce(more, F.slice(some, 1, 0))))

    def add(done: Column, run: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        longer = F.struct(before["first"].alias("first"), F.greatest(before["last"], run["last"]).alias("last"))
        meets = F.coalesce(before["last"] + 1 >= run["first"], F.lit(False))
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(runs, F.slice(runs, 1, 0), add)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Passages of ``window`` words that documents share with benchmark items.

    Words are runs of digits, letters A to Z in any case and characters beyond
    ASCII.  An item with fewer than ``window`` words is one passage; one
    without words is never found.  Returns a row for each row of ``docs``:
    ``id_col``, ``n_words``, ``hits`` (``first`` and ``last`` word of each run
    of words that lie in a passage, from 0) and ``items``, the ids of the items
    found, each once.  A null text has no words, items without an id count as
    one item, and further columns are left out.

    Items are searched for in blocks of ``item_bytes``, which bounds what the
    driver holds and every task receives; each further block reads the
    documents once more.
    """
    id_type = items.schema[item_id_col].dataType.simpleString()
    items = items.where(F.col(item_text_col).isNotNull()).select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")).alias("row"), closed(F.col(text_col)).alias("text"))
    found = [search(rows, ids, index_items(texts, window), id_type) for ids, texts in item_blocks(items, item_bytes)]
    result = found[0]
    if len(found) > 1:
        # Rows that are equal in id and text have equal passages.
        more = reduce(DataFrame.unionByName, found[1:]).where(F.size("hits") > 0)
        more = more.groupBy("row").agg(F.flatten(F.collect_set("hits")).alias("_hits"), F.flatten(F.collect_set("items")).alias("_items"))
        result = result.join(more.withColumnRenamed("row", "_row"), F.col("row").eqNullSafe(F.col("_row")), "left")
        result = result.withColumns({"hits": joined_runs("hits", "_hits"), "items": F.concat("items", F.coalesce("_items", F.slice("items", 1, 0)))})
    return result.select(F.col("row.id").alias(id_col), "n_words", "hits", F.array_distinct("items").alias("items"))


