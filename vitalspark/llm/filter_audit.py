"""Shows how quality filters interact: what each removes alone, after others
and on average over every order of applying them.

One pass over the bytes of all texts measures them.  A finite-state transducer,
given as tables, reads the bytes: each one's class sets the next state, and the
pair of state and class says whether a word begins or ends there.  As the
class alone decides the state, all steps are looked up at once.  The words go
into a hash table that compares them letter by letter, which leaves the
distinct ones.  The audit itself needs only the number of documents for each
set of failed filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.llm.textbytes import MASKS, closed, eights, mixed, slices, word_hashes
from vitalspark.session import materialize

# Classes of bytes.  Those of longer UTF-8 characters count on their first byte.
GAP, LETTER, CAPITAL, SYMBOL, INNER = range(5)
CLASSES = np.array(
    [GAP if b == 32 or 9 <= b <= 13 else CAPITAL if 65 <= b <= 90 else SYMBOL if b in b"#$%&*|" else INNER if 128 <= b < 192 else LETTER for b in range(256)],
    dtype=np.uint8,
)
# States: 0 between words, 1 in a word.  Rows are states, columns classes.
NEXT = np.array([0, 1, 1, 1, 1], dtype=np.uint8)
BEGINS, ENDS = 1, 2
EVENTS = np.array([[0, BEGINS, BEGINS, BEGINS, BEGINS], [ENDS, 0, 0, 0, 0]], dtype=np.uint8)

MEASURES = ("n_words", "n_distinct", "n_points", "n_capitals", "n_symbols")


def word_bounds(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end, according to the transducer's tables."""
    state = np.empty_like(classes)
    state[:1] = 0
    state[1:] = NEXT[classes[:-1]]
    event = EVENTS.ravel()[state * np.uint8(EVENTS.shape[1]) + classes]
    return np.flatnonzero(event == BEGINS), np.flatnonzero(event == ENDS)


def first_of_kind(data: np.ndarray, start: np.ndarray, length: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word takes a place of its own in the hash table of its text.

    All words look for a free slot at once.  Who meets another word there is
    compared with it byte by byte, and moves on if they differ.
    """
    eight = eights(data)

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (text[a] == text[b]) & (length[a] == length[b])
        open_, at = np.flatnonzero(same), 0
        while len(open_) and at < 64:
            x, y = a[open_], b[open_]
            mask = MASKS[np.clip(length[x] - at, 0, 8)]
            differ = ((eight[start[x] + at] ^ eight[start[y] + at]) & mask) != 0
            same[open_[differ]] = False
            at += 8
            open_ = open_[~differ & (length[x] > at)]
        for i in open_:
            x, y, n = start[a[i]], start[b[i]], length[a[i]]
            same[i] = np.array_equal(data[x : x + n], data[y : y + n])
        return same

    bits = max(4, int(2 * len(start)).bit_length())
    slots = np.full(1 << bits, -1, dtype=np.int64)
    at = (mixed(word_hashes(eight, start, length), text.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    new = np.zeros(len(start), dtype=bool)
    word = np.arange(len(start))
    while len(word):
        free = slots[at] < 0
        slots[at[free]] = word[free]
        held = slots[at]
        new[word[held == word]] = True
        on = ~equal(word, held)
        word, at = word[on], (at[on] + 1) & (len(slots) - 1)
    return new


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row``, the other columns of ``docs``, with the measures of its text.

    ``n_words`` and ``n_distinct`` count words between ASCII space and control
    characters 9 to 13, ``n_points`` code points, ``n_capitals`` A to Z and
    ``n_symbols`` the characters ``#$%&*|``.  A null text is empty.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, offsets, data in slices(b.column(1)):
                classes = CLASSES[data]
                begins, ends = word_bounds(classes)
                text = np.searchsorted(offsets, begins, side="right") - 1
                new = first_of_kind(data, begins, ends - begins, text)
                count = lambda found: np.add.reduceat(found, offsets[:-1], dtype=np.int64)
                n = len(offsets) - 1
                # The line end that closes each text is none of its characters.
                measures = [np.bincount(text, minlength=n), np.bincount(text[new], minlength=n), count(classes != INNER) - 1]
                measures += [count(classes == CAPITAL), count(classes == SYMBOL)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, n), *map(pa.array, measures)], names=["row", *MEASURES])

    others = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), closed(F.col(text_col)).alias("text"))
    return rows.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES))


def text_rules(min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3) -> dict[str, Column]:
    """When a text fails a filter, by the filter's letter; shares in percent."""
    c = F.col
    return {
        "A": c("n_words") < min_words,
        "B": 100 * c("n_distinct") < min_distinct * c("n_words"),
        "C": 100 * c("n_capitals") > max_capitals * c("n_points"),
        "D": c("n_symbols") > 0,
    }


# Fails where a document with a smaller id has the same text.
COPY = "E"


def failed_filters(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``part``, ``failed``): the letters of the filters each document fails.

    A null ``part`` is the empty string.  Rows that are equal in id and text,
    and rows without an id, are not copies of each other.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), part, F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"), text.alias("text"))
    marks = F.concat(*(F.when(fails, F.lit(letter)).otherwise("") for letter, fails in text_rules().items()))
    marked = materialize(measured(rows).select("row.*", marks.alias("failed")), "filter-marks")
    # The joins below run on ids, so no text with many copies fills a task.
    first = marked.groupBy("digest").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_set("digest").alias("own"))
    copy = F.col("id").isNotNull() & ~F.coalesce(F.array_contains("own", F.col("digest")), F.lit(False))
    return marked.join(first, "id", "left").select("id", "part", F.concat("failed", F.when(copy, F.lit(COPY)).otherwise("")).alias("failed"))


def interactions(failed: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter does at its step in every order of ``filters``.

    ``failed`` has ``part``, ``failed`` and the flags ``good`` and ``toxic``.
    Returns for each part, ``filter_order`` and ``step``: documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (removed before, though
    they fail this filter too), ``unique_fails`` (fail no other), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``, the filter's removed
    documents summed over all orders.
    """
    flag = lambda c: F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c)
    kinds = failed.groupBy("part", "failed").agg(F.count("*").alias("n"), flag("good"), flag("toxic"))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = kinds.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    letters = lambda c: F.split(c, "")
    letter = F.substring("filter_order", F.col("step"), 1)
    fails = F.contains("failed", letter)
    gone = F.arrays_overlap(letters("failed"), F.slice(letters("filter_order"), F.lit(1), F.col("step") - 1))
    total = lambda when, c="n": F.sum(F.when(when, F.col(c)).otherwise(0))
    rows = steps.withColumns({"_letter": letter, "_fails": fails, "_gone": gone}).groupBy("part", "filter_order", "step", "_letter")
    removed = F.col("_fails") & ~F.col("_gone")
    return rows.agg(
        total(~F.col("_fails") & ~F.col("_gone")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("_fails") & F.col("_gone")).alias("redundant"),
        total(F.col("failed") == F.col("_letter")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "_letter"))).drop("_letter")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`interactions` of the filters on ``docs``, split by language.

    ``labels`` holds ``doc_id`` with ``quality`` and ``toxic``, 1 where they
    hold; documents without a label count as neither, and of repeated labels
    one is enough.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(failed_filters(docs).join(known, "id", "left"))
