"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize

# What separates words: the ASCII space and the control characters 9 to 13.
WORD_GAP = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda over an array column evaluates the array's expression for every
    element unless it is bound to a variable first.
    """
    return F.transform(F.array(value), body)[0]


def boxed(docs: DataFrame, text_col: str) -> DataFrame:
    """``text`` and, out of the way of an operator's own columns, all others in ``_doc``."""
    return docs.select(F.col(text_col).alias("text"), F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("_doc"))


def unboxed(rows: DataFrame, columns: list[str], changed: dict[str, Column]) -> DataFrame:
    """The ``columns`` that :func:`boxed` put away, some of them ``changed``."""
    return rows.select(*((changed[c] if c in changed else F.col("_doc")[c]).alias(c) for c in columns))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def ranked(table: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Saved rows of ``table`` with ``rank``, their place from 0 in ``order``.

    Rows are range-partitioned and numbered inside each partition; partition
    offsets come from one count per partition, so no task sees all rows.
    ``table`` should be a saved table: finding the ranges reads it once more.
    ``order`` has to tell rows apart for the ranks to be the same in a rerun.
    """
    placed = (
        table.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    placed = materialize(placed, name).withColumn("_part", F.shiftright("_at", 33))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition, which is what bounds this broadcast and the
    # running sum on the driver.
    total, starts = 0, []
    for r in sorted(counts.collect()):
        starts.append((r["_part"], total))
        total += r["_n"]
    offsets = table.sparkSession.createDataFrame(starts, "_part long, _start long")
    local = F.col("_at") - F.shiftleft("_part", 33)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.col("_start") + local)
        .drop("_part", "_start", "_at")
    )
