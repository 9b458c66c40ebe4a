"""Mixes sources to target weights by entropy balancing.

Among all document rates that give every source its target number of words,
the one closest to taking each document once (in relative entropy) tilts
rates exponentially with document size.  Its convex dual has one unknown per
source, found by Newton steps over counts per source and size; the rates are
then rounded into whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.tables import WORD, ranked
from vitalspark.session import materialize

# No document is taken more often than this.
MOST_COPIES = 2
# A source's words count as met within this share of its target.
TOLERANCE = 1e-9
# Whole copies that miss a source's target by less than this share stay as they are.
NEAR = 1e-3


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Adds ``target`` to rows of (``nth``, ``source_size``).

    Weights repeat over ``nth``.  Targets share ``share`` times all sizes by
    weight, stop at MOST_COPIES times the source's size, and what is over is
    shared again by weight until none is above.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight)
    most = MOST_COPIES * F.col("source_size").cast("double")
    all_words, all_weights = sources.agg(F.sum("source_size"), F.sum("_weight")).first()
    total = share * (all_words or 0)
    level, held = total / all_weights if all_weights else 0.0, -1
    while True:
        # Words for each unit of weight, given which sources stop at their most.
        above = F.col("_weight") * level > most
        n, fixed, free = sources.agg(
            F.count(F.when(above, 1)), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("_weight")))
        ).first()
        if n == held or not n or not free:
            break
        held, level = n, max(level, (total - (fixed or 0)) / free)
    return sources.withColumn("target", F.least(most, F.col("_weight") * level)).drop("_weight")


def tilt(classes: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source the ``tilt`` whose rates meet its target.

    ``classes`` has ``nth``, ``size`` and the number of documents ``n``; a
    document's rate is ``least(2, exp(tilt * size / mean size))``.  Each
    Newton step is one aggregation; a step that leaves the interval known to
    hold the solution is replaced by halving it.
    """
    x = F.col("size") / F.col("mean_size")
    top = math.log(MOST_COPIES)
    # At the upper end even one-word documents are taken as often as possible.
    state = materialize(
        sources.withColumn("tilt", F.lit(0.0))
        .withColumn("_high", top * F.greatest("mean_size", F.lit(1.0)))
        .withColumn("_low", F.when(F.col("target") >= F.col("source_size"), 0.0).otherwise(F.lit(-1e9)))
        .withColumn("_met", F.col("target") <= 0),
        "tilts",
    )
    while state.where(~F.col("_met")).limit(1).count():
        rate = F.exp(F.least(F.lit(top), F.col("tilt") * x))
        free = F.col("tilt") * x < top
        sums = (
            classes.where(F.col("size") > 0)
            .join(state.where(~F.col("_met")).select("nth", "tilt", "mean_size"), "nth")
            .groupBy("nth")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("_words"),
                F.sum(F.when(free, F.col("n") * F.col("size") * x * rate).otherwise(0.0)).alias("_slope"),
            )
        )
        over = F.col("_words") - F.col("target")
        step = F.col("tilt") - F.try_divide(over, F.col("_slope"))
        state = state.join(sums, "nth", "left")
        state = state.withColumn("_high", F.when(over > 0, F.col("tilt")).otherwise(F.col("_high")))
        state = state.withColumn("_low", F.when(over < 0, F.col("tilt")).otherwise(F.col("_low")))
        close = (F.abs(over) <= TOLERANCE * F.col("target")) | (F.col("_high") - F.col("_low") <= 1e-12 * F.abs("_high"))
        inside = (step > F.col("_low")) & (step < F.col("_high"))
        state = state.withColumn("_met", F.coalesce(F.col("_met") | close, F.lit(True))).withColumn(
            "tilt", F.when(F.col("_met"), F.col("tilt")).when(inside, step).otherwise((F.col("_low") + F.col("_high")) / 2)
        )
        state = materialize(state.drop("_words", "_slope"), "tilts")
    return state.drop("_high", "_low", "_met")


def fill(classes: DataFrame) -> DataFrame:
    """Gives or takes documents, the longest first, until none fits any more.

    Adds ``_lack``, the words that each source still misses, or has too many
    if negative.  One step serves all sizes for which the lack suffices; what
    is left is then smaller than the last size served.
    """
    source = Window.partitionBy("nth")
    longer = source.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    lack, size = F.abs("_lack"), F.col("size")
    while True:
        out = classes.withColumn("_lack", F.max("target").over(source) - F.sum(F.col("taken_docs") * size).over(source))
        room = F.when(F.col("_lack") > 0, MOST_COPIES * F.col("n") - F.col("taken_docs")).otherwise(F.col("taken_docs"))
        out = materialize(out.withColumn("_room", F.when((size > 0) & (size <= lack), room).otherwise(0)), "copies")
        if not out.where("_room > 0").limit(1).count():
            return out.drop("_room")
        rest = F.greatest(F.lit(0.0), lack - F.coalesce(F.sum(F.col("_room") * size).over(longer), F.lit(0)))
        move = F.when(F.col("_room") > 0, F.least("_room", F.floor(rest / size)) * F.signum("_lack").cast("long")).otherwise(0)
        classes = out.withColumn("taken_docs", F.col("taken_docs") + move).drop("_lack", "_room")


def round_copies(classes: DataFrame) -> DataFrame:
    """Whole numbers of ``taken_docs`` per class from real ``rate``s.

    Running sums over a source's sizes are rounded, so that errors cancel
    along the order; then documents that fit are given or taken.  Where a
    source still misses its target, one document longer than the lack is
    traded for shorter ones, as long as that brings it closer.
    """
    source = Window.partitionBy("nth")
    by_size = source.orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    shorter = source.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    upto = F.sum(F.col("n") * F.col("rate")).over(by_size)
    most = MOST_COPIES * F.col("n")
    whole = F.floor(upto + 0.5) - F.floor(F.greatest(F.lit(0.0), upto - F.col("n") * F.col("rate")) + 0.5)
    out = fill(classes.withColumn("taken_docs", F.greatest(F.lit(0), F.least(most, whole))))
    lack, short = F.abs("_lack"), F.col("_lack") > 0
    while True:
        room = F.when(short, most - F.col("taken_docs")).otherwise(F.col("taken_docs"))
        back = F.when(short, F.col("taken_docs")).otherwise(most - F.col("taken_docs"))
        over = F.col("size") - lack
        left = F.greatest(F.lit(0.0), over - F.coalesce(F.sum(back * F.col("size")).over(shorter), F.lit(0)))
        helps = (lack > NEAR * F.col("target")) & (room > 0) & (over > 0) & (left < lack)
        trade = F.min(F.when(helps, F.struct(left.alias("left"), "size"))).over(source)["size"]
        tried = materialize(out.withColumn("_trade", trade).withColumnsRenamed({"taken_docs": "_held", "_lack": "_missed"}), "trades")
        if not tried.where("_trade IS NOT NULL").limit(1).count():
            return out.drop("_lack")
        one = F.when(F.col("size") == F.col("_trade"), F.signum("_missed").cast("long")).otherwise(0)
        tried = fill(tried.withColumn("taken_docs", F.col("_held") + one))
        closer = lack < F.abs("_missed")
        if not tried.where(closer).limit(1).count():
            return out.drop("_lack")
        kept = {c: F.when(closer, F.col(c)).otherwise(F.col(old)) for c, old in (("taken_docs", "_held"), ("_lack", "_missed"))}
        out = materialize(tried.withColumns(kept).drop("_trade", "_held", "_missed"), "copies")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` (the source's words in the mix), ``rate`` and ``copies`` (0 to
    2).  Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  Documents without words are taken once:
    they don't change any target.  Reruns give the same copies; repeated rows
    are separate documents; an empty table gives an empty result.
    """
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("_source"),
            F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "sizes",
    )
    order = [F.col("_source").asc_nulls_last(), F.col("size"), F.col("_id")]
    placed = ranked(sizes, order, "by-source")
    classes = materialize(
        placed.groupBy("_source", "size").agg(F.count("*").alias("n"), F.min("rank").alias("_first")), "classes"
    )
    sources = classes.groupBy("_source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"),
    )
    sources = materialize(sources, "sources")
    sources = materialize(
        ranked(sources, [F.col("_source").asc_nulls_last()], "source-order").withColumnRenamed("rank", "nth"), "sources"
    )
    sources = source_targets(sources, weights, share)
    classes = classes.join(
        sources.select(F.col("_source").alias("_s"), "nth"), F.col("_source").eqNullSafe(F.col("_s"))
    ).drop("_s")
    solved = tilt(classes, sources).select("nth", "source_size", "mean_size", "target", "tilt")
    rate = F.exp(F.least(F.lit(math.log(MOST_COPIES)), F.col("tilt") * F.col("size") / F.col("mean_size")))
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("target") <= 0, 0.0).otherwise(rate)
    counted = round_copies(classes.join(solved, "nth").withColumn("rate", rate))
    # A class's documents have consecutive ranks, and its copies are dealt
    # out evenly among them.
    j = F.col("rank") - F.col("_first")
    dealt = F.floor((j + 1) * F.col("taken_docs") / F.col("n")) - F.floor(j * F.col("taken_docs") / F.col("n"))
    same = F.col("d._source").eqNullSafe(F.col("c._source")) & (F.col("d.size") == F.col("c.size"))
    return (
        placed.select("_id", "_source", "size", "rank").alias("d")
        .join(counted.withColumnRenamed("rate", "_rate").alias("c"), same)
        .select(F.col("_id").alias(id_col), "d.size", "source_size", "target", F.col("_rate").alias("rate"), dealt.cast("int").alias("copies"))
    )
