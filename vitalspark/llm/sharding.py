"""Splits a table into even shards that keep linked rows together.

Balanced label propagation: every row starts in a shard drawn by its id.  In
each round, joins over the links show every row where most of its neighbours
are, and quotas on each shard's free room decide how many may move there.
Links go through hubs, such as a text that several rows share, so their number
grows with the rows and not with the pairs.  Rounds end when no fewer rows ask
to move; unlinked rows then fill each shard to the row.
"""

from __future__ import annotations

from itertools import accumulate, count, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.tables import ranked
from vitalspark.session import materialize


def propagate(links: DataFrame, n_shards: int, n_rows: int) -> DataFrame:
    """Moves linked rows towards their neighbours' shards.

    ``links`` is a saved table of ``row``, ``hub`` and the row's first ``shard``;
    rows that share a hub are neighbours.  A hub with more rows than a shard
    holds draws them to several.  Returns ``row`` and ``shard``.
    """
    capacity = max(1, n_rows // n_shards)
    hub = Window.partitionBy("hub")
    # Draws break ties without favouring low shard numbers.
    place = F.row_number().over(hub.orderBy(F.desc("n"), F.xxhash64("hub", "shard")))
    waiting = None
    for turn in count():
        votes = links.groupBy("hub", "shard").agg(F.count("*").alias("n"))
        best = votes.withColumn("_best", place <= F.ceil(F.sum("n").over(hub) / capacity)).where("_best")
        best = best.groupBy("hub").agg(F.array_sort(F.collect_list(F.struct("shard", "n"))).alias("goals"))
        draw = F.xxhash64("row", F.lit(turn))
        here = F.filter("goals", lambda g: g["shard"] == F.col("shard"))
        goal = F.coalesce(F.get(here, F.lit(0)), F.get("goals", F.pmod(draw, F.size("goals")).cast("int")))
        wishes = links.join(best, "hub").select("row", "shard", goal.alias("g")).groupBy("row", "shard", F.col("g.shard").alias("goal"))
        most = F.max(F.struct(F.col("n"), F.col("goal") == F.col("shard"), F.col("goal")))["goal"]
        asked = wishes.agg(F.sum("g.n").alias("n")).groupBy("row", "shard").agg(most.alias("goal"))
        asked = materialize(asked, "requests")
        leaves = F.col("goal") != F.col("shard")
        arriving = dict(asked.where(leaves).groupBy("goal").count().collect())
        asking = sum(arriving.values())
        if not asking or (waiting is not None and asking >= waiting):
            return asked.select("row", "shard")
        waiting = asking
        staying = dict(asked.where(~leaves).groupBy("shard").count().collect())
        # What a shard can take in once those that ask to leave have left.
        quota = [min(1.0, max(0, capacity - staying.get(s, 0)) / arriving.get(s, 1)) for s in range(n_shards)]
        share = F.element_at(F.array(*map(F.lit, quota)), F.col("goal") + 1)
        chance = F.pmod(F.xxhash64("row", F.lit(turn), F.lit("quota")), F.lit(1 << 20)) / float(1 << 20)
        labels = asked.select("row", F.when(chance < share, F.col("goal")).otherwise(F.col("shard")).alias("shard"))
        links = materialize(links.drop("shard").join(labels, "row"), "labels")


def plan_moves(counts: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Whole groups that leave shards beyond their quota for others with room.

    ``counts`` has the number of groups by (shard, size), ``room`` the rows
    each shard can still take, negative beyond its quota.  Returns (shard, size,
    first, end, new shard), where first and end count the groups of a kind.
    """
    leaving = []
    for s in [s for s, free in enumerate(room) if free < 0]:
        sizes = sorted((n for shard, n in counts if shard == s), reverse=True)
        gone = dict.fromkeys(sizes, 0)
        for n in sizes:
            gone[n] = min(counts[s, n], -room[s] // n)
            room[s] += n * gone[n]
        # What is still too much is less than any group that stays.
        if room[s] < 0 and (least := min((n for n in sizes if gone[n] < counts[s, n]), default=0)):
            gone[least] += 1
            room[s] += least
        leaving += [(n, s, k) for n, k in gone.items() if k]
    moves = []
    for n, s, k in sorted(leaving, reverse=True):
        at = 0
        while at < k:
            new = max(range(len(room)), key=room.__getitem__)
            m = min(k - at, room[new] // n, -(-k // len(room)))
            if m <= 0:
                # No shard can take it whole: it stays, and will be cut.
                room[s] -= n * (k - at)
                break
            moves.append((s, n, at, at + m, new))
            room[new] -= n * m
            at += m
    return moves


def within_quotas(homes: DataFrame, quotas: list[int]) -> DataFrame:
    """Moves whole groups (``group``, ``shard``, ``n``) out of shards beyond their quota."""
    # One row for each shard and size of group.
    counts = {(r["shard"], r["n"]): r["count"] for r in homes.groupBy("shard", "n").count().collect()}
    room = list(quotas)
    for (s, n), k in counts.items():
        room[s] -= n * k
    if not (moves := plan_moves(counts, room)):
        return homes
    first, start = 0, {}
    for kind in sorted(counts):
        start[kind] = first
        first += counts[kind]
    plan = homes.sparkSession.createDataFrame(
        [(start[s, n] + a, start[s, n] + b, s, n, new) for s, n, a, b, new in moves], "_from long, _to long, _shard int, _n long, _new int"
    )
    order = [F.col("shard"), F.col("n"), F.xxhash64("group"), F.col("group")]
    rows = ranked(homes, order, "groups")
    moved = (F.col("shard") == F.col("_shard")) & (F.col("n") == F.col("_n")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to"))
    return rows.join(F.broadcast(plan), moved, "left").select("group", F.coalesce("_new", "shard").alias("shard"), "n")


def even_shards(rows: DataFrame, n_shards: int, id_col: str, group_col: str, links: DataFrame | None = None) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in it).

    Shard sizes differ by one row at most.  Rows that share a non-null
    ``group_col`` are linked; a group is cut only where it exceeds a shard or
    where groups that found no room move a shard's end.  ``links`` (``id_col``,
    ``hub``) draws further rows together, which may still be parted.  ``rows``
    has to be a saved table with a ``row`` number of its own for each row.
    Repeated rows are placed each on their own; an empty table gives an empty
    result.
    """
    n_rows = rows.count()
    drawn = F.pmod(F.xxhash64(id_col), F.lit(n_shards)).cast("int").alias("shard")
    grouped = rows.where(F.col(group_col).isNotNull())
    shared = grouped.groupBy(group_col).count().where("count > 1")
    linked = grouped.join(shared, group_col).select("row", F.hex(group_col).alias("hub"), drawn)
    if links is not None:
        further = links.where("hub IS NOT NULL").select(F.col(id_col), F.concat(F.lit("link "), "hub").alias("hub")).distinct()
        linked = linked.unionByName(grouped.join(further, id_col).select("row", "hub", drawn))
    first = [-(-s * n_rows // n_shards) for s in range(n_shards + 1)]
    quotas = [b - a for a, b in pairwise(first)]
    labels = propagate(materialize(linked, "links"), n_shards, n_rows)
    # A group's rows end up together where most of them are: the final pass
    # moves the ends of shards, not single rows.
    votes = labels.join(rows.select("row", F.col(group_col).alias("group")), "row").groupBy("group", "shard").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", F.xxhash64("group", "shard").alias("draw"), "shard"))["shard"]
    gathered = materialize(votes.groupBy("group").agg(best.alias("shard"), F.sum("n").alias("n")), "gathered")
    votes = materialize(within_quotas(gathered, quotas), "homes")
    load = {r["shard"]: r["n"] for r in votes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    # Unlinked rows fill exactly the room that each shard has left.
    ends = list(accumulate(max(0, q - load.get(s, 0)) for s, q in enumerate(quotas)))
    homes = votes.select(F.col("group").alias("_group"), F.col("shard").alias("_home"))
    placed = materialize(rows.join(homes, F.col(group_col) == F.col("_group"), "left").drop("_group"), "homes")
    alone = ranked(placed.where("_home IS NULL"), [F.xxhash64(id_col), F.col(id_col)], "unlinked")
    fill = F.least(F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e <= F.col("rank"))), F.lit(n_shards - 1))
    labelled = placed.where("_home IS NOT NULL").withColumn("_label", F.col("_home")).unionByName(alone.withColumn("_label", fill).drop("rank"))
    # They also come last in their shard, where its end may have to move.
    order = [F.col("_label"), F.isnull("_home"), F.col(group_col), F.col(id_col)]
    out = ranked(materialize(labelled, "labels"), order, "sharded")
    shard = F.floor(F.col("rank") * n_shards / F.lit(max(1, n_rows)))
    start = F.element_at(F.array(*map(F.lit, first)), shard.cast("int") + 1)
    return out.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - start).drop("rank", "_label", "_home")


def shard_documents(
    docs: DataFrame, n_shards: int = 40, id_col: str = "doc_id", text_col: str = "text", links: DataFrame | None = None
) -> DataFrame:
    """Puts documents into shards of equal row counts, equal texts together.

    ``links`` (``id_col`` and a text ``hub``) can name more that belongs
    together, such as the pages of a host or near-duplicates.  Returns
    ``id_col``, ``size`` (UTF-8 bytes of the text and 16 more), ``text_crc32``,
    ``shard`` and ``slot``.  A null text counts as empty bytes and is linked
    with nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.unhex(F.md5(F.encode(F.col(text_col), "UTF-8"))).alias("_text"),
        F.monotonically_increasing_id().alias("row"),
    )
    return even_shards(materialize(rows, "sizes"), n_shards, id_col, "_text", links).drop("_text", "row")
