"""Turns reply trees into training conversations.

Messages name the message they answer.  Self-joins that double their reach
each time follow the replies up to the root, so a thread of n messages takes
log(n) joins; the branches of each tree are ranked by score, and each chosen
path from root to leaf becomes one formatted conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.session import materialize

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# Inside texts a backslash goes before other backslashes and behind the first
# character of what starts a control string here or in common chat formats:
# <| </s> <s> [INST] [/INST]
CONTROL = r"\\|(?<=<)(?=\||/?s>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """The text without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth, score sum and leaf mark of every message, and the jumps found.

    The jumps of step k lead from a message to the one 2**k replies above it.
    A message whose parent is missing from its tree starts a branch of its
    own.  Replies that form a circle belong to no branch.
    """
    ids = messages.select("tree_id", "message_id", "parent_id", "score")
    parents = ids.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(1).alias("_there"))
    answered = ids.where(F.col("parent_id").isNotNull()).select("tree_id", F.col("parent_id").alias("message_id"), F.lit(1).alias("_answered")).distinct()
    nodes = (
        ids.join(parents, ["tree_id", "parent_id"], "left")
        .join(answered, ["tree_id", "message_id"], "left")
        .select(
            "tree_id",
            "message_id",
            F.when(F.col("_there").isNotNull(), F.col("parent_id")).alias("up"),
            F.lit(1).cast("long").alias("depth"),
            F.coalesce("score", F.lit(0.0)).alias("total"),
            F.col("_answered").isNull().alias("leaf"),
        )
    )
    nodes = materialize(nodes, "replies")
    # No path is longer than the largest tree.
    longest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jumps: list[DataFrame] = []
    while nodes.where("up is not null").limit(1).count() and 2 ** len(jumps) <= longest:
        jumps.append(nodes.where("up is not null").select("tree_id", "message_id", "up"))
        above = nodes.select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("total").alias("_total")
        )
        nodes = materialize(
            nodes.join(above, ["tree_id", "up"], "left").select(
                "tree_id",
                "message_id",
                F.col("_up").alias("up"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
                "leaf",
            ),
            "replies",
        )
    return nodes.where("up is null").drop("up"), jumps


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on each tree's best branches: ``tree_id``, ``leaf_id``,
    ``branch`` (rank from 1), ``message_id`` and ``depth`` from 1 at the root.

    Branches rank by their messages' mean score, then length, then leaf id.
    """
    nodes, jumps = branches(messages)
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    on_path = (
        nodes.where("leaf")
        .withColumn("branch", F.row_number().over(order))
        .where(F.col("branch") <= per_tree)
        .select("tree_id", F.col("message_id").alias("leaf_id"), "branch", "message_id")
    )
    # From the longest jump to the shortest, each doubles what is reached.
    for jump in reversed(jumps):
        higher = on_path.join(jump, ["tree_id", "message_id"]).select("tree_id", "leaf_id", "branch", F.col("up").alias("message_id"))
        on_path = materialize(on_path.unionByName(higher), "paths")
    return on_path.join(nodes.select("tree_id", "message_id", "depth"), ["tree_id", "message_id"])


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One formatted conversation per chosen branch.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id`` (null at a root), ``role``, ``text`` and ``score``.  Returns
    ``tree_id``, ``branch``, ``formatted`` and ``loss``, the spans (``start``
    and ``length`` in code points) of the assistant's escaped texts, which are
    what a model should learn.  Null roles and texts are empty; other columns
    are ignored; an empty table gives an empty result.
    """
    texts = messages.select("tree_id", "message_id", "role", "text")
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(BODY))
    path = Window.partitionBy("tree_id", "branch").orderBy("depth")
    turns = (
        best_paths(messages, per_tree)
        .join(texts, ["tree_id", "message_id"])
        .select("tree_id", "branch", "depth", "role", head.alias("_head"), text.alias("_text"))
        .withColumn("_turn", F.concat("_head", "_text", F.lit(END)))
        .withColumn("_end", F.sum(F.char_length("_turn")).over(path))
    )
    start = F.col("_end") - len(END) - F.char_length("_text")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.char_length("_text").cast("long").alias("length")))
    parts = F.array_sort(F.collect_list(F.struct("depth", "_turn", span.alias("span"))))
    return turns.groupBy("tree_id", "branch").agg(parts.alias("p")).select(
        "tree_id",
        "branch",
        F.array_join(F.transform("p", lambda x: x["_turn"]), "").alias("formatted"),
        F.filter(F.transform("p", lambda x: x["span"]), lambda x: x.isNotNull()).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    role = lambda t: F.substring_index(t, BODY, 1)
    text = lambda t: F.substring_index(F.substring_index(t, BODY, -1), END, 1)
    return F.transform(turns, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(text(t)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under the loss spans, one after the other."""
    part = lambda s: F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))
    return F.array_join(F.transform(loss, lambda s: unescape(part(s))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Reply trees without forks from rows of (``conv_id``, ``turn``, ``role``, ``text``).

    Each row answers the one before it by turn; null turns come first, equal
    turns follow their role and text.
    """
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(turns)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), nth.alias("message_id"), "role", "text", F.lit(1.0).alias("score")
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats whole conversations and digests what is read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (roles and texts, each
    followed by a line feed), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    formatted = format_trees(materialize(threads(conversations), "threads"))
    read = formatted.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
