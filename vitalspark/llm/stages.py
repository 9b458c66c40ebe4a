"""Corpus operators as stages that take documents and pass documents on.

Every stage works on whole tables with ``doc_id``, ``text``, ``lang`` and
``source``; further columns stay as they are, but ``n_chars`` follows the text.
An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import language, mixing, neardups, packing, privacy
from vitalspark.llm.tables import boxed, unboxed
from vitalspark.session import materialize, saves_result


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, a text that only wholly equal rows share.

    Keys are in the order of ids, null last.
    """
    digits = lambda c: F.lpad(F.hex(c), 16, "0")
    # Without its sign bit turned, a negative number's digits would come last.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).bitwiseXOR(F.lit(-(1 << 63)))
    key = F.concat(F.isnull("doc_id").cast("int").cast("string"), digits(number), digits(F.xxhash64(*docs.columns)))
    return docs.withColumn("_key", key)


def once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` without repeats of the keys in ``repeated``."""
    if repeated.isEmpty():
        return rows
    alone = rows.join(repeated, "_key", "left_anti")
    return alone.unionByName(rows.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))


def with_language(docs: DataFrame) -> DataFrame:
    """Drops documents without any language and labels those that had no label.

    The model learns from the labels there are.  A text that is null or has no
    letter belongs to no language.
    """
    found = language.label(boxed(docs, "text"), language.fit(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return unboxed(found, docs.columns, {"text": F.col("text"), "lang": F.coalesce("_doc.lang", "lang_pred")})


@saves_result
def superfluous(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys of near-duplicates that go, and of rows that stay but are repeated."""
    groups = neardups.near_duplicates(rows, neardups.Similarity(shingle=5, percent=80), id_col="_key")
    repeated = groups.where("kept AND n_shingles > 0").groupBy("_key").count().where("count > 1")
    return groups.where("NOT kept").select("_key"), repeated.select("_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80
    percent of its five-word shingles.

    Of rows that repeat this id one stays; documents without an id come last.
    """
    rows = keyed(docs)
    gone, repeated = superfluous(docs.sparkSession, rows)
    return once(rows.join(gone, "_key", "left_anti"), repeated).select(*docs.columns)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Masks personal data and the words that reveal it."""
    out = privacy.sanitise(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


@saves_result
def copies(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """How often the mix takes the rows of each key, together, and their number."""
    # Documents of one size take their turns by key, whatever files they lie in.
    mixed = mixing.mix(rows, id_col="_key")
    return mixed.groupBy("_key").agg(F.sum("copies").alias("_taken"), F.count("*").alias("_rows"))


def in_proportion(docs: DataFrame) -> DataFrame:
    """Takes each document as often as the mix of its source asks for."""
    rows = keyed(docs)
    taken = copies(docs.sparkSession, rows)
    rows = once(rows, taken.where("_rows > 1").select("_key"))
    turns = taken.where("_taken > 0").select("_key", F.explode(F.sequence(F.lit(1), F.col("_taken").cast("int"))).alias("_turn"))
    return rows.join(turns, "_key").select(*docs.columns)


def vocabulary() -> str:
    """The tokenizer's ranks: byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@saves_result
def places(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    return packing.pack(pieces, capacity, id_cols=("doc_id", "piece"))


def as_sequences(docs: DataFrame, rank_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Token ids of every document with their places in training sequences of
    ``capacity`` tokens.

    ``rank_file`` holds the tokenizer's vocabulary as ranks and defaults to
    :func:`vocabulary`; its ids have to fit in 16 bits, and that is how
    ``ids`` holds them.  Places are found without the ids, which join them last.
    """
    pieces = packing.token_pieces(docs, rank_file or vocabulary(), capacity, id_bytes=2)
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-ids")
    placed = places(docs.sparkSession, pieces.drop("ids"), capacity)
    return placed.join(pieces.select("_row", "ids"), "_row").drop("_row")
