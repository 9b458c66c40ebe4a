"""The corpus operators applied to a folder of tables.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions, works on the whole table and returns its full result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import (
    codes,
    contamination,
    filter_audit,
    language,
    mixing,
    neardups,
    packing,
    passages,
    privacy,
    quality,
    search,
    sharding,
    stages,
)
from vitalspark.session import materialize


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), stages.vocabulary(), capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the verdict on each document, its host's included."""
    return quality.judge(documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(documents(spark, data_dir), n_shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes from each document."""
    mixed = mixing.mix(documents(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in each document."""
    found = privacy.annotate(documents(spark, data_dir)).select("doc_id", "personal")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in privacy.PATTERNS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal", lambda s: s["kind"].isin(*privacy.PATTERNS))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
        count("secret").alias("n_secret"),
        F.size("personal").cast("long").alias("n_spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages predicted by a model that never saw the held-out quarter."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = language.label(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.size("lang_spans").alias("n_spans")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs."""
    return neardups.near_duplicates(documents(spark, data_dir), neardups.Similarity(shingle=2))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 repeated bytes."""
    cut = passages.cut_repeats(documents(spark, data_dir), length=200)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word passages of benchmark items."""
    found = contamination.find_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each order of applying them."""
    return filter_audit.audit(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as codes of 16 bytes, with the error of each and of its label."""
    coded, books = codes.compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), parts=16, entries=64, rounds=2)
    coded = materialize(coded, "coded")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("code_error").alias("label_error"))
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        digits.alias("code"),
        F.col("code_error").alias("error"),
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
        "looks",
    )
