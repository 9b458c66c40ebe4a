"""Prepares a document table for training a language model, stage by stage.

Documents without a language and near-duplicates go, personal data is masked,
sources are mixed to their target weights, and what is left is packed into
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.llm import stages
from vitalspark.session import materialize, saves_result


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.with_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.in_proportion(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.as_sequences(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


@saves_result
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents.parquet`` in ``data_dir``.

    Each stage's result is written as Parquet and read again by the next; only
    the last one's stays.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *before, (_, last) = STAGES
    for name, stage in before:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return last(spark, docs, data_dir)
