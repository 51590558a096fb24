"""A training corpus from raw documents: language, copies, near copies, source mix, token ids.

Every stage takes the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renalwatch.llm import bpe, exact_dedup, language, mixing, queries, simhash
from renalwatch.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and set ``lang`` where it is missing.

    Texts that are NULL or have no letters go.
    """
    model = language.learn(docs.where(~queries.held_out()))
    found = docs.withColumn("_found", language.language(F.col("text"), model)).where("_found.lang != 'und'")
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.mark_copies(docs).where("kept").select(docs.columns)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight; documents of sources short of their target appear twice."""
    weights = mixing.repeating_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.MIX_SHARE).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: ``ids`` are packed little-endian unsigned 32-bit integers."""
    encoded = docs.select("doc_id", "source", bpe.encoded(F.col("text"), queries.vocabulary()).alias("ids"))
    return encoded.withColumn("n_tokens", F.expr("cast(length(ids) div 4 as long)"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
