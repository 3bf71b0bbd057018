"""From raw documents to training tokens: each stage reads what the one before it stored.

Documents of low quality and near duplicates go, personal data is masked, the
sources are mixed to their target weights, and the rest is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import bpe, mixing, near_dups, pii, quality
from tierflow.sources.tables import shared_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    voters = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.with_score(docs, voters, into="_quality").where(F.col("_quality") >= quality.GOOD).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, found on runs of five words."""
    return near_dups.without_near_duplicates(docs, shingle=5)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as its source's target asks for."""
    return mixing.mixed_rows(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it exactly."""
    text = F.coalesce("text", F.lit(""))
    return bpe.round_trip(docs.select("doc_id", "lang", "source", text.alias("text")), bpe.ranks_file()).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.col("text").cast("binary")).alias("exact"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each stage's result in the shared folder."""
    root = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
