"""From raw documents to packed training sequences: filter by quality, drop near duplicates, mix sources, pack.

Each stage takes the documents that the one before has left and works on all of them. What a stage returns is written
as Parquet and read again, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm import jaccard_join, mixing, packing, quality, queries, storage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't find worse than even."""
    score = quality.quality_score(F.col("text"), queries.quality_model(spark, docs, folder))
    return docs.filter(score >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return jaccard_join.without_near_duplicates(docs, words=5, percent=80)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks for, at most twice."""
    return mixing.repeated(mixing.mix(docs), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 ids."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [("quality", good_documents), ("near duplicates", distinct_documents), ("source mix", mixed_documents), ("packing", packed_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
