"""The operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm import divergence, jaccard_join, licences, minhash, mixing, packing, quality, storage, token_files, url_filter

#: Rules on hosts and path starts of the crawl.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, and the rule and verdict for its URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum for each piece."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back, with a checksum for each document."""
    path = storage.new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from each document."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def held_out(doc_id) -> F.Column:
    """A fixed quarter of all documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, docs: DataFrame, folder: str):
    """A classifier trained on the labelled documents that aren't held out."""
    labels = table(spark, folder, "labels").select("doc_id", "quality").filter(~held_out(F.col("doc_id")))
    return quality.train_quality(quality.labelled_sample(docs, labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), quality_model(spark, docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), words=4, percent=85)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that declares a licence, with its family."""
    return licences.scan_licences(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that set each apart."""
    return divergence.divergence(table(spark, folder, "documents"))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words, with the one of each group to keep."""
    return minhash.minhash_groups(table(spark, folder, "documents"), words=3, percent=85)
