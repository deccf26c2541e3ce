"""Loading the landed input tables.

Every job reads its inputs from one folder holding ``<name>.parquet`` per
table (a file or a folder of part files), as landed by the topic consumers
and the dimension exports. Reads are lazy, so Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


# Landed message topics: text that every job parses before its first shuffle.
MESSAGE_TABLES = ("cdc_events", "page_log", "price_feed")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it comes in fewer splits than that.

    A landed topic file with a single row group scans as one task, which
    would then parse every message on its own. A round-robin repartition to
    the session's parallelism costs one shuffle of the raw text (sorted
    first, so a retried task sends the same rows). A scan that already splits
    into enough tasks, as any large input does, is returned as it is.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).cdc_events``.

    Message tables come spread over the cores (see ``spread``); dimension
    tables are read as they are.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.base_dir, name)
        return spread(df) if name in MESSAGE_TABLES else df
