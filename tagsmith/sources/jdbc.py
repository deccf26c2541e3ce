"""Dimension tables from the shop database (JDBC) or a landed copy."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def camel_case(name: str) -> str:
    """snake_case -> camelCase: each underscore and the letter after it become that letter upper-cased."""
    return re.sub(r"_([A-Za-z])", lambda m: m.group(1).upper(), name)


def rename_camel(df: DataFrame) -> DataFrame:
    return df.toDF(*[camel_case(c) for c in df.columns])


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              num_partitions: int = 8, to_camel: bool = False) -> DataFrame:
    """A SQL result as a DataFrame; partitioned reads when a numeric column and bounds are given."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                  .option("numPartitions", num_partitions))
    else:
        reader = reader.option("query", query)
    df = reader.load()
    return rename_camel(df) if to_camel else df


def read_dimension(spark: SparkSession, path: str, to_camel: bool = False) -> DataFrame:
    """A landed dimension table, optionally with camelCase column names."""
    df = spark.read.parquet(path)
    return rename_camel(df) if to_camel else df
