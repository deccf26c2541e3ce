"""The age-band score table itself, extended to every brand and top category on record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.scoring import BAND_SUFFIXES, COEFFICIENTS, score_rows
from tagsmith.sources.tables import Tables

SCORE_COLUMNS = ["signal", "key"] + [f"s_{b}" for b in BAND_SUFFIXES]


def reference_rows(spark: SparkSession) -> DataFrame:
    """Every (signal, key) of the coefficient table with its six weighted scores."""
    rows = [(sig, key, *vals) for sig in COEFFICIENTS for key, vals in score_rows(sig)]
    schema = "signal string, key string, " + ", ".join(f"s_{b} double" for b in BAND_SUFFIXES)
    return spark.createDataFrame(rows, schema)


def _defaults_for(names: DataFrame, signal: str) -> DataFrame:
    """One default-scored row per distinct non-empty name not already a key of ``signal``."""
    rows = dict(score_rows(signal))
    default = rows["default"]
    fresh = names.filter(F.col("key").isNotNull() & (F.col("key") != "") & ~F.col("key").isin(*rows)).distinct()
    return fresh.select(F.lit(signal).alias("signal"), "key",
                        *[F.lit(v).alias(f"s_{b}") for b, v in zip(BAND_SUFFIXES, default)])


def weighted_score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference scores plus default-scored rows for brands and top categories not listed."""
    t = Tables(spark, base_dir)
    ref = reference_rows(spark)
    brands = _defaults_for(t.base_trademark.select(F.col("tm_name").alias("key")), "tname")
    cats = _defaults_for(t.base_category1.select(F.col("name").alias("key")), "b1name")
    return ref.unionByName(brands).unionByName(cats).select(*SCORE_COLUMNS)
