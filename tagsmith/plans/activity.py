"""Page-log activity monitoring: daily volume, distinct users and day-over-day drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.functions.json import as_integer
from tagsmith.functions.tags import utc_date
from tagsmith.operators import logs as logops
from tagsmith.sources.tables import Tables

DRIFT_THRESHOLD = 0.5


def _daily_records(spark: SparkSession, base_dir: str) -> DataFrame:
    logs = logops.validate(logops.parse_logs(Tables(spark, base_dir).page_log))
    ts = as_integer(F.col("env.ts"))
    return logs.filter(ts.isNotNull()).select(utc_date(ts).alias("day"),
                                              logops.common("uid").alias("uid"))


def daily_behaviour_volume_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Records per day (exact) and distinct users per day (HyperLogLog++, ``rsd`` error)."""
    return _daily_records(spark, base_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("uid", rsd).cast("double").alias("users_approx"))


def drift(daily: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Per metric and day: value, value of the calendar day before, change and alert.

    One row per day and metric, so the window over days stays small whatever
    the volume.
    """
    metrics = daily.select("day", F.inline(F.array(
        F.struct(F.lit("records").alias("metric"), F.col("records").alias("value")),
        F.struct(F.lit("users").alias("metric"), F.col("users").alias("value")))))
    w = Window.partitionBy("metric").orderBy("day")
    prev_day, prev_val = F.lag("day").over(w), F.lag("value").over(w)
    out = metrics.select("metric", "day", "value",
                         F.when(F.date_diff("day", prev_day) == 1, prev_val).alias("previous"))
    change = F.col("value") / F.col("previous") - 1
    return out.select("metric", "day", F.col("value").cast("bigint").alias("value"),
                      F.col("previous").cast("bigint").alias("previous"), change.cast("double").alias("change"),
                      F.coalesce(F.abs(change) > threshold, F.lit(False)).alias("alert"))


def tag_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of validated page-log records and distinct users."""
    daily = _daily_records(spark, base_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("uid").alias("users"))
    return drift(daily)
