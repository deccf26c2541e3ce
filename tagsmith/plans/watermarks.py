"""Lateness checks: which rows a live job would have found behind its watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.json import as_integer
from tagsmith.operators import cdc
from tagsmith.operators.watermarks import flag_late
from tagsmith.plans.settings import PROFILE_LATENESS_MS, RAW_LATENESS_MS
from tagsmith.plans.tags import profile_pairs
from tagsmith.sources.tables import Tables


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.parse_changes(Tables(spark, base_dir).cdc_events)


def profile_rows(changes: DataFrame) -> DataFrame:
    """Inputs of the profile join in one stream: (msg_id, ts, kafka_ts, side)."""
    keep = ("kafka_ts",)
    p = cdc.user_info_rows(changes, keep=keep).select("msg_id", "ts", "kafka_ts", F.lit("profile").alias("side"))
    s = cdc.user_sup_rows(changes, keep=keep).select("msg_id", "ts", "kafka_ts", F.lit("supplement").alias("side"))
    return p.unionByName(s)


def order_rows(changes: DataFrame) -> DataFrame:
    """Inputs of the order join in one stream, timed by capture ts_ms."""
    keep = ("kafka_ts",)
    h = cdc.order_info_rows(changes, keep=keep).select("msg_id", F.col("ts_ms").alias("ts"), "kafka_ts",
                                                       F.lit("header").alias("side"))
    d = cdc.order_detail_rows(changes, keep=keep).select("msg_id", F.col("ts_ms").alias("ts"), "kafka_ts",
                                                         F.lit("line").alias("side"))
    return h.unionByName(d)


def event_time_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and supplement rows flagged late against a 20 s watermark."""
    rows = profile_rows(_changes(spark, base_dir))
    return flag_late(rows, "ts", PROFILE_LATENESS_MS).select("msg_id", "ts", "watermark", "late")


def raw_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid change message flagged late against a 3 s watermark on ts_ms."""
    changes = _changes(spark, base_dir)
    rows = changes.select("msg_id", "kafka_ts",
                          F.coalesce(as_integer(F.col("env.ts_ms")), F.lit(0).cast("bigint")).alias("ts"))
    return flag_late(rows, "ts", RAW_LATENESS_MS).select("msg_id", "ts", "watermark", "late")


def late_rows(changes: DataFrame) -> DataFrame:
    """Rows of both interval joins with their watermark verdict.

    The profile join runs a 20 s bound on event time, the order join a 3 s
    bound on capture time; each replays its own inputs in arrival order and
    waits for the slower one.
    """
    prof = flag_late(profile_rows(changes), "ts", PROFILE_LATENESS_MS, sides=("profile", "supplement")).withColumn("join", F.lit("user_interval_join"))
    orders = flag_late(order_rows(changes), "ts", RAW_LATENESS_MS, sides=("header", "line")).withColumn("join", F.lit("order_interval_join"))
    return prof.unionByName(orders)


def late_data_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per join and side: rows seen and rows a live join drops as late."""
    flagged = late_rows(_changes(spark, base_dir))
    return flagged.groupBy("join", "side").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("late")).alias("dropped"))


def on_time_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that survive the watermark, for comparing batch with stream output."""
    return late_rows(_changes(spark, base_dir)).filter(~F.col("late")).select("join", "side", "msg_id", "ts")


def user_tags_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the profile change: pairs of the profile join, and those lost because either row is late."""
    changes = _changes(spark, base_dir)
    late = flag_late(profile_rows(changes), "ts", PROFILE_LATENESS_MS, sides=("profile", "supplement")).filter("late")
    profiles, supplements = (late.filter(F.col("side") == side).select(F.col("msg_id").alias(f"{name}_msg_id"), F.lit(1).alias(f"{name}_late"))
                             for side, name in (("profile", "user"), ("supplement", "sup")))
    pairs = profile_pairs(changes).join(profiles, "user_msg_id", "left").join(supplements, "sup_msg_id", "left")
    return pairs.groupBy(F.date_from_unix_date(F.floor(F.col("user_ts") / 86_400_000).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.coalesce("user_late", "sup_late")).alias("dropped"))
