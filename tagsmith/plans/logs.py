"""Page-log scoring: device and search profiles per user and 2-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.scoring import score_columns
from tagsmith.functions.scoring import judge_os as judge_os_col
from tagsmith.operators import dimensions as dims
from tagsmith.operators import logs as logops
from tagsmith.operators.profile import running_profile, window_snapshots
from tagsmith.plans.orders import category_basis
from tagsmith.plans.settings import SNAPSHOT_WINDOW_MS
from tagsmith.sources.tables import Tables

SNAPSHOT_COLUMNS = ["uid", "pv", "os", "ch", "md", "ba", "search_item", "window_end"]


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logops.parse_logs(Tables(spark, base_dir).page_log)


def log_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-log messages that name a user and a page."""
    return logops.validate(_logs(spark, base_dir)).select("msg_id", "value")


def log_device_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-log records shaped into uid, ts, device map and keyword."""
    return logops.device_search(logops.has_os(_logs(spark, base_dir)))


def log_device_search_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid page-log messages set aside for lacking ``common`` or ``common.os``."""
    logs = _logs(spark, base_dir)
    return logs.filter(logops.common("os").isNull()).select(
        "msg_id", F.when(F.col("env.common").isNull(), "no_common").otherwise("no_os").alias("reason"), "value")


def log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shaped records (msg_id, sid, mid and is_new play no part)."""
    return logops.dedup(log_device_search(spark, base_dir))


def _records(logs: DataFrame, validated: bool) -> DataFrame:
    if validated:
        logs = logops.validate(logs)
    return logops.dedup(logops.device_search(logops.has_os(logs)))


def user_running_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime page views and distinct device and keyword values per user and moment."""
    return running_profile(_records(_logs(spark, base_dir), validated=False))


def window_last_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative profile at the end of each active 2-minute window."""
    return window_snapshots(_records(_logs(spark, base_dir), validated=False), SNAPSHOT_WINDOW_MS)


def keyword_dimension(t: Tables) -> DataFrame:
    hierarchy = dims.category_hierarchy(t.base_category1, t.base_category2, t.base_category3)
    return dims.keyword_lookup(hierarchy, t.category_compare_dic)


def keyword_basis(t: Tables) -> list[DataFrame]:
    return [*category_basis(t), t.category_compare_dic]


def search_category_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct searched keyword with its top category and interest class."""
    t = Tables(spark, base_dir)
    kws = (logops.device_search(logops.has_os(logops.parse_logs(t.page_log)))
           .filter(F.col("search_item").isNotNull()).select("search_item").distinct())
    return dims.enrich_keywords(kws, keyword_dimension(t), basis=keyword_basis(t)).select(
        "search_item", "b1_category", "search_category")


def scored_snapshots(t: Tables, validated: bool, window_ms: int = SNAPSHOT_WINDOW_MS) -> DataFrame:
    """Window snapshots with judge_os, keyword lookups and device and search scores."""
    snaps = window_snapshots(_records(logops.parse_logs(t.page_log), validated), window_ms)
    snaps = dims.enrich_keywords(snaps, keyword_dimension(t), basis=keyword_basis(t))
    jo = judge_os_col(F.col("os"))
    return snaps.select(
        *SNAPSHOT_COLUMNS, jo.alias("judge_os"), "b1_category", "search_category",
        *score_columns("device", jo), *score_columns("search", F.col("search_category")))


def _bands(prefix: str) -> list[str]:
    return [f"{prefix}_{s}" for s in ("18_24", "25_29", "30_34", "35_39", "40_49", "50")]


def judge_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """The OS that scores each snapshot."""
    snaps = window_last_snapshot(spark, base_dir)
    return snaps.select("uid", "window_end", "os", judge_os_col(F.col("os")).alias("judge_os"))


def device_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device-based age-band scores of each snapshot."""
    s = scored_snapshots(Tables(spark, base_dir), validated=False)
    return s.select("uid", "window_end", "judge_os", *_bands("device"))


def search_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search-interest age-band scores of each snapshot (whole keyword set as key)."""
    s = scored_snapshots(Tables(spark, base_dir), validated=False)
    return s.select("uid", "window_end", "search_category", *_bands("search"))


LOG_SCORE_COLUMNS = (["uid", "window_end", "pv", "os", "ch", "md", "ba", "search_item", "judge_os",
                      "b1_category", "search_category"] + _bands("device") + _bands("search"))


def log_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated page logs: cumulative 2-minute snapshots scored by device and search."""
    return scored_snapshots(Tables(spark, base_dir), validated=True).select(*LOG_SCORE_COLUMNS)


def keyword_search_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deduplicated validated record with a keyword, scored on that keyword alone."""
    t = Tables(spark, base_dir)
    recs = _records(logops.parse_logs(t.page_log), validated=True).filter(F.col("search_item").isNotNull())
    recs = dims.enrich_keywords(recs, keyword_dimension(t), basis=keyword_basis(t))
    return recs.select("uid", "ts", "search_item", "search_category",
                       *score_columns("search", F.col("search_category")))


def log_scores_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log scores with windows on arrival time instead of record time.

    A replay has no wall clock, so broker arrival (``kafka_ts``) stands for the
    processing time at which the live job would have seen each record.
    """
    t = Tables(spark, base_dir)
    logs = logops.validate(logops.has_os(logops.parse_logs(t.page_log)))
    recs = logops.device_search(logs, keep=("kafka_ts",)).withColumn("arrival", F.unix_millis(F.col("kafka_ts")))
    deduped = (recs.withColumn("_k", F.array_sort(F.map_entries("device")))
               .groupBy("uid", "ts", "_k", "search_item")
               .agg(F.first("device").alias("device"), F.min("arrival").alias("arrival")))
    by_arrival = deduped.select("uid", F.col("arrival").alias("ts"), "device", "search_item")
    snaps = window_snapshots(by_arrival, SNAPSHOT_WINDOW_MS)
    snaps = dims.enrich_keywords(snaps, keyword_dimension(t), basis=keyword_basis(t))
    jo = judge_os_col(F.col("os"))
    return snaps.select(
        *SNAPSHOT_COLUMNS, jo.alias("judge_os"), "b1_category", "search_category",
        *score_columns("device", jo), *score_columns("search", F.col("search_category"))
    ).select(*LOG_SCORE_COLUMNS)


def log_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device id, user id and time of every page-log record with a ``common`` object."""
    return logops.identity(_logs(spark, base_dir))
