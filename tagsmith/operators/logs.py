"""Page-log handling: validation, shaping into device and keyword records, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.json import parse_once, as_integer, epoch_millis, is_json_object
from tagsmith.schemas import PAGE_LOG

# Keys of ``common`` that identify a session or device, not the user's setup.
SESSION_KEYS = ("sid", "mid", "is_new")


def parse_logs(page_log: DataFrame) -> DataFrame:
    """Valid page-log messages with an ``env`` struct column (one parse each)."""
    return (page_log.filter(is_json_object(F.col("value")))
            .transform(lambda d: parse_once(d, "value", PAGE_LOG)))


def common(key: str):
    return F.try_element_at(F.col("env.common"), F.lit(key))


def validate(logs: DataFrame) -> DataFrame:
    """Records naming a user and a page (both present and non-empty)."""
    uid, page_id = common("uid"), F.col("env.page.page_id")
    return logs.filter(uid.isNotNull() & (uid != "") & page_id.isNotNull() & (page_id != ""))


def has_os(logs: DataFrame) -> DataFrame:
    return logs.filter(common("os").isNotNull())


def device_search(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """uid ('-1' when absent), ts (0 when missing), device map and searched keyword.

    ``device`` is ``common`` without session keys, with ``os`` cut before its
    first space ('iOS 16.4' -> 'iOS'). Expects records that hold an ``os``.
    """
    device = F.transform_values(
        F.map_filter(F.col("env.common"), lambda k, v: ~k.isin(*SESSION_KEYS)),
        lambda k, v: F.when(k == "os", F.substring_index(v, " ", 1)).otherwise(v))
    page = F.col("env.page")
    return logs.select(
        "msg_id", F.coalesce(common("uid"), F.lit("-1")).alias("uid"),
        F.coalesce(as_integer(F.col("env.ts")), F.lit(0).cast("bigint")).alias("ts"),
        device.alias("device"),
        F.when(page["item_type"] == "keyword", page["item"]).alias("search_item"), *keep)


def dedup(records: DataFrame) -> DataFrame:
    """One row per distinct (uid, ts, device, search_item); map key order ignored.

    The sorted entries stand for the device map throughout. Carrying the map beside them would double the rows and
    make every task sort all its records.
    """
    entries = F.array_sort(F.map_entries("device")).alias("entries")
    return (records.select("uid", "ts", entries, "search_item").distinct()
            .select("uid", "ts", F.map_from_entries("entries").alias("device"), "search_item"))


def identity(logs: DataFrame) -> DataFrame:
    """Who is active: device id, user id and time (arrival ms when missing)."""
    return logs.filter(F.col("env.common").isNotNull()).select(
        "msg_id", common("mid").alias("mid"), common("uid").alias("uid"),
        F.coalesce(as_integer(F.col("env.ts")), epoch_millis(F.col("kafka_ts"))).alias("ts"))
