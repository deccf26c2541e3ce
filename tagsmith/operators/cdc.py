"""Change-log handling: capture, routing, table filters and typed projections.

``parse_changes`` keeps the messages whose value is a JSON object and parses
the envelope once; every projection below reads that single parse, and
Catalyst prunes the envelope schema to the members a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.json import parse_once, as_decimal, as_integer, epoch_millis, is_bad_integer, is_json_object
from tagsmith.functions.orders import pay_time_slot
from tagsmith.schemas import CHANGE_ENVELOPE

# Routing of the change log: profile rows go to one topic, all else to the other.
PROFILE_TOPIC = "user_info"
SUPPLEMENT_TOPIC = "user_info_sup_msg"


def parse_changes(cdc: DataFrame) -> DataFrame:
    """Valid change messages with an ``env`` struct column (one parse per message)."""
    return (cdc.filter(is_json_object(F.col("value")))
            .transform(lambda d: parse_once(d, "value", CHANGE_ENVELOPE)))


def change_time(default: Column | None = None) -> Column:
    """Top-level capture time in epoch ms; ``default`` when missing or not an integer."""
    t = as_integer(F.col("env.ts_ms"))
    return t if default is None else F.coalesce(t, default)


def event_time() -> Column:
    """Capture time, or broker arrival in ms when the envelope has none."""
    return change_time(epoch_millis(F.col("kafka_ts")))


def table_rows(changes: DataFrame, table: str) -> DataFrame:
    """Change rows of one table: ``source.table`` equal to it and ``after`` an object."""
    return changes.filter((F.col("env.source.table") == table) & F.col("env.after").isNotNull())


def capture(changes: DataFrame, db: str, table_pattern: str | None = None) -> DataFrame:
    """Envelopes of one database, optionally only tables matching a regex.

    Schema-change records (no ``after``) are kept, as are repeated deliveries.
    """
    src = F.col("env.source")
    cond = src.isNotNull() & (src["db"] == db)
    if table_pattern is not None:
        cond = cond & src["table"].rlike(f"^(?:{table_pattern})$")
    return changes.filter(cond).select(
        "msg_id", src["db"].alias("db"), src["table"].alias("tbl"), F.col("env.op").alias("op"),
        change_time().alias("ts_ms"), "value")


def route(changes: DataFrame, routes: dict[str, str] | None = None,
          default_topic: str = SUPPLEMENT_TOPIC) -> DataFrame:
    """Target topic per message by ``source.table``: ``routes`` maps table -> topic.

    Messages without an object ``source`` are left out (see ``fanout_rejects``).
    """
    routes = routes if routes is not None else {PROFILE_TOPIC: PROFILE_TOPIC}
    table = F.col("env.source.table")
    topic = F.lit(default_topic)
    for tbl, tpc in routes.items():
        topic = F.when(table == tbl, F.lit(tpc)).otherwise(topic)
    return (changes.filter(F.col("env.source").isNotNull())
            .select("msg_id", topic.alias("topic"), "value"))


def table_filter(changes: DataFrame, table: str) -> DataFrame:
    """Messages of one table (any db, any op); those without ``source`` drop."""
    return changes.filter(F.col("env.source.table") == table).select("msg_id", "value")


def user_info_rows(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed profile records from ``user_info`` change rows.

    Needs an integer ``after.id``; a birthday is kept only when > 0, and a row
    whose id or birthday is present but not an integer is dropped.
    """
    a = F.col("env.after")
    birthday = as_integer(a["birthday"])
    rows = table_rows(changes, "user_info").filter(
        as_integer(a["id"]).isNotNull() & ~is_bad_integer(a["birthday"]))
    return rows.select(
        "msg_id", as_integer(a["id"]).alias("id"),
        a["login_name"].alias("login_name"), a["name"].alias("name"),
        a["phone_num"].alias("phone_num"), a["email"].alias("email"),
        F.when(birthday > 0, birthday).alias("birthday"), a["gender"].alias("gender"),
        event_time().alias("ts"), *keep)


def user_sup_rows(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed supplement records: measurements and units as text, exactly as sent."""
    a = F.col("env.after")
    rows = table_rows(changes, "user_info_sup_msg").filter(as_integer(a["uid"]).isNotNull())
    return rows.select(
        "msg_id", as_integer(a["uid"]).alias("uid"), a["gender"].alias("gender"),
        a["height"].alias("height"), a["unit_height"].alias("unit_height"),
        a["weight"].alias("weight"), a["unit_weight"].alias("unit_weight"),
        event_time().alias("ts"), *keep)


def _long_or_zero(c: Column) -> Column:
    return F.coalesce(as_integer(c), F.lit(0).cast("bigint"))


def order_info_rows(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order headers with their pay-time slot; needs a non-empty ``after.id``."""
    a = F.col("env.after")
    rows = table_rows(changes, "order_info").filter(a["id"].isNotNull() & (a["id"] != ""))
    create_time = _long_or_zero(a["create_time"])
    return rows.select(
        "msg_id", change_time(F.lit(0).cast("bigint")).alias("ts_ms"),
        a["id"].alias("id"), a["user_id"].alias("uid"), a["consignee"].alias("consignee"),
        create_time.alias("create_time"),
        as_decimal(a["original_total_amount"]).alias("original_total_amount"),
        as_decimal(a["total_amount"]).alias("total_amount"),
        _long_or_zero(a["province_id"]).alias("province_id"),
        pay_time_slot(create_time).alias("pay_time_slot"), *keep)


def order_detail_rows(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines; needs a non-empty ``after.order_id``."""
    a = F.col("env.after")
    rows = table_rows(changes, "order_detail").filter(a["order_id"].isNotNull() & (a["order_id"] != ""))
    return rows.select(
        "msg_id", change_time(F.lit(0).cast("bigint")).alias("ts_ms"),
        a["id"].alias("id"), a["order_id"].alias("order_id"),
        _long_or_zero(a["sku_id"]).alias("sku_id"), _long_or_zero(a["sku_num"]).alias("sku_num"),
        a["sku_name"].alias("sku_name"), as_decimal(a["order_price"]).alias("order_price"),
        _long_or_zero(a["create_time"]).alias("create_time"),
        as_decimal(a["split_total_amount"]).alias("split_total_amount"),
        as_decimal(a["split_activity_amount"]).alias("split_activity_amount"),
        as_decimal(a["split_coupon_amount"]).alias("split_coupon_amount"), *keep)


def user_info_current(changes: DataFrame) -> DataFrame:
    """Current profile table: latest change per id, deletes removed.

    Latest by capture time (arrival when missing), then arrival, then message
    id. ``max_by`` aggregates map-side first, so a hot id costs one partial
    row per task rather than a shuffle of all its versions.
    """
    env = F.col("env")
    is_delete = F.coalesce(env["op"] == "d", F.lit(False)) & env["before"].isNotNull()
    rows = changes.filter((F.col("env.source.table") == "user_info")
                          & (env["after"].isNotNull() | is_delete))
    a = env["after"]
    rows = rows.select(
        F.when(is_delete, as_integer(env["before"]["id"])).otherwise(as_integer(a["id"])).alias("id"),
        is_delete.alias("deleted"), event_time().alias("ts"), "kafka_ts", "msg_id",
        a["login_name"].alias("login_name"), a["name"].alias("name"), a["phone_num"].alias("phone_num"),
        a["email"].alias("email"), as_integer(a["birthday"]).alias("birthday"), a["gender"].alias("gender"),
    ).filter(F.col("id").isNotNull())
    payload = F.struct("deleted", "login_name", "name", "phone_num", "email", "birthday", "gender", "ts")
    latest = rows.groupBy("id").agg(F.max_by(payload, F.struct("ts", "kafka_ts", "msg_id")).alias("r"))
    return latest.filter(~F.col("r.deleted")).select(
        "id", "r.login_name", "r.name", "r.phone_num", "r.email", "r.birthday", "r.gender", "r.ts")
