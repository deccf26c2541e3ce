"""Wire schemas of the two topics.

Every leaf is STRING: ``from_json`` then keeps numbers as their text and
``functions.json.as_integer`` accepts ids sent either as numbers or strings.
A member that must be an object (``after``, ``source``, ``common``) is a
struct or map, so it parses to null when the producer sent anything else.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# Row fields read from ``after`` across the tables the jobs consume.
AFTER_FIELDS = (
    # user_info
    "id", "login_name", "name", "phone_num", "email", "birthday", "gender",
    # user_info_sup_msg
    "uid", "height", "unit_height", "weight", "unit_weight",
    # order_info
    "user_id", "consignee", "total_amount", "original_total_amount", "create_time", "province_id",
    # order_detail
    "order_id", "sku_id", "sku_num", "sku_name", "order_price",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
)

CHANGE_ENVELOPE = T.StructType([
    T.StructField("before", _struct(*AFTER_FIELDS)),
    T.StructField("after", _struct(*AFTER_FIELDS)),
    T.StructField("op", S),
    T.StructField("ts_ms", S),
    T.StructField("source", _struct("db", "table", "ts_ms")),
])

ACTION = _struct("action_id", "item", "item_type", "ts")

PAGE_LOG = T.StructType([
    T.StructField("common", T.MapType(S, S)),
    T.StructField("page", _struct("page_id", "last_page_id", "during_time", "item_type", "item")),
    T.StructField("actions", T.ArrayType(ACTION)),
    T.StructField("ts", S),
])
