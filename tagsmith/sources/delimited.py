"""The price feed: text lines of orders (``id,name,price``) and discount rules (``id:rate``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.numbers import parse_decimal_number

ORDER_TOPIC = "order_lines"
RULE_TOPIC = "rule_lines"


def _fields(line, sep: str):
    # Trailing empty fields do not count: strip trailing separators, then split.
    return F.split(F.regexp_replace(line, f"{sep}+$", ""), sep, -1)


def parse_feed(feed: DataFrame) -> DataFrame:
    """One row per line: product_id, name, price (orders) or rate (rules), and ``ok``.

    Fields are split as written; only the numbers are trimmed. A line with too
    few fields or a number that does not parse has ``ok = false`` and null
    fields.
    """
    line = F.col("line")
    is_order = F.col("topic") == ORDER_TOPIC
    is_rule = F.col("topic") == RULE_TOPIC
    parts = F.when(is_order, _fields(line, ",")).when(is_rule, _fields(line, ":"))
    n = F.size(parts)
    f1, f2, f3 = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    price = parse_decimal_number(f3)
    rate = parse_decimal_number(f2)
    ok = F.coalesce((is_order & (n >= 3) & price.isNotNull()) | (is_rule & (n >= 2) & rate.isNotNull()), F.lit(False))
    return feed.select(
        "*", F.when(ok, f1).alias("product_id"), F.when(ok & is_order, f2).alias("name"),
        F.when(ok & is_order, price).alias("price"), F.when(ok & is_rule, rate).alias("rate"),
        ok.alias("ok"))
