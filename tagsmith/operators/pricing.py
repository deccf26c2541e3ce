"""Discount rules applied to order lines by arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.numbers import fixed_text
from tagsmith.operators.ordered import prior_max
from tagsmith.sources.delimited import ORDER_TOPIC, RULE_TOPIC


def apply_rules(parsed: DataFrame, block=None) -> DataFrame:
    """Each accepted order line with the rate of the last accepted rule for the same id before it.

    Arrival order is (ts, seq). The last earlier rule is the maximum of
    (ts, seq, rate) over earlier rule rows of the product, computed blockwise
    by arrival hour so that a hot product is not one task.
    """
    ok = parsed.filter(F.col("ok"))
    events = ok.select("line_id", "topic", "product_id", "name", "price", "rate", "ts", "seq")
    is_rule = F.col("topic") == RULE_TOPIC
    stamp = F.when(is_rule, F.struct("ts", "seq", "rate"))
    block = block if block is not None else F.date_trunc("hour", F.col("ts"))
    with_prior = prior_max(events, {"_last_rule": stamp}, ["product_id"], ["ts", "seq"], block)
    orders = with_prior.filter(F.col("topic") == ORDER_TOPIC)
    rate = F.coalesce(F.col("_last_rule.rate"), F.lit(1.0))
    return orders.select("line_id", "product_id", "name", "price", rate.alias("rate")).withColumn(
        "adjusted", F.col("price") * F.col("rate")).withColumn(
        "output", F.concat_ws(",", "product_id", "name", fixed_text(F.col("price"), 2),
                              fixed_text(F.col("rate"), 2), fixed_text(F.col("adjusted"), 2)))
