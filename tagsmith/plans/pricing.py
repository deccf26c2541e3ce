"""Price-feed jobs: parsing the text lines and pricing orders with discount rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators.pricing import apply_rules
from tagsmith.sources.delimited import parse_feed
from tagsmith.sources.tables import Tables


def delimited_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of every price-feed line, with ``ok`` for readable lines."""
    return parse_feed(Tables(spark, base_dir).price_feed).select(
        "line_id", "topic", "product_id", "name", "price", "rate", "ok")


def discount_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted order lines priced with the latest earlier rule for their product."""
    return apply_rules(parse_feed(Tables(spark, base_dir).price_feed))
