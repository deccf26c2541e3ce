"""Order scoring: headers joined with lines, newest versions kept, lines scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.functions.orders import price_band as price_band_col
from tagsmith.functions.scoring import score_columns
from tagsmith.operators import dimensions as dims
from tagsmith.operators.cdc import order_detail_rows, order_info_rows, parse_changes, table_filter
from tagsmith.operators.joins import interval_join
from tagsmith.plans.settings import ORDER_JOIN_MS
from tagsmith.sources.tables import Tables


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_changes(Tables(spark, base_dir).cdc_events)


def cdc_table_filter(spark: SparkSession, base_dir: str, table: str = "order_info") -> DataFrame:
    """Change messages of one table."""
    return table_filter(_changes(spark, base_dir), table)


def order_info_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order headers."""
    return order_info_rows(_changes(spark, base_dir))


def order_detail_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines."""
    return order_detail_rows(_changes(spark, base_dir))


def pay_time_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day part of each order header."""
    return order_info_project(spark, base_dir).select("msg_id", "create_time", "pay_time_slot")


def price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend band of each order header."""
    return order_info_project(spark, base_dir).select(
        "msg_id", "total_amount", price_band_col(F.col("total_amount")).alias("band"))


def order_pairs(changes: DataFrame, bound_ms: int = ORDER_JOIN_MS, arrival: bool = False) -> DataFrame:
    """Header x line pairs of one order within ``bound_ms`` of capture time.

    With ``arrival``, also the later broker arrival of the two (epoch ms).
    """
    keep = ("kafka_ts",) if arrival else ()
    arrived = lambda name: [F.unix_millis("kafka_ts").alias(name)] if arrival else []
    h = order_info_rows(changes, keep=keep).select(
        F.col("msg_id").alias("header_msg_id"), "ts_ms", F.col("id").alias("order_id"), "uid",
        "create_time", "total_amount", "pay_time_slot", *arrived("_header_arrival"))
    d = order_detail_rows(changes, keep=keep).select(
        F.col("msg_id").alias("detail_msg_id"), F.col("ts_ms").alias("detail_ts_ms"),
        F.col("id").alias("detail_id"), F.col("order_id").alias("line_order_id"),
        "sku_id", "sku_num", "sku_name", "order_price", "split_total_amount",
        F.coalesce(F.col("split_activity_amount").cast("double"), F.lit(0.0)).alias("split_activity_amount"),
        F.coalesce(F.col("split_coupon_amount").cast("double"), F.lit(0.0)).alias("split_coupon_amount"),
        *arrived("_line_arrival"))
    pairs = interval_join(h, d, "order_id", "line_order_id", "ts_ms", "detail_ts_ms", bound_ms).drop("line_order_id")
    if arrival:
        pairs = pairs.withColumn("arrival", F.greatest("_header_arrival", "_line_arrival")).drop("_header_arrival", "_line_arrival")
    return pairs


PAIR_COLUMNS = ["header_msg_id", "detail_msg_id", "ts_ms", "order_id", "uid", "create_time", "total_amount",
                "detail_id", "sku_id", "sku_num", "sku_name", "order_price", "split_total_amount",
                "split_activity_amount", "split_coupon_amount", "detail_ts_ms"]


def order_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order headers paired with their lines within two minutes."""
    return order_pairs(_changes(spark, base_dir)).select(*PAIR_COLUMNS)


def latest_lines(pairs: DataFrame) -> DataFrame:
    """Keep a line only when its order's create_time beats every earlier version.

    Versions of one line are ordered by header capture time, then line
    capture time (message ids break exact ties). Lines have few versions, so
    a window per ``detail_id`` stays small; null line ids are dropped.
    """
    order = ["ts_ms", "detail_ts_ms", "header_msg_id", "detail_msg_id"]
    w = Window.partitionBy("detail_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("create_time").over(w)
    return (pairs.filter(F.col("detail_id").isNotNull())
            .withColumn("_prior", prior)
            .filter(F.col("_prior").isNull() | (F.col("create_time") > F.col("_prior")))
            .drop("_prior"))


def order_detail_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest versions of each order line."""
    kept = latest_lines(order_pairs(_changes(spark, base_dir)))
    return kept.select("detail_id", "create_time", "ts_ms", "header_msg_id", "detail_msg_id")


def category_basis(t: Tables) -> list[DataFrame]:
    """Base tables bounding the size of category lookups."""
    return [t.base_category3.select("id", "name", "category2_id"), t.base_category2.select("id", "name"),
            t.base_category1.select("id", "name")]


def sku_basis(t: Tables) -> list[DataFrame]:
    """Base tables bounding the size of the SKU lookup."""
    return [t.sku_info.select("id", "spu_id"), t.spu_info.select("id", "category3_id", "tm_id"),
            t.base_trademark.select("id", "tm_name"), *category_basis(t)]


def sku_dimension(t: Tables) -> DataFrame:
    """skuid -> (c3id, tname, b1_name) for SKUs with product and brand."""
    hierarchy = dims.category_hierarchy(t.base_category1, t.base_category2, t.base_category3)
    skus = dims.sku_brand_dimension(t.sku_info, t.spu_info, t.base_trademark)
    return dims.sku_lookup(skus, hierarchy, category_basis(t))


def category_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level-3 categories with their level-2 and top names."""
    t = Tables(spark, base_dir)
    return dims.category_hierarchy(t.base_category1, t.base_category2, t.base_category3)


def sku_brand_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU -> product, product category and brand."""
    t = Tables(spark, base_dir)
    return dims.sku_brand_dimension(t.sku_info, t.spu_info, t.base_trademark)


def category_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU rows with their top category name."""
    t = Tables(spark, base_dir)
    skus = dims.sku_brand_dimension(t.sku_info, t.spu_info, t.base_trademark)
    hierarchy = dims.category_hierarchy(t.base_category1, t.base_category2, t.base_category3)
    return dims.category_enrich(skus, hierarchy, category_basis(t)).select("skuid", "c3id", "b1_name")


def sku_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with category id and brand name by SKU."""
    t = Tables(spark, base_dir)
    lines = order_detail_rows(parse_changes(t.cdc_events))
    skus = dims.sku_brand_dimension(t.sku_info, t.spu_info, t.base_trademark).select("skuid", "c3id", "tname")
    basis = [t.sku_info.select("id", "spu_id"), t.spu_info.select("id", "category3_id", "tm_id"),
             t.base_trademark.select("id", "tm_name")]
    return dims.enrich_lines(lines, skus, basis=basis).select("msg_id", "id", "sku_id", "c3id", "tname")


def scored_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept order lines with lookups and all four order signals scored."""
    t = Tables(spark, base_dir)
    kept = latest_lines(order_pairs(parse_changes(t.cdc_events)))
    lines = dims.enrich_lines(kept, sku_dimension(t), basis=sku_basis(t))
    band = price_band_col(F.col("total_amount"))
    return lines.select(
        "*", band.alias("band"),
        *score_columns("pay_time", F.col("pay_time_slot")),
        *score_columns("amount", band),
        *score_columns("tname", F.col("tname")),
        *score_columns("b1name", F.col("b1_name")))


def _bands(prefix: str) -> list[str]:
    return [f"{prefix}_{s}" for s in ("18_24", "25_29", "30_34", "35_39", "40_49", "50")]


def order_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept order line scored for six age bands by four signals."""
    s = scored_lines(spark, base_dir)
    return s.select(
        "detail_id", "order_id", "uid", "sku_id", "sku_num",
        F.col("total_amount").cast("double").alias("total_amount"), "create_time", "ts_ms",
        "pay_time_slot", "c3id", "tname", "b1_name",
        *_bands("pay_time"), *_bands("amount"), *_bands("tname"), *_bands("b1name"))


def pay_time_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_lines(spark, base_dir).select("detail_id", "create_time", "pay_time_slot", *_bands("pay_time"))


def amount_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_lines(spark, base_dir).select("detail_id", "create_time", "band", *_bands("amount"))


def brand_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_lines(spark, base_dir).select("detail_id", "create_time", "tname", *_bands("tname"))


def category_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_lines(spark, base_dir).select("detail_id", "create_time", "b1_name", *_bands("b1name"))


# How long a line's newest create_time is remembered after it was last written.
LINE_STATE_TTL_MS = 60 * 60 * 1000


_TTL_COLUMNS = ["detail_id", "create_time", "ts_ms", "header_msg_id", "detail_msg_id", "arrival"]


def _expire_latest(batches):
    """Keep/forget replay over a partition sorted by line, then arrival.

    A line's state (newest kept create_time, time of that write) carries
    across Arrow batches, since one line's versions may straddle two.
    """
    cur = stored = written = None
    for pdf in batches:
        keep = []
        for d, ct, at in zip(pdf["detail_id"].tolist(), pdf["create_time"].tolist(), pdf["arrival"].tolist()):
            if d != cur:
                cur, stored, written = d, None, None
            if stored is not None and at - written >= LINE_STATE_TTL_MS:
                stored = None
            if stored is None or ct > stored:
                keep.append(True)
                stored, written = ct, at
            else:
                keep.append(False)
        yield pdf[keep][_TTL_COLUMNS]


def order_detail_latest_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest versions of each order line, forgetting a line one hour after its last kept version.

    Time is processing time; over landed data the moment a pair is produced
    is the later broker arrival of its two sides. The rule is sequential per
    line (forgetting depends on earlier decisions), so rows are hashed by line,
    sorted by arrival inside each partition and replayed in one pass per
    partition; lines are many and small, so partitions stay balanced.
    """
    pairs = order_pairs(_changes(spark, base_dir), arrival=True).filter(F.col("detail_id").isNotNull())
    order = ["detail_id", "arrival", "ts_ms", "detail_ts_ms", "header_msg_id", "detail_msg_id"]
    cols = (pairs.select(*order, "create_time").repartition("detail_id").sortWithinPartitions(*order))
    schema = "detail_id string, create_time bigint, ts_ms bigint, header_msg_id bigint, detail_msg_id bigint, arrival bigint"
    return cols.mapInPandas(_expire_latest, schema)
