"""Dimension tables: category hierarchy, SKU-brand map and keyword lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.operators.joins import broadcast_if_small


def category_hierarchy(c1: DataFrame, c2: DataFrame, c3: DataFrame) -> DataFrame:
    """One row per level-3 category with existing parents: (id, b3name, b2name, b1name)."""
    l3 = c3.select(F.col("id"), F.col("name").alias("b3name"), F.col("category2_id"))
    l2 = c2.select(F.col("id").alias("c2_id"), F.col("name").alias("b2name"), F.col("category1_id"))
    l1 = c1.select(F.col("id").alias("c1_id"), F.col("name").alias("b1name"))
    return (l3.join(broadcast_if_small(l2), l3["category2_id"] == l2["c2_id"])
            .join(broadcast_if_small(l1), F.col("category1_id") == l1["c1_id"])
            .select("id", "b3name", "b2name", "b1name"))


def sku_brand_dimension(sku: DataFrame, spu: DataFrame, trademark: DataFrame) -> DataFrame:
    """SKU -> product, the product's level-3 category and the product's brand name."""
    s = sku.select(F.col("id").alias("skuid"), F.col("spu_id"))
    p = spu.select(F.col("id").alias("spuid"), F.col("category3_id").alias("c3id"), F.col("tm_id"))
    t = trademark.select(F.col("id").alias("tmid"), F.col("tm_name").alias("tname"))
    return (s.join(broadcast_if_small(p), s["spu_id"] == p["spuid"])
            .join(broadcast_if_small(t), F.col("tm_id") == t["tmid"])
            .select("skuid", "spuid", "c3id", "tname"))


def category_enrich(skus: DataFrame, hierarchy: DataFrame, basis: list[DataFrame] | None = None) -> DataFrame:
    """Adds ``b1_name`` (top category) to SKU rows by ``c3id``; unmatched rows stay."""
    h = hierarchy.select(F.col("id").alias("_c3"), F.col("b1name").alias("b1_name"))
    return skus.join(broadcast_if_small(h, basis=basis), skus["c3id"] == h["_c3"], "left").drop("_c3")


def sku_lookup(sku_brand: DataFrame, hierarchy: DataFrame, basis: list[DataFrame] | None = None) -> DataFrame:
    """skuid -> (c3id, tname, b1_name), one row per SKU with product and brand."""
    return category_enrich(sku_brand.select("skuid", "c3id", "tname"), hierarchy, basis)


def enrich_lines(lines: DataFrame, lookup_table: DataFrame, sku_col: str = "sku_id",
                 basis: list[DataFrame] | None = None) -> DataFrame:
    """Adds c3id, tname and b1_name to order lines by SKU; no line is dropped."""
    d = lookup_table.withColumnRenamed("skuid", "_sku")
    return lines.join(broadcast_if_small(d, basis=basis), lines[sku_col] == d["_sku"], "left").drop("_sku")


def keyword_lookup(hierarchy: DataFrame, compare_dic: DataFrame) -> DataFrame:
    """Level-3 name -> (b1_category, search_category).

    A name listed under several level-3 ids resolves to the largest id; a top
    category listed several times in the dictionary to the smallest id.
    """
    by_name = hierarchy.groupBy(F.col("b3name")).agg(F.max_by("b1name", "id").alias("b1_category"))
    dic = (compare_dic.filter(F.col("category_name").isNotNull())
           .groupBy("category_name").agg(F.min_by("search_category", "id").alias("search_category")))
    return (by_name.filter(F.col("b3name").isNotNull())
            .join(dic, by_name["b1_category"] == dic["category_name"], "left")
            .select(F.col("b3name").alias("_kw"), "b1_category", "search_category"))


def enrich_keywords(df: DataFrame, lookup_table: DataFrame, keyword_col: str = "search_item",
                    basis: list[DataFrame] | None = None) -> DataFrame:
    """Adds b1_category and search_category for a whole keyword text; exact match."""
    small = broadcast_if_small(lookup_table, basis=basis)
    return df.join(small, df[keyword_col] == small["_kw"], "left").drop("_kw")
