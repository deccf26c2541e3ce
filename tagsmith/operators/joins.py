"""Joins: event-time interval joins and size-checked dimension lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this estimated size are broadcast; larger ones are
# left to a shuffle join so executor memory never has to hold them.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, or None when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES,
                       basis: list[DataFrame] | None = None) -> DataFrame:
    """Hint a broadcast only when the side's estimated size is within ``limit``.

    ``basis`` names the base tables a derived lookup is built from (one row
    per key of the first, a few columns of the others); twice their summed
    scan estimates then stands for the lookup's size, because Spark's own
    estimate of a join without statistics is the product of its inputs.
    Otherwise the side is returned unhinted and Spark plans a shuffle join
    (or broadcasts later under adaptive execution if runtime sizes allow).
    """
    if basis:
        sizes = [estimated_bytes(b) for b in basis]
        size = None if any(x is None for x in sizes) else 2 * sum(sizes)
    else:
        size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, bound_ms: int, bucket_factor: int = 8) -> DataFrame:
    """All pairs with equal keys and ``|left_ts - right_ts| <= bound_ms`` (inclusive).

    The equi-join key is (key, time bucket) with buckets ``bucket_factor`` x
    ``bound_ms`` wide, so one hot key is spread over many join tasks instead
    of one. A right row is copied into every bucket its match range
    ``[ts - bound, ts + bound]`` touches (at most two), so each pair meets in
    exactly one bucket: the left row's own.
    """
    width = bound_ms * bucket_factor
    lt, rt = F.col(left_ts), F.col(right_ts)
    lb = F.floor(lt / F.lit(width))
    lo, hi = F.floor((rt - F.lit(bound_ms)) / F.lit(width)), F.floor((rt + F.lit(bound_ms)) / F.lit(width))
    l2 = left.withColumn("_lbucket", lb)
    r2 = right.withColumn("_rbucket", F.explode(F.array_distinct(F.array(lo, hi))))
    cond = ((l2[left_key] == r2[right_key]) & (l2["_lbucket"] == r2["_rbucket"])
            & (F.abs(l2[left_ts] - r2[right_ts]) <= F.lit(bound_ms)))
    return l2.join(r2, cond, "inner").drop("_lbucket", "_rbucket")


def lookup(df: DataFrame, dim: DataFrame, on: Column | list[str] | str, how: str = "left") -> DataFrame:
    """Join a dimension onto rows, broadcasting it only when its size allows."""
    return df.join(broadcast_if_small(dim), on, how)
