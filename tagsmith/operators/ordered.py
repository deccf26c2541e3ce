"""Order-dependent aggregates computed without one task per key.

``prior_max`` gives, for each row, the largest values among rows that come
strictly earlier in a total order within a partition key. A plain window over
the partition key would put a whole key (or, with no key, the whole input) in
one task. Here rows are cut into blocks of the order (for example one second
of arrival time): a window inside each (key, block) handles the rows of that
block, and a window over the per-block maxima, one row per block, carries
everything before it. Where blocks themselves are many, spans of blocks (for
example days) carry first, so no window is longer than one span's blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before(partition_cols: list[str], order_cols: list[str]):
    return Window.partitionBy(*partition_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)


def prior_max(df: DataFrame, values: dict[str, Column], partition_cols: list[str], order_cols: list[str],
              block: Column, span: Column | None = None) -> DataFrame:
    """Adds a column per entry of ``values``: its max over strictly earlier rows (null when none).

    ``order_cols`` must order rows totally; ``block``, and ``span`` if given,
    must be non-decreasing in that order (coarsenings of its leading column),
    with every block inside one span.
    """
    names = list(values)
    df = df.withColumns({f"_v_{n}": v for n, v in values.items()})
    df = df.withColumns({"_span": F.lit(0) if span is None else span, "_blk": block})
    in_span, in_block = partition_cols + ["_span"], partition_cols + ["_span", "_blk"]
    totals = df.groupBy(*in_block).agg(*[F.max(f"_v_{n}").alias(f"_t_{n}") for n in names])
    blocks = totals.select(*in_block, *[F.max(f"_t_{n}").over(_before(in_span, ["_blk"])).alias(f"_b_{n}") for n in names])
    inner = df.withColumns({f"_i_{n}": F.max(f"_v_{n}").over(_before(in_block, order_cols)) for n in names})
    joined, parts = inner.join(blocks, in_block), ["_i_", "_b_"]
    if span is not None:
        spans = totals.groupBy(*in_span).agg(*[F.max(f"_t_{n}").alias(f"_t_{n}") for n in names])
        spans = spans.select(*in_span, *[F.max(f"_t_{n}").over(_before(partition_cols, ["_span"])).alias(f"_s_{n}") for n in names])
        joined, parts = joined.join(spans, in_span), ["_i_", "_b_", "_s_"]
    out = joined.withColumns({n: F.greatest(*[p + n for p in parts]) for n in names})
    return out.drop("_span", "_blk", *[p + n for p in ["_v_", *parts] for n in names])
