"""Event-time watermarks replayed over arrival order.

A streaming job's watermark is the newest event time seen so far minus an
out-of-order bound; a row behind it is late and an interval join drops it.
Replaying that rule over landed data, as if each message were its own
micro-batch, flags exactly the rows a live job would have discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.operators.ordered import prior_max


def flag_late(rows: DataFrame, ts_col: str, bound_ms: int, block_ms: int = 1000, sides: tuple[str, str] | None = None) -> DataFrame:
    """Adds ``watermark`` (newest earlier ts minus ``bound_ms``) and ``late``.

    With ``sides``, the two values of the column ``side``, the slower input of
    a join counts: its newest ts sets the watermark, and there is none before
    both have arrived. Arrival order is (kafka_ts, msg_id). The running maximum
    is carried over days, then over blocks of ``block_ms`` of arrival time, so
    no single task holds the stream.
    """
    ts, arrival = F.col(ts_col), F.unix_millis(F.col("kafka_ts"))
    values = {f"_newest{i}": ts if side is None else F.when(F.col("side") == side, ts) for i, side in enumerate(sides or (None,))}
    day_ms = 86_400_000 // block_ms * block_ms
    out = prior_max(rows, values, [], ["kafka_ts", "msg_id"], F.floor(arrival / F.lit(block_ms)), F.floor(arrival / F.lit(day_ms)))
    newest = F.col("_newest0") if sides is None else F.when(F.col("_newest0") < F.col("_newest1"), F.col("_newest0")).when(
        F.col("_newest0").isNotNull(), F.col("_newest1"))
    return out.withColumn("watermark", (newest - F.lit(bound_ms)).cast("bigint")).withColumn(
        "late", F.coalesce(ts < F.col("watermark"), F.lit(False))).drop(*values)
