"""Order-level derived fields: day part of the order time and spend band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of day: (first hour, last hour, label).
DAY_PARTS = [(0, 5, "凌晨"), (6, 8, "早晨"), (9, 11, "上午"), (12, 13, "中午"),
             (14, 17, "下午"), (18, 21, "晚上"), (22, 23, "夜间")]

# Spend bands on the order total: below LOW_LIMIT is low, strictly between the
# two limits is mid, anything else (exactly LOW_LIMIT included) is high.
LOW_LIMIT = 1000
HIGH_LIMIT = 4000


def pay_time_slot(create_time_ms: Column) -> Column:
    """Day part in UTC of an epoch-millisecond order time (0 when missing); never null."""
    hour = F.pmod(F.floor(F.coalesce(create_time_ms, F.lit(0)) / 3_600_000), F.lit(24))
    expr = None
    for first, last, label in DAY_PARTS:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_band(total_amount: Column) -> Column:
    """``low``, ``mid`` or ``high`` spend band; a null total counts as 0."""
    t = F.coalesce(total_amount.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    return (F.when(t < LOW_LIMIT, F.lit("low"))
            .when((t > LOW_LIMIT) & (t < HIGH_LIMIT), F.lit("mid"))
            .otherwise(F.lit("high")))
