"""Age-band affinity scoring driven by one coefficient table.

Each signal maps a key (an OS, a search interest class, a day part, a spend
band, a brand, a top category) to six coefficients, one per age band. A score
is coefficient x signal weight, rounded half up to three decimals; the values
are computed once here with exact decimal arithmetic and enter the plan as
literals inside a CASE expression, so scoring stays in generated JVM code.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands scored by every signal, youngest first, and their column suffixes.
BANDS = ["18-24", "25-29", "30-34", "35-39", "40-49", "50+"]
BAND_SUFFIXES = ["18_24", "25_29", "30_34", "35_39", "40_49", "50"]

# Signal weights used by the streaming jobs.
WEIGHTS = {"device": "0.10", "search": "0.15", "pay_time": "0.10",
           "amount": "0.15", "tname": "0.20", "b1name": "0.30"}

# Coefficients before weighting, bands 18-24 .. 50+. Keys in one tuple share
# a row; "default" is the row for any other non-empty key where one exists.
COEFFICIENTS = {
    "device": [
        (("iOS",), "0.7 0.6 0.5 0.4 0.3 0.2"),
        (("Android",), "0.8 0.7 0.6 0.5 0.4 0.3"),
    ],
    "search": [
        (("时尚与潮流",), "0.9 0.7 0.5 0.3 0.2 0.1"),
        (("性价比",), "0.2 0.4 0.6 0.7 0.8 0.8"),
        (("健康与养生", "家庭与育儿"), "0.1 0.2 0.4 0.6 0.8 0.7"),
        (("科技与数码",), "0.8 0.6 0.4 0.3 0.2 0.1"),
        (("学习与发展",), "0.4 0.5 0.6 0.7 0.8 0.7"),
        (("default",), "0 0 0 0 0 0"),
    ],
    "pay_time": [
        (("凌晨",), "0.2 0.1 0.1 0.1 0.1 0.1"),
        (("早晨",), "0.1 0.1 0.1 0.1 0.2 0.3"),
        (("上午",), "0.2 0.2 0.2 0.2 0.3 0.4"),
        (("中午",), "0.4 0.4 0.4 0.4 0.4 0.3"),
        (("下午",), "0.4 0.5 0.5 0.5 0.5 0.4"),
        (("晚上",), "0.8 0.7 0.6 0.5 0.4 0.3"),
        (("夜间",), "0.9 0.7 0.5 0.3 0.2 0.1"),
    ],
    "amount": [
        (("low",), "0.8 0.6 0.4 0.3 0.2 0.1"),
        (("mid",), "0.2 0.4 0.6 0.7 0.8 0.7"),
        (("high",), "0.1 0.2 0.3 0.4 0.5 0.6"),
    ],
    "tname": [
        (("TCL",), "0.2 0.3 0.4 0.5 0.6 0.7"),
        (("苹果", "联想", "小米"), "0.9 0.8 0.7 0.7 0.7 0.5"),
        (("欧莱雅",), "0.5 0.6 0.8 0.8 0.9 0.2"),
        (("香奈儿",), "0.3 0.4 0.6 0.8 0.9 0.2"),
        (("default",), "0.1 0.2 0.3 0.4 0.5 0.6"),
    ],
    "b1name": [
        (("数码", "手机", "电脑办公", "个护化妆", "服饰内衣"), "0.9 0.8 0.6 0.4 0.2 0.1"),
        (("家居家装", "图书、音像、电子书刊", "厨具", "鞋靴", "母婴", "汽车用品", "珠宝", "家用电器"),
         "0.2 0.4 0.6 0.8 0.9 0.7"),
        (("default",), "0.1 0.2 0.4 0.5 0.8 0.9"),
    ],
}

# How each signal treats a key outside its table:
#   "null"    every band null (device: an OS other than iOS and Android; pay_time)
#   "default" the default row for a non-empty key, all null for null or ''
#   "zero"    the default row (all zeros) for any other key, null included
MISS_RULE = {"device": "null", "search": "zero", "pay_time": "null",
             "amount": "null", "tname": "default", "b1name": "default"}


def weighted(coefficient: str, weight: str) -> float:
    """coefficient x weight, half up to three decimals (exact decimal product)."""
    return float((Decimal(coefficient) * Decimal(weight)).quantize(Decimal("0.001"), ROUND_HALF_UP))


def score_rows(signal: str, weight: str | None = None) -> list[tuple[str, list[float]]]:
    """(key, six weighted scores) for every key of a signal, ``default`` included."""
    w = weight or WEIGHTS[signal]
    rows = []
    for keys, coefs in COEFFICIENTS[signal]:
        values = [weighted(c, w) for c in coefs.split()]
        rows.extend((k, values) for k in keys)
    return rows


def score_columns(signal: str, key: Column, prefix: str | None = None,
                  weight: str | None = None) -> list[Column]:
    """Six score columns ``<prefix>_<band>`` for a signal key column."""
    prefix = prefix or signal
    rows = score_rows(signal, weight)
    named = [(k, v) for k, v in rows if k != "default"]
    default = next((v for k, v in rows if k == "default"), None)
    rule = MISS_RULE[signal]
    out = []
    for i, suffix in enumerate(BAND_SUFFIXES):
        expr = None
        for k, values in named:
            cond = key == F.lit(k)
            expr = F.when(cond, F.lit(values[i])) if expr is None else expr.when(cond, F.lit(values[i]))
        if rule == "default":
            expr = expr.when(key.isNull() | (key == ""), F.lit(None).cast("double")).otherwise(F.lit(default[i]))
        elif rule == "zero":
            expr = expr.otherwise(F.lit(default[i]))
        else:
            expr = expr.otherwise(F.lit(None).cast("double"))
        out.append(expr.cast("double").alias(f"{prefix}_{suffix}"))
    return out


def judge_os(os_set_text: Column) -> Column:
    """The greatest value, by code point, of a ','-joined OS set ('' stays '')."""
    return F.array_max(F.split(os_set_text, ",", -1))
