"""Boundary tests for the column functions: every cut-off and coefficient row."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagsmith.functions import orders, scoring, tags
from tagsmith.functions.json import as_integer, is_json_object, reject_reason
from tagsmith.functions.numbers import fixed_text, parse_decimal_number, round_half_up_exact

AS_OF = dt.date(2025, 5, 15)


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_age_and_group_bounds(spark):
    ages = [None, 17, 18, 24, 25, 29, 30, 34, 35, 39, 40, 49, 50]
    got = one(spark, tags.age_group(F.col("a")), [(a,) for a in ages], "a int")
    assert got == [None, "under 18", "18-24", "18-24", "25-29", "25-29", "30-34", "30-34",
                   "35-39", "35-39", "40-49", "40-49", "50+"]


def test_age_ignores_month_and_day(spark):
    ms = int(dt.datetime(2000, 12, 31, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert one(spark, tags.age(F.col("b"), AS_OF), [(ms,), (None,)], "b long") == [25, None]


def test_constellation_cutoffs(spark):
    cut = tags.ZODIAC_CUTOFFS
    signs = tags.ZODIAC_SIGNS + tags.ZODIAC_SIGNS[:1]
    rows, want = [], []
    for m in range(1, 13):
        rows += [(dt.date(2001, m, cut[m - 1]),), (dt.date(2001, m, cut[m - 1] + 1),)]
        want += [signs[m - 1], signs[m]]
    rows += [(dt.date(2000, 2, 29),), (None,)]
    want += ["双鱼座", None]
    assert one(spark, tags.constellation(F.col("d")), rows, "d date") == want
    assert one(spark, tags.constellation(F.col("d")), [(dt.date(2001, 1, 20),)], "d date") == ["水瓶座"]


def test_gender_tag_keeps_empty(spark):
    rows = [("F", "M"), (None, "M"), (None, None), ("", "M")]
    assert one(spark, tags.gender_tag(F.col("a"), F.col("b")), rows, "a string, b string") == ["F", "M", "home", ""]


def test_height_and_weight_text(spark):
    rows = [("1.65", "M"), ("65", "in"), ("170.25", "cm"), ("170", "ft"), ("170cm", "cm"), ("abc", "cm"),
            ("170", None), (None, "cm"), (" 172.45 ", "CM")]
    got = one(spark, tags.height_cm(F.col("v"), F.col("u")), rows, "v string, u string")
    assert got == ["165.0", "165.1", "170.3", "170.0", None, None, None, None, "172.4"]
    rows = [("120", "lb"), ("65000", "g"), ("130", "斤"), ("60", "KG"), ("60", " kg")]
    got = one(spark, tags.weight_kg(F.col("v"), F.col("u")), rows, "v string, u string")
    assert got == ["54.4", "65.0", "130.0", "60.0", "60.0"]


def test_pay_time_slot_every_hour(spark):
    rows = [(h * 3_600_000,) for h in range(24)] + [(None,)]
    got = one(spark, orders.pay_time_slot(F.col("t")), rows, "t long")
    want = []
    for h in range(24):
        want.append(next(label for lo, hi, label in orders.DAY_PARTS if lo <= h <= hi))
    assert got == want + ["凌晨"]


def test_price_band_edges(spark):
    vals = [None, "999.99", "1000.00", "1000.01", "3999.99", "4000.00", "5000"]
    got = one(spark, orders.price_band(F.col("t").cast("decimal(16,2)")), [(v,) for v in vals], "t string")
    assert got == ["low", "low", "high", "mid", "mid", "high", "high"]


def test_worked_order_example(spark):
    # An order at 19:00 for 1000.00, brand 小米, category 手机.
    row = spark.createDataFrame([("晚上", "high", "小米", "手机")], "slot string, band string, tname string, b1 string")
    out = row.select(scoring.score_columns("pay_time", F.col("slot"))[0], scoring.score_columns("amount", F.col("band"))[0],
                     scoring.score_columns("tname", F.col("tname"))[0], scoring.score_columns("b1name", F.col("b1"))[0]).first()
    assert tuple(out) == (0.08, 0.015, 0.18, 0.27)


def test_score_miss_rules(spark):
    df = spark.createDataFrame([("iOS",), ("Android",), ("Harmony",), (None,), ("",)], "k string")
    dev = [r[0] for r in df.select(scoring.score_columns("device", F.col("k"))[0]).collect()]
    assert dev == [0.07, 0.08, None, None, None]
    search = [r[0] for r in df.select(scoring.score_columns("search", F.col("k"))[0]).collect()]
    assert search == [0.0] * 5
    brand = [r[0] for r in df.select(scoring.score_columns("tname", F.col("k"))[0]).collect()]
    assert brand == [0.02, 0.02, 0.02, None, None]


def test_weighted_values_are_exact_products():
    for signal in scoring.COEFFICIENTS:
        w = Decimal(scoring.WEIGHTS[signal])
        for keys, coefs in scoring.COEFFICIENTS[signal]:
            for k in keys:
                vals = dict(scoring.score_rows(signal))[k]
                assert vals == [float(Decimal(c) * w) for c in coefs.split()]


def test_judge_os(spark):
    rows = [("Android,iOS",), ("Android,Harmony",), ("",)]
    assert one(spark, scoring.judge_os(F.col("o")), rows, "o string") == ["iOS", "Harmony", ""]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=0.01, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_exact_rounding_matches_decimal(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(fixed_text(F.col("x"), 1), fixed_text(F.col("x"), 2)).collect()
    got, got2 = [r[0] for r in rows], [r[1] for r in rows]
    assert got == [str(Decimal(x).quantize(Decimal("0.1"), ROUND_HALF_UP)) for x in xs]
    assert got2 == [str(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)) for x in xs]


def test_rounding_specials(spark):
    vals = [(None,), (float("nan"),), (float("inf"),), (-2.5,), (0.0,)]
    got = one(spark, round_half_up_exact(F.col("x"), 0).cast("string"), vals, "x double")
    assert got == [None, None, None, "-3", "0"]


def test_number_parsing(spark):
    vals = ["12", " 12.5 ", "1e3", "170cm", "abc", "", None, "0x10", "-3"]
    got = one(spark, parse_decimal_number(F.col("v")), [(v,) for v in vals], "v string")
    assert got == [12.0, 12.5, 1000.0, None, None, None, None, None, -3.0]


def test_json_validity_and_reasons(spark):
    # Made-up messages covering every reject reason.
    vals = [None, "", "   ", "not json", "[1]", "5", "{}", '{"a":1}', '{"a":']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    ok = [r[0] for r in df.select(is_json_object(F.col("v"))).collect()]
    assert ok == [False, False, False, False, False, False, True, True, False]
    why = [r[0] for r in df.select(reject_reason(F.col("v"))).collect()]
    assert why == ["null", "blank", "blank", "malformed", "not_object", "not_object", None, None, "malformed"]


def test_integer_leaves(spark):
    vals = ["7", "12.0", "abc", None, "-5"]
    assert one(spark, as_integer(F.col("v")), [(v,) for v in vals], "v string") == [7, None, None, None, -5]


def test_dates_and_hours_are_utc_in_any_session_zone(spark):
    from tagsmith.functions.orders import pay_time_slot
    from tagsmith.functions.tags import utc_date

    zone = spark.conf.get("spark.sql.session.timeZone")
    day = 86_400_000
    try:
        for other in ("Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            rows = spark.createDataFrame([(0,), (-1,), (day - 1,), (9 * 3_600_000,)], "ms long")
            found = rows.select(utc_date(F.col("ms")).cast("string").alias("d"), pay_time_slot(F.col("ms")).alias("s")).collect()
            assert [(r.d, r.s) for r in found] == [("1970-01-01", "凌晨"), ("1969-12-31", "夜间"), ("1970-01-01", "夜间"), ("1970-01-01", "上午")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_after_an_object_is_malformed(spark):
    from tagsmith.functions.json import is_json_object, reject_reason

    rows = spark.createDataFrame([('{"a":1}x',), ('{"a":1}',), ('{"a":1,"a":2}',), ("[1]",), (" ",)], "v string")
    found = rows.select(is_json_object(F.col("v")).alias("ok"), reject_reason(F.col("v")).alias("why")).collect()
    assert [tuple(r) for r in found] == [(False, "malformed"), (True, None), (True, None), (False, "not_object"), (False, "blank")]
