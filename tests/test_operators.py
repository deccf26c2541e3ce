"""Operators on small rows built here, checked against brute-force Python."""

import random

import pytest
from pyspark.sql import functions as F

from tagsmith.operators.joins import interval_join
from tagsmith.operators.logs import dedup
from tagsmith.operators.ordered import prior_max
from tagsmith.operators.pricing import apply_rules
from tagsmith.plans.orders import latest_lines
from tagsmith.sources.delimited import parse_feed


def test_interval_join_bounds_and_all_pairs(spark):
    left = [(1, 1, 1_000_000), (2, 1, 5_000_000), (3, 2, 0), (4, None, 0)]
    right = [(10, 1, 1_000_000 + 120_000), (11, 1, 1_000_000 - 120_001), (12, 1, 1_000_000 - 120_000),
             (13, 1, 1_000_000), (14, 2, 120_000), (15, None, 0)]
    l = spark.createDataFrame(left, "lid int, k int, lt long")
    r = spark.createDataFrame(right, "rid int, rk int, rt long")
    got = sorted((x.lid, x.rid) for x in interval_join(l, r, "k", "rk", "lt", "rt", 120_000).collect())
    want = sorted((a, b) for a, ka, ta in left for b, kb, tb in right
                  if ka is not None and ka == kb and abs(ta - tb) <= 120_000)
    assert got == want == [(1, 10), (1, 12), (1, 13), (3, 14)]


def test_interval_join_random_matches_brute_force(spark):
    rnd = random.Random(7)
    left = [(i, rnd.randint(0, 3), rnd.randint(0, 10_000)) for i in range(200)]
    right = [(i, rnd.randint(0, 3), rnd.randint(0, 10_000)) for i in range(200)]
    l = spark.createDataFrame(left, "lid int, k int, lt long")
    r = spark.createDataFrame(right, "rid int, rk int, rt long")
    got = sorted((x.lid, x.rid) for x in interval_join(l, r, "k", "rk", "lt", "rt", 300, bucket_factor=2).collect())
    want = sorted((a, b) for a, ka, ta in left for b, kb, tb in right if ka == kb and abs(ta - tb) <= 300)
    assert got == want


@pytest.mark.parametrize("spans", [False, True])
def test_prior_max_blocked_equals_plain(spark, spans):
    rnd = random.Random(3)
    rows = [(i, rnd.choice("ab"), rnd.randint(0, 50), rnd.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, p string, t int, v int")
    blocked = prior_max(df, {"m": F.col("v")}, ["p"], ["t", "id"], F.floor(F.col("t") / 7),
                        F.floor(F.col("t") / 21) if spans else None)
    got = {r.id: r.m for r in blocked.collect()}
    for i, p, t, v in rows:
        earlier = [v2 for i2, p2, t2, v2 in rows if p2 == p and (t2, i2) < (t, i)]
        assert got[i] == (max(earlier) if earlier else None)


def test_latest_lines_keeps_strictly_newer(spark):
    cols = "detail_id string, create_time long, ts_ms long, detail_ts_ms long, header_msg_id long, detail_msg_id long"
    rows = [("a", 5, 1, 1, 1, 1), ("a", 5, 2, 2, 2, 2), ("a", 4, 3, 3, 3, 3), ("a", 7, 4, 4, 4, 4),
            (None, 9, 1, 1, 5, 5), ("b", 1, 1, 1, 6, 6)]
    got = sorted((r.detail_id, r.create_time) for r in latest_lines(spark.createDataFrame(rows, cols)).collect())
    assert got == [("a", 5), ("a", 7), ("b", 1)]


def test_dedup_ignores_map_order_and_session_keys(spark):
    rows = [("1", 5, {"os": "iOS", "ch": "web"}, None), ("1", 5, {"ch": "web", "os": "iOS"}, None),
            ("1", 5, {"os": "iOS", "ch": "web"}, "kw"), (None, 5, {"os": "iOS"}, None), (None, 5, {"os": "iOS"}, None)]
    df = spark.createDataFrame(rows, "uid string, ts long, device map<string,string>, search_item string")
    assert dedup(df).count() == 3


def _brute_profile(records, upto):
    out = {}
    for uid in {r[0] for r in records}:
        mine = [r for r in records if r[0] == uid]
        for t in sorted({upto(r[1]) for r in mine}):
            seen = [r for r in mine if upto(r[1]) <= t]
            sets = [",".join(sorted({r[2].get(k) for r in seen if r[2].get(k) is not None}))
                    for k in ("os", "ch", "md", "ba")]
            sets.append(",".join(sorted({r[3] for r in seen if r[3] is not None})))
            out[(uid, t)] = (len(seen), *sets)
    return out


def _records(seed=5, n=120):
    rnd = random.Random(seed)
    recs = []
    for _ in range(n):
        dev = {"os": rnd.choice(["iOS", "Android", None]), "ch": rnd.choice(["web", "app"]), "md": rnd.choice(["x", "y"])}
        recs.append((rnd.choice(["1", "2", "-1"]), rnd.randint(0, 600_000), dev, rnd.choice([None, "a", "b", "c"])))
    return recs


def test_feed_parsing_odd_lines(spark):
    # Made-up feed lines: good, spaced, missing price, bad number, extra field, empty rate.
    lines = [("order_lines", "P1,a,5.00"), ("order_lines", " P2 , b , 7 "), ("order_lines", "P3,c,"),
             ("order_lines", "P4,d,x"), ("order_lines", "P5,e,1.5,extra"), ("rule_lines", "P1:0.9"),
             ("rule_lines", "P1:"), ("rule_lines", "P1: 1.2 "), ("order_lines", None)]
    feed = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(lines)], "line_id int, topic string, line string")
    got = [(r.product_id, r.name, r.price, r.rate, r.ok) for r in parse_feed(feed).orderBy("line_id").collect()]
    assert got == [("P1", "a", 5.0, None, True), (" P2 ", " b ", 7.0, None, True), (None, None, None, None, False),
                   (None, None, None, None, False), ("P5", "e", 1.5, None, True), ("P1", None, None, 0.9, True),
                   (None, None, None, None, False), ("P1", None, None, 1.2, True), (None, None, None, None, False)]


def test_discount_worked_example(spark):
    # Two orders and two rules, rules arriving first.
    import datetime as dt
    t0 = dt.datetime(2025, 5, 1)
    rows = [(1, "rule_lines", "P123:0.9", 1, t0), (2, "rule_lines", "P456:0.8", 2, t0),
            (3, "order_lines", "P123,手机,5999.00", 3, t0), (4, "order_lines", "P456,电脑,3299.00", 4, t0),
            (5, "order_lines", "P789,耳机,10.005", 5, t0)]
    feed = spark.createDataFrame(rows, "line_id long, topic string, line string, seq long, ts timestamp")
    got = {r.line_id: r.output for r in apply_rules(parse_feed(feed)).collect()}
    assert got == {3: "P123,手机,5999.00,0.90,5399.10", 4: "P456,电脑,3299.00,0.80,2639.20",
                   5: "P789,耳机,10.01,1.00,10.01"}


def test_rule_after_order_does_not_apply(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 5, 1)
    rows = [(1, "order_lines", "P1,x,100", 1, t0), (2, "rule_lines", "P1:0.5", 2, t0),
            (3, "order_lines", "P1,x,100", 3, t0 + dt.timedelta(hours=3))]
    feed = spark.createDataFrame(rows, "line_id long, topic string, line string, seq long, ts timestamp")
    got = {r.line_id: r.rate for r in apply_rules(parse_feed(feed)).collect()}
    assert got == {1: 1.0, 3: 0.5}
