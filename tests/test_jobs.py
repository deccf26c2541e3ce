"""Merges, audits and late pairs against plain Python over the same tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tagsmith.operators import cdc
from tagsmith.plans import inference, tags, watermarks
from tagsmith.sources.tables import Tables


def utc_day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def test_late_pairs_wait_for_the_slower_side(spark, small_dir):
    rows = watermarks.profile_rows(cdc.parse_changes(Tables(spark, small_dir).cdc_events)).collect()
    newest, late = {}, set()
    for r in sorted(rows, key=lambda r: (r.kafka_ts, r.msg_id)):
        if len(newest) == 2 and r.ts < min(newest.values()) - 20_000:
            late.add(r.msg_id)
        newest[r.side] = max(r.ts, newest.get(r.side, r.ts))
    pairs, dropped = Counter(), Counter()
    for r in tags.user_interval_join(spark, small_dir).collect():
        pairs[utc_day(r.user_ts)] += 1
        dropped[utc_day(r.user_ts)] += r.user_msg_id in late or r.sup_msg_id in late
    found = watermarks.user_tags_late_rows(spark, small_dir).collect()
    assert {r.day: (r.pairs, r.dropped) for r in found} == {d: (n, dropped[d]) for d, n in pairs.items()}
    counts = {r.side: r.dropped for r in watermarks.late_data_drop(spark, small_dir).filter("join = 'user_interval_join'").collect()}
    assert counts == {side: sum(r.side == side and r.msg_id in late for r in rows) for side in ("profile", "supplement")}


def test_audit_compares_profiles_with_tags(spark, odd_dir):
    profiles = {r.id: r.ts for r in inference.user_info_current(spark, odd_dir).collect()}
    tagged = {r.user_id: r.ts for r in tags.tag_refresh(spark, odd_dir).collect()}
    found = {r.id: r.problem for r in inference.profile_tag_audit(spark, odd_dir).collect()}
    expected = {i: "missing" for i in profiles.keys() - tagged.keys()} | {i: "leftover" for i in tagged.keys() - profiles.keys()}
    expected |= {i: "stale" for i in profiles.keys() & tagged.keys() if tagged[i] < profiles[i]}
    assert found == expected


def test_reach_holds_all_subtotals(spark):
    cards = spark.createDataFrame([("18-24", "F", None), ("18-24", "M", "x"), (None, "F", "x"), ("18-24", "F", None)], "age_band string, tag_gender string, constellation string")
    found = {tuple(r)[:3]: r.users for r in inference.reach(cards).collect()}
    assert found["all", "all", "all"] == 4 and found["18-24", "F", "none"] == 2 and found["all", "F", "all"] == 3
    assert found["none", "all", "all"] == 1 and ("none", "M", "all") not in found
    assert inference.reach(cards.limit(0)).count() == 0
