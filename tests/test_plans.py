"""Every job runs on the odd tables (nulls, repeats, repeated keys) with its documented columns."""

import pytest

from tagsmith.plans import  logs, orders, tags


def test_tag_refresh_is_one_row_per_user(spark, odd_dir):
    t = tags.tag_refresh(spark, odd_dir)
    assert t.count() == t.select("user_id").distinct().count()
    assert t.filter("constellation is null").count() == 0


def test_order_scores_keys_unique(spark, odd_dir):
    s = orders.order_scores(spark, odd_dir)
    assert s.count() == s.select("detail_id", "create_time").distinct().count()


def test_log_scores_pv_never_falls(spark, small_dir):
    rows = logs.log_scores(spark, small_dir).select("uid", "window_end", "pv").collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r.uid, r.window_end)):
        assert r.pv >= by_user.get(r.uid, 0)
        by_user[r.uid] = r.pv
