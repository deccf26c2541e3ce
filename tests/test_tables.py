"""Tables that are kept over several runs, and what known users teach, against plain Python. All rows are made up."""

import datetime as dt
import random
import statistics
from collections import Counter

import pytest
from tagsmith.plans import tags

DAY = 86_400_000
TAG_KINDS = ("user_id long, login_name string, name string, phone string, email string, age int, age_group string, gender string, "
             "height_cm string, weight_kg string, constellation string, ts long, sup_ts long")


def tag_row(user, ts, sup_ts=1, name="n", group="18-24", gender="F", sign="x"):
    return (user, name, name, None, None, 20, group, gender, "170.0", None, sign, ts, sup_ts)


def files(path):
    return {str(f) for f in path.rglob("*.parquet") if "bucket=" in str(f)}


def test_tag_spread_equals_a_recount_per_day(spark):
    pick = random.Random(5)
    rows = [tag_row(pick.randrange(30), pick.choice([0, 1, 2, 5, 6]) * DAY + i, group=pick.choice(["18-24", "50+", None]),
                    gender=pick.choice("MF"), sign=pick.choice(["", "a", None])) for i in range(120)]
    found = {(r.place, r.tag, r.value): (r.users, r.everyone) for r in tags.tag_spread(spark.createDataFrame(rows, TAG_KINDS)).collect()}
    expected = {}
    for place, day in enumerate([0, 1, 2, 5, 6], 1):
        now = {r[0]: r for r in sorted(rows, key=lambda r: r[11]) if r[11] < (day + 1) * DAY}
        for tag, at in (("age_group", 6), ("gender", 7), ("constellation", 10)):
            missing = tags.NOT_FILLED if tag == "constellation" else "none"
            for value, n in Counter(missing if r[at] is None else r[at] for r in now.values()).items():
                expected[place, tag, value] = (n, len(now))
    assert found == expected


def test_tag_export_is_one_file_with_the_current_tags(spark, odd_dir, tmp_path):
    path = tmp_path / "export"
    found = tags.csv_export(spark, odd_dir, path=str(path))
    assert found.collect() == tags.tag_refresh(spark, odd_dir).orderBy("user_id").collect()
    assert len(list(path.glob("*.csv"))) == 1
