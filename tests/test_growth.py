"""Jobs whose memory, shuffles or state requests must not outgrow their input."""

import json

import pandas as pd

from tagsmith.operators import logs as logops
from tagsmith.plans.orders import order_detail_latest_ttl

RECORDS = "uid string, ts long, device map<string,string>, search_item string"


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_dedup_sorts_no_records(spark):
    rows = [("1", 5, {"os": "iOS", "ch": None}, None), ("1", 5, {"ch": None, "os": "iOS"}, None), ("1", 5, {"os": "iOS"}, None), ("1", 5, None, None)]
    found = logops.dedup(spark.createDataFrame(rows, RECORDS))
    assert sorted((r.device for r in found.collect()), key=str) == sorted([{"os": "iOS", "ch": None}, {"os": "iOS"}, None], key=str)
    assert "SortAggregate" not in _plan(found)


def test_expiring_lines_take_arrivals_from_the_pairs(spark, tmp_path):
    def change(table, **after):
        return json.dumps({"source": {"db": "shop", "table": table}, "op": "c", "ts_ms": 1000, "after": after})

    rows = [(1, 0, 0, 10.0, change("order_info", id="7", user_id="1", create_time="5")), (2, 0, 1, 20.0, change("order_detail", id="70", order_id="7", sku_id="3"))]
    df = spark.createDataFrame(rows, "msg_id long, kafka_partition int, kafka_offset long, at double, value string")
    df.selectExpr("msg_id", "kafka_partition", "kafka_offset", "timestamp_seconds(at) kafka_ts", "value").write.parquet(f"{tmp_path}/cdc_events.parquet")
    found = order_detail_latest_ttl(spark, str(tmp_path))
    assert [(r.detail_id, r.create_time, r.arrival) for r in found.collect()] == [("70", 5, 20_000)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


class Requests:
    """Stands in for a state store: one value or list, and timers, counting every request."""

    def __init__(self, count=None):
        self.rows, self.value, self.timers, self.count = [], None, set(), count if count is not None else [0]

    def getListState(self, *_):
        return Requests(self.count)

    getValueState = getListState

    def get(self):
        self.count[0] += 1
        return self.value if self.value else iter(self.rows)

    def appendList(self, rows):
        self.count[0] += 1
        self.rows = self.rows + rows

    def put(self, rows):
        self.count[0] += 1
        self.rows = rows

    def clear(self):
        self.put([])

    def update(self, value):
        self.count[0] += 1
        self.value = value

    def registerTimer(self, at):
        self.count[0] += 1
        self.timers.add(at)
