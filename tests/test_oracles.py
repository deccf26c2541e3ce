"""Queries against their reference SQL, run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from tagsmith.plans import inference, logs, orders, tags
from tagsmith.plans.oracles import reference_sql

QUERIES = {
    "user_info_parse": (tags.user_info_parse, ["msg_id"]),
    "user_sup_parse": (tags.user_sup_parse, ["msg_id"]),
    "user_interval_join": (tags.user_interval_join, ["user_msg_id", "sup_msg_id"]),
    "order_info_project": (orders.order_info_project, ["msg_id"]),
    "cdc_table_filter": (orders.cdc_table_filter, ["msg_id"]),
    "price_band": (orders.price_band, ["msg_id"]),
    "category_hierarchy": (orders.category_hierarchy, ["id"]),
    "sku_brand_dimension": (orders.sku_brand_dimension, ["skuid"]),
    "log_validate": (logs.log_validate, ["msg_id"]),
    "weight_resolve": (inference.weight_resolve, ["uid"]),
}


def _duck(base_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), 9)
    except Exception:
        pass
    return v


def _rows(records, cols, keys):
    out = [tuple(_norm(r[c]) for c in cols) for r in records]
    idx = [cols.index(k) for k in keys]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in (t[i] for i in idx)) + tuple(str(x) for x in t))


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, name, folder):
    base = {"small": small_dir, "odd": odd_dir,
            "medium": os.path.join(os.path.dirname(small_dir), "sf0.01")}[folder]
    fn, keys = QUERIES[name]
    df = fn(spark, base)
    cols = df.columns
    got = _rows([r.asDict() for r in df.collect()], cols, keys)
    ref = _duck(base, reference_sql()[name])
    want = _rows(ref[cols].to_dict("records"), cols, keys)
    assert len(got) == len(want)
    assert got == want
