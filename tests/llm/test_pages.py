"""Archives, URL rules and vector search on small made-up rows."""

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tagsmith.llm import top_k, url_filter, warc
from tagsmith.llm.storage import new_folder


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/\r\nX: y", long), (2, None, long), (9, "http://b/", long), (3, "http://c/", "short"), (4, "http://d/", "short"), (6, "http://e/", None),
            (7, "http://f/", "WARC/1.1\r\n\r\n" * 30)]
    folder = new_folder(spark, "archive")
    warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder)
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_warc(spark, folder).collect()}
    assert {k: r.record_type for k, r in found.items()} == {k: "revisit" if k in (5, 9) else "response" for k, _, _ in rows}
    for k, _, html in rows:
        raw = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(raw), "sha256:" + hashlib.sha256(raw).hexdigest())
        assert found[k].payload == (None if k in (5, 9) else raw)
    assert found[5].refers_to == "urn:page:2" and found[2].target_uri is None
    heads = warc.read_warc(spark, folder, "record_id string, record_type string").filter(F.col("record_type") == "revisit")
    assert sorted(r.record_id for r in heads.collect()) == ["urn:page:5", "urn:page:9"]


def test_later_archives_join_earlier_ones(spark):
    folder = new_folder(spark, "archive")
    pages = lambda *ids: spark.createDataFrame([(i, "http://a/", "x") for i in ids], "page_id long, url string, html string")
    found = lambda: sorted(int(r.record_id.rpartition(":")[2]) for r in warc.read_warc(spark, folder, "record_id string").collect())
    warc.archive(pages(1, 2), folder)
    warc.archive(pages(3), folder)
    assert found() == [1, 2, 3]
    # Made-up archives: one as an unfinished write leaves it, one from elsewhere.
    for name, page in ((f"part-{'0' * 32}", 8), ("crawl", 9)):
        with gzip.open(f"{folder}/{name}.warc.gz", "wb") as f:
            f.write(f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{page}>\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode())
    assert found() == [1, 2, 3, 9]
    warc.read_warc(spark, folder).filter("record_id = 'urn:page:3'").write.format("warc").mode("overwrite").save(folder)
    assert found() == [3]
    warc.archive(pages(4), folder)
    assert found() == [3, 4]


def test_longest_rule_decides(spark):
    urls = ["http://WWW.Example.org/en/1x?q", "https://example.org/en/2", "http://badexample.org/en/1", "http://x.com/de/", "no url", None, "http://org", "http://org/", "a://b.net/?http://example.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/1", "block"), ("com/de/", "block")], "rule string, verdict string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("www.example.org", "/en/1x", "example.org/en/1", "block"), ("example.org", "/en/2", "org/", "allow"), ("badexample.org", "/en/1", "org/", "allow"),
                     ("x.com", "/de/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow"), ("org", "/", "org/", "allow"), ("b.net", "/", None, "allow")]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(4000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filter.build_cascade(universe.filter("hash(key) % 10 = 0"), universe)
    rows = universe.select((F.expr("hash(key)") % 10 == 0).alias("listed"), F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit(1)).alias("b")).toPandas()
    assert (url_filter.listed(levels, url_filter.unsigned(rows.a), url_filter.unsigned(rows.b)) == rows.listed).all()


def test_top_k_equals_all_products(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 8))
    vectors = np.round(8 * (centres[random.integers(0, 6, 700)] + 0.1 * random.normal(size=(700, 8))) * random.choice([0.2, 1, 3], (700, 1)))
    vectors[100:180] = vectors[100]
    vectors[5] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k.top_k(table.filter("vec_id % 20 = 0 or vec_id = 5"), table, 7, group_rows=100).orderBy("query_id", "rank").collect()
    for q in [*range(0, 700, 20), 5]:
        scores = vectors @ vectors[q]
        expected = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        assert [(r.rank, r.vec_id, r.score) for r in found if r.query_id == q] == [(n + 1, i, scores[i]) for n, i in enumerate(expected)]


def test_lists_too_long_for_filters_are_joined(spark, monkeypatch):
    urls = ["http://a.example.org/en/x", "http://a.example.org/en/x", "http://example.org/", "http://b.net/de/1", None, "no url", "http://c.com/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/", "block"), ("net/de/", "allow"), ("net/de/", "block")], "rule string, verdict string")
    judged = lambda: sorted(url_filter.judge_urls(pages, rules, unlisted="block").select("page_id", "host", "path", "rule", "verdict").collect(), key=lambda r: r.page_id)
    filtered = judged()
    monkeypatch.setattr(url_filter, "MOST_BYTES", 0)
    assert judged() == filtered
    assert [r.verdict for r in filtered] == ["block", "block", "allow", "block", "block", "block", "block"]
