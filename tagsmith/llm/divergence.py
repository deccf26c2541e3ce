"""How much sources of one language differ in their words.

Each source gives every term a price by how often it uses it. Terms used equally often by a source have one price, so
two sources are compared through a joint table: how many terms the one uses i times and the other j times. One-hot
columns for each source and level, multiplied by their transpose, give these tables for all pairs of sources at once.
The products are made for blocks of terms and priced there; their sums are exact whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.storage import bound_batches, stored

#: ASCII letters, in lower case, and all bytes of other characters stay; the rest parts terms.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 32 for b in range(256))
#: Distinct terms that a task counts before it passes them on, and terms of one matrix block.
MOST_TERMS, BLOCK = 600_000, 256
UNIT = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Per task, lang, source and term: count, and docs that hold it; an empty term for each group that occurs."""

    def read(batches):
        counts, within, size = defaultdict(Counter), defaultdict(Counter), 0

        def rows():
            for (lang, source), found in counts.items():
                held = within[lang, source]
                n = len(found) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array([source] * n), pa.array(["", *(t.decode("utf-8", "replace") for t in found)], pa.string()),
                     pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(held.__getitem__, found)], pa.int64())], ["lang", "source", "term", "count", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                terms, before = text.encode("utf-8", "replace").translate(LETTERS).split(), len(counts[lang, source])
                counts[lang, source].update(terms)
                within[lang, source].update(set(terms))
                size += len(counts[lang, source]) - before
            if size > MOST_TERMS:
                yield from rows()
                counts.clear(), within.clear()
                size = 0
        yield from rows()

    return docs.mapInArrow(read, "lang string, source string, term string, count long, docs long")


def price(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), exact for any counts."""
    share = lambda kind: F.call_function("div", (count + 5).cast(kind) * F.lit(UNIT).cast("decimal(10,0)" if "(" in kind else kind), (total + 5 * terms).cast(kind))
    return F.lit(1) + F.when(count < 1 << 33, share("long")).otherwise(share("decimal(38,0)"))


def joint_prices(counts: np.ndarray, prices: list[np.ndarray]) -> np.ndarray:
    """Sum over terms of |price in a - price in b| for each two columns a < b, from the joint tables of their levels.

    `counts` numbers each column's levels for every term; `prices` has the price of each level.
    """
    widths = np.array([len(p) for p in prices])
    starts = np.cumsum(widths) - widths
    one_hot = np.zeros((len(counts), widths.sum()), np.float32)
    one_hot[np.arange(len(counts))[:, None], counts + starts] = 1
    each, out = np.concatenate(prices).astype(np.float64), np.zeros((len(prices), len(prices)), np.int64)
    for a in range(len(prices) - 1):
        own, rest = slice(starts[a], starts[a] + widths[a]), starts[a + 1]
        joint = one_hot[:, own].T @ one_hot[:, rest:]
        # Whole numbers far below 2^53.
        value = (joint * np.abs(each[own, None] - each[None, rest:])).sum(axis=0)
        out[a, a + 1 :] = np.add.reduceat(value, starts[a + 1 :] - rest)
    return out


def source_pairs(terms: DataFrame, groups: list[tuple[str, str, int, int]]) -> DataFrame:
    """Summed price differences of each two sources over blocks of terms: lang, source, item, value, once for a pair."""
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    totals: dict[str, list[int]] = defaultdict(list)
    for lang, source, total, kept in groups:
        sources[lang][source] = len(sources[lang])
        totals[lang].append(total + 5 * kept)

    def read(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, found = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for first, last in ((i, min(i + BLOCK, b)) for a, b in zip(cuts, cuts[1:]) for i in range(a, b, BLOCK)):
                lang = langs[first]
                place, counts = sources[lang], np.zeros((last - first, len(sources[lang])), np.int64)
                for row, uses in enumerate(found[first:last]):
                    for use in uses:
                        counts[row, place[use["source"]]] = use["count"]
                levels, numbers = zip(*(np.unique(c, return_inverse=True) for c in counts.T))
                prices = [np.array([1 + UNIT * (c + 5) // total for c in level.tolist()], np.int64) for level, total in zip(levels, totals[lang])]
                sums[lang] = sums.get(lang, 0) + joint_prices(np.stack(numbers, axis=1), prices)
        for lang, values in sums.items():
            a, b = np.triu_indices(len(values), 1)
            names = pa.array(list(sources[lang]), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(values[a, b])], ["lang", "source", "item", "value"])

    return terms.mapInArrow(read, "lang string, source string, item string, value long")


def divergence(docs: DataFrame, *, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Price differences between the sources of each language, and the terms that each source uses most beyond it.

    Terms are runs of ASCII letters (A-Z in lower case) and non-ASCII characters; each lang keeps those in at least
    `least_docs` of its documents. A source's price for a term is 1 + floor(10^9 (count + 5) / (N + 5 V)), with V kept
    terms of its lang and N occurrences of them in the source; a lang's own price is made likewise.

    Returns lang, source, part, item, value, rank. Part `pair` has a row for every other source of the lang: the price
    differences summed over all kept terms. Part `term` has the `top` terms that a source uses, priced above their
    lang's price, by that difference. Ranks start at 1 and order by value, descending, then item. Null text, lang and
    source are read as ''; repeated rows are documents of their own; an empty table gives no rows; other columns are
    ignored.
    """
    spark, col = docs.sparkSession, F.col
    bound_batches(spark)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Most terms are rare and go before their uses are put together. Both steps read all columns, hence one shuffle.
    each = term_counts(docs).repartition("lang", "term")
    often = each.groupBy("lang", "term").agg(F.sum("docs").alias("all_docs"), F.count("source").alias("sources"), F.min("count").alias("least"))
    often = often.filter(((col("term") == "") | (col("all_docs") >= least_docs)) & (col("sources") > 0) & (col("least") >= 0))
    often = often.select(col("lang").alias("in"), col("term").alias("use"), "all_docs").hint("shuffle_hash")
    uses = each.join(often, (col("in") == col("lang")) & (col("use") == col("term"))).groupBy("lang", "term", "all_docs", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = uses.groupBy("lang", "term", col("all_docs").alias("docs")).agg(F.collect_list(F.struct("source", "count", "docs")).alias("uses"))
    terms = stored(terms, "terms")

    kept = terms.filter("term != ''")

    uses = kept.select("lang", "term", F.inline("uses"))
    size = kept.groupBy("lang").agg(F.count("term").alias("kept"), F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda a, x: a + x["count"])).alias("lang_total"))
    groups = terms.filter("term = ''").select("lang", F.inline("uses")).drop("count").join(uses.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = stored(groups.join(size, "lang", "left").na.fill(0), "sources")

    # A row for each source; the result has one for each pair of them.
    known = [tuple(r) for r in groups.select("lang", "source", "total", "kept").collect()]
    # Terms of like frequency have few levels, which keeps the matrices narrow.
    blocks = kept.repartitionByRange("lang", "docs", F.xxhash64("term")).sortWithinPartitions("lang", "docs").select("lang", "uses")
    sums = source_pairs(blocks, known).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sums = sums.union(sums.select("lang", "item", "source", "value"))
    every = groups.select("lang", "source").join(groups.select("lang", col("source").alias("item")), "lang").filter("source != item")
    pairs = every.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    total = F.aggregate("uses", F.lit(0).cast("long"), lambda a, x: a + x["count"]).alias("lang_count")
    used = kept.select("lang", "term", total, F.inline("uses")).filter("count > 0").join(groups, ["lang", "source"])
    above = price(col("count"), col("total"), col("kept")) - price(col("lang_count"), col("lang_total"), col("kept"))
    used = used.select("lang", "source", F.lit("term").alias("part"), col("term").alias("item"), above.alias("value")).filter("value > 0")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(used).filter(col("rank") <= top))
