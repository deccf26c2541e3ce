"""Near-duplicate documents: an exact Jaccard join on word n-grams (shingles), by vertical partitioning.

All shingles have one global order: those that many documents share come last. Two sets that are alike enough must
share one of their first few shingles, so these find the candidate pairs. The order is then cut into fragments; the
overlap of each pair is counted in every fragment by itself and summed.

Groups of copies aren't compared pair by pair. Of the sets that share a first shingle, the one with the fewest rare
shingles, such as the original of edited copies, is compared with the others. Only sets that this leaves apart from
it are compared with the rest, so no link between different texts is lost.

Most candidates share little more than one shingle. A short parity of each set bounds from below how many shingles a
pair doesn't share, so such pairs go before any shingles are gathered for them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.storage import bound_batches, stored

#: Shingles by the top bits of their hash; each cell holds how often its most frequent shingle was seen (log2).
CELLS = 22
#: At most so many frequent shingles go to the end of the order; which ones do changes the work, not the result.
MOST_FREQUENT = 1 << 18
#: Lists of ids up to this length are broadcast.
MOST_IDS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words, A-Z in lower case; a shorter text is one run."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    words = min(words, len(hashes))
    total = np.full(len(hashes) - words + 1, words, np.uint64)
    for i in range(words):
        total = (total ^ hashes[i : i + len(total)]) * MIX
        total ^= total >> np.uint64(31)
    return np.unique(total)


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for equal sets."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of at least as many cells as there are shingles: whether an odd number of them fall there.

    Every cell where two sets differ holds a shingle that only one of them has. The bits come in a power of two of longs.
    """
    cells = 64 << max(0, (len(shingles) - 1).bit_length() - 6)
    odd = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def unlike(a: str, b: str) -> Column:
    """At least so many shingles are in one of two sets only, from their parities.

    The longer parity is folded once; sets of still other sizes give no bound, which is 0.
    """
    differ = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    half = lambda x: F.greatest(F.lit(1), F.floor(F.size(x) / 2).cast("int"))
    folded = lambda x, y: F.when(F.size(x) > F.size(y), differ(F.slice(x, 1, half(x)), F.slice(x, half(x) + 1, half(x)))).otherwise(F.col(x))
    return F.coalesce(F.aggregate(differ(folded(a, b), folded(b, a)), F.lit(0), lambda total, x: total + F.bit_count(x)), F.lit(0))


def sets_of(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Size, key and parity of every document's set, and the frequencies that order the shingles."""

    def read(batches):
        held, size = [], 0

        def repeated():
            shingles, times = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays(
                [pa.array([None], pa.int64()), pa.array([-1], pa.int64()), pa.array([0], pa.int64()), pa.nulls(1, pa.list_(pa.int64())),
                 pa.array([shingles[often].view(np.int64)], pa.list_(pa.int64())), pa.array([times[often]], pa.list_(pa.int64()))], names)

        names = ["doc_id", "n", "set", "parity", "shingles", "times"]
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64()),
                 pa.array([parity(s) for s in sets], pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], names)
            held += sets
            size += sum(map(len, sets))
            if size > 4_000_000:
                yield repeated()
                held, size = [], 0
        yield repeated()

    rows = stored(docs.mapInArrow(read, "doc_id long, n long, set long, parity array<long>, shingles array<long>, times array<long>"), "shingle-sets")
    counts = rows.filter("n < 0").select(F.explode(F.arrays_zip("shingles", "times")).alias("x")).groupBy("x.shingles").agg(F.floor(F.log2(F.sum("x.times"))).cast("int").alias("log"))
    counts = counts.filter("log >= 3")
    room, least = MOST_FREQUENT, 64
    for log, many in sorted(counts.groupBy("log").count().collect(), reverse=True):
        if many > room:
            break
        room, least = room - many, log
    cells = counts.filter(F.col("log") >= least).groupBy(F.shiftrightunsigned("shingles", 64 - CELLS).alias("cell")).agg(F.max("log").alias("log")).toArrow()
    frequency = np.zeros(1 << CELLS, np.uint8)
    frequency[cells["cell"].to_numpy()] = cells["log"].to_numpy()
    return rows.filter("n >= 0").select("doc_id", "n", "set", "parity"), frequency


def needed(n: Column, m: Column, percent: int) -> Column:
    """Shared shingles that sets of these sizes need for a link."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def first_shingles(docs: DataFrame, frequency, words: int, percent: int) -> DataFrame:
    """The first shingles of each set in the global order, of which any linked set shares one."""
    names = ["shingle", "set", "n", "position", "rare"]

    def read(batches):
        seen = set()
        for batch in batches:
            parts = []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, words)
                key = set_key(s)
                if not len(s) or key in seen:
                    continue
                seen.add(key)
                often = frequency.value[s >> np.uint64(64 - CELLS)]
                many = len(s) - -(-percent * len(s) // 100) + 1
                first = s[np.argsort(often, kind="stable")[:many]]
                parts.append((first, key, len(s), float((often == 0).mean())))
            if len(seen) > 500_000:
                seen.clear()
            if parts:
                sizes = [len(p[0]) for p in parts]
                spread = lambda i, kind: pa.array(np.repeat(np.array([p[i] for p in parts], kind), sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)), spread(1, np.int64), spread(2, np.int32),
                     pa.array(np.concatenate([np.arange(x, dtype=np.int32) for x in sizes])), spread(3, np.float32)], names)

    entries = stored(docs.mapInArrow(read, "shingle long, set long, n int, position int, rare float"), "first-shingles")
    # Most shingles are in one set only and go before anything else is gathered about the others. Each step's two sides
    # read all columns, so one shuffle serves both.
    entries = entries.repartition("shingle")
    again = entries.groupBy("shingle").agg(F.min("set").alias("first"), F.max("set").alias("last"), *[F.min(c).alias(c) for c in ("n", "position", "rare")])
    again = again.filter("first < last and n >= 0 and position >= 0 and rare >= 0").select("shingle").hint("shuffle_hash")
    shared = stored(entries.join(again, "shingle").distinct(), "shared-shingles").repartition("shingle")
    groups = shared.groupBy("shingle").agg(F.min(F.struct("rare", "set", "n", "position")).alias("centre")).hint("shuffle_hash")
    return stored(shared.join(groups, "shingle").select("shingle", "set", "n", "position", "rare", "centre"), "centred-shingles")


def ordered(a: Column, b: Column, n: Column, m: Column) -> list[Column]:
    """A pair of sets with their sizes, the smaller key first."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.when(a < b, n).otherwise(m).alias("n"), F.when(a < b, m).otherwise(n).alias("m")]


def small(ids: DataFrame) -> DataFrame:
    """A stored list of ids, to be broadcast if it is short."""
    return F.broadcast(ids) if ids.count() <= MOST_IDS else ids


def linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, frequency, words: int, percent: int) -> DataFrame:
    """Those pairs whose overlap, summed over the fragments of the global order, is large enough.

    `sets` has one row for each set: its key, parity and a document that has it.
    """
    members = lambda pairs: pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    pairs = stored(pairs.distinct(), "pairs")
    # Tables of their own on both sides of a join let Spark split a set that is in many pairs.
    known = stored(sets.join(members(pairs), "set", "left_semi"), "pair-sets")
    left, right = (known.select(F.col("set").alias(x), F.col("parity").alias(f"of_{x}")) for x in "ab")
    close = unlike("of_a", "of_b") <= F.col("n") + F.col("m") - 2 * needed(F.col("n"), F.col("m"), percent)
    pairs = stored(pairs.join(left, "a").join(right, "b").filter(close).select("a", "b", "n", "m"), "close-pairs")
    texts = stored(known.join(members(pairs), "set", "left_semi").select("doc_id"), "pair-documents")

    def read(batches):
        seen = set()
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, words)
                if set_key(s) in seen:
                    continue
                seen.add(set_key(s))
                # Eight ranges of the rare shingles, then eight of the frequent ones.
                fragment = (s >> np.uint64(61)).astype(np.int64) + 8 * (frequency.value[s >> np.uint64(64 - CELLS)] > 0)
                rows += [(set_key(s), int(f), s[fragment == f].view(np.int64)) for f in np.unique(fragment)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.list_(pa.int64())))], ["set", "fragment", "shingles"])

    parts = docs.join(small(texts), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(read, "set long, fragment int, shingles array<long>")
    parts = stored(parts, "fragments")
    # Each side takes its pairs along, so that the fragments meet by pair and not by a set that is in many pairs.
    left, right = (parts.withColumnRenamed("set", x).join(small(pairs), x).select("a", "b", "n", "m", "fragment", F.col("shingles").alias(f"of_{x}")) for x in "ab")
    overlap = left.join(right.drop("n", "m"), ["a", "b", "fragment"]).select("a", "b", "n", "m", "fragment", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    # Rows that repeat a doc_id may give a fragment twice.
    total = overlap.groupBy("a", "b", "n", "m", "fragment").agg(F.max("shared").alias("shared")).groupBy("a", "b", "n", "m").agg(F.sum("shared").alias("shared"))
    return stored(total.filter(F.col("shared") >= needed(F.col("n"), F.col("m"), percent)).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """Each linked key with the smallest key that links reach (key, root), by alternating large and small stars."""
    edges, before = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        edges = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("root"))
        moved = edges.join(least, "u")
        edges = stored(moved.select(F.col("v").alias("u"), F.col("root").alias("v")).union(moved.select("u", "root")).filter("u != v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("key"), F.col("v").alias("root"))
        before = now


def grouped(every: DataFrame, links: DataFrame) -> DataFrame:
    """Each document's n_shingles and component_id, from its set (doc_id, n, set) and the links (a, b) between sets."""
    col, sets = F.col, every.filter("doc_id is not null")
    roots = components(links)
    roots = roots.union(roots.select("root", "root").distinct())
    first = sets.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"), F.count("n").alias("copies"))
    first = stored(first.join(roots.select(col("key").alias("set"), "root"), "set", "left").filter("root is not null or copies > 1").withColumn("root", F.coalesce("root", "set")), "set-firsts")
    least = stored(first.groupBy("root").agg(F.min("first").alias("component_id")), "component-firsts")
    # Both sides of a join are tables, so Spark can split a group that holds a large part of all rows.
    groups = stored(first.join(least, "root").select("set", "component_id"), "set-components")
    found = every.select("doc_id", "n", F.when(col("doc_id").isNotNull(), col("set")).alias("set")).join(groups, "set", "left")
    return found.select("doc_id", col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of distinct runs of `words` words have a Jaccard similarity of `percent` or more.

    Returns per row of `docs` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id that links
    reach, itself included. A text with fewer words is one run; without words, or null, it has an empty set and links
    with nothing. Equal sets link. Rows that repeat are documents of their own with one id; a row with a null doc_id
    links with nothing and has no component_id; an empty table gives no rows; other columns are ignored. Sets and
    shingles are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    every, frequency = sets_of(docs, words)
    docs, sets = docs.filter("doc_id is not null"), every.filter("doc_id is not null and n > 0")
    # Copies are put together before any join, so that a large group of them never meets in one task.
    sets = stored(sets.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("parity").alias("parity")), "distinct-sets")
    frequency = spark.sparkContext.broadcast(frequency)
    shared = first_shingles(docs, frequency, words, percent)
    fits = lambda n, p, m, q: (n - p >= needed(n, m, percent)) & (m - q >= needed(n, m, percent))
    col, centre = F.col, F.col("centre")
    near = shared.filter((col("set") != centre.set) & fits(col("n"), col("position"), centre.n, centre.position))
    links = linked(near.select(*ordered(col("set"), centre.set, col("n"), centre.n)), docs, sets, frequency, words, percent)

    roots = components(links)
    own = shared.join(roots.select(col("key").alias("set"), "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    own = own.withColumn("hub", centre.set).join(roots.select(col("key").alias("hub"), col("root").alias("hub_root")), "hub", "left").withColumn("hub_root", F.coalesce("hub_root", "hub"))
    own = stored(own.select("shingle", "set", "n", "position", "root", "hub", "hub_root"), "rooted-shingles")
    x, y = own.filter("root != hub_root").alias("x"), own.filter("set != hub").alias("y")
    apart = x.join(y, (col("x.shingle") == col("y.shingle")) & (col("x.root") != col("y.root")) & fits(col("x.n"), col("x.position"), col("y.n"), col("y.position")))
    more = linked(apart.select(*ordered(col("x.set"), col("y.set"), col("x.n"), col("y.n"))), docs, sets, frequency, words, percent)

    return grouped(every, links.union(more))


def without_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group: that with the smallest doc_id. Rows with null ids or no words all stay."""
    found = stored(near_duplicates(docs, words=words, percent=percent), "near-duplicates")
    dropped = stored(found.filter("doc_id != component_id").select("doc_id").distinct(), "dropped")
    kept = docs.join(small(dropped), "doc_id", "left_anti").select(docs.columns)
    # Rows that repeat an id are one document; moving the texts is worth it only where there are any.
    again = found.filter("doc_id = component_id and n_shingles > 0").groupBy("doc_id").count().filter("count > 1")
    if again.isEmpty():
        return kept
    again = stored(again.select("doc_id"), "repeated")
    return kept.join(small(again), "doc_id", "left_anti").select(docs.columns).union(kept.join(small(again), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
