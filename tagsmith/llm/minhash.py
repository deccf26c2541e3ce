"""Near-duplicate documents by MinHash: many universal hash minima, banding, two checks, connected components.

A text's signature holds the smallest value of its shingles under many hash functions. Texts that agree in all minima
of a band are candidates. Whole signatures then rule out most false candidates, and the shared shingles of the full
sets decide. Equal texts are one set from the start, and a bucket of similar ones is compared with its most typical
set alone, so that a large group of copies costs a comparison for each different text and not for each pair. Buckets
where some sets stay apart from the typical one are left to the exact join on rare shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.jaccard_join import MIX, components, grouped, near_duplicates, needed, ordered, set_key, shingle_set, small
from tagsmith.llm.storage import bound_batches, stored

#: Minima that candidates must share at once.
ROWS = 6
#: Shingles hashed together, few enough for a processor's cache.
CHUNK = 1 << 15


def bands_for(percent: int) -> int:
    """Bands that miss a pair of just this similarity less than once in a million."""
    return max(1, math.ceil(math.log(1e-6) / math.log1p(-min(0.999, percent / 100) ** ROWS)))


def least_agreement(percent: int, hashes: int) -> int:
    """Equal minima that a pair of this similarity falls short of less than once in a million."""
    share = percent / 100
    return max(0, math.floor(hashes * share - 5 * math.sqrt(hashes * share * (1 - share))))


def minima(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """For each set, none of them empty, the minimum of each of the hash functions x -> a x + b (mod 2^32), a odd."""
    pick = np.random.default_rng(11)
    a, b = pick.integers(0, 1 << 31, hashes, np.uint32) * np.uint32(2) + np.uint32(1), pick.integers(0, 1 << 32, hashes, np.uint32)
    out, sizes, first = np.empty((len(sets), hashes), np.uint32), np.array([len(s) for s in sets]), 0
    while first < len(sets):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), CHUNK)))
        x = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[first:last]) - sizes[first:last]
        for i in range(hashes):
            out[first:last, i] = np.minimum.reduceat(x * a[i] + b[i], starts)
        first = last
    return out


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for the minima of each band; equal keys in different bands don't meet."""
    parts = found.reshape(len(found), -1, ROWS).astype(np.uint64)
    key = np.arange(1, parts.shape[1] + 1, dtype=np.uint64)[None] * MIX
    for i in range(ROWS):
        key = (key ^ parts[:, :, i]) * MIX
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int, hashes: int) -> DataFrame:
    """Each document's set size and key; bands and signature (a byte of each minimum) where a task first meets the set in a row with an id."""

    def read(batches):
        seen = set()
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            keys = [set_key(s) for s in sets]
            named = batch.column(0).is_valid().to_pylist()
            new = {k: i for i, k in enumerate(keys) if named[i] and len(sets[i]) and k not in seen}
            at = sorted(new.values())
            bands, signs = [None] * len(sets), [None] * len(sets)
            if at:
                found = minima([sets[i] for i in at], hashes)
                for i, band, sign in zip(at, band_keys(found), found.astype(np.uint8)):
                    bands[i], signs[i] = band, sign.tobytes()
            seen = seen | new.keys() if len(seen) < 500_000 else set(new)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signs, pa.binary())], ["doc_id", "n", "set", "bands", "signature"])

    return stored(docs.mapInArrow(read, "doc_id long, n long, set long, bands array<long>, signature binary"), "signatures")


def texts_of(chosen: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The shingles and a text of each chosen set."""
    ids = sets.join(small(stored(chosen.distinct(), "chosen-sets")), "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("doc_id"))

    def read(batches):
        for batch in batches:
            found = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())), batch.column(1)], ["set", "shingles", "text"])

    chosen_docs = docs.join(small(stored(ids.select("doc_id"), "chosen-documents")), "doc_id", "left_semi")
    return chosen_docs.select("doc_id", "text").mapInArrow(read, "set long, shingles array<long>, text string")


def confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int, hashes: int) -> DataFrame:
    """Those pairs (a, b, n, m) whose signatures agree well enough and whose full sets are similar enough."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    # Tables of their own on both sides of a join let Spark split a set that is in many pairs.
    signs = stored(sets.filter("signature is not null").groupBy("set").agg(F.min("signature").alias("signature")), "set-signatures")
    left, right = (signs.select(F.col("set").alias(x), F.col("signature").alias(f"of_{x}")) for x in "ab")

    def alike(batches):
        for batch in batches:
            first, second = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, hashes) for i in (4, 5))
            yield batch.select([0, 1, 2, 3]).filter(pa.array((first == second).sum(axis=1) >= least_agreement(percent, hashes)))

    likely = pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "of_a", "of_b")
    likely = stored(likely.mapInArrow(alike, "a long, b long, n long, m long"), "likely-pairs")
    full = stored(texts_of(likely.select(F.col("a").alias("set")).union(likely.select("b")), docs, sets, words).select("set", "shingles"), "likely-sets")
    left, right = (full.select(F.col("set").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return stored(likely.join(left, "a").join(right, "b").filter(shared >= needed(F.col("n"), F.col("m"), percent)).select("a", "b"), "confirmed-links")


def minhash_groups(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of distinct runs of `words` words have a Jaccard similarity of `percent` or more.

    Returns per row of `docs` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id that links reach,
    itself included) and kept (whether that is its own). Every link returned is confirmed on the full sets; one of
    `percent` is missed less than twice in a million, a closer one far less often. A text with fewer words is one run;
    without words, or null, it has an empty set and links with nothing. Rows that repeat an id are documents of their
    own; a row with a null doc_id links with nothing, has no component_id and is kept; an empty table gives no rows;
    other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    hashes, col = ROWS * bands_for(percent), F.col
    docs = docs.select(col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    every = signatures(docs, words, hashes)
    sets = every.filter("doc_id is not null")

    # One shuffle by band serves both the counts and the members.
    members = sets.filter("bands is not null").select("set", "n", F.explode("bands").alias("band")).repartition("band")
    shared = members.groupBy("band").agg(F.min("set").alias("first"), F.max("set").alias("last"), F.count("n").alias("size")).filter("first < last")
    shared = stored(members.join(shared.select("band", "size"), "band").distinct(), "buckets")
    # The set that shares most is typical, such as the original of edited copies.
    typical = shared.groupBy("set").agg(F.sum("size").alias("met"))
    shared = shared.join(typical, "set")
    hubs = shared.groupBy("band").agg(F.max(F.struct("met", "set", "n")).alias("hub")).select("band", col("hub.set").alias("hub"), col("hub.n").alias("hub_n"))
    buckets = stored(shared.join(hubs, "band").select("band", "set", "n", "hub", "hub_n"), "bucket-members")
    links = confirmed(buckets.filter("set != hub").select(*ordered(col("set"), col("hub"), col("n"), col("hub_n"))), docs, sets, words, percent, hashes)

    roots = components(links)
    own = buckets.join(roots.select(col("key").alias("set"), "root"), "set", "left").join(roots.select(col("key").alias("hub"), col("root").alias("hub_root")), "hub", "left")
    own = stored(own.select("band", "set", "n", "hub", F.coalesce("root", "set").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root")), "rooted-buckets")
    # Sets apart from their bucket's typical one may still be linked with others there.
    apart = stored(own.filter("root != hub_root").select("band").distinct(), "open-buckets")
    rest = texts_of(own.join(apart, "band", "left_semi").select("set"), docs, sets, words).select(col("set").alias("doc_id"), "text")
    more = near_duplicates(rest, words=words, percent=percent).filter("doc_id != component_id").select(col("doc_id").alias("a"), col("component_id").alias("b"))

    found = grouped(every, links.union(stored(more, "more-links")))
    return found.withColumn("kept", F.coalesce(col("doc_id") == col("component_id"), F.lit(True)))
