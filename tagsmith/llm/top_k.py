"""Exact top-k inner products by norm buckets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one bucket, which one set of thresholds serves; queries that are searched together.
BUCKET, BLOCK = 2048, 512
#: From this local cosine threshold on, single coordinates prune enough to pay.
STEEP = 0.9


def top_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        room = k - len(above)
        if len(ties) > room:
            ties = ties[np.argpartition(ids[ties], room - 1)[:room]]
        return np.concatenate([above, ties])
    return np.arange(len(scores))


class Buckets:
    """Vectors by falling length, cut into buckets, with the directions that pruning compares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.directions = self.vectors / np.where(self.lengths, self.lengths, 1)[:, None]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of the k best candidates of each query, itself left out."""
        size = np.linalg.norm(queries, axis=1)
        best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
        floor = np.full(len(queries), -np.inf)
        for at in range(0, len(self.ids), BUCKET):
            bucket = slice(at, at + BUCKET)
            # The cosine that a candidate of this bucket needs to enter a query's best ones; slack for rounding.
            reach = size * self.lengths[at]
            needed = np.where(reach > 0, floor / np.where(reach > 0, reach, 1), np.where(floor > 0, np.inf, -np.inf)) - 1e-9
            open_ = np.flatnonzero(needed <= 1)
            if not len(open_):
                if not (floor <= 0).any():
                    break  # later buckets are shorter still
                continue
            by_length = open_[needed[open_] < STEEP]
            if len(by_length):
                # Of the bucket, the vectors long enough for the least demanding query.
                least = np.min(np.where(floor[by_length] > 0, floor[by_length] / np.where(size[by_length] > 0, size[by_length], 1), 0))
                long = int(np.searchsorted(-self.lengths[bucket], -(least * (1 - 1e-9)), "right"))
                products = queries[by_length] @ self.vectors[bucket][:long].T
                for i, scores in zip(by_length, products):
                    kept = np.flatnonzero(scores >= floor[i])
                    best[i], floor[i] = self.merged(best[i], scores[kept], self.ids[bucket][kept], query_ids[i], k)
            for i in open_[needed[open_] >= STEEP]:
                # A direction within the needed angle of the query's lies near it in each coordinate.
                direction, t = queries[i] / size[i], needed[i]
                axis = int(np.argmax(np.abs(direction)))
                spread = np.sqrt(max(0.0, 1 - t * t) * max(0.0, 1 - direction[axis] ** 2))
                low = direction[axis] * t - spread if direction[axis] * t - spread > -1 else -1.0
                high = 1.0 if direction[axis] >= t else direction[axis] * t + spread
                low = -1.0 if -direction[axis] >= t else low
                values = self.directions[bucket][:, axis]
                near = np.flatnonzero((values >= low - 1e-9) & (values <= high + 1e-9))
                scores = self.vectors[bucket][near] @ queries[i]
                best[i], floor[i] = self.merged(best[i], scores, self.ids[bucket][near], query_ids[i], k)
        return best

    @staticmethod
    def merged(best, scores: np.ndarray, ids: np.ndarray, own: int, k: int):
        other = ids != own
        scores, ids = np.concatenate([best[0], scores[other]]), np.concatenate([best[1], ids[other]])
        top = top_of(scores, ids, k)
        return (scores[top], ids[top]), scores[top].min() if len(top) == k else -np.inf


def top_k(queries: DataFrame, vectors: DataFrame, k: int, *, group_rows: int = 100_000) -> DataFrame:
    """For each query, the k vectors of highest inner product, ties to the smaller vec_id.

    Both tables have vec_id and vector (array of doubles, all of one length); more columns are ignored. Vectors are
    dealt into groups of about `group_rows` by length; each group is held by one task, cut into buckets by falling
    length, and all queries pass by it in blocks. In each bucket, the scores that a query has so far give the cosine a
    candidate still needs; where it is high, single coordinates prune, elsewhere lengths do, and inner products decide.

    Returns query_id, rank (from 1), vec_id and score. A row with a null id, or a null, empty or non-finite vector takes
    no part; a query's own vec_id is no candidate; repeated vectors are candidates each; an empty table gives no rows.
    """
    sound = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    queries, vectors = (x.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(sound) for x in (queries, vectors))
    groups = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // group_rows))
    # Long vectors spread over all groups, so that each finds high scores early; equal ones spread as well.
    dealt = vectors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("query", F.lit(False))
    asked = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("query", F.lit(True))
    names = ["query_id", "vec_id", "score"]

    def search(batches):
        group, ids, rows, waiting, buckets = None, [], [], [], None

        def answers():
            if buckets is None or not waiting:
                return
            numbers, values = np.array([x[0] for x in waiting], np.int64), np.array([x[1] for x in waiting])
            found = buckets.search(numbers, values, k)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(numbers, [len(x[0]) for x in found])), pa.array(np.concatenate([x[1] for x in found])), pa.array(np.concatenate([x[0] for x in found]))], names)

        for batch in batches:
            for i, vector, number, query in zip(*(c.to_pylist() for c in batch.columns)):
                if number != group:
                    yield from answers()
                    group, ids, rows, waiting, buckets = number, [], [], [], None
                if not query:
                    ids.append(i)
                    rows.append(np.array(vector))
                    continue
                if buckets is None and ids:
                    buckets, ids, rows = Buckets(np.array(ids, np.int64), np.stack(rows)), [], []
                waiting.append((i, vector))
                if len(waiting) == BLOCK:
                    yield from answers()
                    waiting = []
        yield from answers()

    both = dealt.unionByName(asked).repartition(groups, "group").sortWithinPartitions("group", "query")
    found = both.select("vec_id", "vector", "group", "query").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
