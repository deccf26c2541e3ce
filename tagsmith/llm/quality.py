"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.storage import bound_batches, stored

#: Weights; n-grams share them by hash.
SIZE = 1 << 18
#: Classes of bytes: small letters and all beyond ASCII, capitals, digits, white space; other characters stay.
CLASSES = bytes(97 if 97 <= b <= 122 or b > 127 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 32 if b in b" \t\n\r\v\f" else b for b in range(256))
#: Odd multipliers that tell the places of an n-gram apart.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams and their values: words and word pairs, and one to three successive word shapes.

    A shape is a word with runs of letters, capitals or digits as one sign each; a word that repeats the one before has
    a shape of its own. Values are square roots of counts, scaled to length 1, so that a short passage of rubbish
    shows in a long text.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    signs = np.frombuffer(raw.translate(CLASSES), np.uint8)
    fresh = np.concatenate([[True], (signs[1:] != signs[:-1]) | ~np.isin(signs[1:], [97, 65, 48])])
    shape = np.fromiter(map(crc32, signs[fresh].tobytes().split()), np.uint64, len(words))
    shape[1:][word[1:] == word[:-1]] = 7
    grams = []
    for kind, (parts, most) in enumerate(((word, 2), (shape, 3))):
        for n in range(1, most + 1):
            total = np.full(max(0, len(parts) - n + 1), 1000 * kind + n, np.uint64) * PLACES[2]
            for i in range(n if len(total) else 0):
                total = (total ^ parts[i : i + len(total)]) * PLACES[i]
                total ^= total >> np.uint64(32)
            grams.append(total)
    index, counts = np.unique((np.concatenate(grams) % np.uint64(SIZE)).astype(np.int64), return_counts=True)
    values = np.sqrt(counts)
    return index, values / np.sqrt((values * values).sum())


def follow_the_leader(rows, *, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias after one pass over (features, label, importance) rows."""
    z, n, bias, seen = np.zeros(SIZE), np.zeros(SIZE), 0.0, 0.0
    for (index, values), label, importance in rows:
        own = z[index]
        weights = -np.sign(own) * np.maximum(np.abs(own) - l1, 0) / ((beta + np.sqrt(n[index])) / alpha + l2)
        chance = 1 / (1 + np.exp(-np.clip(weights @ values + bias, -30, 30)))
        gradient = importance * (chance - label)
        slopes = gradient * values
        z[index] += slopes - (np.sqrt(n[index] + slopes * slopes) - np.sqrt(n[index])) / alpha * weights
        n[index] += slopes * slopes
        seen += gradient * gradient
        bias -= alpha * gradient / (beta + np.sqrt(seen))
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2), bias


def train_quality(labelled: DataFrame, *, most_rows: int = 5_000, passes: int = 3) -> tuple[np.ndarray, float]:
    """Fit the classifier on text and quality (0 or 1) of at most about `most_rows` rows, drawn by the text's hash.

    Updates are sequential, so the bounded sample trains in one task; the weights alone reach the driver. Both labels
    weigh alike. Rows without a label are left out; a null text is an empty one. Without any row, every score is 0.5.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.filter(F.col("quality").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int"))
    share = most_rows / max(1, rows.count())
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30)))

    def fit(batches):
        data = [(features(t), q) for x in batches for t, q in zip(x["text"], x["quality"])]
        good = sum(q for _, q in data)
        weigh = {1: len(data) / 2 / max(1, good), 0: len(data) / 2 / max(1, len(data) - good)}
        order = np.random.default_rng(0)
        again = (data[i] for _ in range(passes) for i in order.permutation(len(data)))
        weights, bias = follow_the_leader((x, q, weigh[q]) for x, q in again)
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"index": np.append(kept, -1), "weight": np.append(weights[kept], bias)})

    weights, bias = np.zeros(SIZE), 0.0
    for row in rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "quality").mapInPandas(fit, "index long, weight double").toLocalIterator():
        if row["index"] < 0:
            bias = row["weight"]
        else:
            weights[row["index"]] = row["weight"]
    return weights, bias


def labelled_sample(docs: DataFrame, labels: DataFrame, *, most_rows: int = 5_000) -> DataFrame:
    """Text and quality of about `most_rows` of the documents (doc_id, text) that `labels` (doc_id, quality) covers.

    They are chosen by their ids alone, from all that have a label, before any text moves. Labels of other documents,
    null ids and null labels don't count.
    """
    found = stored(docs.select("doc_id").join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id").distinct(), "labelled-documents")
    share = most_rows / max(1, found.count())
    if share < 1:
        found = found.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(found), "doc_id").select("text", "quality")


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Chance (0 to 1) that a whole text is good; an empty or null one is scored by the bias alone."""
    weights, bias = model[0].astype(np.float32), model[1]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([weights[i] @ v for i, v in map(features, texts)], float)
        return pd.Series(1 / (1 + np.exp(-(sums + bias))))

    return score(text)
