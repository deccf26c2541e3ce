"""Document fingerprints by winnowing: the least k-gram hash of every window, with its position."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

ENTRY = np.dtype([("hash", "<u4"), ("position", "<u4")])
BASE = 0x100000001B3


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """A rolling polynomial hash of every k successive values, from hashes of half the length."""
    hashes, length, power, out, done = codes.astype(np.uint64) + np.uint64(1), 1, BASE, None, 0
    while True:
        if k & length:
            # The bits of k add up to grams of k values.
            out = hashes if out is None else out[: len(hashes) - done] * np.uint64(power) + hashes[done:]
            done += length
        if done == k:
            break
        hashes = hashes[:-length] * np.uint64(power) + hashes[length:]
        length, power = 2 * length, power * power & 0xFFFFFFFFFFFFFFFF
    out = (out ^ out >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return (out >> np.uint64(32)).astype(np.uint32)


def winnow(text: str, k: int, window: int) -> np.ndarray:
    """Hash and position of each gram that is the least of a window of grams; of equal ones, the rightmost.

    Two texts that share a passage of at least `window + k - 1` characters share a selected gram. A text of fewer
    than k characters is one gram; one with fewer grams than a window is one window; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.empty(0, ENTRY)
    hashes = gram_hashes(codes, min(k, len(codes)))
    # Least values over spans that double; the later one wins a tie.
    best, span, window = np.arange(len(hashes)), 1, min(window, len(hashes))
    while span < window:
        step = min(span, window - span)
        a, b = best[:-step], best[step:]
        best = np.where(hashes[b] <= hashes[a], b, a)
        span += step
    chosen = best[np.concatenate([[True], best[1:] != best[:-1]])]
    out = np.empty(len(chosen), ENTRY)
    out["hash"], out["position"] = hashes[chosen], chosen
    return out


def fingerprints(*texts: Column, k: int = 12, window: int = 32) -> Column:
    """Fingerprints of a row's whole texts: an array of base64 strings of (hash, position) pairs.

    Equal texts have equal fingerprints; a null text is an empty one. A text that returns within a few rows is
    fingerprinted once.
    """

    @F.pandas_udf("array<string>")
    def encode(*columns: pd.Series) -> pd.Series:
        made = lru_cache(maxsize=8)(lambda x: base64.b64encode(winnow(x, k, window).tobytes()).decode())
        return pd.Series([list(map(made, row)) for row in zip(*columns)], dtype=object)

    return encode(*(F.coalesce(t, F.lit("")) for t in texts))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared hashes of two fingerprints over all their distinct hashes; 1 for two empty ones, 0 with a null."""
    def hashes(x: str) -> np.ndarray:
        return np.unique(np.frombuffer(base64.b64decode(x), ENTRY)["hash"])

    def one(x: str | None, y: str | None) -> float:
        if x is None or y is None:
            return 0.0
        if x == y:
            return 1.0
        p, q = hashes(x), hashes(y)
        both = len(np.intersect1d(p, q, assume_unique=True))
        return both / (len(p) + len(q) - both)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)
