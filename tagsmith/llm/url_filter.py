"""URL rules answered by a cascade of Bloom filters: exact membership over a known universe of keys, without joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.storage import stored

#: A cascade is sent to every worker, so each level's size is checked before it is built.
MOST_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Hashes that tell nothing about those of another seed."""
    values = values + np.array([seed + 1], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


@dataclass
class Bloom:
    """One level of a cascade: `hashes` bits for each key in an array of 64-bit words."""

    depth: int
    words: np.ndarray
    hashes: int

    def bits(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        """Positions of the keys with these two hashes; each level draws its own, so that luck doesn't repeat."""
        start, step = mixed(first, 2 * self.depth), mixed(second, 2 * self.depth + 1) | np.uint64(1)
        for i in range(self.hashes):
            yield (start + np.uint64(i) * step) % np.uint64(len(self.words) * 64)

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for bit in self.bits(first, second):
            found &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return found


class TooLarge(ValueError):
    """A filter that tasks shouldn't have to hold."""


def unsigned(values) -> np.ndarray:
    return np.asarray(values, np.int64).view(np.uint64)


def listed(levels: list[Bloom], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether keys are listed. The first level that refuses a key decides: even ones hold listed keys, odd ones others."""
    found, left = np.zeros(len(first), bool), np.arange(len(first))
    for level in levels:
        passed = level.passes(first[left], second[left])
        found[left[~passed]] = level.depth % 2 == 1
        left = left[passed]
    found[left] = len(levels) % 2 == 1
    return found


def build_level(keys: DataFrame, depth: int, rate: float) -> Bloom:
    """A filter of all keys: tasks set bits, equal words merge by OR, and the words alone reach the driver."""
    count = keys.count()
    size = max(1, int(np.ceil(-count * np.log(rate) / np.log(2) ** 2 / 64)))
    if size * 8 > MOST_BYTES:
        raise TooLarge(f"a filter of {count} keys takes {size * 8} bytes, more than {MOST_BYTES}")
    level = Bloom(depth, np.zeros(size, np.uint64), min(24, max(1, round(-np.log2(rate)))))

    def set_bits(batches):
        for x in batches:
            for bit in level.bits(unsigned(x["first"]), unsigned(x["second"])):
                yield pd.DataFrame({"word": (bit >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (bit & np.uint64(63))).view(np.int64)})

    merged = keys.select("first", "second").mapInPandas(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    merged = merged.toArrow()
    level.words[merged["word"].to_numpy()] = unsigned(merged["bits"].to_numpy())
    return level


def build_cascade(keys: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Levels that tell the listed `keys` from all others in `universe` without error. Both have one column, key.

    The first level's rate of false positives is about the share of listed keys, so the whole cascade grows with the
    list, not with the universe.
    """
    hashes = {"first": F.xxhash64("key"), "second": F.xxhash64("key", F.lit(1))}
    keys = stored(keys.dropna().distinct().withColumns(hashes), "listed-keys")
    universe = universe.dropna()
    rate = min(0.5, max(1e-6, keys.count() / max(1, universe.count())))
    levels = [build_level(keys, 0, rate)]

    def passing(df: DataFrame, level: Bloom) -> DataFrame:
        return df.mapInPandas(lambda batches: (x[level.passes(unsigned(x["first"]), unsigned(x["second"]))] for x in batches), df.schema)

    others = passing(universe.withColumns(hashes), levels[0]).distinct().join(keys.select("key"), "key", "left_anti")
    inside, outside = keys, stored(others, "false-positives")
    while not outside.isEmpty():
        levels.append(build_level(outside, len(levels), 0.25))
        inside, outside = outside, stored(passing(inside, levels[-1]), "false-positives")
    return levels


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def joined_verdicts(found: DataFrame, rules: DataFrame, unlisted: str) -> DataFrame:
    """The same verdicts by a join with the rules, for lists whose filters are too large for a task's memory."""
    # A rule listed twice blocks if either row does.
    rules = rules.dropna().groupBy(F.col("rule").alias("_key")).agg(F.max("verdict").alias("verdict"))
    keys = found.filter("url is not null").select("url", F.explode("_keys").alias("_key")).distinct()
    best = keys.join(rules, "_key").groupBy("url").agg(F.max(F.struct(F.length("_key").alias("n"), F.col("_key").alias("rule"), "verdict")).alias("_best"))
    return found.drop("_keys").join(best.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left").withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(unlisted))}).drop("_url", "_best")


def judge_urls(pages: DataFrame, rules: DataFrame, *, unlisted: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to `pages` by their column url.

    `rules` has rule (host and start of the path, such as `example.org/es/`) and verdict (allow or block). A rule
    fits its host and all subdomains where the path starts with the rule's; the longest one wins. URLs that no rule
    fits get `unlisted`. Every host suffix and path start of the corpus that could be a rule is a key of the
    universe; a cascade for each verdict says which ones are. A null URL, or one without `://`, has an empty host and
    path and fits no rule; rows that repeat are judged alike; a rule listed with both verdicts blocks. Columns of `pages`
    named host, path, rule or verdict are replaced. Lists too long for filters in memory are joined instead.
    """
    host, path = host_and_path(F.col("url"))
    # Rules have few distinct path lengths; only path starts of these lengths can be rules.
    lengths = sorted(r[0] for r in rules.dropna().select(F.length(F.regexp_extract("rule", r"^[^/]*(.*)$", 1))).distinct().collect())
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)), lambda x: x.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    found = pages.withColumns({"host": host, "path": path})
    found = found.withColumn("_keys", F.when(F.col("host") != "", keys).otherwise(F.array().cast("array<string>")))
    universe = found.select(F.explode("_keys").alias("key"))
    try:
        levels = {v: build_cascade(rules.filter(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in ("block", "allow")}
    except TooLarge:
        return joined_verdicts(found, rules, unlisted)

    @F.pandas_udf("array<string>")
    def verdicts(first: pd.Series, second: pd.Series) -> pd.Series:
        sizes = first.map(len).to_numpy()
        a, b = (unsigned(np.concatenate([np.empty(0, np.int64), *x])) for x in (first, second))
        says = np.full(len(a), None, object)
        for verdict in ("allow", "block"):
            says[listed(levels[verdict], a, b)] = verdict
        return pd.Series(np.split(says, np.cumsum(sizes)[:-1]) if len(sizes) else [], dtype=object)

    says = verdicts(F.transform("_keys", lambda k: F.xxhash64(k)), F.transform("_keys", lambda k: F.xxhash64(k, F.lit(1))))
    rules_found = F.filter(F.zip_with("_keys", "_says", lambda k, v: F.struct(F.length(k).alias("n"), k.alias("rule"), v.alias("verdict"))), lambda x: x.verdict.isNotNull())
    best = F.array_max(rules_found)
    return found.withColumn("_says", says).withColumn("_best", best).withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(unlisted))}).drop("_keys", "_says", "_best")
