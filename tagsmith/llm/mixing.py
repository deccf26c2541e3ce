"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.storage import stored

#: Tables of one row for each source are broadcast up to this many sources.
MOST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: list[float], total: float, most: float) -> DataFrame:
    """Each source's target: its share of `total` times all words by weight, at most `most` times its own words.

    What a source can't take is shared among the others by weight. Sorted by how soon they fill up, sources fill one
    after another; the first that doesn't sets the level of all that follow.
    """
    # One row for each source.
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("key") == "", "key")
    by_fill = Window.orderBy("fill", "key")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double")
    table = sizes.groupBy("key").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"), F.sum("count").alias("documents"))
    table = table.withColumn("weight", weight).withColumn("fill", most * F.col("source_size") / F.col("weight"))
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "key", "level"))).over(everything)["level"]
    return table.withColumn("target", F.least(most * F.col("source_size"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).drop("weight", "fill", "level")


def rate(size: Column, most: float) -> Column:
    """Copies of a document of this size: exp(tilt * size), at most `most`."""
    return F.when(F.col("full"), F.lit(float(most))).otherwise(F.exp(F.least(F.col("tilt") * size / F.col("mean"), F.log(F.lit(float(most))))))


def balanced(sizes: DataFrame, targets: DataFrame, most: float, steps: int = 40) -> DataFrame:
    """Solve the dual: one tilt for each source, so that its documents' rates add up to its target in words.

    Among all rates that do so, these stay closest to one copy of each document in relative entropy. Every Newton step
    is one aggregation over the distinct (source, size) pairs; a step that leaves the known bounds is halved instead.
    """
    mean = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0))
    state = targets.withColumns({"mean": mean, "full": F.col("target") >= most * F.col("source_size") * (1 - 1e-9), "tilt": F.lit(0.0), "low": -50 * mean, "high": mean})
    state = stored(state, "tilts")
    for _ in range(steps):
        words = F.col("size") * F.col("count")
        free = rate(F.col("size"), most) < most
        sums = sizes.filter("size > 0").join(small(state), "key").groupBy("key").agg(
            F.sum(words * rate(F.col("size"), most)).alias("value"),
            F.sum(F.when(free, words * rate(F.col("size"), most) * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope"))
        over = F.col("value") > F.col("target")
        state = state.join(sums, "key", "left").withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("tilt")), "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        step = F.col("tilt") - (F.col("value") - F.col("target")) / F.nullif(F.col("slope"), F.lit(0.0))
        middle = (F.col("low") + F.col("high")) / 2
        off = F.abs(F.col("value") - F.col("target")) / F.greatest(F.col("target"), F.lit(1.0))
        state = state.withColumn("off", F.when(F.col("full") | F.col("value").isNull(), 0.0).otherwise(off)).withColumn(
            "tilt", F.when(F.col("off") < 1e-6, F.col("tilt")).when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle))
        state = stored(state.drop("value", "slope"), "tilts")
        worst = state.agg(F.max("off")).first()[0]
        state = state.drop("off")
        if worst is None or worst < 1e-6:
            break
    else:
        raise ArithmeticError(f"after {steps} steps a source is still {worst:.1%} off its target")
    return state


def small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MOST_SOURCES else table


def mix(docs: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: int = 2, repairs: int = 4) -> DataFrame:
    """Add size, source_size, target and copies to `docs` (doc_id, text, source), so that sources mix by weight.

    Sources in code point order, null last, take the weights in turn. Rates become whole copies by a draw from the
    document's hash, so reruns agree; `repairs` times, each source then changes by one copy the document that brings
    it closest to its target. Texts don't move between machines: they meet tables with few rows for each source.

    A null or empty text has size 0; its copies count no words. Rows that repeat are documents of their own; a null
    doc_id draws from its source and size; an empty table stays empty; other columns are kept, but those named like
    the new ones are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in new]
    keyed = docs.select(*kept, source_key(F.col("source")).alias("_key"), word_count(F.col("text")).alias("size"))
    sizes = stored(keyed.select("doc_id", F.col("_key").alias("key"), "size"), "document-sizes")
    counts = stored(sizes.groupBy("key", "size").count(), "source-sizes")
    state = balanced(counts, source_targets(counts, list(weights), total, most), most)

    def drawn(key: str) -> Column:
        luck = (F.pmod(F.xxhash64("doc_id", key, "size"), F.lit(1 << 30)) + 0.5) / (1 << 30)
        return F.least(F.lit(most), F.floor(rate(F.col("size"), most) + luck)).cast("int")

    rated = stored(sizes.join(small(state), "key").select("doc_id", "key", "size", "target", drawn("key").alias("copies")), "copies")
    changes = None
    for _ in range(repairs):
        now = rated if changes is None else rated.join(small(changes.select("doc_id", "key", "size", "change")), ["doc_id", "key", "size"], "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")
        gaps = now.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        way = F.signum("gap").cast("int")
        able = (F.col("copies") + way).between(0, most) & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("gap")) & F.col("doc_id").isNotNull()
        best = now.join(small(stored(gaps, "gaps")), "key").filter(able).groupBy("key").agg(F.min(F.struct(F.abs(F.abs("gap") - F.col("size")).alias("off"), "doc_id", "size", way.alias("change"))).alias("best"))
        found = best.select("best.doc_id", "key", "best.size", "best.change")
        changes = found if changes is None else changes.union(found)
        changes = stored(changes.groupBy("doc_id", "key", "size").agg(F.sum("change").cast("int").alias("change")), "changes")
    if changes is None:
        changes = rated.select("doc_id", "key", "size", F.lit(0).alias("change")).limit(0)
    per_source = small(state.select(F.col("key").alias("_key"), "source_size", "target", "mean", "full", "tilt"))
    changed = small(changes.select(F.col("doc_id").alias("_id"), F.col("key").alias("_of"), F.col("size").alias("_size"), "change"))
    out = keyed.join(per_source, "_key").withColumn("copies", drawn("_key"))
    out = out.join(changed, (F.col("doc_id") == F.col("_id")) & (F.col("_key") == F.col("_of")) & (F.col("size") == F.col("_size")), "left")
    return out.select(*kept, "size", "source_size", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every document as often as it has copies."""
    return mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(columns)
