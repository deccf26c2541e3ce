"""Words that differ by one letter, and the common form that each rare spelling stands for.

Two words are one edit apart just if their common beginning and common end together cover all of the longer word but
one letter. Words are dealt into tiles that already share most of their letters, in one of three places; a tile pair's
words are compared as dense matrices of code points, filled up to one width.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.storage import bound_batches, stored

#: Basic and Latin-1 letters stay, with A-Z in lower case; all other characters part words.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 32 for b in range(256))
#: Distinct words that a task counts before it passes them on.
MOST_WORDS = 400_000
#: Places where most letters of a pair may agree, and the most words of a tile.
PLACES, TILE = 3, 256
#: Letters compared at once.
CHUNK = 1 << 22


def word_counts(docs: DataFrame, *, min_length: int = 1) -> DataFrame:
    """Occurrences `n` of each word in the column text: runs of A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case.

    Words of fewer than `min_length` letters are left out. Null and empty texts have no words; other columns are
    ignored.
    """
    bound_batches(docs.sparkSession)

    def read(batches):
        found: Counter = Counter()

        def rows():
            words = [w for w in found if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                # Characters outside Latin-1 become question marks, which part words too.
                found.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(found) > MOST_WORDS:
                yield rows()
                found.clear()
        yield rows()

    return docs.select("text").mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def places(word: Column) -> Column:
    """Where and with what letters `word` may agree with words one edit away.

    With m letters in the longer word, a pair shares p letters at the start and at least m - 1 - p at the end. Each
    third of the possible p is a place of its own (form 3 m + third), with the letters that all its pairs share.
    """
    length, found = F.char_length(word), []
    for longer in (length, length + 1):
        starts = [F.ceil((longer - 1) * t / F.lit(PLACES)).cast("int") for t in range(PLACES)]
        for t in range(PLACES):
            end = longer - starts[t + 1] if t + 1 < PLACES else F.lit(0)
            letters = F.concat(F.substring(word, F.lit(1), starts[t]), F.lit(" "), F.substring(word, length - end + 1, end))
            found.append(F.struct((longer * PLACES + t).alias("form"), F.xxhash64(letters).alias("letters")))
    return F.array(*found)


def tile_pairs(words: DataFrame) -> DataFrame:
    """Pairs of tiles (form, same, a, b) that hold every two words one edit apart; a and b are lists of (word, n).

    Words that share their letters in a place are one tile, or several if there are many.
    """
    placed = words.select("word", "n", F.inline(places(F.col("word"))))
    key = ["form", "letters"]
    large = stored(placed.groupBy(*key).count().filter(F.col("count") > TILE).select(*key, F.ceil(F.col("count") / TILE).alias("tiles")), "large-places")
    dealt = placed.join(large, key, "left").withColumn("tile", F.when(F.col("tiles").isNotNull(), F.pmod(F.xxhash64("word"), F.col("tiles"))))
    tiles = stored(dealt.groupBy(*key, "tile").agg(F.collect_list(F.struct("word", "n")).alias("a")), "word-tiles")
    alone = tiles.filter("tile is null and size(a) > 1").select("form", F.lit(True).alias("same"), "a", F.col("a").alias("b"))
    left = tiles.filter("tile is not null")
    right = left.select(*key, F.col("tile").alias("other"), F.col("a").alias("b"))
    split = left.join(right, key).filter("tile <= other").select("form", (F.col("tile") == F.col("other")).alias("same"), "a", "b")
    return alone.unionByName(split)


def matrices(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `width` code points for each word, filled up with zeros: read forwards and backwards."""
    rows = lambda texts: np.array(texts, f"U{width}").view(np.uint32).reshape(-1, width)
    return rows(words), rows([w[::-1] for w in words])


def agreeing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Equal code points at the start of each two rows."""
    differ = x != y
    return np.where(differ.any(axis=1), differ.argmax(axis=1), x.shape[1])


def edits(form: int, words: list[str], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) of `words` are one edit apart and belong to `form`."""
    longer, third = divmod(form, PLACES)
    lengths = np.array([len(w) for w in words])
    starts, ends = matrices(words, longer)
    found = np.maximum(lengths[i], lengths[j]) == longer
    step = max(1, CHUNK // longer)
    for k in range(0, len(i), step):
        at = k + np.flatnonzero(found[k : k + step])
        shared = agreeing(starts[i[at]], starts[j[at]])
        own = sum((shared >= -((1 - longer) * t // PLACES)).astype(int) for t in range(1, PLACES)) == third
        found[at[~own]] = False
        at, shared = at[own], shared[own]
        found[at] = shared + agreeing(ends[i[at]], ends[j[at]]) >= longer - 1
    return found


def near_words(words: DataFrame) -> DataFrame:
    """Each two distinct words of `words` (word, n) that are one edit apart, once from either side: word, near, n of near."""

    def compare(batches):
        for batch in batches:
            forms, same = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            a, b = batch.column(2), batch.column(3)
            first, second = a.offsets.to_numpy().astype(np.int64), b.offsets.to_numpy().astype(np.int64)
            cut = len(a.values)
            text = pa.concat_arrays([a.values.field(0), b.values.field(0)])
            times = pa.concat_arrays([a.values.field(1), b.values.field(1)])
            # Tile pairs of one form are compared together, at most CHUNK word pairs at once.
            x, y = np.diff(first), np.diff(second)
            order = np.argsort(forms, kind="stable")
            sums = np.cumsum((x * y)[order])
            breaks = np.flatnonzero(np.diff(forms[order]) | np.diff(sums // CHUNK)) + 1
            for tiles in np.split(order, breaks):
                tile = np.repeat(tiles, (x * y)[tiles])
                at = np.arange(len(tile)) - np.repeat(np.cumsum((x * y)[tiles]) - (x * y)[tiles], (x * y)[tiles])
                i, j = first[tile] + at // y[tile], second[tile] + at % y[tile]
                once = ~same[tile] | (at // y[tile] < at % y[tile])
                used, places = np.unique(np.concatenate([i[once], j[once] + cut]), return_inverse=True)
                i, j = np.split(places, 2)
                own = text.take(pa.array(used))
                found = edits(int(forms[tiles[0]]), own.to_pylist(), i, j)
                one, other = pa.array(np.concatenate([i[found], j[found]])), pa.array(np.concatenate([j[found], i[found]]))
                yield pa.RecordBatch.from_arrays([own.take(one), own.take(other), times.take(pa.array(used)).take(other)], ["word", "near", "n"])

    return tile_pairs(words).mapInArrow(compare, "word string, near string, n long")


def variants(words: DataFrame, *, times: int = 10) -> DataFrame:
    """The common form of each word in `words` (word, n): its most frequent word one edit away, if `times` as frequent.

    Returns word, n, form and form_n (null if there is none), n_near (words one edit away) and root: where following
    forms ends, which is the word itself if it has no form. Ties go to the first form in code-point order. Rows that
    repeat a word are added up; null and empty words drop, and a null n counts as 0; an empty table gives no rows;
    other columns are ignored. Words hold no U+0000.
    """
    bound_batches(words.sparkSession)
    col = F.col
    words = stored(words.filter("word != ''").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")), "words")
    # The least of (-n, word) is the most frequent, then the first.
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-col("n")).alias("less"), "near")).alias("best"))
    common = -col("best.less") >= times * col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.when(common, col("best.near")).alias("form"), F.when(common, -col("best.less")).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near")), "forms")
    # Each form is `times` as frequent as its word, so chains are short; every step doubles the distance followed.
    roots = found.filter("form is not null").select("word", col("form").alias("root"))
    while True:
        further = roots.select(col("word").alias("root"), col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
