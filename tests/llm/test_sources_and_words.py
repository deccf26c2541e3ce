"""Source divergence, spelling variants and MinHash groups against brute-force versions. All texts are made up."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagsmith.llm import divergence, minhash, spelling
from tests.llm.test_documents import odd_documents

SCHEMA = "doc_id long, text string, lang string, source string, count long, docs long"


def expected_divergence(rows, least_docs, top):
    """The rules of `divergence` over plain (lang, source, text) tuples."""
    counts, held, out = defaultdict(Counter), defaultdict(Counter), {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        own = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        prices = {}
        for s, c in own.items():
            total = sum(c.values()) + 5 * len(kept)
            prices[s] = {t: 1 + 10**9 * (n + 5) // total for t, n in c.items()}
        for s in own.keys() - {None}:
            pairs = [(other, sum(abs(prices[s][t] - prices[other][t]) for t in kept)) for other in own.keys() - {None, s}]
            above = [(t, prices[s][t] - prices[None][t]) for t in kept if own[s][t] and prices[s][t] > prices[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", above, top)):
                for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most], 1):
                    out[lang, s, part, item] = (value, rank)
    return out


def test_divergence_equals_a_plain_count(spark):
    pick = random.Random(1)
    words = ["The", "of", "été", "漢字", "x1y", "don't"] + [f"{a}{b}" for a in "abcdefgh" for b in "stuvw"]
    rows = [(pick.choice(["en", "EN", None]), pick.choice(["hot", "hot", "hot", "a", "b", None]), " ".join(pick.choices(words, weights=range(1, 47), k=pick.randint(0, 60)))) for _ in range(400)]
    rows += [("zz", "a", None), ("zz", "b", ""), ("one", "only", "word"), ("en", "hot", "of " * 20_000), ("en", "new", "12 34")] + [("fr", "a", "été de")] * 9
    docs = spark.createDataFrame([(i, t, lang, source, 1, 2) for i, (lang, source, t) in enumerate(rows)], SCHEMA)
    for least_docs, top in ((9, 5), (30, 50)):
        found = divergence.divergence(docs, least_docs=least_docs, top=top).collect()
        assert {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in found} == expected_divergence(rows, least_docs, top)
        assert len({(r.lang, r.source, r.part, r["item"]) for r in found}) == len(found)
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_joint_tables_price_every_pair_of_columns():
    counts = np.random.default_rng(3).integers(0, 6, (300, 4))
    levels, numbers = zip(*(np.unique(c, return_inverse=True) for c in counts.T))
    prices = [level * (i + 2) + i for i, level in enumerate(levels)]
    found = divergence.joint_prices(np.stack(numbers, axis=1), prices)
    for a, b in itertools.combinations(range(4), 2):
        assert found[a, b] == np.abs((counts[:, a] * (a + 2) + a) - (counts[:, b] * (b + 2) + b)).sum()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [256, 3])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    pick = random.Random(tile)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(300)} | {"z" * 5000, "z" * 5001, "z" * 4999 + "y"}
    counts = {w: 10 ** pick.randint(0, 5) for w in words}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    forms = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in words}
    forms = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in forms.items()}

    def root(w):
        return w if forms[w] is None else root(forms[w])

    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("", 7, "x")], "word string, n long, near string")
    found = spelling.variants(table).collect()
    assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in found} == {w: (n, forms[w], counts.get(forms[w]), len(near[w]), root(w)) for w, n in counts.items()}
    assert len(found) == len(words) and any(forms[f] for f in forms.values() if f)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Été ÉTÉ été", "a-b A_b 1a漢b x×y İ ſ", "long " * 50_000]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected
    assert {r.word for r in spelling.word_counts(docs, min_length=3).collect()} == {w for w in expected if len(w) >= 3}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_minhash_groups_equal_all_pairs(spark, words, percent):
    docs = odd_documents(spark)
    docs = docs.union(docs.filter("doc_id = -9").selectExpr("cast(null as long)", "text", "source", "offset", "part"))
    sets, root = {}, {}
    for r in docs.filter("doc_id is not null").collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id], root[r.doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set(), r.doc_id
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = minhash.minhash_groups(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {a: (len(sets[a]), root[a], root[a] == a) for a in sets}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert minhash.minhash_groups(docs.limit(0)).count() == 0


def test_minima_agree_as_often_as_sets_overlap():
    pick = np.random.default_rng(4)
    pool = pick.integers(0, 1 << 63, 3000, np.uint64)
    a, b = minhash.minima([pool[:2000], pool[1000:]], 2000)
    assert (a == b).mean() == pytest.approx(1 / 3, abs=0.05)
