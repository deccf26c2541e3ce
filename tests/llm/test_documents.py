"""Operators on texts against brute-force versions and exact round trips. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagsmith.llm import fingerprints, jaccard_join, licences, mixing, packing, quality, token_files
from tagsmith.llm.storage import new_folder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, offset string, part int"


def odd_documents(spark):
    """Copies, edited copies, a shared passage, a very long text, null and empty ones; names that operators use."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base, passage = pick.choices(words, k=120), pick.choices(words, k=60)
    texts = [" ".join(base)] * 4
    for _ in range(12):
        edited = list(base)
        for _ in range(pick.randint(1, 6)):
            edited[pick.randrange(120)] = pick.choice(words)
        texts.append(" ".join(edited))
    texts += [" ".join(pick.choices(words, k=pick.randint(5, 90)) + passage) for _ in range(10)]
    texts += [" ".join(pick.choices(words, k=30_000)), None, None, "", " \n\t", "one", "ONE", "two words", "é ü 漢字 <|endoftext|>  x\n", "one two three four"]
    return spark.createDataFrame([(i * 3 - 9, t, [None, "b", "a", "hot", "hot"][i % 5], "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_packed_pieces_hold_every_id_once(docs, ids):
    pieces = packing.pack(docs, TOKENIZER, length=64, end_id=1).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(found[p.doc_id]) == p.start
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == {k: v + [1] for k, v in ids.items()}
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or number == max(sequences)


def test_token_files_return_what_was_written(spark, docs, ids):
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, TOKENIZER, end_id=0, file_ids=500)
    rows, at = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id), 0
    assert [r.doc_id for r in rows] == sorted(ids)
    for r in rows:
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids[r.doc_id]) + 1, ids[r.doc_id] + [0])
        at += r.n_tokens


def test_elias_fano_selects_every_value():
    for count, most in ((0, 1), (1, 5), (700, 3), (900, 10**12)):
        values = np.sort(np.random.default_rng(count).integers(-most, most, count))
        sequence = token_files.EliasFano(token_files.EliasFano.encode(values))
        assert sequence.values().tolist() == values.tolist()
        assert [sequence.select(i) for i in range(count)] == values.tolist()


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, words, percent):
    rows = docs.collect()
    sets, root = {}, {}
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id], root[r.doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set(), r.doc_id
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    found = jaccard_join.near_duplicates(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {a: (len(sets[a]), root[a]) for a in sets}
    assert len(set(root.values())) < len(root)


def test_parities_bound_the_difference_of_two_sets(spark):
    draw, rows = np.random.default_rng(3), []
    for n in (1, 2, 63, 64, 65, 130, 1000, 5000):
        for kept, new in ((n, 0), (n, n // 8 + 1), (n - n // 20, n // 20), (0, n), (n, 3 * n)):
            a = np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64))
            b = np.union1d(a[:kept], draw.integers(0, 1 << 63, new).astype(np.uint64))
            rows.append((len(np.setxor1d(a, b)), kept == 0, jaccard_join.parity(a).tolist(), jaccard_join.parity(b).tolist()))
    found = spark.createDataFrame(rows, "differ int, disjoint boolean, a array<long>, b array<long>").withColumn("bound", jaccard_join.unlike("a", "b")).collect()
    assert all(0 <= r.bound <= r.differ for r in found)
    # Large sets of one size without a common shingle are far apart by this bound, too.
    assert all(r.bound > 0.2 * r.differ for r in found if r.disjoint and r.differ >= 2000)


def test_rows_without_an_id_link_with_nothing(docs):
    texts = docs.filter("doc_id in (0, 3, 6)").selectExpr("if(doc_id = 3, doc_id, null) as doc_id", "text")
    found = jaccard_join.near_duplicates(texts).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(3, 3): 1, (None, None): 2}
    assert jaccard_join.without_near_duplicates(texts).count() == 3


def test_one_document_of_each_group_stays(docs):
    again = docs.union(docs.filter("doc_id = -9"))
    kept = jaccard_join.without_near_duplicates(again)
    assert kept.columns == docs.columns
    firsts = {r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert Counter(r.doc_id for r in kept.collect()) == Counter(firsts)


def test_winnowing_picks_the_rightmost_least_hash():
    text, k, window = "abracadabra abracadabra", 3, 5
    hashes = fingerprints.gram_hashes(np.array([ord(c) for c in text], np.uint32), k)
    assert len(set(hashes.tolist())) == len({text[i : i + k] for i in range(len(text) - k + 1)})
    expected = {max(range(i, i + window), key=lambda j: (-int(hashes[j]), j)) for i in range(len(hashes) - window + 1)}
    assert set(fingerprints.winnow(text, k, window)["position"].tolist()) == expected
    assert [len(fingerprints.winnow(t, k, window)) for t in ("", "a", "abc")] == [0, 1, 1]


def test_mix_meets_targets_in_whole_copies(docs):
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    assert all(r.size == len((r.text or "").encode().split()) for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mixing.mix(docs).collect(), key=lambda r: r.doc_id)
    again = mixing.repeated(mixed, docs.columns)
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in rows)


def test_mix_comes_near_targets_with_many_documents(spark):
    rows = [(i, "w " * (i % 37 + 1), "abc"[i % 7 % 3]) for i in range(600)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_quality_model_tells_held_out_texts(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 9)))
    good = lambda: " ".join(word() for _ in range(40)).capitalize() + "."
    bad = lambda: " ".join(f"{word().upper()}!!" for _ in range(40))
    rows = [(good(), 1) for _ in range(150)] + [(bad(), 0) for _ in range(40)] + [(None, None), ("", 1)]
    model = quality.train_quality(spark.createDataFrame(rows, "text string, quality int"))
    tests = spark.createDataFrame([(good(), 1) for _ in range(50)] + [(bad(), 0) for _ in range(50)] + [(None, 2), ("", 2)], "text string, label int")
    scores = tests.select("label", quality.quality_score(tests.text, model).alias("score")).collect()
    assert min(r.score for r in scores if r.label == 1) > max(r.score for r in scores if r.label == 0)
    assert len({r.score for r in scores if r.label == 2}) == 1


def test_licences_are_found_and_ordinary_text_is_left_alone(spark):
    pick = random.Random(3)
    prose = lambda: " ".join(pick.choices("the of and to in is it that was for this with any use terms under".split(), k=40))
    rows = [(i, "\n".join([prose(), prose()])) for i in range(60)]
    rows += [(100, prose() + "\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0.\n" + prose()), (102, None), (103, ""),
             (104, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100, 1, "mit"), (101, 0, "cc-by-nc"), (104, 0, "gpl")}


def test_short_notices_are_found_however_often_they_repeat(spark):
    pick = random.Random(4)
    prose = lambda: " ".join(pick.choices("the of and to in is it that was for this with any use terms under all rights version".split(), k=40))
    expected = {"All rights reserved.": "unknown", "Licensed under the ISC License.": "unknown", "Released under the Example Licence.": "unknown", "SPDX-License-Identifier: Zlib": "unknown",
                "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache", "Released under the MIT License.": "mit"}
    rows = [(i, prose() + "\n" + notice) for i, notice in enumerate([*expected] * 15)] + [(1000 + i, prose()) for i in range(60)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 1, family) for i, family in enumerate([*expected.values()] * 15)]


WRAPPED = {
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met: Redistributions of source code must retain the above copyright notice.""",
}


def test_wrapped_notices_are_one_finding_each(spark):
    pick = random.Random(6)
    prose = lambda: "\n".join(" ".join(pick.choices("the of and to in is it that was for this with any use terms under".split(), k=12)) for _ in range(5))
    rows = [(i, prose()) for i in range(60)] + [(100 + i, f"{prose()}\n{text}\n{prose()}") for i, text in enumerate(WRAPPED.values())]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(100 + i, family) for i, family in enumerate(WRAPPED)]
    assert all(4 < r.paragraph + 2 and r.last_paragraph > r.paragraph for r in found)


def test_labels_are_drawn_from_those_that_documents_have(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(300)], "doc_id long, text string")
    labels = spark.range(0, 100_000, 10).selectExpr("id as doc_id", "1 as quality")
    assert quality.labelled_sample(docs, labels, most_rows=50).count() == 30
    assert 5 <= quality.labelled_sample(docs, labels, most_rows=15).count() <= 25


def test_a_mix_that_misses_its_targets_is_an_error(docs):
    sizes = docs.limit(0).selectExpr("source as key", "part as size", "doc_id as count")
    sizes = docs.sparkSession.createDataFrame([("a", 3, 10), ("a", 50, 4)], sizes.schema)
    targets = docs.sparkSession.createDataFrame([("a", 230.0, 14, 400.0)], "key string, source_size double, documents long, target double")
    with pytest.raises(ArithmeticError, match="off its target"):
        mixing.balanced(sizes, targets, 2, steps=1)


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    assert packing.pack(none, TOKENIZER).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert mixing.mix(none).count() == 0


def test_ids_by_word_equal_ids_of_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from tagsmith.llm.tokens import encoder

    with open(TOKENIZER, encoding="utf-8") as f:
        rules = f.read()
    tokenizer, pick = Tokenizer.from_str(rules), random.Random(8)
    tokenizer.encode_special_tokens = True
    signs = [*"   \n\t\r\x0b\x1c\x1f\x85\xa0  　​\0aBé漢7!", "'s", "<|endoftext|>", "word"]
    texts = ["", " ", "  ", "a ", "a  b"] + ["".join(pick.choices(signs, k=pick.randint(1, 12))) for _ in range(20_000)]
    found = encoder(rules).encode(pa.array(texts))
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, encoder(rules).dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoding_many_words_keeps_few_in_memory(monkeypatch):
    import pyarrow as pa

    from tagsmith.llm import tokens

    monkeypatch.setattr(tokens, "MOST_WORDS", 800)
    monkeypatch.setattr(tokens, "AT_ONCE", 4000, raising=False)
    monkeypatch.setattr(tokens, "TOGETHER", 20_000, raising=False)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    library, given = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.append(sum(map(len, texts)))
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    # Made-up words, nearly all of them different.
    texts = [" ".join(f"w{i * k % 9973}é,\n"[: 4 + k % 5] for k in range(100)) for i in range(200)]
    found = encoder.encode(pa.array(texts))
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in found] == [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert len(encoder.known) + len(encoder.older) <= 800
    assert max(given) <= 4100


def test_words_are_encoded_once_whatever_sign_follows():
    import pyarrow as pa

    from tagsmith.llm import tokens

    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    library, given = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.append(sum(map(len, texts)))
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    # Made-up words of Latin and Cyrillic letters, each with many signs after it.
    words = [f"{a}{b}{c}" for a in ("ver", "élé", "жит") for b in ("ment", "ß", "ия") for c in ("able", "é", "ый")]
    signs = ["", *",.;:!?)", "\n", ".\n", "'s", ",\t", "...", "?!", '."']
    texts = [" ".join(f"so {word}{sign}" for word in words) for sign in signs]
    found = encoder.encode(pa.array(texts))
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in found] == [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert sum(given) < 2 * sum(map(len, words))


def test_words_end_where_the_tokenizer_ends_them():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from tagsmith.llm.tokens import encoder

    with open(TOKENIZER, encoding="utf-8") as f:
        rules = f.read()
    tokenizer, pick = Tokenizer.from_str(rules), random.Random(3)
    # Made-up texts of signs, line ends and letters in any order.
    parts = [*"  \n\n\t\r\x0b\x1c\xa0\0aBslé×÷ßя҂ſ漢7²'’.,(-", "'s", "'ll", "re", "word", "\u0301"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(20_000)]
    for kind in (pa.string(), pa.large_string()):
        found = encoder(rules).encode(pa.array(["before", *texts], kind).slice(1))
        for text, ids in zip(texts, found, strict=True):
            assert np.frombuffer(ids, encoder(rules).dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
