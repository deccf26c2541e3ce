"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space, or what some engine takes for it.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: A space inside or at the end of a run of white space, where words can't be encoded one by one; or the mark itself.
JOINED = f"{SPACE} ({SPACE}|$)|\\x00"
#: A word that can stand in running text among any others of its kind without a change to its ids.
SOLID = r"^ [^\s\x0b\x1c-\x1f\x{85}\p{Z}]+$"
#: Words whose ids a worker remembers, and the longest of them in characters.
MOST_WORDS, LONGEST = 1 << 18, 64
#: Characters that the tokenizer gets at a time, as it is slower with longer texts, and what a text counts for besides its own.
AT_ONCE, EACH = 1 << 12, 32
#: Bytes of texts that are split into words together.
TOGETHER = 1 << 20
#: What follows what in a text: letters, line ends and tabs, spaces, apostrophes, other ASCII signs, and all else.
LETTER, LINE, BLANK, QUOTE, SIGN, OTHER = range(6)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = SIGN
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[[9, 10, 13]], KINDS[32], KINDS[39] = LINE, BLANK, QUOTE
#: First bytes of two-byte characters that are letters: Latin and Cyrillic.
LEADS = np.zeros(256, bool)
LEADS[[0xC3, 0xC4, 0xC5, 0xD0, 0xD1]] = True
#: Whether a word starts between two kinds; 2: the line end before it is a word, too.
STARTS = np.zeros((6, 6), np.uint8)
STARTS[:, BLANK] = STARTS[LETTER, [LINE, QUOTE, SIGN]] = STARTS[SIGN, LETTER] = 1
STARTS[LINE, LETTER] = 2
#: Words with their ids.
NONE = pa.RecordBatch.from_arrays([pa.array([], pa.string()), pa.array([], pa.large_binary())], ["word", "ids"])


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, cut only where byte-level tokenizers never merge, and how many of them end before each text.

    A sign after a word is one of its own, so that the word is the same with and without it.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    offsets, text = offsets - first, np.frombuffer(data, np.uint8, size, first)
    kinds = KINDS[text]
    leads = LEADS[text[:-1]] & ~((text[:-1] == 0xC3) & ((text[1:] == 0x97) | (text[1:] == 0xB7)))  # not the signs × and ÷
    kinds[:-1][leads] = kinds[1:][leads] = LETTER
    starts = np.ones(size, np.uint8)
    starts[1:] = STARTS.take(kinds[:-1] * len(STARTS) + kinds[1:])
    starts[offsets[offsets < size]] = 1
    starts[np.flatnonzero(starts == 2) - 1] = 1
    starts = np.flatnonzero(starts)
    ends = np.append(starts, size).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), data.slice(first, size)]), np.searchsorted(starts, offsets)


def groups(texts: list[str]) -> Iterator[list[str]]:
    """Successive texts, some at a time, since the tokenizer's results take many times the memory of the ids."""
    ends = np.cumsum([len(x) + EACH for x in texts]) // AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]))


class Encoder:
    """Encodes texts with the `tokenizers` library; special tokens written in a text are ordinary text.

    Byte-level tokenizers never merge across the start of a word, so each distinct word of a batch is encoded once and
    remembered. Other tokenizers, those with added tokens of ordinary text, and texts with long runs of white space are
    encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        rules = json.loads(tokenizer_json)
        split = rules.get("pre_tokenizer") or {}
        plain = not any(rules.get(k) for k in ("normalizer", "truncation", "padding")) and all(x["special"] for x in rules.get("added_tokens", []))
        self.by_word = plain and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        model = rules["model"]
        odd = any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback"))
        self.joins = self.by_word and not odd
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int32)  # bytes of text that an id stands for
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known = self.older = NONE

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, none of them null, as little-endian integers of `dtype`."""
        rows = max(1, len(texts) * TOGETHER // max(1, texts.nbytes))
        return [ids for i in range(0, len(texts), rows) for ids in self.some(texts.slice(i, rows))]

    def some(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts.to_pylist())
        joined = pc.match_substring_regex(texts, JOINED)
        if not pc.any(joined).as_py():
            return self.words(texts)
        one, other = iter(self.whole(texts.filter(joined).to_pylist())), iter(self.words(texts.filter(pc.invert(joined))))
        return [next(one if x else other) for x in joined.to_pylist()]

    def whole(self, texts: list[str]) -> list[bytes]:
        out = []
        for some in groups(texts):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, found)])
            out += self.cut(np.fromiter(chain.from_iterable(found), self.dtype), ends)
        return out

    def cut(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data, ends = ids.tobytes(), (ends * self.dtype.itemsize).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def running(self, words: list[str]) -> list[bytes]:
        """Ids of solid words, encoded as one text and told apart by the bytes that each id stands for."""
        out = []
        for some in groups(words):
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            reached, ends = np.cumsum(self.sizes[ids]), np.cumsum(pc.binary_length(pa.array(some, pa.string())).to_numpy())
            if reached[-1:].tolist() == ends[-1:].tolist():
                out += self.cut(ids, np.append(0, np.searchsorted(reached, ends) + 1))
            else:  # a byte that the vocabulary lacks has no id
                out += self.whole(some)
        return out

    def words(self, texts: pa.Array) -> list[bytes]:
        words, ends = split(texts)
        known, held = len(self.known), len(self.known) + len(self.older)
        # Those remembered are distinct and come first, so each keeps its place and the new ones follow.
        each = pa.concat_arrays([self.known["word"], self.older["word"], words]).dictionary_encode()
        places, new = each.indices.slice(held), each.dictionary.slice(held)
        found = pa.RecordBatch.from_arrays([each.dictionary, pa.concat_arrays([self.known["ids"], self.older["ids"], self.new(new)])], ["word", "ids"])
        _, cuts, data = found["ids"].take(places).buffers()
        cuts = np.frombuffer(cuts, np.int64)[ends].tolist()
        met = np.zeros(len(found), bool)
        met[places.to_numpy()] = True
        met[:known] = True
        self.remember(found, met, held)
        return [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(cuts, cuts[1:])]

    def new(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words."""
        solid = pc.match_substring_regex(words, SOLID).to_numpy(zero_copy_only=False) & self.joins
        found = np.empty(len(words), object)
        for encode, some in ((self.running, solid), (self.whole, ~solid)):
            found[some] = encode(words.filter(pa.array(some)).to_numpy(zero_copy_only=False).tolist())  # several times as fast as to_pylist
        return pa.array(found, pa.large_binary())

    def remember(self, found: pa.RecordBatch, met: np.ndarray, held: int) -> None:
        """Keep the ids of words; each time half of the room is full, those not met since the last time are forgotten."""
        short = pc.less_equal(pc.binary_length(found["word"]), LONGEST).to_numpy(zero_copy_only=False)
        self.older = found.slice(0, held).filter(pa.array(~met[:held]))
        self.known = found.filter(pa.array(met & short))
        if len(self.known) > MOST_WORDS // 2:
            self.known, self.older = NONE, self.known.slice(len(self.known) - MOST_WORDS // 2)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker, whose memory of words serves all its tasks."""
    return Encoder(tokenizer_json)
