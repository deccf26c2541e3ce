"""Packing documents into training sequences of one length: concatenate and cut."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsmith.llm.storage import bound_batches, stored
from tagsmith.llm.tokens import encoder


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's ids with `end_id`, the part that it is in, and the ids before it in that part.

    A null text is an empty one. Written once, so that both passes over the ids see the same parts.
    """
    bound_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches):
        tokens, part, before = encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], tokens.dtype).tobytes()
        for batch in batches:
            ids = [x + end for x in tokens.encode(batch.column(1))]
            counts = np.fromiter((len(x) // tokens.dtype.itemsize for x in ids), np.int64, len(ids))
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            width = pa.array(np.full(len(ids), tokens.dtype.itemsize, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(counts), width, pa.array(ids, pa.binary())],
                ["doc_id", "part", "part_start", "doc_tokens", "width", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return stored(texts.mapInArrow(encode, f"doc_id {kind}, part int, part_start long, doc_tokens long, width int, ids binary"), "tokens")


def pack(docs: DataFrame, tokenizer_file: str, *, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the chain of all documents into sequences of `length` ids and return the pieces.

    The first pass sums the ids of each part; prefix sums over the parts then tell every document its place in the
    whole chain. The second pass cuts at the multiples of `length`, so a document that crosses one gives a piece to
    either side. Only the last sequence has room left.

    Returns a row per piece: doc_id, start (its document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset in the sequence. A null or empty text is a document of its end id alone;
    repeated rows are documents of their own; an empty table gives no pieces; other columns are left out.
    """
    tokens = tokenized(docs, tokenizer_file, end_id)
    parts = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row for each task of the first pass.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("at"), "width", "ids")

    def cut(batches):
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows = []
            for i, (at, width, raw) in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)))):
                ids = np.frombuffer(raw, f"<u{width}")
                edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                rows += [(i, a, b - a, ids[a:b].astype("<u4").tobytes(), len(ids), (at + a) // length, (at + a) % length) for a, b in zip(edges, edges[1:])]
            index, *columns = zip(*rows)
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(index)), *map(pa.array, columns, types)], names)

    fields = [docs.schema["doc_id"], *(T.StructField(k, t) for k, t in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())))]
    return placed.mapInArrow(cut, T.StructType(fields))
