"""Token files: one array of ids, with Elias-Fano encoded document boundaries.

A file holds the ids of its documents one after another, then the documents' numbers and their ends in the array, both
as Elias-Fano sequences, then a footer of fixed size. Select structures give any document's range without a table of
64-bit offsets. Files are written in ascending order of doc_id; an index table names them in that order.
"""

from __future__ import annotations

import struct
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.storage import bound_batches, located
from tagsmith.llm.tokens import encoder

MAGIC = b"TKEF0001"
#: Bytes of an id, documents without a number, ids, bytes of the numbers' sequence and of the ends' sequence, magic.
FOOTER = "<QQQQQ8s"


class EliasFano:
    """A non-decreasing sequence of integers in about 2 + log2(range / count) bits each."""

    HEAD = struct.Struct("<QqQQ")
    #: Every so many values, the position of one is kept for select().
    STEP = 256

    def __init__(self, data: bytes):
        self.count, self.least, self.low_bits, size = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        self.marks = np.frombuffer(data, "<u8", -(-self.count // self.STEP), at)
        at += self.marks.nbytes
        self.high = np.frombuffer(data, np.uint8, size, at)
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at + size)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        count, least = len(values), int(values[0]) if len(values) else 0
        offsets = (values - least).astype(np.uint64)
        low_bits = max(0, (int(offsets[-1]) // count).bit_length() - 1) if count else 0
        ones = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        low = (offsets[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high, low = np.packbits(high, bitorder="little"), np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
        return cls.HEAD.pack(count, least, low_bits, len(high)) + ones[:: cls.STEP].astype("<u8").tobytes() + high.tobytes() + low.tobytes()

    def select(self, i: int) -> int:
        """The value number `i`, read from a few bytes around it."""
        mark, rest = int(self.marks[i // self.STEP]), i % self.STEP
        first = mark // 8
        position, seen, byte = mark, -1, first
        while seen < rest:
            bits = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little")) + byte * 8
            bits = bits[bits >= mark]
            if seen + len(bits) >= rest:
                position = int(bits[rest - seen - 1])
            seen += len(bits)
            byte += 64
        start = i * self.low_bits
        window = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return self.least + ((position - i) << self.low_bits | window >> start % 8 & (1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        low = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits).astype(np.int64)
        return self.least + (high << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int = 0, file_ids: int = 1 << 26) -> None:
    """Encode all texts and write their ids under `folder`, in ascending order of doc_id.

    A null text is an empty one: its document is `end_id` alone. Rows without doc_id come first; repeated ids keep a
    row each; an empty table gives an index without files. A file ends after `file_ids` ids, at a document's end. A
    task that is repeated writes new files, and the index names only those of the attempt that counted.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # The text's hash spreads and orders rows of one id.
    key = ["doc_id", F.xxhash64("text")]

    def write(batches):
        tokens, part = encoder(tokenizer_json), TaskContext.get().partitionId()
        store, root = located(folder)
        store.create_dir(root, recursive=True)
        end, out, number = np.array([end_id], tokens.dtype).tobytes(), None, 0

        def close():
            numbers, ends = EliasFano.encode([x for x in names if x is not None]), EliasFano.encode(np.cumsum(lengths))
            out.write(numbers + ends + struct.pack(FOOTER, tokens.dtype.itemsize, names.count(None), sum(lengths), len(numbers), len(ends), MAGIC))
            out.close()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": file, "documents": len(names), "ids": sum(lengths)}])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1))):
                if out is None:
                    file, names, lengths, held = f"ids-{part:06}-{number:04}-{uuid.uuid4().hex}.tokens", [], [], 0
                    out = store.open_output_stream(f"{root}/{file}", buffer_size=1 << 20)
                out.write(ids + end)
                names.append(doc_id)
                lengths.append(len(ids) // tokens.dtype.itemsize + 1)
                held += lengths[-1]
                if held >= file_ids:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    rows = texts.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(write, "part long, number long, file string, documents long, ids long")
    rows.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before), n_tokens and ids (unsigned 32-bit)."""
    # One row for each file.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{folder}/index").select("file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("base"))
    files = index.repartition(max(1, index.count()), "file")

    def read(batches):
        store, root = located(folder)
        for batch in batches:
            for file, base in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{root}/{file}") as f:
                    size = f.size()
                    end = size - struct.calcsize(FOOTER)
                    width, unnamed, _, n, m, magic = struct.unpack(FOOTER, f.read_at(size - end, end))
                    if magic != MAGIC:
                        raise ValueError(f"not a token file: {file}")
                    tail = f.read_at(n + m, end - n - m)
                    names = [None] * unnamed + EliasFano(tail[:n]).values().tolist()
                    ends = np.concatenate([[0], EliasFano(tail[n:]).values()])
                    for i in range(0, len(names), 500):
                        cuts = ends[i : i + 501]
                        ids = np.frombuffer(f.read_at(int(cuts[-1] - cuts[0]) * width, int(cuts[0]) * width), f"<u{width}")
                        parts = [x.astype("<u4").tobytes() for x in np.split(ids, cuts[1:-1] - cuts[0])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names[i : i + 500], pa.int64()), pa.array(base + cuts[:-1]), pa.array(np.diff(cuts)), pa.array(parts, pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
