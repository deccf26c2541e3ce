"""Web archives (WARC 1.1) as a Spark data source, and archiving of pages with revisit records."""

from __future__ import annotations

import gzip
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from tagsmith.llm.storage import located

SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_bytes long, payload binary"
#: Columns that a record's own header holds, by header name.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Each write leaves a list of its archives; a name after a minus is that of an archive it replaces.
MANIFEST = re.compile(r"_files.*\.json")
WRITTEN = re.compile(r"part-[0-9a-f]{32}\.warc(\.gz)?")


def archives(store: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    """Archives under a folder: those that any finished write lists, and those from elsewhere.

    Archives of unfinished writes are left out, unless the folder has no list at all, as a copy may lack it.
    """
    found = store.get_file_info(fs.FileSelector(root, recursive=True))
    lists, listed = [x.path for x in found if MANIFEST.fullmatch(x.base_name)], set()
    for path in lists:
        with store.open_input_stream(path) as f:
            listed.update(json.loads(f.read()))
    return [x for x in found if x.base_name.endswith((".warc", ".warc.gz")) and f"-{x.base_name}" not in listed
            and (x.base_name in listed or not lists or not WRITTEN.fullmatch(x.base_name))]


def header_lines(stream) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]

    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads headers first; a record that the filters refuse, or whose payload isn't asked for, is skipped unread."""

    #: Small archives share a task up to this size.
    TASK_BYTES = 128 << 20

    def __init__(self, folder: str, schema: StructType):
        self.folder, self.columns, self.tests = folder, schema.names, []

    def pushFilters(self, filters):
        for f in filters:
            if len(getattr(f, "attribute", ())) == 1 and f.attribute[0] in HEADERS and isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append(f)
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        for f in self.tests:
            value = row[f.attribute[0]]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> list[Files]:
        store, root = located(self.folder)
        parts, room = [], 0
        for x in sorted(archives(store, root), key=lambda x: x.path):
            if not parts or x.size > room:
                parts.append([])
                room = self.TASK_BYTES
            parts[-1].append(x.path)
            room -= x.size
        return [Files(p) for p in parts] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = located(self.folder)
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in self.columns])
        for path in partition.paths:
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                rows, held = [], 0
                for row in self.records(stream):
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) >= 2000 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines after a record
            head = header_lines(stream)
            left = int(head.get("content-length", 0))
            row = {c: head.get(name.lower()) for c, name in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            if self.wanted(row):
                payload_bytes = left
                if head.get("content-type", "").startswith("application/http"):
                    at, status = 0, stream.readline()
                    lines = [status]
                    while lines[-1] not in (b"\r\n", b"\n", b""):
                        lines.append(stream.readline())
                    at = sum(map(len, lines))
                    left -= at
                    sizes = [x.split(b":")[1] for x in lines if x.lower().startswith(b"content-length:")]
                    payload_bytes = int(sizes[0]) if sizes else left
                row["payload_bytes"] = payload_bytes
                if "payload" in self.columns and row["record_type"] != "revisit":
                    row["payload"], left = stream.read(left), 0
                yield {c: row.get(c) for c in self.columns}
            while left > 0:
                left -= len(stream.read(min(left, 1 << 20))) or left


class WarcWriter(DataSourceArrowWriter):
    """Writes an archive for each task; a manifest of each write names the archives of the attempts that counted."""

    def __init__(self, folder: str, compress: bool, overwrite: bool):
        self.folder, self.compress = folder, compress
        self.replaced = []
        if overwrite:
            store, root = located(folder)
            store.create_dir(root, recursive=True)
            self.replaced = [f"-{x.base_name}" for x in archives(store, root)]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = located(self.folder)
        store.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc" + ".gz" * self.compress
        with store.open_output_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    record = self.record(row)
                    out.write(gzip.compress(record, 1) if self.compress else record)
        message = WriterCommitMessage()
        message.name = name
        return message

    @staticmethod
    def record(row: dict) -> bytes:
        payload = row["payload"] or b""
        revisit = row["record_type"] == "revisit"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        block = http + (b"" if revisit else payload)
        head = []
        for column, name in HEADERS.items():
            if (value := row[column]) is not None:
                value = value.replace("\r", "%0D").replace("\n", "%0A")
                head.append(f"{name}: <{value}>" if column in ("record_id", "refers_to") else f"{name}: {value}")
        head += [f"WARC-Profile: {SAME_PAYLOAD}"] * revisit + ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"

    def commit(self, messages) -> None:
        store, root = located(self.folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/_files-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m is not None] + self.replaced).encode())

    def abort(self, messages) -> None:
        """Nothing to undo: without a manifest entry, readers don't see an archive."""


class WarcSource(DataSource):
    """`spark.read.format("warc")`; options: path, and for writing compress (true or false)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("compress", "true") == "true", overwrite)


def read_warc(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """Records of the archives under `folder`. Leave `payload` out of `columns` to skip all payloads.

    Conditions on header columns (equality, in, prefix, not null) are tested on a record's headers, before its
    payload is read. A header that a record lacks is null; a folder without archives gives no rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(folder)


def archive(pages: DataFrame, folder: str, *, least_bytes: int = 100) -> None:
    """Write a record per page (page_id, url, html): the first of equal payloads as response, the others as revisits.

    Equal payloads of at least `least_bytes` bytes are stored once, under the smallest page_id; shorter ones always
    are responses. A null html is an empty payload, a null url leaves its header out, a null page_id is never a
    revisit or referred to; rows that repeat a page_id and payload are of the same type. An empty table gives an
    empty archive. Records that the folder already holds stay; revisits refer to pages of the same call alone.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    found = pages.select("page_id", "url", payload.alias("payload")).withColumns({"payload_bytes": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    # Ids and digests alone are grouped; the payloads meet only the list of revisits, by page.
    large = found.filter((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last").drop("last")
    revisits = large.join(first, "digest").filter("page_id > first").distinct()
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = found.join(revisits, ["page_id", "digest"], "left").select(
        urn("page_id").alias("record_id"), F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        urn("first").alias("refers_to"), "payload_bytes", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))
    records.write.format("warc").mode("append").save(folder)
