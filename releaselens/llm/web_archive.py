"""Web pages as WARC archives with a two-level capture index.

An archive folder holds

- `records/*.warc.gz`: a gzip member per page.  Of pages with equal payloads only that with the largest id
  carries the payload, as a `response`; the others are `revisit` records that refer to it.
- `index/*.cdx`: captures sorted by reversed host and path (`org,example,www)/path`), in gzip blocks of
  BLOCK lines each, and `index/*.dir`: the first key, place and size of every block
- `parts`: a table of the index parts and their first keys, a row per partition

To find a page, the part, then the block, then the line are searched by bisection; only one block and the
record itself are read.  Reading everything back goes through the index too, in file order.

A null page is an empty payload, a null url an empty key.  Pages that share the largest id among equal
payloads are all responses.  A page without an id is a revisit if equal payloads with ids exist.
"""

from __future__ import annotations

import base64
import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselens.llm.words import store_of

BLOCK = 3000
MAX_READ = 8 << 20  # records next to each other are read together up to this size
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = "key string, file string, start long, size long"
ENTRY_KIND = pa.schema(
    [("key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())]
)


def capture_key(url: str | None) -> str:
    """`http://www.example.org:80/a?b` as `org,example,www)/a?b`, the host in lower case."""
    rest = (url or "").partition("://")[2] or (url or "")
    at = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = rest[:at].rpartition("@")[2].partition(":")[0].lower()
    path = quote(rest[at:] or "/", safe="/?#&=%:;,+@!$'()*~[]")
    return f"{','.join(reversed(host.split('.')))}){path}" if rest else ""


def _record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head only, with the payload's full length."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = head.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="/?#&=%:;,+@!$'()*~[]")
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    """A record's page id, url, type, digest, payload length and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and len(payload) != length:
        raise ValueError(f"a payload is cut short: {fields['WARC-Record-ID']}")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": length,
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write pages into a new archive folder and index them."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = rows.groupBy("sha1").agg(F.max("id").alias("newest"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(copies.select("sha1", "newest"), "sha1", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("newest")), F.col("newest"))
    rows = rows.select("id", "url", "payload", "sha1", refers_to.alias("refers_to"))

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{uuid.uuid4().hex}.warc.gz"
        store, path = store_of(f"{folder}/records")
        store.create_dir(path)
        start = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                entries = []
                for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "sha1", "refers_to"))):
                    page_id, url, *rest = (value.as_py() for value in row)
                    member = gzip.compress(_record(page_id, url, *rest, date), 6, mtime=0)
                    file.write(member)
                    entries.append({"key": capture_key(url), "file": name, "start": start, "size": len(member)})
                    start += len(member)
                yield pa.RecordBatch.from_pylist(entries, schema=ENTRY_KIND)

    rows.mapInArrow(write_records, ENTRY).write.parquet(f"{folder}/captures")

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = uuid.uuid4().hex
        store, path = store_of(f"{folder}/index")
        store.create_dir(path)
        directory: list[tuple[str, int, int]] = []
        start = 0
        with store.open_output_stream(f"{path}/{name}.cdx", compression=None) as file:
            for lines in _chunks(batches, BLOCK):
                block = gzip.compress("\n".join(json.dumps(line) for line in lines).encode(), 6, mtime=0)
                file.write(block)
                directory.append((lines[0][0], start, len(block)))
                start += len(block)
        with store.open_output_stream(f"{path}/{name}.dir", compression=None) as file:
            file.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "name": [name]})

    captures = spark.read.parquet(f"{folder}/captures")
    order = ["key", "file", "start"]
    parts = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    parts.mapInArrow(write_index, "first_key string, name string").write.parquet(f"{folder}/parts")


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    waiting: list[tuple] = []
    for batch in batches:
        waiting += zip(*(batch.column(c).to_pylist() for c in ("key", "file", "start", "size")))
        while len(waiting) >= size:
            yield waiting[:size]
            waiting = waiting[size:]
    if waiting:
        yield waiting


class _Index:
    """One part of the index; its directory is read once, its blocks when asked for."""

    def __init__(self, folder: str, name: str):
        store, path = store_of(f"{folder}/index/{name}")
        with store.open_input_file(path + ".dir") as file:
            self.directory = json.loads(file.read())
        self.first_keys = [first for first, _, _ in self.directory]
        self.file = store.open_input_file(path + ".cdx")

    def block(self, number: int) -> list[list]:
        _, start, size = self.directory[number]
        return [json.loads(line) for line in gzip.decompress(self.file.read_at(size, start)).decode().split("\n")]

    def captures(self, key: str) -> Iterator[list]:
        """Every capture of a key; those of one key may fill several blocks."""
        for number in range(max(bisect_left(self.first_keys, key) - 1, 0), bisect_right(self.first_keys, key)):
            lines = self.block(number)
            keys = [line[0] for line in lines]
            yield from lines[bisect_left(keys, key) : bisect_right(keys, key)]


PAGE = (
    "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long,"
    " payload binary"
)
PAGE_KIND = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string())]
    + [("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every page of an archive, found through the index and read in the order of the files."""

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            index = _Index(folder, name)
            for number in range(len(index.directory)):
                columns = zip(*index.block(number))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=ENTRY_KIND)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(f"{folder}/records")
        opened, file = None, None
        for batch in batches:
            entries = list(zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size"))))
            first = 0
            while first < len(entries):
                name, start, size = entries[first]
                last = first + 1
                while last < len(entries) and entries[last][:2] == (name, start + size) and size < MAX_READ:
                    size += entries[last][2]
                    last += 1
                if name != opened:
                    opened, file = name, store.open_input_file(f"{path}/{name}")
                data = memoryview(file.read_at(size, start))
                found = [
                    _parsed(gzip.decompress(data[at - start : at - start + length]))
                    for _, at, length in entries[first:last]
                ]
                for row in found if not with_payload else []:
                    row["payload"] = None
                yield pa.RecordBatch.from_pylist(found, schema=PAGE_KIND)
                first = last

    parts = spark.read.parquet(f"{folder}/parts").repartition(spark.sparkContext.defaultParallelism)
    captures = parts.select("name").mapInArrow(list_captures, ENTRY)
    in_order = captures.repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return in_order.mapInArrow(read, PAGE)


def find_pages(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """The archived pages of each url, with the url asked for as `wanted`."""
    parts = urls.sparkSession.read.parquet(f"{folder}/parts").orderBy("first_key").collect()  # one a partition
    first_keys, names = [p.first_key for p in parts], [p.name for p in parts]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(f"{folder}/records")
        indexes: dict[str, _Index] = {}
        for batch in batches:
            for url in batch.column("url").to_pylist():
                key, found = capture_key(url), []
                for name in names[max(bisect_left(first_keys, key) - 1, 0) : bisect_right(first_keys, key)]:
                    if name not in indexes:
                        indexes[name] = _Index(folder, name)
                    for _, file, start, size in indexes[name].captures(key):
                        with store.open_input_file(f"{path}/{file}") as records:
                            found.append({"wanted": url} | _parsed(gzip.decompress(records.read_at(size, start))))
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("wanted", pa.string()), *PAGE_KIND]))

    return urls.select(F.col(url_col).alias("url")).mapInArrow(find, f"wanted string, {PAGE}")
