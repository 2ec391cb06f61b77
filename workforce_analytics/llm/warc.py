"""Web archives: a splittable reader of compressed WARC files, and a writer.

Each record of a ``.warc.gz`` file is a gzip member of its own, but the file has
no index. A reading task gets a byte range, looks for gzip's magic number, and
accepts a candidate if it unpacks to a WARC header. It owns the records that
start inside its range and follows the last one past the end, so each record is
read once, wherever ranges are cut, and large files are read by many tasks.

The writer stores a payload once: later records of the same payload become
``revisit`` records that point to the first. Files go through Spark's own text
writer, which commits them safely to any store. It ends each row with a
separator; the last byte of a gzip member is the top byte of its length, zero
for anything under 16 MB, so that byte serves as the separator.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
CHUNK = 1 << 18
# A gzip member without content. It follows records whose length needs all four bytes.
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
RECORDS = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def encode_record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member; a record that refers to another omits its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {' '.join(uri.split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        fields.append(f"WARC-Refers-To: <{refers_to}>")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    member = zlib.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", wbits=31)
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 100) -> None:
    """Write ``pages(id, uri, payload)`` as WARC files into the new folder ``path``.

    ``id`` is a unique whole number; null payloads and addresses count as empty.
    Of records with equal payloads of at least ``revisit_bytes`` the one with the
    smallest id holds the payload and the others refer to it.
    """
    pages = pages.select(
        "id", F.coalesce("uri", F.lit("")).alias("uri"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Written once, so that finding the copies reads payloads a single time.
    keys = materialize(pages.filter(F.length("payload") >= revisit_bytes).select("id", "digest"), "payload-digests")
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = keys.join(firsts, "digest").filter("id <> first").select("id", "first")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"member": [
                encode_record(f"urn:page:{key}", uri, payload, digest,
                              None if pd.isna(first) else f"urn:page:{int(first)}")[:-1]
                for key, uri, payload, digest, first in batch.itertuples(index=False)
            ]})

    rows = pages.join(revisits, "id", "left").select("id", "uri", "payload", "digest", "first")
    members = rows.mapInPandas(encode, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\x00").text(path)


class _Bytes:
    """A file read forward in chunks, addressed by position."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data, self.ended = file, start, b"", False
        file.seek(start)

    def more(self) -> bool:
        chunk = b"" if self.ended else self.file.read(CHUNK)
        self.ended = not chunk
        self.data += chunk
        return bool(chunk)

    def drop(self, position: int) -> None:
        self.data = self.data[position - self.start:]
        self.start = position

    def find(self, mark: bytes) -> int | None:
        """Move to the next occurrence of ``mark``; its position, or None at the end."""
        while True:
            at = self.data.find(mark)
            if at >= 0:
                self.drop(self.start + at)
                return self.start
            self.drop(max(self.start, self.start + len(self.data) - len(mark) + 1))
            if not self.more():
                return None

    def member(self) -> tuple[bytes, int] | None:
        """Content and end position of the gzip member here; None if it isn't a WARC record."""
        unpack, parts, at = zlib.decompressobj(31), [], 0
        checked = False
        while not unpack.eof:
            if at == len(self.data) and not self.more():
                return None
            try:
                parts.append(unpack.decompress(self.data[at:]))
            except zlib.error:
                return None
            at = len(self.data)
            if not checked and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
                checked = True
        return b"".join(parts), self.start + at - len(unpack.unused_data)


def parse_record(content: bytes, with_payload: bool) -> tuple:
    """A row of ``RECORDS`` from an unpacked record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[:int(fields.get("content-length") or 0)]
    kind = fields.get("warc-type")
    payload, digest, size = block, fields.get("warc-payload-digest", "").rpartition(":")[2], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        for line in http.lower().split(b"\r\n"):
            if line.startswith(b"content-length:"):
                size = int(line[15:])
    if kind != "revisit":
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    return (
        fields.get("warc-record-id", "").strip("<>"), kind,
        fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        fields.get("warc-target-uri"), digest or None, size,
        payload if with_payload and kind != "revisit" else None,
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, with_payload: bool = True
) -> DataFrame:
    """Records of all WARC files under ``path``, with the columns of ``RECORDS``.

    Digest and size of a payload are computed from it, or for a revisit taken
    from its headers. Bytes that belong to no record are skipped.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("start"))
    # The list of ranges is tiny and their records are not: each range gets a task of its own.
    ranges = ranges.repartition(max(1, ranges.count()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for uri, start in (row for batch in batches for row in batch.itertuples(index=False)):
            store, name = fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri[5:8] != "///" else uri)
            rows, size = [], 0
            with store.open_input_file(name) as file:
                data = _Bytes(file, start)
                while (at := data.find(MAGIC)) is not None and at < start + range_bytes:
                    found = data.member()
                    if found is None:
                        data.drop(at + 1)
                        continue
                    data.drop(found[1])
                    if found[0]:
                        rows.append(parse_record(found[0], with_payload))
                        size += len(found[0]) if with_payload else 100
                    if size > CHUNK * 16:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return ranges.mapInPandas(read, RECORDS)
