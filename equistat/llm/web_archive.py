"""Web archives (WARC) whose records can be read one at a time.

Crawlers often leave an archive as one gzip stream, which must be inflated from its
start to reach any record.  ``normalise`` inflates each such file once and writes
every record as a gzip member of its own, with an index of the members' offsets
beside it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm import files
from equistat.session import job_dir

_GZIP = 16 + zlib.MAX_WBITS
#: Archives are closed once they reach this size, so that no task gets a huge one.
ARCHIVE_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def record(kind: str, page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit has no content and names the record that has."""
    content = b"" if kind == "revisit" else payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        # line breaks would end the header
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "X-Payload-Length": len(payload),
        "Content-Length": len(content),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", content, b"\r\n\r\n"))


def parse_head(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def records(source: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of every record of a gzip file, inflated as a stream."""
    inflate, held = zlib.decompressobj(_GZIP), bytearray()
    size, head = 0, None
    while True:
        if head is None and (end := held.find(b"\r\n\r\n")) >= 0:
            head = parse_head(held[:end])
            size = end + 4 + int(head["content-length"]) + 4
        if head is not None and len(held) >= size:
            yield head, bytes(held[:size])
            del held[:size]
            head = None
            continue
        packed = inflate.unused_data or source.read(chunk)
        if not packed:
            if held:
                raise ValueError("the archive ends within a record")
            return
        if inflate.eof:
            inflate = zlib.decompressobj(_GZIP)
        held += inflate.decompress(packed)


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives of one gzip stream each; returns their paths.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is the response and the others revisit it.  A null html is an
    empty payload; rows without an id are not written.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = pages.withColumn("same", F.unhex(F.sha1("payload")))
    keyed = keyed.withColumn("least", F.octet_length("payload") >= min_revisit_bytes)
    latest = keyed.where("least").groupBy("same").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    marked = keyed.join(latest.select("same", "latest"), "same", "left")
    revisit = F.when(F.col("least") & (F.col("latest") != F.col("page_id")), F.col("latest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, pack = "", None, None

        def close() -> pa.RecordBatch:
            out.write(pack.flush())
            out.close()
            return pa.record_batch({"path": pa.array([path])})

        for batch in batches:
            for page_id, url, payload, same, refers_to in zip(*(batch[c].to_pylist() for c in batch.schema.names), strict=True):
                if out is None:
                    path, out = files.create(f"{folder}/crawl", ".warc.gz")
                    pack = zlib.compressobj(1, wbits=_GZIP)
                kind = "response" if refers_to is None else "revisit"
                out.write(pack.compress(record(kind, page_id, url, payload, base64.b32encode(same).decode(), refers_to)))
                if out.tell() >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    marked.select("page_id", "url", "payload", "same", revisit.alias("refers_to")).mapInArrow(write, "path string").write.parquet(f"{folder}/crawled")
    return pages.sparkSession.read.parquet(f"{folder}/crawled")


def _spread(paths: DataFrame) -> DataFrame:
    """About one file a task."""
    return paths.repartition(max(1, paths.count()), "path")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member for every record; returns the new files' paths.

    Each input is read once, as a stream.  The index (path + ".index") has a JSON
    line with record id, offset and length for every member.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch["path"].to_pylist():
                path, out = files.create(f"{folder}/records", ".warc.gz")
                with files.read(old) as source, out, files.write(f"{path}.index") as index:
                    at = 0
                    for head, whole in records(source):
                        pack = zlib.compressobj(1, wbits=_GZIP)
                        member = pack.compress(whole) + pack.flush()
                        out.write(member)
                        entry = {"id": head.get("warc-record-id"), "offset": at, "length": len(member)}
                        index.write(json.dumps(entry).encode() + b"\n")
                        at += len(member)
                yield pa.record_batch({"path": pa.array([path])})

    _spread(archives).mapInArrow(rewrite, "path string").write.parquet(f"{folder}/normalised")
    return archives.sparkSession.read.parquet(f"{folder}/normalised")


def read_member(source: pa.NativeFile, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and content of the record at an offset of the index."""
    source.seek(offset)
    head, _, rest = zlib.decompress(source.read(length), _GZIP).partition(b"\r\n\r\n")
    fields = parse_head(head)
    return fields, rest[: int(fields["content-length"])]


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their indexes.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``payload`` (null for revisits).  A
    response whose content does not have the digest of its header raises ValueError.
    """
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn else None
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()], strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with files.read(path) as source, files.read(f"{path}.index") as index:
                    for entry in map(json.loads, index.read().splitlines()):
                        head, content = read_member(source, entry["offset"], entry["length"])
                        sha1 = head["warc-payload-digest"].partition(":")[2]
                        kind = head["warc-type"]
                        if kind == "response" and digest(content) != sha1:
                            raise ValueError(f"damaged record {head['warc-record-id']} in {path}")
                        refers_to = number(head.get("warc-refers-to"))
                        values = (number(head["warc-record-id"]), head["warc-target-uri"], kind, int(head["x-payload-length"]), sha1, refers_to)
                        rows.append(dict(zip(names, (*values, content if kind == "response" else None), strict=True)))
                        size += len(content) + 200
                        if size > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return _spread(archives).mapInArrow(read, kinds)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and list what they hold."""
    folder = job_dir(spark, "web_archive")
    crawled = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(normalise(crawled, folder)).drop("payload", "url")
