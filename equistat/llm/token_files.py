"""Token sequences in framed binary files, with an offset index beside each.

A record is the data's length (8 bytes), a masked checksum of those 8 bytes, the
data, and a masked checksum of the data, all little-endian.  The index is a
Parquet file with the id, offset and number of tokens of every record, in file
order; it serves reads in any other order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equistat.llm import files
from equistat.llm.tokens import encoder
from equistat.session import job_dir

END_ID = 2
_BATCH_BYTES = 8 << 20


def masked_crc(data: bytes) -> int:
    """CRC-32 turned and shifted, since checksums of data that hold checksums are weak."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    head = struct.pack("<Q", len(data))
    return b"".join((head, struct.pack("<I", masked_crc(head)), data, struct.pack("<I", masked_crc(data))))


def read_record(source: pa.NativeFile) -> bytes:
    """The record at the file's position; damaged ones raise ValueError."""
    head = source.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data = source.read(size + 4)
    if len(data) < size + 4 or struct.unpack("<I", data[-4:])[0] != masked_crc(data[:-4]):
        raise ValueError("damaged record data")
    return data[:-4]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = END_ID, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every document and write its ids, in ascending order of ``id_col``.

    Each text is followed by ``end_id``; null texts count as empty, and rows
    without an id come first.  Returns the files in order: ``part``, ``path``
    (the index is at path + ".index"), ``n_docs``, ``n_tokens``, ``width`` (bytes
    an id takes) and ``start``, the ids in all files before.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, path, out, index, beside = encoder(definition), "", None, None, None
        at = n_docs = n_tokens = 0
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                if out is None:
                    path, out = files.create(f"{folder}/data", ".tokens")
                sizes, offsets = [], []
                for data in encode.encode(rows["text"].to_pylist(), end_id):
                    record = frame(data)
                    out.write(record)
                    offsets.append(at)
                    sizes.append(len(data) // encode.dtype.itemsize)
                    at += len(record)
                entry = pa.table({"id": rows["id"], "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
                if index is None:
                    beside = files.write(f"{path}.index")
                    index = pq.ParquetWriter(beside, entry.schema)
                index.write_table(entry)
                n_docs, n_tokens = n_docs + len(rows), n_tokens + sum(sizes)
        if out is not None:
            out.close()
            index.close()
            beside.close()
            yield pa.RecordBatch.from_pylist([
                {"part": TaskContext.get().partitionId(), "path": path, "n_docs": n_docs, "n_tokens": n_tokens, "width": encode.dtype.itemsize}
            ])

    (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .orderBy("id")
        .mapInArrow(write, "part long, path string, n_docs long, n_tokens long, width long")
        .write.parquet(f"{folder}/files")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(token_files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Every sequence of the files that ``write_token_files`` returned.

    One row per document: ``id``, ``start`` (ids before it in all files),
    ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                index, start = pq.ParquetFile(files.read(f"{one['path']}.index")), one["start"]
                with files.read(one["path"]) as source:
                    for group in range(index.num_row_groups):
                        entry = index.read_row_group(group)
                        ids = [np.frombuffer(read_record(source), f"<u{one['width']}").astype("<u4") for _ in range(len(entry))]
                        ends = start + np.cumsum([len(x) for x in ids])
                        sizes = np.array([len(x) for x in ids])
                        whole = entry.combine_chunks()
                        for i in _cuts(4 * sizes):
                            yield pa.record_batch({
                                "id": whole["id"].combine_chunks()[i],
                                "start": pa.array((ends - sizes)[i]),
                                "n_tokens": pa.array(sizes[i]),
                                "ids": pa.array([x.tobytes() for x in ids[i]], pa.binary()),
                            })
                        start = int(ends[-1])

    spread = token_files.repartitionByRange(max(1, token_files.count()), "part")
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")


def _cuts(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of entries of about _BATCH_BYTES."""
    part = np.cumsum(sizes) // _BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return map(slice, edges[:-1], edges[1:])


def fetch(path: str, offsets: list[int], width: int) -> list[np.ndarray]:
    """Single sequences of a file by the offsets of its index, in the order asked for."""
    with files.read(path) as source:
        out = []
        for offset in offsets:
            source.seek(offset)
            out.append(np.frombuffer(read_record(source), f"<u{width}"))
        return out


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and return a digest of what they hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = write_token_files(docs, job_dir(spark, "token_files"), tokenizer)
    return read_token_files(written).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
