"""Dropping lines that many documents share, such as menus, notices and licenses.

Long lines are filed by a 128-bit hash of their text, dealt to tasks by ranges of
(hash, document) and sorted there, the largest document id first.  A task streams through
its range: the first document of a hash keeps the line, and once ``min_docs`` documents
have it, the others lose it.  Since the document takes part in the ranges, a line that a
third of all documents hold is spread over many tasks.  What a task can't know about the
hashes at its two borders it leaves open; these few rows are settled together afterwards.

No text travels in any of this.  The result is one compressed bitmap for each document
that loses a line, with a bit for every line that stays.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm.text_arrays import TextBlock, blocks
from equistat.session import job_dir

MIN_CHARS = 40
MIN_DOCS = 5
_SMALL_LETTERS = np.arange(256, dtype=np.uint8)
_SMALL_LETTERS[65:91] += 32


def long_lines(block: TextBlock, min_chars: int = MIN_CHARS) -> tuple[np.ndarray, ...]:
    """Text, number within it, and hash (as two integers) of every line of at least
    ``min_chars`` characters between its outer white space."""
    starts, ends, text = block.lines
    number = np.arange(len(text)) - np.searchsorted(text, text)
    inked = np.append(np.flatnonzero(block.in_word), len(block.data))
    left, right = np.searchsorted(inked, starts), np.searchsorted(inked, ends)
    filled = np.flatnonzero(right > left)
    low, high = inked[left[filled]], inked[right[filled] - 1] + 1
    # bytes that begin a character
    chars = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
    long = chars[high] - chars[low] >= min_chars
    data = block.data.tobytes()
    spans = zip(low[long].tolist(), high[long].tolist(), strict=True)
    digests = b"".join([hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in spans])
    at = filled[long]
    return text[at], number[at], *np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _stream(min_docs: int):
    """Over lines sorted by hash and descending document: those to drop, and those left open.

    An open row still carries its hash, and how many documents had it here.
    """

    def judged(rows: pa.Table, drop: np.ndarray, unclear: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        for mask, settled in ((drop, True), (unclear, False)):
            part = rows.filter(pa.array(mask))
            part = part.append_column("docs", pa.array(docs[mask], pa.int32(), mask=np.full(len(part), settled)))
            yield from part.to_batches()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # of the hash at the end so far, what is not settled
        passed = False  # it has reached min_docs, and only its first document is held
        border = True  # it is the first hash of this range
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            one, two = rows["one"].to_numpy(), rows["two"].to_numpy()
            doc = pc.dictionary_encode(rows["id"].combine_chunks(), null_encoding="encode").indices.to_numpy()
            new = np.ones(len(rows), bool)
            new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            line = np.cumsum(new) - 1
            new[1:] |= doc[1:] != doc[:-1]
            nth = np.cumsum(new)
            nth = nth - nth[np.searchsorted(line, line)] + 1
            if passed:
                nth[(line == 0) & (nth > 1)] += min_docs
            docs = np.minimum(np.maximum.reduceat(nth, np.searchsorted(line, np.arange(line[-1] + 1))), min_docs)[line]
            common, last = docs >= min_docs, line == line[-1]
            drop = common & (nth > 1)
            yield from judged(rows, drop, (line == 0) & ~drop & ~last & border, docs)
            border &= bool(line[-1] == 0)
            held, passed = rows.filter(pa.array(last & ~drop)), bool(common[-1])
        if held is not None:
            every = np.ones(len(held), bool)
            docs = min_docs if passed else len(pc.unique(held["id"]))
            yield from judged(held, ~every, every, np.full(len(held), docs))

    return stream


def keep_bitmaps(
    docs: DataFrame, *, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bitmaps of the lines that stay, for documents that lose any.

    Lines are compared without white space at their ends and with A-Z as a-z.  One of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in
    the largest document id, there in all its places.  Columns: the id, ``text_hash``
    (xxhash64 of the text), ``n_lines``, ``n_dropped`` and ``keep`` (zlib over one bit a
    line, the first in the highest bit).  A null text is one empty line.  Rows that share an
    id count as one document, and each row has its own bitmap; a null id is the smallest.
    """
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "repeated_lines")
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, block in blocks(batch["text"], letters=_SMALL_LETTERS):
                text, number, one, two = long_lines(block, min_chars)
                n_lines = block.count(block.data == 10) + 1
                at = pa.array(text + first)
                yield pa.record_batch({
                    "id": batch["id"].take(at), "text_hash": batch["text_hash"].take(at), "n_lines": pa.array(n_lines[text], pa.int32()),
                    "line": pa.array(number, pa.int32()), "one": pa.array(one), "two": pa.array(two),
                })

    columns = f"id {kind}, text_hash long, n_lines int, line int, one long, two long"
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    texts.mapInArrow(cut, columns).write.parquet(f"{path}/lines")

    order = [F.col("one"), F.col("two"), F.desc_nulls_last("id")]
    lines = spark.read.parquet(f"{path}/lines").repartitionByRange(*order).sortWithinPartitions(*order)
    lines.mapInArrow(_stream(min_docs), f"{columns}, docs int").withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")

    # a few documents for each border between two ranges
    unclear = judged.where("docs is not null")
    pieces = unclear.groupBy("one", "two", "range").agg(F.max("docs").alias("docs"), F.max("id").alias("largest"))
    whole = pieces.groupBy("one", "two").agg(F.sum("docs").alias("total"), F.max("largest").alias("largest"))
    late = unclear.join(whole, ["one", "two"]).where((F.col("total") >= min_docs) & ~F.col("id").eqNullSafe(F.col("largest")))
    place = ["id", "text_hash", "n_lines", "line"]
    dropped = judged.where("docs is null").select(place).union(late.select(place))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, n_dropped = [], []
            for n, gone in zip(batch["n_lines"].to_pylist(), batch["gone"], strict=True):
                bits = np.ones(n, bool)
                bits[gone.values.to_numpy()] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
                n_dropped.append(n - np.count_nonzero(bits))
            names = [id_col, "text_hash", "n_lines", "n_dropped", "keep"]
            arrays = [batch["id"], batch["text_hash"], batch["n_lines"], pa.array(n_dropped, pa.int32()), pa.array(keep, pa.binary())]
            yield pa.record_batch(arrays, names=names)

    found = dropped.groupBy("id", "text_hash", "n_lines").agg(F.collect_list("line").alias("gone"))
    return found.mapInArrow(pack, f"`{id_col}` {kind}, text_hash long, n_lines int, n_dropped int, keep binary")


def drop_lines(docs: DataFrame, bitmaps: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``n_lines``, ``n_dropped`` and ``text`` with the lines its bitmap keeps."""
    kind = docs.schema[id_col].dataType.simpleString()

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, texts = [], [], []
            for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist(), strict=True):
                n = text.count("\n") + 1
                n_lines.append(n)
                n_dropped.append(0)
                if keep is not None:
                    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n)
                    text = "\n".join([line for line, stay in zip(text.split("\n"), stays.tolist(), strict=True) if stay])
                    n_dropped[-1] = n - int(stays.sum())
                texts.append(text)
            arrays = [batch["id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(arrays, names=[id_col, "n_lines", "n_dropped", "text"])

    maps = bitmaps.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), "keep")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.coalesce(text_col, F.lit("")).alias("text"))
    both = texts.join(maps, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    return both.select("id", "text", "keep").mapInArrow(rest, f"`{id_col}` {kind}, n_lines long, n_dropped long, text string")


def corpus_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksum and line counts of every document without the lines that many documents share."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    # written first, so that Spark knows their size when it plans the join with the texts
    path = job_dir(spark, "keep_bitmaps")
    keep_bitmaps(docs).write.parquet(path)
    kept = drop_lines(docs, spark.read.parquet(path))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
