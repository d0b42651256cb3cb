"""Removing every passage that stands anywhere else in the corpus.

All strings of ``length`` bytes that occur twice are found exactly, in two steps.

1. Each window of that length is filed under an anchor, the 32-byte string in it
   with the smallest hash.  Equal windows have equal anchors, so windows are only
   compared within an anchor, and an anchor that occurs once ends the search.
   Neighbouring windows with the same anchor travel together as one stretch of text,
   and equal stretches are compared once.
2. Where an anchor has different stretches, their Burrows-Wheeler transform is
   extended backwards, breadth first, from intervals of shorter to intervals of
   longer common strings.  This yields the common prefixes of neighbouring suffixes
   in ascending order; at ``length`` it stops, and what has no value by then shares
   at least that much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm.text_arrays import TextBlock, blocks
from equistat.session import job_dir

LENGTH = 400
ANCHOR_BYTES = 32
#: Stretches are transformed together in texts of about this size.
TRANSFORM_BYTES = 1 << 20
#: No byte of UTF-8; it ends a stretch, and the next one ends the text.
_BREAK, _END = 0xFF, 0xFE
_PLACE_BITS = 28


def stretches(block: TextBlock, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text, first byte (within the text), size and anchor hash of every stretch."""
    n, w = len(block.data), length - ANCHOR_BYTES + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(n - ANCHOR_BYTES + 1)
    hashes = block.hashes(at, at + ANCHOR_BYTES)
    # the place in the low bits makes the first of equal hashes the smallest
    keys = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | at.astype(np.uint64)
    fill = np.full(-len(keys) % w, 2**64 - 1, np.uint64)
    rows = np.concatenate([keys, fill]).reshape(-1, w)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    least = np.minimum(back[:count], ahead[w - 1 : w - 1 + count])
    text = np.repeat(np.arange(block.n), np.diff(block.offsets))[:count]
    whole = np.arange(count) + length <= block.offsets[text + 1]
    first = whole.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    start = np.flatnonzero(first)
    ends = np.flatnonzero(whole & ~np.append(whole[1:] & ~first[1:], False))
    anchor = (least[start] & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64)
    return text[start], start - block.offsets[text[start]], ends - start + length, hashes[anchor]


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations in order of their first ``depth`` bytes at least, and each one's first eight."""
    n = len(text)
    round_text = np.concatenate([text, text[: min(8, n)]]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | round_text[np.arange(n) + i if n < 8 else slice(i, i + n)]
    order = np.argsort(key, kind="stable")
    eight, known = key[order], 8
    rank = np.empty(n, np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(eight[1:] != eight[:-1])])
    while known < depth and rank.max() < n - 1:
        key = rank * n + np.roll(rank, -known)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        known *= 2
    return order, eight


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Marks where a string of ``length`` bytes begins that begins elsewhere as well.

    The text must end in a byte that it has nowhere else.
    """
    n = len(text)
    order, eight = sorted_suffixes(text, length)
    before = text[order - 1]
    extend = np.empty(n, np.int64)  # from a suffix to the one that is a byte longer
    extend[np.argsort(before, kind="stable")] = np.arange(n)
    differ = np.concatenate([[1], eight[1:] ^ eight[:-1], [1]]).astype(np.uint64)
    settled = differ != 0  # common prefixes below eight bytes can be read off
    # intervals of eight common bytes whose right border has the value seven
    ends = np.flatnonzero(settled[1:])
    starts = np.concatenate([[0], ends[:-1] + 1])
    new = differ[ends + 1] < 256
    low, high = starts[new], ends[new]
    for _ in range(8, length):
        size = high - low + 1
        one = size == 1
        single = extend[low[one]]
        low, size = low[~one], size[~one]
        member = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        key = np.repeat(np.arange(len(low)), size) * 256 + before[member]
        by_byte = np.argsort(key, kind="stable")
        ordered = key[by_byte]
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(key) else np.zeros(0, np.int64)
        wide = extend[member[by_byte[edge]]]
        low = np.concatenate([single, wide])
        high = np.concatenate([single, wide + np.diff(np.append(edge, len(key))) - 1])
        new = ~settled[high + 1]
        low, high = low[new], high[new]
        settled[high + 1] = True
        if not len(low):
            break
    shared = np.flatnonzero(~settled[:n])
    found = np.zeros(n, bool)
    found[order[shared]] = True
    found[order[shared - 1]] = True
    return found


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _compare(length: int):
    """Over stretches sorted by anchor: the repeated parts of each, as offsets within it."""

    def found(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        text = np.frombuffer(bytes([_BREAK]).join(b for *_, b in held) + bytes([_END]), np.uint8)
        marks, at = repeated_starts(text, length), 0
        rows = []
        for anchor, variant, b in held:
            starts, ends = _runs(marks[at : at + len(b) - length + 1])
            rows += [(anchor, variant, int(s), int(e) + length - 1) for s, e in zip(starts, ends, strict=True)]
            at += len(b) + 1
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor", "variant", "low", "high"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "variant", "bytes")), strict=True):
                if size >= TRANSFORM_BYTES and row[0] != last:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[2]), row[0]
        if held:
            yield found(held)

    return rows


def remove_repeats(
    docs: DataFrame, *, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept`` (the remaining bytes) and ``kept_sha256``.  Texts are compared as
    UTF-8; matches lie within one document, may overlap, and are judged on the input.
    A null text counts as empty.  Repeated rows are each other's repeats.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, block in blocks(batch["text"], max_bytes=1 << 20):
                row, start, size, anchor = stretches(block, length)
                begin = block.offsets[row] + start
                at = pa.array(row + first)
                yield pa.record_batch({
                    "id": batch["id"].take(at), "hash": batch["hash"].take(at), "start": pa.array(start), "size": pa.array(size),
                    "anchor": pa.array(anchor.view(np.int64)), "variant": pa.array(block.hashes(begin, begin + size).view(np.int64)),
                })

    path = job_dir(docs.sparkSession, "repeated_passages")
    pieces = texts.mapInArrow(cut, f"id {kind}, hash long, start long, size long, anchor long, variant long")
    pieces.write.parquet(f"{path}/pieces")
    pieces = docs.sparkSession.read.parquet(f"{path}/pieces")
    variants = pieces.groupBy("anchor", "variant").agg(F.count("*").alias("n"), F.max("size").alias("size"), F.min(F.xxhash64("id", "hash", "start")).alias("one"))
    several = variants.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    variants = variants.join(several, "anchor")
    variants.write.parquet(f"{path}/variants")
    variants = docs.sparkSession.read.parquet(f"{path}/variants")

    # the bytes of one copy of every stretch whose anchor has others
    wanted = variants.where("kinds > 1").select("anchor", "variant", "one")
    sites = pieces.withColumn("one", F.xxhash64("id", "hash", "start")).join(wanted, ["anchor", "variant", "one"])
    sites = sites.groupBy("id", "hash").agg(F.collect_set(F.struct("start", "size", "anchor", "variant")).alias("sites"))
    raw = texts.select("id", "hash", F.encode("text", "UTF-8").alias("raw"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["hash"] == b["hash"])
    sources = raw.join(sites, same(raw, sites)).select("raw", F.explode("sites").alias("s"))
    bytes_of = sources.select("s.anchor", "s.variant", F.expr("substring(raw, int(s.start) + 1, int(s.size))").alias("bytes"))
    compared = (
        bytes_of.dropDuplicates(["anchor", "variant"]).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "anchor long, variant long, low long, high long")
    )
    copied = variants.where("n > 1").selectExpr("anchor", "variant", "0L low", "size high")
    spans = pieces.join(copied.union(compared), ["anchor", "variant"])
    spans = spans.groupBy("id", "hash").agg(
        F.sort_array(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))).alias("spans")
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for b, spans in zip(batch["raw"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                kept, at, runs = [], 0, 0
                for span in spans or ():
                    runs += span["low"] > at or not runs
                    kept.append(b[at : max(at, span["low"])])
                    at = max(at, span["high"])
                rest = b"".join([*kept, b[at:]])
                out.append((len(b), len(b) - len(rest), runs, rest, hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], t) for t in kinds]
            yield pa.record_batch([batch["id"], *columns], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    schema = f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return raw.join(spans, same(raw, spans), "left").select(raw["id"], "raw", "spans").mapInArrow(keep, schema)


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that others repeat.

    ``text`` is the remaining text.  A cut can fall within a character; what is left of it
    there shows as a replacement character, while ``kept_sha256`` is that of the bytes.
    """
    rest = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rest.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
