"""Packing documents into fixed windows of tokens with hardly any padding.

A document of several windows fills all but its last one alone.  What is left of
each document has a length below the window.  Sets of two or three such lengths
that fill a window exactly are listed, and non-negative least squares finds how
often to use each so that together they use the lengths as often as they occur.
Rounded, these repeats pack most documents uncut; the rest are laid end to end
and cut where a window is full.

Documents are packed in blocks of some million tokens in the order they come, so
there is no shuffle and memory stays bounded.  Where the order of the documents
matters, it is restored from their files first; blocks are then short, and sequences
are numbered by the first document in them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm.tokens import encoder

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 4_000_000
#: Tokens of a block when documents keep their order.
STRETCH_TOKENS = 250_000
#: For sets of three, how many of the most frequent lengths may join a pair.
FREQUENT = 8


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Sets of two or three occurring lengths that sum to the window, 0 for no third."""
    lengths = np.flatnonzero(histogram)
    frequent = lengths[np.argsort(-histogram[lengths], kind="stable")[:FREQUENT]]
    pairs = np.stack([lengths, window - lengths, np.zeros_like(lengths)], axis=1)
    a, b = np.repeat(lengths, len(frequent)), np.tile(frequent, len(lengths))
    triples = np.stack([a, b, window - a - b], axis=1)
    sets = np.sort(np.concatenate([pairs, triples[triples[:, 2] > 0]]), axis=1)
    return np.unique(sets[(histogram[sets] > 0).sum(axis=1) == (sets > 0).sum(axis=1)], axis=0)


def solve_repeats(sets: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative x that minimises |A x - histogram|, A counting each set's lengths.

    Multiplicative updates keep x positive and need only sums over the sets.
    """
    wanted = histogram.astype(float).copy()
    wanted[0] = 0
    x = np.ones(len(sets))
    top = wanted[sets].sum(axis=1)
    for _ in range(steps):
        used = np.bincount(sets.ravel(), np.repeat(x, 3), minlength=len(wanted))
        used[0] = 0
        x *= top / np.maximum(used[sets].sum(axis=1), 1e-12)
    return x


def pack(sizes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Place documents of the given token counts; rows (document, start, length, sequence, offset).

    Every token lies in one piece and every sequence is filled from 0 without
    gaps.  All but the last few sequences are full; those hold the remainder, cut
    at powers of two, which need no padding.
    """
    pieces = []
    full = sizes // window
    doc = np.repeat(np.arange(len(sizes)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    pieces.append(np.stack([doc, nth * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros_like(doc)], axis=1))
    sequence = len(doc)

    rest = sizes % window
    left = np.bincount(rest, minlength=window)
    left[0] = 0
    by_size = np.argsort(rest, kind="stable")
    next_of = np.searchsorted(rest[by_size], np.arange(window))
    sets = combinations(left, window)
    if len(sets):
        repeats = solve_repeats(sets, left)
        for i in np.argsort(-repeats, kind="stable"):
            times = int(np.rint(repeats[i]))
            if times == 0:
                break
            members = [int(x) for x in sets[i] if x]
            times = min(times, *(int(left[x]) // members.count(x) for x in members))
            offset = 0
            for x in members if times else ():
                doc = by_size[next_of[x] : next_of[x] + times]
                next_of[x] += times
                left[x] -= times
                rows = [doc, full[doc] * window, np.full(times, x), sequence + np.arange(times), np.full(times, offset)]
                pieces.append(np.stack(rows, axis=1))
                offset += x
            sequence += times

    # end to end, in the documents' order; a cut falls wherever a sequence is full
    taken = np.zeros(len(sizes), bool)
    taken[np.concatenate([p[:, 0] for p in pieces[1:]] or [[]]).astype(int)] = True
    doc = np.flatnonzero(~taken & (rest > 0))
    ends = np.cumsum(rest[doc])
    total = int(ends[-1]) if len(ends) else 0
    borders = [*range(0, total - total % window + 1, window)]
    while borders[-1] < total:
        borders.append(borders[-1] + (1 << ((total - borders[-1]).bit_length() - 1)))
    borders = np.array(borders)
    cuts = np.unique(np.concatenate([borders, ends]))
    start, length = cuts[:-1], np.diff(cuts)
    owner = np.searchsorted(ends, start, "right")
    inside = start - (ends - rest[doc])[owner] if len(doc) else start
    place = np.searchsorted(borders, start, "right") - 1
    pieces.append(np.stack([doc[owner], full[doc[owner]] * window + inside, length, sequence + place, start - borders[place]], axis=1))
    return np.concatenate(pieces)


def in_order(pieces: np.ndarray) -> np.ndarray:
    """The pieces with their sequences numbered, and sorted, by the first document in each."""
    first = np.full(pieces[:, 3].max() + 1, len(pieces))
    np.minimum.at(first, pieces[:, 3], pieces[:, 0])
    number = np.empty_like(first)
    number[np.argsort(first, kind="stable")] = np.arange(len(first))
    pieces = np.column_stack([pieces[:, :3], number[pieces[:, 3]], pieces[:, 4]])
    return pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]


def pack_documents(
    docs: DataFrame, tokenizer: str, *, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id",
    text_col: str = "text", keep_order: bool = False,
) -> DataFrame:
    """One row per piece: the document's id, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids`` (little-endian unsigned 32-bit integers).

    Each document is its text's ids and ``end_id``; a null text counts as empty.
    Every row is a document of its own, also where ids are null or repeat.
    With ``keep_order``, ``docs`` are read from Parquet files, and ascending sequences
    hold the documents in the order in which they were written.
    """
    block_tokens, step = (STRETCH_TOKENS, 50) if keep_order else (BLOCK_TOKENS, 500)
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        width = encode.dtype.itemsize
        sequence = TaskContext.get().partitionId() << 33
        held: list[bytes] = []
        names: list[pa.Array] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            ids = pa.concat_arrays(names)
            sizes = np.array([len(x) // width for x in held])
            pieces = in_order(pack(sizes, window)) if keep_order else pack(sizes, window)
            for i in range(0, len(pieces), 2000):
                doc, start, length, seq, offset = pieces[i : i + 2000].T
                data = [
                    np.frombuffer(held[d], encode.dtype, n, s * width).astype("<u4").tobytes()
                    for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)
                ]
                columns = [ids.take(pa.array(doc)), start, length, sizes[doc], seq + sequence, offset, pa.array(data, pa.binary())]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=columns_out)
            sequence += int(pieces[:, 3].max()) + 1

        n = 0
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                names.append(part["id"])
                held += encode.encode(part["text"].to_pylist(), end_id)
                n += sum(map(len, held[-len(part) :])) // width
                if n >= block_tokens:
                    yield from packed()
                    held.clear()
                    names.clear()
                    n = 0
        if held:
            yield from packed()

    kind = docs.schema[id_col].dataType.simpleString()
    columns_out = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    schema = f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    if keep_order:
        # Spark reads files by size; their names ascend in the written order
        name, row = F.col("_metadata.file_name").alias("name"), F.col("_metadata.row_index").alias("row")
        texts = docs.select(*columns, name, row).orderBy(F.length("name"), "name", "row").select("id", "text")
    else:
        texts = docs.select(*columns)
    return texts.mapInArrow(rows, schema)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus and return where each piece lies, with a digest of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
