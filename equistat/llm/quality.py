"""Document quality: fixed rules first, then boosted trees over text statistics.

The trees are fitted on labelled documents.  Statistics that can only speak
against a text (repeated words, symbols, repeated lines) may only lower its
score, whatever the labels of a few odd documents suggest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm import boosted_trees
from equistat.llm.text_arrays import TextBlock, blocks, repeats

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_SHOUT = np.isin(np.arange(256), list(b"!?"))
_STOP = np.isin(np.arange(256), list(b".,;:"))

#: What the trees see, and whether more of it may only raise (1) or lower (-1) the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_share": -1,
    "repeated_line_share": -1,
    "distinct_share": 0,
    "upper_share": 0,
    "digit_share": 0,
    "shout_share": -1,
    "stop_share": 0,
    "line_words": 0,
    "longest_word": 0,
}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns of COUNTS) and features (columns of FEATURES) of each text."""
    starts, ends = block.words
    n_words = np.diff(block.first_word)
    chars = block.count(block.in_word & ((block.data & 0xC0) != 0x80))
    symbols = block.count(_SYMBOL[block.data])

    line_start, line_end, line_text = block.lines
    with_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_text = line_text[with_word]
    again, _ = repeats(block.hashes(line_start[with_word], line_end[with_word]), line_text)
    n_lines = np.bincount(line_text, minlength=block.n)
    dup_lines = np.bincount(line_text[again], minlength=block.n)

    at, window = block.windows(WINDOW)
    _, shared = repeats(window, block.word_text[at])
    edge = np.zeros(len(starts) + 1, np.int64)
    edge[at[shared]] += 1
    edge[at[shared] + WINDOW] -= 1
    repeated = np.bincount(block.word_text[np.cumsum(edge[:-1]) > 0], minlength=block.n)

    seen, _ = repeats(block.word_hashes, block.word_text)
    distinct = n_words - np.bincount(block.word_text[seen], minlength=block.n)
    longest = np.zeros(block.n)
    np.maximum.at(longest, block.word_text, ends - starts)
    words, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = [
        np.log1p(n_words), chars / words, symbols / letters, repeated / words,
        dup_lines / np.maximum(n_lines, 1), distinct / words,
        block.count(_UPPER[block.data]) / letters, block.count(_DIGIT[block.data]) / letters,
        block.count(_SHOUT[block.data]) / letters, block.count(_STOP[block.data]) / words,
        n_words / np.maximum(n_lines, 1), longest,
    ]
    return np.stack([n_words, chars, symbols, dup_lines, repeated], axis=1), np.stack(features, axis=1)


def fails_rules(counts: np.ndarray) -> np.ndarray:
    """Too short, or too much of it said twice."""
    n_words, repeated = counts[:, 0], counts[:, 4]
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)


def fit(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "quality",
) -> boosted_trees.Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    The bound keeps fitting on one machine; null labels are left out.  Without
    any labels the model rejects nothing.
    """
    drawn = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("double").alias("y"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch["text"]):
                x = measure(block)[1]
                yield pa.record_batch({"x": pa.array(list(x)), "y": batch["y"][start:end]})

    rows = texts.join(F.broadcast(drawn), "id").mapInArrow(features, "x array<double>, y double").toArrow()
    x = np.array(rows["x"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    y = rows["y"].to_numpy()
    if len(y) == 0:
        x, y = np.zeros((1, len(FEATURES))), np.ones(1)
    order = np.lexsort((*x.T, y))  # the same model however the rows arrive
    return boosted_trees.fit(x[order], y[order], list(FEATURES.values()))


def score(
    docs: DataFrame, model: boosted_trees.Trees, *, threshold: float = 0.5, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, COUNTS, base_failed, score and kept.

    Whole texts are measured; a null text counts as empty and fails the rules.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch["text"]):
                counts, x = measure(block)
                failed, p = fails_rules(counts), model.probability(x)
                columns = [batch["id"][start:end], *counts.T, failed, p, ~failed & (p >= threshold)]
                yield pa.record_batch([pa.array(c) for c in columns], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {COUNTS}, base_failed boolean, score double, kept boolean"
    names = [id_col, *(c.split()[0] for c in COUNTS.split(", ")), "base_failed", "score", "kept"]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(rows, schema)


def keep_good(
    docs: DataFrame, model: boosted_trees.Trees, *, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """The documents that pass, with all their columns, in one pass and without a shuffle."""
    place = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch.column(place)):
                counts, x = measure(block)
                good = ~fails_rules(counts) & (model.probability(x) >= threshold)
                yield batch.slice(start, end - start).filter(pa.array(good))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the corpus by the rules and the fitted trees."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score(docs, fit(docs, labels))
