"""Finding stretches of words that repeat with a fixed period, and collapsing them.

A *run* is a stretch of consecutive words in which words ``period`` places apart are
the same, with no smaller period, at least ``MIN_REPEATS`` periods and ``MIN_WORDS``
words long, and not extensible at either end.  They are found in two steps.

1. Every word of a run stands in it at least ``MIN_REPEATS`` times.  So a word that a
   segment holds less often belongs to none of the segment's runs and splits it.  The
   parts are counted anew, until nothing splits any more.  Ordinary prose is gone by then.
2. What survives is scanned lag by lag.  Cut into blocks as long as the lag, a run has
   three equal blocks in a row, so n words take about n log n comparisons for all lags
   together.  Each such place is then followed word by word to both of its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equistat.llm.text_arrays import TextBlock, blocks, mix

MIN_REPEATS = 4
MIN_WORDS = 6
#: Lags are compared in groups of about this many blocks.
SCAN_BLOCKS = 1 << 20
_BASE = np.uint64(0xD1342543DE82EF95)
_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def split_at_rare_words(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may stand in a run, and the segment each belongs to.

    ``words`` holds a number for each word, ``texts`` the text it stands in.  A round
    that takes away less than a fiftieth of the words is the last one: the scan is exact
    on any segments, and is then cheaper than further counting.
    """
    at, segment = np.arange(len(words)), texts.astype(np.int64)
    settled: list[tuple[np.ndarray, np.ndarray]] = []
    n_segments, last = int(segment.max(initial=0)) + 1, False
    while len(at):
        pair = mix(words[at] + mix(segment.astype(np.uint64) + np.uint64(1)))
        _, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        keep = count[which] >= MIN_REPEATS
        whole = np.bincount(segment[~keep], minlength=n_segments)[segment] == 0
        settled.append((at[whole], segment[whole]))
        if last:
            settled[-1] = (at, segment)
            break
        last = 50 * np.count_nonzero(~keep) < np.count_nonzero(~whole)
        at, old = at[keep & ~whole], segment[keep & ~whole]
        starts = np.ones(len(at), bool)
        starts[1:] = (np.diff(at) != 1) | (np.diff(old) != 0)
        part = np.cumsum(starts) - 1
        long_enough = np.bincount(part)[part] >= MIN_WORDS if len(at) else starts
        # numbers go on from those of settled segments
        at, segment = at[long_enough], part[long_enough] + n_segments
        n_segments += len(starts)
    places = np.concatenate([a for a, _ in settled]) if settled else at
    segments = np.concatenate([s for _, s in settled]) if settled else segment
    order = np.argsort(places, kind="stable")
    return places[order], segments[order]


def _equal_blocks(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Lag, start and end of every row of three or more equal blocks, by ascending lag."""
    n = len(words)
    power = np.full(n + 1, _BASE)
    power[0] = 1
    power = np.multiply.accumulate(power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words.astype(np.uint64)) * power[:n], out=total[1:])
    lag = 1
    while lag <= longest // MIN_REPEATS:
        lags = np.arange(lag, min(longest // MIN_REPEATS, lag + max(1, SCAN_BLOCKS * lag // n)) + 1)
        lag = int(lags[-1]) + 1
        pairs = np.maximum(n // lags - 1, 0)
        q = np.repeat(lags, pairs)
        start = (np.arange(len(q)) - np.repeat(np.cumsum(pairs) - pairs, pairs)) * q
        middle = total[start + q]
        same = total[start + 2 * q] - middle == (middle - total[start]) * power[q]
        row = np.zeros(len(q) + 1, bool)
        row[:-1][:-1] = same[:-1] & same[1:] & (q[:-1] == q[1:])
        first = np.flatnonzero(row[:-1] & ~np.concatenate([[False], row[:-2] & (q[:-1] == q[1:])]))
        final = np.flatnonzero(row[:-1] & ~(row[1:] & np.append(q[:-1] == q[1:], False)))
        yield from zip(q[first].tolist(), start[first].tolist(), (start[final] + 3 * q[final]).tolist(), strict=True)


def find_runs(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period.

    ``words`` holds a number for each word, ``texts`` the text it stands in; starts count
    through all texts.
    """
    places, segments = split_at_rare_words(words, texts)
    if not len(places):
        return []
    _, number = np.unique(words[places], return_inverse=True)
    # a word of its own between any two segments keeps runs apart
    border = np.flatnonzero(np.diff(segments)) + 1
    line = np.insert(number, border, number.max() + 1 + np.arange(len(border)))
    origin = np.insert(places, border, -1)
    sizes = np.diff(np.concatenate([[0], border, [len(places)]]))
    reach = np.zeros(len(line), np.int64)  # where the farthest run over a word ends
    runs = []
    for lag, low, high in _equal_blocks(line, int(sizes.max())):
        if reach[low] >= high:
            continue  # within a run of a smaller period that divides this one
        begin, end = max(0, low - lag), min(high, len(line) - lag)
        equal = line[begin:end] == line[begin + lag : end + lag]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
        for s, e in zip((edges[::2] + begin).tolist(), (edges[1::2] + begin + lag).tolist(), strict=True):
            if e - s >= max(MIN_WORDS, MIN_REPEATS * lag) and reach[s] < e:
                np.maximum(reach[s:e], e, out=reach[s:e])
                runs.append((int(origin[s]), e - s, lag))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _judge(block: TextBlock) -> tuple[pa.Array, pa.Array]:
    """Every text's runs, and its words without what they repeat."""
    runs = np.array(find_runs(block.word_hashes, block.word_text), np.int64).reshape(-1, 3)
    start, length, period = runs.T
    first = block.first_word
    counts = np.searchsorted(start, first)
    columns = [pa.array(start - first[block.word_text[start]]), pa.array(length), pa.array(period)]
    found = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))

    edge = np.zeros(len(block.word_text) + 1, np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, start + length, -1)
    keep = np.cumsum(edge[:-1]) == 0
    data, texts = block.data.tobytes(), []
    for i in range(block.n):
        words = data[block.offsets[i] : block.offsets[i + 1]].split()
        if counts[i + 1] > counts[i]:
            words = [w for w, k in zip(words, keep[first[i] : first[i + 1]].tolist(), strict=True) if k]
        texts.append(b" ".join(words))
    return found, pa.array(texts, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``text``, the words joined by one space
    without those that a run repeats after its first period.

    Words are parted by ASCII white space.  ``runs`` holds start (word number from 0),
    length and period in words, by start, then period.  A null text has no words.  Rows are
    judged one by one, so repeated rows give repeated results.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch["text"]):
                yield pa.record_batch([batch["id"][first:end], *_judge(block)], names=[id_col, "runs", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, f"`{id_col}` {kind}, runs array<{_RUN}>, text string")


def summarize_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, its strongest one, and checksums.

    Columns: the id, ``n_runs``, then ``start``, ``length``, ``period`` and
    ``exponent_milli`` (length in thousandths of the period) of the run with most
    repetitions (the first of equals; null without runs), ``runs_sha256`` over all runs as
    ``start,length,period`` lines, and ``collapsed_sha256`` over the collapsed text.
    """
    longer = "r.length * best.period > best.length * r.period"
    strongest = f"aggregate(runs, runs[0], (best, r) -> if({longer}, r, best))"
    listed = r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    found = collapse_runs(docs, id_col=id_col, text_col=text_col).withColumn("best", F.expr(f"if(size(runs) > 0, {strongest}, null)"))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
