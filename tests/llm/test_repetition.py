"""Repeated lines and periodic words, against plain Python versions on made-up texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from equistat.llm import periodic_runs, repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_runs(words):
    """Every maximal stretch that repeats four times or more, tried lag by lag."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            size = i - start + q
            inner = words[start : start + size]
            smaller = any(inner[p:] == inner[:-p] for p in range(1, q))
            if size >= max(6, 4 * q) and not smaller:
                found.append((start, size, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rnd, size):
    words = []
    while len(words) < size:
        letters = [rnd.choice("abcde"[: rnd.randint(1, 5)]) for _ in range(rnd.randint(1, 5))]
        words += letters * rnd.randint(1, 9) + [f"w{rnd.randrange(40)}" for _ in range(rnd.randint(0, 4))]
    return words[:size]


def test_runs_are_found_in_any_mixture_of_periods():
    rnd = random.Random(5)
    for _ in range(300):
        texts = [repetitive(rnd, rnd.randint(0, 90)) for _ in range(rnd.randint(1, 4))]
        words = np.array([zlib.crc32(w.encode()) for t in texts for w in t], np.uint64)
        want, at = [], 0
        for t in texts:
            want += [(at + s, n, q) for s, n, q in plain_runs(t)]
            at += len(t)
        assert periodic_runs.find_runs(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts])) == want


@pytest.mark.parametrize("period", [1, 3, 50_000])
def test_very_long_runs_are_followed_to_their_ends(period):
    words = np.arange(400_000, dtype=np.uint64) % np.uint64(period)
    assert periodic_runs.find_runs(words, np.zeros(len(words), np.int64)) == [(0, len(words), period)]


def test_collapsed_texts_keep_one_period(spark, write_documents, odd_texts):
    rnd = random.Random(6)
    texts = [*odd_texts, "go " * 7 + "on", *[" ".join(repetitive(rnd, 60)) for _ in range(20)]]
    docs = spark.read.parquet(f"{write_documents(texts)}/documents.parquet")
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = WORD.findall(texts[r.doc_id] or "")
        if len(words) < 1000:
            runs = plain_runs(words)
            assert [tuple(x) for x in r.runs] == runs
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    best = {r.doc_id: r for r in periodic_runs.summarize_runs(docs).collect()}
    assert best[len(odd_texts)][1:6] == (1, 0, 7, 1, 7000)
    assert best[0][1:6] == (0, None, None, None, None)


def line_key(line):
    return line.strip(" \t\n\v\f\r").translate(SMALL)


def kept_lines(texts, min_docs=5):
    """For every text, by place, the lines that stay."""
    held = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            if len(line_key(line)) >= 40:
                held.setdefault(line_key(line), set()).add(i)

    def stays(i, line):
        ids = held.get(line_key(line), ())
        return len(ids) < min_docs or i == max(ids)

    return [[line for line in (t or "").split("\n") if stays(i, line)] for i, t in texts]


@pytest.mark.parametrize("partitions,batch", [(1, 3), (1, 10_000), (40, 3), (40, 10_000)])
def test_common_lines_stay_in_the_last_document(spark, write_documents, odd_texts, partitions, batch):
    """Few rows a batch and many ranges: a common line crosses their borders."""
    rnd = random.Random(7)
    lines = [f"{i} a made-up notice that stands in several documents é" for i in range(30)]
    texts = list(odd_texts)
    for _ in range(150):
        own = [rnd.choice(lines[: rnd.choice([1, 4, 30])]) for _ in range(rnd.randint(0, 6))]
        own = [rnd.choice([x, x.upper().replace("É", "é"), f"\t {x}\r", "short", ""]) for x in own]
        texts.append("\n".join(own))
    docs = spark.read.parquet(f"{write_documents(texts)}/documents.parquet")
    settings = {
        "spark.sql.shuffle.partitions": partitions, "spark.sql.execution.arrow.maxRecordsPerBatch": batch,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = repeated_lines.drop_lines(docs, repeated_lines.keep_bitmaps(docs)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = kept_lines(list(enumerate(texts)))
    assert len(got) == len(texts) and any(r.n_dropped for r in got)
    for r in got:
        assert r.text == "\n".join(want[r.doc_id])
        assert r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 == r.n_dropped + len(want[r.doc_id])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_documents_lose_their_common_lines(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = []
    for (i, t), kept in zip(texts, kept_lines(texts), strict=True):
        n = (t or "").count("\n") + 1
        want.append((i, n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = repeated_lines.corpus_without_common_lines(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_rows_that_share_an_id_are_one_document(spark):
    line = "one made-up line with more than forty characters in it"
    rows = [(1, line), (1, line), (1, line + "\nmore"), (None, line), (2, line), (3, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_lines.keep_bitmaps(docs).count() == 0  # in three ids and a null one
    more = docs.union(spark.createDataFrame([(4, line)], docs.schema))
    kept = repeated_lines.drop_lines(more, repeated_lines.keep_bitmaps(more))
    assert sorted(r.text for r in kept.where(F.col("text") != "").collect()) == ["more", line]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summarize_runs(docs).count() == 0
    assert repeated_lines.drop_lines(docs, repeated_lines.keep_bitmaps(docs)).count() == 0
