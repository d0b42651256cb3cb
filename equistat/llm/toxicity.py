"""Toxicity of documents from two Kneser-Ney language models over words.

One model is learned from toxic documents, one from ordinary ones.  Both discount
the words they saw and hand the freed share down to the words' beginnings, so that
an insult's stem counts under any ending, and from there to counts over the whole
corpus, which both share; so rare expressions speak for neither side.  A text's score
compares its log-likelihoods per word, over all of it and over the two words that
speak most for either side, and a logistic curve turns them into a probability.

Words are runs of letters.  Texts in scripts without spaces need to be split into
words before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm.text_arrays import TextBlock, blocks, mix, repeats
from equistat.session import job_dir

#: Bytes of a word's beginning.
STEM_BYTES = 4
#: Large, since many words of a corpus stand in one text only.
DISCOUNT = 2.0
TOP_WORDS = 2
FOLDS = 3
#: Counted words that a task holds before it hands them on.
HELD = 2_000_000
#: Labels up to this many (some 200 MB) go to the texts; beyond, both are shuffled.
BROADCAST_LABELS = 1 << 23

#: Small letters; ASCII digits and punctuation separate words.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32


def _keys(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Of every word: its key and that of its beginning, which no word has."""
    starts, ends = block.words
    return block.word_hashes, mix(block.hashes(starts, np.minimum(starts + STEM_BYTES, ends)) + np.uint64(1))


def count_words(texts: DataFrame) -> DataFrame:
    """From ``text`` and ``mark``: in how many texts of each mark a word stands.

    The mark is kind times FOLDS plus fold, or -1 for a text that only counts for the
    whole corpus.  Columns: ``word``, ``stem``, ``n`` (all texts), and ``t0``.. and ``o0``..,
    the toxic and the ordinary texts of each fold.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            word, stem, mark, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            own = word + mix(mark.astype(np.uint64) + np.uint64(2))
            order = np.argsort(own)
            own = own[order]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            at = order[first]
            return word[at], stem[at], mark[at], np.add.reduceat(n[order], first)

        def batch_of(word: np.ndarray, stem: np.ndarray, mark: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"word": word.view(np.int64), "stem": stem.view(np.int64), "mark": mark, "n": n})

        for batch in batches:
            marks = batch["mark"].to_numpy()
            for start, end, block in blocks(batch["text"], letters=_LETTERS):
                word, stem = _keys(block)
                if len(word):
                    once = ~repeats(word, block.word_text)[0]
                    mark = marks[start:end][block.word_text[once]]
                    held.append(summed([(word[once], stem[once], mark, np.ones(len(mark), np.int64))]))
                if sum(len(x[0]) for x in held) > HELD:
                    held = [summed(held)]
                    if len(held[0][0]) > HELD // 2:
                        yield batch_of(*held.pop())
        if held:
            yield batch_of(*summed(held))

    counted = texts.select("text", "mark").mapInArrow(rows, "word long, stem long, mark int, n long")
    folds = [
        F.sum(F.when(F.col("mark") == y * FOLDS + i, F.col("n")).otherwise(0)).alias(f"{kind}{i}")
        for y, kind in enumerate("ot")
        for i in range(FOLDS)
    ]
    return counted.groupBy("word", "stem").agg(F.sum("n").alias("n"), *folds)


@dataclass(frozen=True)
class Words:
    """Log-likelihood ratios of words and beginnings, by ascending key.

    Each has one for every fold left out, and at last that of all folds.  ``unknown``
    holds those of words that neither kind of text has, ``unseen`` what a word adds to
    the ratio of its beginning.
    """

    keys: np.ndarray
    ratios: np.ndarray
    unseen: np.ndarray
    unknown: np.ndarray

    def of(self, block: TextBlock, column: int) -> np.ndarray:
        """The ratio of every word of the block."""
        word, stem = _keys(block)
        out = np.full(len(word), self.unknown[column])
        if len(self.keys):
            for keys, more in ((stem, self.unseen[column]), (word, 0.0)):
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                known = self.keys[at] == keys
                out[known] = self.ratios[at[known], column] + more
        return out


def learn(counted: DataFrame) -> Words:
    """Both models from the counts of ``count_words``, compared word by word."""
    models = range(FOLDS + 1)
    sides = [(kind, i) for kind in "to" for i in models]

    def seen(kind: str, without: int) -> Column:
        return sum((F.col(f"{kind}{i}") for i in range(FOLDS) if i != without), F.lit(0))

    def kept(n: Column) -> Column:
        return F.greatest(n - DISCOUNT, F.lit(0.0))

    def totals(table: DataFrame) -> dict[str, float]:
        sums = [F.sum(f"{k}_{i}").alias(f"{k}_{i}") for k, i in sides] + [F.sum("n").alias("n")]
        row = table.agg(*sums, *(F.sum(kept(F.col(f"{k}_{i}"))).alias(f"kept_{k}_{i}") for k, i in sides)).first()
        found = {name: float(x or 0) for name, x in row.asDict().items()}
        # the share that discounting leaves to the shorter expression
        return found | {f"left_{k}_{i}": 1 - found[f"kept_{k}_{i}"] / max(found[f"{k}_{i}"], 1) for k, i in sides}

    words = counted.select("word", "stem", "n", *(seen(k, i).alias(f"{k}_{i}") for k, i in sides))
    # as Kneser and Ney do, a beginning counts once for every different word that has it
    types = [F.count_if(F.col(f"{k}_{i}") > 0).alias(f"{k}_{i}") for k, i in sides]
    stems = words.groupBy("stem").agg(F.sum("n").alias("n"), *types)
    of_words, of_stems = totals(words), totals(stems)

    def share(n: Column, side: str, of: dict[str, float], lower: Column) -> Column:
        return kept(n) / max(of[side], 1) + of[f"left_{side}"] * lower

    corpus = F.col("n") / max(of_stems["n"], 1)
    stems = stems.select("stem", F.col("n").alias("all"), F.greatest(*(F.col(f"{k}_{i}") for k, i in sides)).alias("most"),
        *(share(F.col(f"{k}_{i}"), f"{k}_{i}", of_stems, corpus).alias(f"stem_{k}_{i}") for k, i in sides))
    of_stem = [F.log(F.col(f"stem_t_{i}") / F.col(f"stem_o_{i}")).cast("float").alias(f"r{i}") for i in models]
    known = words.where(F.greatest(*(F.col(f"{k}_{i}") for k, i in sides)) > DISCOUNT).join(stems, "stem")
    lower = {f"{k}_{i}": F.col(f"stem_{k}_{i}") * F.col("n") / F.col("all") for k, i in sides}
    own = {side: share(F.col(side), side, of_words, lower[side]) for side in lower}
    of_word = [F.log(own[f"t_{i}"] / own[f"o_{i}"]).cast("float").alias(f"r{i}") for i in models]
    rows = known.select(F.col("word").alias("key"), *of_word).union(
        stems.where(F.col("most") > DISCOUNT).select(F.col("stem").alias("key"), *of_stem)
    ).toArrow()

    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    unseen, unknown = (np.array([np.log(of[f"left_t_{i}"] / of[f"left_o_{i}"]) for i in models]) for of in (of_words, of_stems))
    return Words(keys[order], np.stack([rows[f"r{i}"].to_numpy()[order] for i in models], axis=1), unseen, unseen + unknown)


def evidence(words: Words, block: TextBlock, column: int = FOLDS) -> np.ndarray:
    """Per text: mean log-likelihood ratio, those of its most toxic and its most ordinary words, log size and 1."""
    first = block.first_word
    sizes = np.diff(first)
    out = np.zeros((block.n, 5))
    out[:, 3:] = np.stack([np.log1p(sizes), np.ones(block.n)], axis=1)
    if not sizes.any():
        return out
    ratio, text = words.of(block, column), block.word_text
    out[:, 0] = np.bincount(text, ratio, block.n) / np.maximum(sizes, 1)
    once = ~repeats(block.word_hashes, text)[0]
    ratio, text = ratio[once], text[once]
    ratio = ratio[np.lexsort((-ratio, text))]
    at, first = np.arange(len(text)), np.searchsorted(text, np.arange(block.n + 1))
    for column, end in ((1, at - first[text] < TOP_WORDS), (2, first[text + 1] - at <= TOP_WORDS)):
        out[:, column] = np.bincount(text[end], ratio[end], block.n) / TOP_WORDS
    return out


@dataclass(frozen=True)
class Model:
    words: Words
    curve: np.ndarray

    def score(self, block: TextBlock) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence(self.words, block) @ self.curve, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, l2: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with steps that never lose ground."""
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ (x @ w) + l2 * (w @ w) / 2
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - l2 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
    return w


def fit(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 2_500, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic",
) -> Model:
    """Learn the words of all labelled documents, and the shared counts of all documents.

    Only the curve, five weights, is fitted on a sample: at most ``sample_rows``
    documents of either kind, drawn by a hash of their text.  The models scoring them
    for that had not seen them.  The curve is corrected for the true share of toxic
    documents.  Without documents of both kinds, no text counts as toxic.

    Of labelled copies of a text, one counts; it is toxic if any is.  An id that stands
    in several rows takes the label of any of them for all its texts.
    """
    spark = docs.sparkSession
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg((F.max(label_col) > 0).alias("y"))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text <> ''")
    path = job_dir(spark, "toxicity")
    # copies of a text would make its rare words look frequent
    hashed = texts.select("id", F.xxhash64("text").alias("hash")).join(known, "id")
    hashed.groupBy("hash").agg(F.min("id").alias("id"), F.max("y").alias("y"), F.count("*").alias("copies")).write.parquet(f"{path}/labels")
    single = spark.read.parquet(f"{path}/labels")
    counts = {row["y"]: row for row in single.groupBy("y").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")).collect()}
    if len(counts) < 2:
        nothing = np.zeros(FOLDS + 1)
        return Model(Words(np.empty(0, np.uint64), np.empty((0, FOLDS + 1), np.float32), nothing, nothing), np.array([0.0, 0.0, 0.0, 0.0, -5.0]))

    fold = F.pmod("hash", F.lit(FOLDS)).cast("int")
    marks = single.select("id", "hash", (F.col("y").cast("int") * FOLDS + fold).alias("mark"))
    if sum(row["texts"] for row in counts.values()) <= BROADCAST_LABELS:
        marks = F.broadcast(marks)
    hashes = texts.withColumn("hash", F.xxhash64("text"))
    marked = hashes.join(marks, ["id", "hash"], "left").select("text", F.coalesce("mark", F.lit(-1)).alias("mark"))
    count_words(marked).write.parquet(f"{path}/words")
    words = learn(spark.read.parquet(f"{path}/words"))

    n = min(sample_rows, *(row["texts"] for row in counts.values()))
    drawn = [single.where(F.col("y") == y).orderBy(F.xxhash64("hash"), "hash").limit(n) for y in (True, False)]
    sample = hashes.join(F.broadcast(drawn[0].union(drawn[1])), ["id", "hash"])
    shared = spark.sparkContext.broadcast(words)

    def unseen_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for start, end, block in blocks(batch["text"], letters=_LETTERS):
                every = np.stack([evidence(shared.value, block, i) for i in range(FOLDS)])
                own = every[folds[start:end], np.arange(end - start)]
                yield pa.record_batch({"y": batch["y"][start:end], "x": pa.array(list(own), pa.list_(pa.float64()))})

    rows = sample.select("text", "y", fold.alias("fold")).mapInArrow(unseen_by, "y boolean, x array<double>").toArrow()
    y = rows["y"].to_numpy().astype(float)
    curve = logistic(np.array(rows["x"].to_pylist()), y)
    curve[-1] += np.log(counts[True]["rows"] / counts[False]["rows"])
    shared.unpersist()
    return Model(words, curve)


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the probability that it is toxic.

    Whole texts are scored; a null or empty text gets the score of a text that
    speaks for neither side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch["text"], letters=_LETTERS):
                yield pa.record_batch({id_col: batch["id"][start:end], "score": pa.array(shared.value.score(block))})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, f"`{id_col}` {kind}, score double")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one label in five is held out to measure the model."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
