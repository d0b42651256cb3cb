"""Groups of near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its five-word shingles, repeated shingles told
apart by their occurrence number.  A sketch holds, for one random order of all
shingles, the few smallest of a text *in the order the text has them*; so texts
with the same words in another order seldom agree.  Documents that share a sketch
are candidates.  Aligning their shingle sequences within a band around the
diagonal then decides: aligned shingles over all shingles of both must reach the
similarity.

Large groups are never expanded into pairs.  In every sketch's bucket, members
are compared with a pivot, the member that shares most buckets, and whoever is
already connected to it needs no comparison.  Buckets whose members are still
apart go on with further pivots until every pair was compared or is connected.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equistat.llm.graph import components, rehang, short_lived_shuffles
from equistat.llm.text_arrays import TextBlock, blocks, mix
from equistat.session import job_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches a document gets, and shingles in each: a pair of similarity 0.8
#: shares none of them once in 100,000 pairs.  With fewer shingles in a sketch,
#: documents that merely share a passage would meet too often.
SKETCHES, SKETCH_SHINGLES = 40, 6
#: Texts of few shingles get further sketches of two; both kinds overlap in size so
#: that similar texts always have one in common.
SHORT_SHINGLES, SHORT_SKETCHES = 15, 16

#: Bits of a text's marks, which rule out most unlike pairs before their texts are compared.
MARK_BITS = 512

#: Pivots of a bucket that one row holds while others are compared with them.
PIVOT_LIST = 256
#: Most pivots that a bucket's members are compared with in one round; further ones follow in the next.
MOST_PIVOTS = 4096

_SEEDS = np.random.default_rng(5).integers(0, 2**63, (SKETCHES, 2), dtype=np.uint64) | np.uint64(1)


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingle hashes in text order, and where each text's begin.

    A text of one to four words is one shingle; one without words has none.
    """
    at, window = block.windows(SHINGLE_WORDS)
    text = block.word_text[at]
    n_words = np.diff(block.first_word)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(SHINGLE_WORDS - 1):
            more = n_words[short] > i
            whole[more] = mix(whole[more] + block.word_hashes[block.first_word[short[more]] + i])
        order = np.argsort(np.concatenate([text, short]), kind="stable")
        text, window = np.concatenate([text, short])[order], np.concatenate([window, whole])[order]
    own = mix(window + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    run = np.flatnonzero(new)
    occurrence = np.zeros(len(own), np.uint64)
    occurrence[order] = np.arange(len(own)) - np.repeat(run, np.diff(np.append(run, len(own))))
    labelled = np.where(occurrence > 0, mix(window + occurrence), window)
    return labelled, np.searchsorted(text, np.arange(block.n + 1))


def sketch(labelled: np.ndarray, first: np.ndarray, sketches: int, length: int) -> np.ndarray:
    """Texts x sketches: the smallest shingles under each random order, joined in text order."""
    sizes = np.diff(first)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    # few shingles of a long text can be among the smallest; texts left short are done in full
    enough = 6 * length
    bound = np.uint64(2**63) // np.maximum(sizes, 1).astype(np.uint64) * np.uint64(enough)
    bounds = np.where(sizes > enough, bound, np.uint64(2**64 - 1))[text_of]
    out = np.zeros((len(sizes), sketches), np.uint64)
    need = np.minimum(sizes, length)
    for r, (seed, odd) in enumerate(_SEEDS[:sketches]):
        value = (labelled ^ seed) * odd
        value ^= value >> np.uint64(31)
        low = value <= bounds
        lacking = np.bincount(text_of[low], minlength=len(sizes)) < need
        if lacking.any():
            low |= lacking[text_of]
        at = np.flatnonzero(low)
        at = at[np.lexsort((value[at], text_of[at]))]
        begin = np.searchsorted(text_of[at], np.arange(len(sizes)))
        at = np.sort(at[np.arange(len(at)) - begin[text_of[at]] < length])
        begin = np.concatenate([[0], np.cumsum(need)[:-1]])
        joined = np.full(len(sizes), 64 * length + r, np.uint64)
        for i in range(length):
            more = need > i
            joined[more] = mix(joined[more] * np.uint64(31) + labelled[at[begin[more] + i]])
        out[:, r] = joined
    return out


def keys_of(labelled: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """All sketches of each text."""
    keys = sketch(labelled, first, SKETCHES, SKETCH_SHINGLES)
    short = np.flatnonzero(np.diff(first) <= SHORT_SHINGLES)
    ends = np.concatenate([[0], np.cumsum(np.diff(first)[short])])
    few = labelled[np.isin(np.repeat(np.arange(len(keys)), np.diff(first)), short)]
    more = np.zeros((len(keys), SHORT_SKETCHES), np.uint64)
    more[short] = sketch(few, ends, SHORT_SKETCHES, 2)
    used = np.ones((len(keys), SKETCHES + SHORT_SKETCHES), bool)
    used[:, SKETCHES:] = np.isin(np.arange(len(keys)), short)[:, None]
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.hstack([keys, more])[used].view(np.int64)))


def marks(labelled: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Some bits for each text, of which every shingle flips one.

    Shingles that two texts share flip the same bits, so the texts' marks differ in
    no more bits than there are shingles in only one of them.
    """
    n = len(first) - 1
    at = np.repeat(np.arange(n), np.diff(first)) * MARK_BITS + (labelled >> np.uint64(33)).astype(np.int64) % MARK_BITS
    place, times = np.unique(at, return_counts=True)
    bits = np.zeros(n * MARK_BITS, bool)
    bits[place[times % 2 == 1]] = True
    longs = MARK_BITS // 64
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1, dtype=np.int32) * longs), pa.array(np.packbits(bits).view(np.int64))
    )


def may_be_similar(p: Column, similarity: float) -> Column:
    """Whether a row's text and text ``p`` can reach the similarity, by sizes and marks.

    Similar texts have few shingles of their own; these flip at most as many bits, and
    past five standard deviations (once in a million pairs) fewer, as some flip back.
    """
    long_enough = F.least(p["size"], "size") >= similarity * F.greatest(p["size"], "size")
    own = (1 - similarity) / (1 + similarity) * (p["size"] + F.col("size"))
    likely = MARK_BITS / 2 * (1 - F.exp(-2 * own / MARK_BITS)) + 5 * (MARK_BITS / 4) ** 0.5
    apart = [F.bit_count(p["marks"][i].bitwiseXOR(F.col("marks")[i])) for i in range(MARK_BITS // 64)]
    return long_enough & (reduce(Column.__add__, apart) <= F.least(own + 1e-6, likely))


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two shingle sequences align to at least the similarity.

    Only matches within the band that such a similarity leaves room for count;
    the most that keep their order (a longest increasing run) are the alignment.
    """
    most = min(len(a), len(b))
    total = len(a) + len(b)
    needed = similarity * total / (1 + similarity) - 1e-9
    if most < needed:
        return False
    order_a, order_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    sorted_b = b[order_b]
    at = np.minimum(np.searchsorted(sorted_b, a[order_a]), len(b) - 1)
    hit = sorted_b[at] == a[order_a]
    in_a, in_b = order_a[hit], order_b[at[hit]]
    near = np.abs(in_a - in_b) <= max(len(a), len(b)) - needed
    if near.sum() < needed:
        return False
    path = in_b[near][np.argsort(in_a[near])]
    if (np.diff(path) > 0).all():
        return True
    ends: list[int] = []
    for x in path.tolist():
        i = bisect_left(ends, x)
        ends[i : i + 1] = [x]
    return len(ends) >= needed


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, block in blocks(batch["text"]):
            labelled, first = shingles(block)
            sizes = np.diff(first)
            weight = np.arange(len(labelled), dtype=np.uint64) - np.repeat(first[:-1], sizes).astype(np.uint64)
            sums = np.zeros((2, len(labelled) + 1), np.uint64)
            np.cumsum(mix(labelled ^ weight), out=sums[0, 1:])
            np.cumsum(mix(labelled + weight * np.uint64(977)), out=sums[1, 1:])
            same = (sums[:, first[1:]] - sums[:, first[:-1]]).view(np.int64)
            yield pa.record_batch({
                "row": batch["row"][start:end],
                "same_a": pa.array(same[0]),
                "same_b": pa.array(same[1]),
                "size": pa.array(sizes),
                "keys": keys_of(labelled, first),
                "marks": marks(labelled, first),
            })


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, block in blocks(batch["text"]):
            labelled, first = shingles(block)
            codes = labelled.astype(np.uint32)
            each = [codes[i:j].tobytes() for i, j in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch({"a": batch["a"][start:end], "codes": pa.array(each, pa.binary())})


def _verified(similarity: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yes = [
                aligned(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32), similarity)
                for x, y in zip(batch["codes"], batch["pivot_codes"], strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(yes, pa.bool_()))

    return rows


def _connected(texts: DataFrame, prints: DataFrame, copies: DataFrame, similarity: float, codes_path: str) -> DataFrame:
    """``node`` and ``root`` of all rows in ``copies`` that are similar to another of them."""
    spark = texts.sparkSession
    firsts = prints.join(copies.select(F.col("node").alias("row")), "row", "left_semi")
    entries = firsts.select(F.explode("keys").alias("key"), F.col("row").alias("a"), "size")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(shared, "key").checkpoint()
    degree = entries.groupBy("a").agg(F.sum("n").alias("degree"))
    by_degree = Window.partitionBy("key").orderBy(F.desc("degree"), "a")
    about = degree.join(prints.selectExpr("row a", "marks"), "a")
    entries = entries.join(about, "a").select(
        "key", "a", "size", "marks", "degree", F.row_number().over(by_degree).alias("place")
    ).checkpoint()
    wanted = prints.join(degree.selectExpr("a row"), "row", "left_semi").selectExpr("row a", "id own", "text_hash own_hash")
    found = texts.drop("row").join(wanted, F.col("id").eqNullSafe(F.col("own")) & (F.col("text_hash") == F.col("own_hash")))
    found.select("a", "text").mapInArrow(_codes, "a long, codes binary").dropDuplicates(["a"]).write.parquet(codes_path)
    codes = spark.read.parquet(codes_path)

    def similar(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(codes, "a")
            .join(codes.selectExpr("a b", "codes pivot_codes"), "b")
            .mapInArrow(_verified(similarity), "a long, b long")
            .checkpoint()
        )

    def root_of(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("root"))

    # members of a large group share many buckets; one comparison each, with the pivot
    # that shares most, connects nearly all of them before buckets are looked at one by one
    pivot = F.struct(F.col("a").alias("b"), "size", "marks", "degree")
    central = entries.where("place = 1").select("key", pivot.alias("p"))
    plausible = entries.join(central, "key").where((F.col("a") != F.col("p.b")) & may_be_similar(F.col("p"), similarity))
    most_shared = F.max(F.struct("p.degree", "p.b")).alias("p")
    links = rehang(similar(plausible.groupBy("a").agg(most_shared).select("a", "p.b"))).checkpoint()
    entries = entries.drop("degree").join(root_of(links), "a", "left").withColumn("root", F.coalesce("root", "a")).checkpoint()
    first, width = 1, 1
    while not entries.isEmpty():
        pivot = F.struct(F.col("a").alias("b"), "size", "marks", "place", "root")
        chosen = entries.where(f"place < {first + width}").groupBy("key", F.expr(f"place div {PIVOT_LIST}"))
        pivots = chosen.agg(F.collect_list(pivot).alias("pivots")).select("key", "pivots")
        untried = F.filter(
            "pivots",
            lambda p: (p["place"] < F.col("place"))
            & (p["root"] != F.col("root"))
            & may_be_similar(p, similarity),
        )
        # a pair can meet in many buckets; it is told once
        partners = entries.join(pivots, "key").select("a", untried["b"].alias("b")).where(F.size("b") > 0)
        partners = partners.groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("b"))).alias("b"))
        found = similar(partners.select("a", F.explode("b").alias("b")))
        if not found.isEmpty():
            links = rehang(links.union(found)).checkpoint()
        # a bucket goes on while members that were no pivot yet are not known to be connected;
        # nodes that hang on the same one are, even before the components are complete
        first, width = first + width, min(16 * width, MOST_PIVOTS)
        entries = (
            entries.where(f"place >= {first}")
            .select("key", "a", "size", "marks", "place")
            .join(root_of(links), "a", "left")
            .withColumn("root", F.coalesce("root", "a"))
        )
        apart = entries.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
        entries = entries.join(apart.select("key"), "key", "left_semi").checkpoint()
    return components(links)


def near_duplicate_groups(
    docs: DataFrame, *, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``class_id``, ``text_hash`` and ``root``.

    ``class_id`` is the smallest id in the document's group, ``root`` a number of
    that group and ``text_hash`` the xxhash64 of the text.  Groups are the
    connected components of all found links.  Texts without a word are like no
    other, so each is its own group.  Rows that repeat an id count as documents
    of their own; rows without an id take part and keep their null.
    """
    spark = docs.sparkSession
    at = job_dir(spark, "near_duplicates")
    texts = docs.select(F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row struct<row: bigint, id: {kind}, text_hash: bigint>, same_a long, same_b long, size long, keys array<long>, marks array<long>"
    (
        texts.select("text", F.struct("row", "id", "text_hash").alias("row"))
        .mapInArrow(_fingerprints, schema)
        .select("row.*", "same_a", "same_b", "size", "keys", "marks")
        .write.parquet(f"{at}/prints")
    )
    prints = spark.read.parquet(f"{at}/prints")
    with_words = prints.where("size > 0")

    # equal shingle sequences need no comparison: their first row stands for them
    same = ["same_a", "same_b", "size"]
    copies = with_words.groupBy(*same).agg(F.min("row").alias("node"))
    with short_lived_shuffles(spark):
        roots = _connected(texts, prints, copies, similarity, f"{at}/codes")

    nodes = copies.join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("root"))
    rows = prints.select("row", "id", "text_hash", *same).join(nodes, same, "left").withColumn("root", F.coalesce("root", "row"))
    least = rows.groupBy("root").agg(F.min("id").alias("class_id"))
    return rows.join(least, "root").select(F.col("id").alias(id_col), "class_id", "text_hash", "root")


def one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: the smallest id of each group stays, with all columns.

    Of rows with the same id and text one stays.  Documents without an id stay only
    where their group has no id at all, one for each text.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col)
    least = groups.where(F.col(id_col).eqNullSafe(F.col("class_id")))
    stay = least.groupBy("root", F.col(id_col).alias("_id")).agg(F.min("text_hash").alias("_hash"))
    hashed = docs.withColumn("_text", F.xxhash64(text_col))
    found = hashed.join(stay, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
    turn = F.row_number().over(Window.partitionBy(F.col(id_col), "_text").orderBy("_text"))
    return found.withColumn("_turn", turn).where("_turn = 1").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document in the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "class_id")
