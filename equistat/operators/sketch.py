"""Count-Min and Count Sketch: build, look up, merge and score.

A sketch is a table of cells ``keys..., spec_id, row_id, bucket, counter``;
a missing cell counts 0.  Shapes and hash coefficients come from a sketch
spec table (one row per spec and hash row), a parameter table that is
collected once and turned into a literal array, so hashing an item against
every hash row is one ``explode`` inside generated code, with no join.

In hash row r of a spec with prime P and width W, item u falls in bucket
``((a*u + b) mod P) mod W`` (non-negative, exact for any 64-bit u).  The
Count Sketch also gives u the sign +1 when ``(a'*u + b') mod P`` is even and
-1 otherwise.  Counters are plain sums, so a sketch does not depend on the
order, batching or partitioning of its items, and sketches of disjoint
streams add cell by cell.

Building aggregates by cell, so the shuffle carries at most one row per cell
and partition whatever the data size; a hot item costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equistat.functions.hashing import affine_bucket, parity_sign

KINDS = ("cm", "cs")
#: Distinct items that a task counts before it hashes them.
HELD_ITEMS = 1 << 19


def spec_rows(specs: DataFrame, spec_ids: Sequence[int] | None = None) -> list:
    """Collect the (parameter-sized) spec rows, optionally for some specs."""
    if spec_ids is not None:
        specs = specs.where(F.col("spec_id").isin(list(spec_ids)))
    rows = specs.orderBy("spec_id", "row_id").collect()
    for r in rows:
        if not (1 <= r["prime"] < 2**31):
            raise ValueError("sketch prime must lie in 1 .. 2**31-1")
        if r["width"] < 1 or r["depth"] < 1:
            raise ValueError("sketch depth and width must be at least 1")
    return rows


def _hash_rows(rows: list, kind: str) -> Column:
    """Literal array of the hash rows of one sketch kind."""
    a_col, b_col = ("cm_a", "cm_b") if kind == "cm" else ("cs_a", "cs_b")
    structs = []
    for r in rows:
        structs.append(
            F.struct(
                F.lit(r["spec_id"]).cast("int").alias("spec_id"),
                F.lit(r["row_id"]).cast("int").alias("row_id"),
                F.lit(r["depth"]).cast("int").alias("depth"),
                F.lit(r["width"]).cast("long").alias("width"),
                F.lit(r["prime"]).cast("long").alias("prime"),
                F.lit(r[a_col]).cast("long").alias("a"),
                F.lit(r[b_col]).cast("long").alias("b"),
                F.lit(r["sign_a"]).cast("long").alias("sa"),
                F.lit(r["sign_b"]).cast("long").alias("sb"),
            )
        )
    return F.array(*structs)


def hash_items(items: DataFrame, rows: list, kind: str, keep: Sequence[str]) -> DataFrame:
    """One row per item and hash row: ``keep..., spec_id, row_id, depth,
    bucket, sign`` (sign is 1 for Count-Min)."""
    exploded = items.select(*keep, F.explode(_hash_rows(rows, kind)).alias("_h"))
    h = F.col("_h")
    bucket = affine_bucket(F.col("item"), h["a"], h["b"], h["prime"], h["width"])
    sign = parity_sign(F.col("item"), h["sa"], h["sb"], h["prime"]) if kind == "cs" else F.lit(1)
    return exploded.select(
        *keep,
        h["spec_id"].alias("spec_id"),
        h["row_id"].alias("row_id"),
        h["depth"].alias("depth"),
        bucket.alias("bucket"),
        sign.cast("int").alias("sign"),
    )


def partial_sketches(items: DataFrame, rows: list) -> DataFrame:
    """Cells of both sketch kinds over ``port, item``, one set for each part of the items:
    ``kind, port, spec_id, row_id, bucket, counter``.  Their sums are the sketches.

    Each task counts equal items first and hashes an item once with its count.  It holds
    at most about two times ``HELD_ITEMS`` of them, however many there are.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(pa.table({"port": batch["port"], "item": batch["item"], "n": np.ones(len(batch), np.int64)}))
            size += len(batch)
            if size >= 2 * HELD_ITEMS:
                held = [_counted(held)]
                size = len(held[0])
                if size >= HELD_ITEMS:
                    yield from _hashed(held[0], rows)
                    held, size = [], 0
        if size:
            yield from _hashed(_counted(held), rows)

    schema = "kind string, port int, spec_id int, row_id int, bucket int, counter long"
    return items.select("port", "item").mapInArrow(cells, schema)


def _counted(parts: list[pa.Table]) -> pa.Table:
    """``port, item, n`` with every item of a port once."""
    counts = pa.concat_tables(parts).group_by(["port", "item"]).aggregate([("n", "sum")])
    return counts.select(["port", "item", "n_sum"]).rename_columns(["port", "item", "n"])


def _hashed(counts: pa.Table, rows: list) -> Iterator[pa.RecordBatch]:
    """The cells of each hash row and kind over counted items."""
    ports = counts["port"].combine_chunks().dictionary_encode("encode")
    port, item, n = ports.indices.to_numpy(), counts["item"].to_numpy(), counts["n"].to_numpy()
    residues = {p: item % p for p in {r["prime"] for r in rows}}
    for r in rows:
        prime, width = r["prime"], r["width"]
        affine = lambda a, b, u=residues[prime], p=prime: (a % p * u + b % p) % p
        signs = 1 - 2 * (affine(r["sign_a"], r["sign_b"]) % 2)
        for kind, a, b, weight in (("cm", r["cm_a"], r["cm_b"], n), ("cs", r["cs_a"], r["cs_b"], n * signs)):
            cell, counter = _summed(port * np.int64(width) + affine(a, b) % width, weight)
            yield pa.record_batch({
                "kind": pa.repeat(kind, len(cell)),
                "port": ports.dictionary.take(pa.array(cell // width)),
                "spec_id": np.full(len(cell), r["spec_id"], np.int32),
                "row_id": np.full(len(cell), r["row_id"], np.int32),
                "bucket": (cell % width).astype(np.int32),
                "counter": counter.astype(np.int64),
            })


def _summed(cells: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells with the sum of their weights; one that sums to 0 may be missing."""
    if cells.max() < 4 * len(cells):
        sums = np.bincount(cells, weights)
        found = np.flatnonzero(sums)
        return found, sums[found]
    found, at = np.unique(cells, return_inverse=True)
    return found, np.bincount(at, weights)


def build_sketch(
    items: DataFrame,
    specs: DataFrame,
    kind: str,
    keys: Sequence[str] = ("port",),
    weight: str | None = None,
    spec_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Cells ``keys..., spec_id, row_id, bucket, counter`` of one sketch kind.

    ``items`` holds an ``item`` column; each row adds ``weight`` (1 when
    None) times the item's sign to its bucket in every hash row.  Feeding
    exact counts with ``weight="freq"`` gives the same sketch with fewer
    hashes.  Cells whose counter is 0 are left out.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    rows = spec_rows(specs, spec_ids)
    keep = [*keys, "item"] + ([weight] if weight else [])
    hashed = hash_items(items, rows, kind, keep)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    return (
        hashed.groupBy(*keys, "spec_id", "row_id", "bucket")
        .agg(F.sum(w * F.col("sign")).cast("long").alias("counter"))
        .where(F.col("counter") != 0)
    )


def merge_sketches(cells: DataFrame, keys: Sequence[str] = ("port",)) -> DataFrame:
    """Add sketches over ``keys`` cell by cell: ``spec_id, row_id, bucket, counter``."""
    return (
        cells.groupBy(*[c for c in cells.columns if c not in (*keys, "counter")])
        .agg(F.sum("counter").cast("long").alias("counter"))
        .where(F.col("counter") != 0)
    )


def estimate(
    keys_df: DataFrame,
    cells: DataFrame,
    specs: DataFrame,
    kind: str,
    keys: Sequence[str] = ("port",),
    spec_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Estimates for the distinct items of ``keys_df`` (``keys..., item``).

    Count-Min: ``est_cm``, the least of the item's counters (bigint).
    Count Sketch: ``est_cs``, the median of sign times counter over the
    spec's rows; for an even depth the mean of the middle two (double).
    Missing cells count 0.  Returns ``keys..., spec_id, item, est``.
    """
    rows = spec_rows(specs, spec_ids)
    hashed = hash_items(keys_df.select(*keys, "item"), rows, kind, [*keys, "item"])
    looked = hashed.join(cells, [*keys, "spec_id", "row_id", "bucket"], "left")
    value = F.col("sign") * F.coalesce(F.col("counter"), F.lit(0))
    if kind == "cm":
        est = F.min(value).cast("long").alias("est_cm")
    else:
        # one value for each hash row of the spec
        ordered = F.sort_array(F.collect_list(value.cast("double")))
        n = F.size(ordered)
        middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
        est = middle.alias("est_cs")
    return looked.groupBy(*keys, "spec_id", "item").agg(est)


def relative_error(freq: Column, est: Column) -> Column:
    return F.abs(freq - est) / freq


def sketch_accuracy(
    hitters: DataFrame, est_cm: DataFrame, est_cs: DataFrame, keys: Sequence[str] = ("port",)
) -> DataFrame:
    """Mean relative error of both sketches over the heavy hitters.

    ``keys..., spec_id, n_hitters, avg_err_cm, avg_err_cs``; one row per key
    and spec, with zeros when a key has no hitters.
    """
    joined = (
        hitters.join(est_cm, [*keys, "item"]).join(est_cs, [*keys, "spec_id", "item"])
    )
    return joined.groupBy(*keys, "spec_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_hitters"),
        F.coalesce(F.avg(relative_error(F.col("freq"), F.col("est_cm"))), F.lit(0.0)).alias("avg_err_cm"),
        F.coalesce(F.avg(relative_error(F.col("freq"), F.col("est_cs"))), F.lit(0.0)).alias("avg_err_cs"),
    )
