"""K-means fits for any number of files or datasets, each with centers of its own.

With thousands of uploads the centers are data too, so they are a table: one row for
each *fit* (a scope and a method) that holds all its centers.  An iteration joins that
table with the packed points by scope, adds up the sums of each cluster, moves the
centers, and writes the table anew.  Nothing of it passes through the driver.

Points are dealt out by ranges of scope and a hash of the point.  Small files stay
together, and a file with a large share of all points is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equistat.operators.blocks import cluster_sums, matrix, packed
from equistat.operators.fair_update import update_problem
from equistat.session import job_dir

#: Fits whose sums a task holds before it hands them on.
HELD_FITS = 10_000
_FIT = ["scope", "method", "iterations", "k", "centers"]
_FIGURES = {
    "n": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "phi": pa.float64(), "delta": pa.float64(),
    "centers": pa.list_(pa.list_(pa.float64())),
}


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over blocks joined with fits: a row for each fit with its sums, as bytes."""
    held: dict = {}
    schema = None

    def added() -> pa.RecordBatch:
        fits, sums = zip(*held.values(), strict=True)
        columns = [pa.array([f[i] for f in fits], schema.field(c).type) for i, c in enumerate(_FIT)]
        return pa.record_batch([*columns, pa.array([s.tobytes() for s in sums])], names=[*_FIT, "sums"])

    for batch in batches:
        schema = batch.schema
        for *fit, dim, x, is_a in zip(*(batch[c] for c in (*_FIT, "dim", "x", "is_a")), strict=True):
            fit = [v.as_py() for v in fit]
            centers = np.frombuffer(fit[-1]).reshape(fit[-2], -1)
            sums = cluster_sums(matrix(x, dim.as_py()), np.frombuffer(is_a.as_buffer(), bool), centers)
            have = held.get((fit[0], fit[1]))
            held[fit[0], fit[1]] = (fit, sums if have is None else have[1] + sums)
            if len(held) >= HELD_FITS:
                yield added()
                held.clear()
    if held:
        yield added()


def _clusters(centers: np.ndarray, sums: np.ndarray) -> list[dict]:
    """The statistics of one fit as :func:`update_problem` takes them."""
    out = []
    for k, center in enumerate(centers.tolist()):
        own = {"cluster_id": k, "center": center}
        for g, (n, apart, *coordinates) in zip("ba", sums[k].tolist(), strict=True):
            if n:
                own |= {f"n_{g}": int(n), f"ss_{g}": apart, f"sums_{g}": coordinates}
        out.append(own)
    return out


def _moved(max_iter: int, tol: float):
    """Over fits with the sums of their tasks: the fits with new centers, and whether they are done."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centers, iterations, done = [], [], []
            for method, i, k, c, sums in zip(*(batch[n].to_pylist() for n in ("method", "iterations", "k", "centers", "sums")), strict=True):
                old = np.frombuffer(c).reshape(k, -1)
                total = np.sum([np.frombuffer(s).reshape(k, 2, -1) for s in sums], axis=0)
                new, moves, mixed = zip(*update_problem(_clusters(old, total), method), strict=True)
                settled = max(moves) <= tol if method == "standard" else sum(m for m, x in zip(moves, mixed, strict=True) if x) < tol
                centers.append(np.array(new, float).tobytes())
                iterations.append(i + 1)
                done.append(settled or i + 1 >= max_iter)
            columns = [batch["scope"], batch["method"], pa.array(iterations, pa.int32()), batch["k"], pa.array(centers, pa.binary()), pa.array(done, pa.bool_())]
            yield pa.record_batch(columns, names=[*_FIT, "done"])

    return rows


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over fits with the sums of their tasks: sizes and mean squared distances."""
    for batch in batches:
        out = []
        for k, c, sums in zip(*(batch[n].to_pylist() for n in ("k", "centers", "sums")), strict=True):
            (n_b, apart_b), (n_a, apart_a) = np.sum([np.frombuffer(s).reshape(k, 2, -1) for s in sums], axis=0)[:, :, :2].sum(axis=0).tolist()
            phi = max(apart_a / n_a if n_a else 0.0, apart_b / n_b if n_b else 0.0)
            centers = np.frombuffer(c).reshape(k, -1).tolist()
            out.append((int(n_a + n_b), int(n_a), int(n_b), phi, (apart_a + apart_b) / (n_a + n_b), centers))
        figures = [pa.array([row[i] for row in out], t) for i, t in enumerate(_FIGURES.values())]
        yield pa.record_batch([*(batch[c] for c in _FIT[:3]), *figures], names=[*_FIT[:3], *_FIGURES])


def fit_each(
    points: DataFrame, start: Sequence[Sequence[float]], *, scope: str, methods: Sequence[str] = ("standard", "fair"),
    max_iter: int = 20, tol: float = 1e-4,
) -> DataFrame:
    """Fit every scope by every method, from the same starting centers.

    ``points`` are valid points ``scope, features, grp`` as long as the centers.  The rules
    are those of :func:`equistat.operators.lloyd.lloyd`.  One row per scope and method:
    ``method, n, n_a, n_b, phi, delta, iterations`` and ``centers``.  No points, no rows.
    """
    path = job_dir(points.sparkSession, "fits")
    written: list[str] = []

    def kept(table: DataFrame) -> DataFrame:
        """The table, written once, so that later steps start from its files."""
        written.append(f"{path}/{len(written)}")
        table.write.parquet(written[-1])
        return points.sparkSession.read.schema(table.schema).parquet(written[-1])

    start = np.array(start, float)
    kind = points.schema[scope].dataType.simpleString()
    fit = f"scope {kind}, method string, iterations int, k int, centers binary"
    own = points.select(F.col(scope).alias("scope"), "features", "grp").where("scope is not null")
    blocks = kept(packed(own.repartitionByRange("scope", F.xxhash64("features")).sortWithinPartitions("scope")))

    def with_sums(fits: DataFrame) -> DataFrame:
        """Each fit with a list of its sums, one from each task that holds points of it."""
        partial = blocks.join(fits.select(*_FIT), "scope").select(*_FIT, "dim", "x", "is_a").mapInArrow(_sums, f"{fit}, sums binary")
        rest = [F.first(c).alias(c) for c in _FIT[2:]]
        return partial.groupBy("scope", "method").agg(*rest, F.collect_list("sums").alias("sums"))

    fits = kept(blocks.select("scope").distinct().select(
        "scope", F.explode(F.array(*map(F.lit, methods))).alias("method"), F.lit(0).alias("iterations"),
        F.lit(len(start)).alias("k"), F.lit(start.tobytes()).alias("centers"),
    ))
    begun = len(written)
    while begun == len(written) or not fits.isEmpty():
        moved = kept(with_sums(fits).mapInArrow(_moved(max_iter, tol), f"{fit}, done boolean"))
        fits = moved.where("not done")
    settled = points.sparkSession.read.schema(moved.schema).parquet(*written[begun:]).where("done")
    figures = "n long, n_a long, n_b long, phi double, delta double, centers array<array<double>>"
    found = kept(with_sums(settled).mapInArrow(_measured, f"scope {kind}, method string, iterations int, {figures}"))
    return found.withColumnRenamed("scope", scope)
