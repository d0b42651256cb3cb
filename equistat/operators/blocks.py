"""Points in blocks, and the distance work on whole blocks at once.

Clustering reads the same points again and again.  They are therefore packed once
into blocks of some thousand points of one scope (a dataset or an uploaded file): a
matrix of coordinates and a flag for group A.  Inside a task numpy finds the nearest
center of all points of a block together, and only sums leave the task.

Squared differences are added coordinate by coordinate and ties go to the first
center, so a distance does not depend on how the points are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def by_scope(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Of each scope in a batch of ``scope``, ``features``: its value, its rows, and their
    coordinates as a matrix with a row for each dimension."""
    scopes = pc.dictionary_encode(batch["scope"], null_encoding="encode")
    codes = scopes.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    borders = np.searchsorted(codes[order], np.arange(len(scopes.dictionary) + 1))
    for i, scope in enumerate(scopes.dictionary.to_pylist()):
        rows = order[borders[i] : borders[i + 1]]
        values = batch["features"].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield scope, rows, np.ascontiguousarray(values.reshape(len(rows), -1).T)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Blocks of ``scope``, coordinates and group flags from rows ``scope, features, grp``."""
    for batch in batches:
        is_a = pc.equal(batch["grp"], "A").to_numpy(zero_copy_only=False)
        for scope, rows, x in by_scope(batch):
            yield scope, x, is_a[rows]


def packed(points: DataFrame) -> DataFrame:
    """A row for each block of valid points: ``scope``, ``dim``, ``x`` and ``is_a``.

    ``points`` has ``scope, features, grp``; all features of a scope have one length.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scope, x, is_a in pack([batch]):
                yield pa.record_batch({
                    "scope": pa.array([scope], batch["scope"].type), "dim": pa.array([len(x)], pa.int32()),
                    "x": pa.array([x.tobytes()]), "is_a": pa.array([is_a.tobytes()]),
                })

    kind = points.schema["scope"].dataType.simpleString()
    return points.select("scope", "features", "grp").mapInArrow(rows, f"scope {kind}, dim int, x binary, is_a binary")


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """The blocks that :func:`packed` wrote."""
    for batch in batches:
        for scope, dim, x, is_a in zip(*(batch[c] for c in ("scope", "dim", "x", "is_a")), strict=True):
            yield scope.as_py(), matrix(x, dim.as_py()), np.frombuffer(is_a.as_buffer(), bool)


def matrix(x: pa.Scalar, dim: int) -> np.ndarray:
    """Coordinates stored as bytes, a row for each dimension."""
    return np.frombuffer(x.as_buffer(), np.float64).reshape(dim, -1)


def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every column of ``x``, the number of the nearest row of ``centers`` and its squared distance."""
    at, best = np.zeros(x.shape[1], np.int64), np.full(x.shape[1], np.inf)
    for k, center in enumerate(centers):
        apart = np.zeros(x.shape[1])
        for have, want in zip(x, center, strict=True):
            apart += np.square(have - want)
        closer = apart < best
        at[closer] = k
        np.copyto(best, apart, where=closer)
    return at, best


def cluster_sums(x: np.ndarray, is_a: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Sums over the points nearest to each center: [center, group B or A, (count, squared distance, coordinates)]."""
    at, apart = nearest(x, centers)
    slot = 2 * at + is_a
    columns = [np.bincount(slot, w, 2 * len(centers)) for w in (None, apart, *x)]
    return np.stack(columns, axis=-1).astype(float).reshape(len(centers), 2, -1)
