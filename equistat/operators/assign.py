"""Nearest-center assignment for many clustering problems at once.

A *problem* is one set of centers (a clustering run, a choice of K), identified by
key columns.  Points carry a *scope* column (their dataset); each problem names the
scope it clusters, and every point meets all problems of its scope.

These centers are parameters, not data, so they are held on the driver and sent along
with the tasks; points are never shuffled.  Centers that come with the data, such as
those of every uploaded file, are a table instead: see
:mod:`equistat.operators.fits`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from equistat.operators.blocks import by_scope, cluster_sums, nearest, pack
from equistat.operators.literal import values_frame


class Problems:
    """Centers of many problems, held on the driver.

    ``rows`` are dicts with the key columns, the scope, ``cluster_id`` and ``center``.
    ``each`` lists every problem's key, scope, cluster ids and centers, by ascending
    cluster id.
    """

    def __init__(self, spark: SparkSession, rows: list, key: Sequence[str], scope: str, schema: StructType):
        self.spark, self.key, self.scope = spark, list(key), scope
        centers = [StructField("cluster_id", IntegerType()), StructField("center", ArrayType(DoubleType()))]
        self.schema = StructType([schema[k] for k in [*self.key, scope]] + centers)
        self.rows = [
            tuple(r[k] for k in self.key) + (r[scope], int(r["cluster_id"]), [float(x) for x in r["center"]]) for r in rows
        ]
        found: dict = {}
        for *name, cluster, center in self.rows:
            found.setdefault(tuple(name), []).append((cluster, center))
        self.each = []
        for (*name, scope_value), centers in found.items():
            ids, places = zip(*sorted(centers, key=lambda c: c[0]), strict=True)
            self.each.append((tuple(name), scope_value, ids, np.array(places)))

    @property
    def flat(self) -> DataFrame:
        """``key..., scope, cluster_id, center``, one row per center."""
        return values_frame(self.spark, self.rows, self.schema)

    @classmethod
    def from_frame(cls, centers: DataFrame, key: Sequence[str], scope: str) -> "Problems":
        chosen = centers.select(*key, scope, "cluster_id", "center")
        return cls(centers.sparkSession, chosen.collect(), key, scope, chosen.schema)


def _by_scope(problems: Problems) -> dict:
    found: dict = {}
    for problem in problems.each:
        found.setdefault(problem[1], []).append(problem)
    return found


def assign(points: DataFrame, problems: Problems, keep: Sequence[str] = ()) -> DataFrame:
    """``key..., keep..., grp, cluster_id, sq_dist`` for every point and every problem
    of its scope; ties go to the lowest cluster id, so a repeated center only gets
    points under its lowest id."""
    wanted, keep = _by_scope(problems), list(keep)
    keys = StructType([problems.schema[k] for k in problems.key])
    own = [points.schema[k] for k in keep] + [StructField("grp", StringType())]
    schema = StructType([*keys, *own, StructField("cluster_id", IntegerType()), StructField("sq_dist", DoubleType())])
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scope, at, x in by_scope(batch):
                kept = batch.select([*keep, "grp"]).take(pa.array(at))
                for name, _, ids, centers in wanted.get(scope, ()):
                    cluster, apart = nearest(x, centers)
                    key = [pa.repeat(pa.scalar(v, arrow.field(i).type), len(at)) for i, v in enumerate(name)]
                    columns = [*key, *kept.columns, pa.array(np.array(ids, np.int32)[cluster]), pa.array(apart)]
                    yield pa.record_batch(columns, schema=arrow)

    return points.select(F.col(problems.scope).alias("scope"), "features", "grp", *keep).mapInArrow(rows, schema)


def summed(problems: Problems, blocks: Callable) -> Callable:
    """A function for ``mapInArrow``: a task's sums for each problem, cluster and group with points.

    ``blocks`` turns the task's batches into blocks of points.
    """
    wanted = _by_scope(problems)
    arrow = to_arrow_schema(stats_schema(problems))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for scope, x, is_a in blocks(batches):
            for name, _, ids, centers in wanted.get(scope, ()):
                sums = cluster_sums(x, is_a, centers)
                have = total.get(name)
                total[name] = (ids, sums if have is None else have[1] + sums)
        out = [
            (*name, ids[k], "BA"[g], int(sums[k, g, 0]), float(sums[k, g, 1]), sums[k, g, 2:].tolist())
            for name, (ids, sums) in total.items()
            for k, g in zip(*np.nonzero(sums[:, :, 0]), strict=True)
        ]
        columns = zip(*out, strict=True) if out else [[]] * len(arrow)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return rows


def stats_schema(problems: Problems) -> StructType:
    """``key..., cluster_id, grp, n, sum_sq, sums``."""
    return StructType(
        [problems.schema[k] for k in problems.key]
        + [
            StructField("cluster_id", IntegerType()),
            StructField("grp", StringType()),
            StructField("n", LongType()),
            StructField("sum_sq", DoubleType()),
            StructField("sums", ArrayType(DoubleType())),
        ]
    )


def added_up(partial: DataFrame, problems: Problems) -> DataFrame:
    """The tasks' sums, added up; the shuffle carries one row per task and group at most."""
    dim = max((centers.shape[1] for *_, centers in problems.each), default=0)
    sums = F.filter(F.array(*[F.sum(F.get("sums", F.lit(j))) for j in range(dim)]), lambda s: s.isNotNull())
    total = partial.groupBy(*problems.key, "cluster_id", "grp").agg(
        F.sum("n").alias("n"), F.sum("sum_sq").alias("sum_sq"), sums.cast("array<double>").alias("sums")
    )
    return total


def cluster_stats(points: DataFrame, problems: Problems) -> DataFrame:
    """Per problem, cluster and group: ``n``, ``sum_sq`` (summed squared distance to
    the cluster's center) and ``sums`` (coordinate sums)."""
    chosen = points.select(F.col(problems.scope).alias("scope"), "features", "grp")
    return added_up(chosen.mapInArrow(summed(problems, pack), stats_schema(problems)), problems)
