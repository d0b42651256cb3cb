"""Lloyd iterations, standard or fair, for many problems at once.

The centers of all problems are a parameter-sized table (problems times K
rows) that the driver keeps between iterations, as Spark's own k-means does.
Each iteration is one Spark job over the points, kept in packed blocks: assign
every point of an active problem to its nearest current center, aggregate
per-cluster statistics, apply the update, and return the new centers.  Plans
stay flat because every iteration starts from the same blocks, and a lost
executor only costs the current iteration.

Stopping, per problem:

* ``method="standard"``: stop after the first iteration in which no center
  moved by more than ``tol`` (Euclidean);
* ``method="fair"``: stop after the first iteration whose shift is below
  ``tol``, where the shift sums the moves of mixed clusters
  (``shift="mixed"``) or of all clusters (``shift="all"``);
* and in any case after ``max_iter`` iterations.

After the loop one more pass assigns the points to the final centers, giving
the final group counts and costs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from equistat.operators.assign import Problems, added_up, stats_schema, summed
from equistat.operators.blocks import packed, unpack
from equistat.operators.fair_update import update_problem
from equistat.operators.literal import values_frame


@dataclass
class LloydResult:
    """Outputs of a Lloyd run, as small DataFrames."""

    centers: DataFrame  # key..., scope, cluster_id, center, iterations
    stats: DataFrame  # key..., cluster_id, grp, n, sum_sq, sums (final centers)
    costs: DataFrame  # key..., n, n_a, n_b, delta, cost_a, cost_b, phi (final centers)
    trace: DataFrame  # key..., iteration, shift, delta, phi


def problem_costs(stats: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per problem: sizes, Delta, each group's mean cost and Phi.

    An empty group costs 0; Delta is null without points.
    """
    g = F.col("grp")
    agg = stats.groupBy(*key).agg(
        F.sum("n").cast("long").alias("n"),
        F.coalesce(F.sum(F.when(g == "A", F.col("n"))), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.sum(F.when(g == "B", F.col("n"))), F.lit(0)).cast("long").alias("n_b"),
        F.sum("sum_sq").alias("_ss"),
        F.sum(F.when(g == "A", F.col("sum_sq"))).alias("_ss_a"),
        F.sum(F.when(g == "B", F.col("sum_sq"))).alias("_ss_b"),
    )
    cost_a = F.when(F.col("n_a") > 0, F.col("_ss_a") / F.col("n_a")).otherwise(F.lit(0.0))
    cost_b = F.when(F.col("n_b") > 0, F.col("_ss_b") / F.col("n_b")).otherwise(F.lit(0.0))
    return agg.select(
        *key,
        "n",
        "n_a",
        "n_b",
        F.when(F.col("n") > 0, F.col("_ss") / F.col("n")).alias("delta"),
        cost_a.alias("cost_a"),
        cost_b.alias("cost_b"),
        F.greatest(cost_a, cost_b).alias("phi"),
    )


def _costs(n, n_a, n_b, ss, ss_a, ss_b):
    cost_a = ss_a / n_a if n_a else 0.0
    cost_b = ss_b / n_b if n_b else 0.0
    return (ss / n if n else None), max(cost_a, cost_b)


def lloyd(
    points: DataFrame,
    centers: DataFrame,
    key: Sequence[str],
    scope: str,
    method: str = "fair",
    max_iter: int = 20,
    tol: float = 1e-4,
    coupling: str = "cluster",
    shift: str = "mixed",
    method_col: str | None = None,
) -> LloydResult:
    """Run Lloyd iterations for every problem in ``centers``.

    ``points``: ``scope, features, grp`` ('A'/'B'), valid rows only.
    ``centers``: ``key..., scope, cluster_id, center`` (parameter-sized).
    With ``method_col`` (one of the key columns) each problem names its own
    method, so standard and fair runs over the same points share every pass.
    """
    if method not in ("standard", "fair"):
        raise ValueError("method must be 'standard' or 'fair'")
    if method_col is not None and method_col not in key:
        raise ValueError("method_col must be one of the key columns")
    if shift not in ("mixed", "all"):
        raise ValueError("shift must be 'mixed' or 'all'")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    spark: SparkSession = points.sparkSession
    key = list(key)
    nk = len(key)
    start = Problems.from_frame(centers, key, scope)
    schema = start.schema
    state = {}
    for r in start.rows:
        state[r[:nk] + (r[-2],)] = {"scope": r[nk], "center": r[-1], "iterations": 0, "active": True}

    def current(active_only: bool) -> list:
        return [
            dict(zip(schema.names, k[:nk] + (v["scope"], k[nk], v["center"])))
            for k, v in state.items()
            if v["active"] or not active_only
        ]

    # packed once; every pass reads the blocks
    blocks = packed(points.withColumn("scope", F.col(scope))).persist(StorageLevel.MEMORY_AND_DISK)

    def run_pass(rows: list) -> list:
        """One distributed pass: statistics of the given problems' clusters."""
        if not rows:
            return []
        p = Problems(spark, rows, key, scope, schema)
        return added_up(blocks.mapInArrow(summed(p, unpack), stats_schema(p)), p).collect()

    records = []  # (key..., iteration, shift, delta, phi of the centers it started from)
    try:
        for it in range(1, max_iter + 1):
            rows = current(active_only=True)
            if not rows:
                break
            stat_rows = run_pass(rows)
            per_cluster: dict = {}
            for r in stat_rows:
                g = "a" if r["grp"] == "A" else "b"
                d = per_cluster.setdefault(tuple(r[k] for k in key) + (int(r["cluster_id"]),), {})
                d[f"n_{g}"] = int(r["n"])
                d[f"ss_{g}"] = float(r["sum_sq"])
                d[f"sums_{g}"] = list(r["sums"])
            by_problem: dict = {}
            for row in rows:
                pk = tuple(row[k] for k in key)
                ck = pk + (int(row["cluster_id"]),)
                by_problem.setdefault(pk, []).append(
                    {"cluster_id": ck[-1], "center": state[ck]["center"], **per_cluster.get(ck, {})}
                )
            for pk, clusters in by_problem.items():
                how = pk[list(key).index(method_col)] if method_col else method
                if how not in ("standard", "fair"):
                    raise ValueError(f"unknown method {how!r}")
                results = update_problem(clusters, how, coupling)
                moves = [m for _, m, _ in results]
                if how == "standard":
                    done = max(moves) <= tol
                    shift_value = sum(moves)
                else:
                    shift_value = sum(moves) if shift == "all" else sum(m for _, m, mixed in results if mixed)
                    done = shift_value < tol
                na = sum(c.get("n_a", 0) for c in clusters)
                nb = sum(c.get("n_b", 0) for c in clusters)
                ssa = sum(c.get("ss_a", 0.0) for c in clusters)
                ssb = sum(c.get("ss_b", 0.0) for c in clusters)
                delta, phi = _costs(na + nb, na, nb, ssa + ssb, ssa, ssb)
                records.append(pk + (it, shift_value, delta, phi))
                for c, (new, _, _) in zip(clusters, results):
                    st = state[pk + (c["cluster_id"],)]
                    st["center"] = list(new)
                    st["iterations"] = it
                    st["active"] = (not done) and it < max_iter

        stat_rows = run_pass(current(active_only=False))
    finally:
        blocks.unpersist()

    final_stats = values_frame(spark, [tuple(r) for r in stat_rows], stats_schema(start))
    costs = problem_costs(final_stats, key)

    final_cost: dict = {}
    for r in stat_rows:
        acc = final_cost.setdefault(tuple(r[k] for k in key), [0, 0, 0.0, 0.0])
        g = 0 if r["grp"] == "A" else 1
        acc[g] += int(r["n"])
        acc[2 + g] += float(r["sum_sq"])
    # Iteration t's centers are scored by iteration t+1's statistics, or by
    # the final pass for a problem's last iteration.
    by_it = {rec[:nk] + (rec[nk],): rec for rec in records}
    trace_rows = []
    for rec in records:
        pk, it, shift_value = rec[:nk], rec[nk], rec[nk + 1]
        nxt = by_it.get(pk + (it + 1,))
        if nxt is not None:
            delta, phi = nxt[nk + 2], nxt[nk + 3]
        else:
            na, nb, ssa, ssb = final_cost.get(pk, [0, 0, 0.0, 0.0])
            delta, phi = _costs(na + nb, na, nb, ssa + ssb, ssa, ssb)
        trace_rows.append(pk + (it, shift_value, delta, phi))
    trace_schema = StructType(
        [schema[k] for k in key]
        + [
            StructField("iteration", IntegerType()),
            StructField("shift", DoubleType()),
            StructField("delta", DoubleType()),
            StructField("phi", DoubleType()),
        ]
    )
    trace = values_frame(spark, trace_rows, trace_schema)
    center_rows = [k[:nk] + (v["scope"], k[nk], v["center"], v["iterations"]) for k, v in state.items()]
    centers_out = values_frame(spark, 
        center_rows, StructType(list(schema.fields) + [StructField("iterations", IntegerType())])
    )
    return LloydResult(centers=centers_out, stats=final_stats, costs=costs, trace=trace)
