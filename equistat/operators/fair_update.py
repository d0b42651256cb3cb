"""The fair center update and the standard (mean) update.

Both work on per-cluster statistics, a table with one small row per problem,
cluster and group, so they are cheap Spark queries whatever the data size.

Fair update of one cluster with group means ``mA``, ``mB`` and
``l = |mA - mB|``.  With ``NA``, ``NB`` the problem's group sizes,
``a = nA/NA``, ``b = nB/NB``, ``FA = sseA/NA`` and ``FB = sseB/NB``, start
from ``g = 1/2`` and for ``t = 1..10``:

1. ``x = (1-g) b l / (g a + (1-g) b)`` (0 when the denominator is 0);
2. ``fA = FA + a x^2`` and ``fB = FB + b (l-x)^2``;
3. stop when ``|fA - fB| < 1e-8``, else move ``g`` by ``2^-(t+1)``, up when
   ``fA > fB`` and down otherwise.

The new center is ``mA + (x/l)(mB - mA)`` with the last ``x`` computed.  A
cluster with ``l = 0`` takes ``mA``, a one-group cluster that group's mean,
and an empty cluster keeps its center.  Only clusters with both groups and
``l > 0`` are *mixed*.

With ``coupling="global"`` all mixed clusters of a problem share one ``g``;
``FA``/``FB`` sum ``sse/N`` over every cluster of the problem and ``fA``/``fB``
add up the terms of all mixed clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equistat.functions.vectors import sq_dist
from equistat.operators.step_sql import BISECTION_STEPS, fair_step_sql, standard_step_sql, wide_sql
from equistat.operators.views import temp_views


def _mean(sums: Column, n: Column, dim: Column) -> Column:
    return F.when(n > 0, F.slice(F.transform(sums, lambda s: s / n), 1, dim))


def moments(stats: DataFrame, centers: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key..., cluster_id, grp, n, mean, sse`` for groups with points.

    ``sse`` is the squared error around the group mean, computed from the
    distances to the cluster center (``sum_sq - n |mean - center|^2``), which
    keeps precision when coordinates are large, and clamped at 0.
    """
    j = stats.join(centers.select(*key, "cluster_id", "center"), [*key, "cluster_id"])
    mean = _mean(F.col("sums"), F.col("n"), F.size("center"))
    return j.select(
        *key,
        "cluster_id",
        "grp",
        F.col("n").cast("long").alias("n"),
        mean.alias("mean"),
        F.greatest(F.col("sum_sq") - F.col("n") * sq_dist(mean, F.col("center")), F.lit(0.0)).alias("sse"),
    )


def update(
    stats: DataFrame,
    centers: DataFrame,
    key: Sequence[str],
    scope: str,
    method: str = "fair",
    coupling: str = "cluster",
) -> DataFrame:
    """One update of every center from per-cluster statistics.

    ``centers``: ``key..., scope, cluster_id, center``.  Returns the rows of
    the wide statistics with ``new_center``, ``moved`` and ``mixed``.
    """
    spark = stats.sparkSession
    with temp_views(spark, stats=stats, centers=centers) as v:
        wide = wide_sql(f"SELECT * FROM {v['stats']}", v["centers"], key, scope)
        if method == "fair":
            text = fair_step_sql(wide, key, coupling)
        elif method == "standard":
            text = standard_step_sql(wide)
        else:
            raise ValueError("method must be 'standard' or 'fair'")
        return spark.sql(text)


def _fold_sq(a: list, b: list) -> float:
    s = 0.0
    for x, y in zip(a, b):
        s = s + (x - y) * (x - y)
    return s


def _balanced_shifts(cost_a: float, cost_b: float, pairs: list) -> list:
    """How far each center goes from its cluster's A mean towards its B mean.

    ``pairs`` holds, per mixed cluster, the A share, the B share and the distance
    between the two means.  One weight on group A decides all shifts; it is halved
    in on until both groups' costs agree, by the rule of
    :func:`equistat.operators.step_sql.bisection_sql`.
    """
    weight, step = 0.5, 0.25
    shifts: list = []
    for _ in range(BISECTION_STEPS):
        shifts, added_a, added_b = [], 0.0, 0.0
        for a, b, apart in pairs:
            pull_b = (1.0 - weight) * b
            pull = weight * a + pull_b
            shift = pull_b * apart / pull if pull else 0.0
            shifts.append(shift)
            added_a += a * shift * shift
            added_b += b * (apart - shift) * (apart - shift)
        excess = (cost_a + added_a) - (cost_b + added_b)
        if abs(excess) < 1e-8:
            break
        weight += step if excess > 0 else -step
        step /= 2
    return shifts


def update_problem(clusters: list, method: str = "fair", coupling: str = "cluster") -> list:
    """Update the centers of one problem from its collected statistics.

    ``clusters``: one dict per center with ``center`` (list) and, per group
    ``a``/``b``, ``n_*``, ``ss_*`` and ``sums_*`` (absent when the group has
    no points).  Returns ``(new_center, moved, mixed)`` per cluster, with the
    same formulas and operation order as the SQL update, so both give the
    same numbers.  Used by the Lloyd loop, where the statistics of all
    problems are a few rows already on the driver.
    """
    NA = sum(c.get("n_a") or 0 for c in clusters)
    NB = sum(c.get("n_b") or 0 for c in clusters)
    prepared = []
    for c in clusters:
        d = len(c["center"])
        info = {"center": c["center"], "n_a": c.get("n_a") or 0, "n_b": c.get("n_b") or 0}
        for g in ("a", "b"):
            n = info[f"n_{g}"]
            if n > 0:
                mean = [s / n for s in c[f"sums_{g}"][:d]]
                info[f"mean_{g}"] = mean
                info[f"sse_{g}"] = max(c[f"ss_{g}"] - n * _fold_sq(mean, c["center"]), 0.0)
            else:
                info[f"mean_{g}"] = None
                info[f"sse_{g}"] = None
        both = info["n_a"] > 0 and info["n_b"] > 0
        info["l"] = math.sqrt(_fold_sq(info["mean_a"], info["mean_b"])) if both else None
        info["mixed"] = both and info["l"] > 0
        info["a"] = info["n_a"] / NA if NA else None
        info["b"] = info["n_b"] / NB if NB else None
        info["fa"] = info["sse_a"] / NA if (NA and info["sse_a"] is not None) else None
        info["fb"] = info["sse_b"] / NB if (NB and info["sse_b"] is not None) else None
        prepared.append(info)

    if method == "fair":
        if coupling == "cluster":
            for p in prepared:
                if p["mixed"]:
                    p["x"] = _balanced_shifts(p["fa"], p["fb"], [(p["a"], p["b"], p["l"])])[0]
        elif coupling == "global":
            fa_all = 0.0
            fb_all = 0.0
            for p in prepared:
                fa_all = fa_all + (p["fa"] if p["fa"] is not None else 0.0)
                fb_all = fb_all + (p["fb"] if p["fb"] is not None else 0.0)
            order = sorted((i for i, p in enumerate(prepared) if p["mixed"]), key=lambda i: clusters[i]["cluster_id"])
            xs = _balanced_shifts(fa_all, fb_all, [(prepared[i]["a"], prepared[i]["b"], prepared[i]["l"]) for i in order])
            for i, x in zip(order, xs):
                prepared[i]["x"] = x
        else:
            raise ValueError("coupling must be 'cluster' or 'global'")

    out = []
    for c, p in zip(clusters, prepared):
        if method == "standard":
            n = p["n_a"] + p["n_b"]
            if n > 0:
                d = len(p["center"])
                sa = c["sums_a"][:d] if c.get("sums_a") is not None else None
                sb = c["sums_b"][:d] if c.get("sums_b") is not None else None
                total = sb if sa is None else sa if sb is None else [u + v for u, v in zip(sa, sb)]
                new = [s / n for s in total][: len(p["center"])]
            else:
                new = p["center"]
            mixed = False
        else:
            if p["mixed"]:
                x, l = p["x"], p["l"]
                new = [u + (x / l) * (v - u) for u, v in zip(p["mean_a"], p["mean_b"])]
            elif p["mean_a"] is not None:
                new = p["mean_a"]
            elif p["mean_b"] is not None:
                new = p["mean_b"]
            else:
                new = p["center"]
            mixed = p["mixed"]
        out.append((new, math.sqrt(_fold_sq(new, p["center"])), mixed))
    return out
