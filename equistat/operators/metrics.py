"""Fairness metrics of a clustering, from per-cluster statistics.

Every function here works on the output of
:func:`equistat.operators.assign.cluster_stats` (one row per problem,
cluster and group) and on the centers table, never on points, so each is a
small query once the single aggregation pass over the points is done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equistat.operators.lloyd import problem_costs
from equistat.sources.points import mark_points


def group_totals(points: DataFrame, dims: DataFrame) -> DataFrame:
    """Per dataset: rows, valid points, and the sizes of groups A and B."""
    marked = mark_points(points, dims)
    v = F.col("valid")
    return marked.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v).alias("n"),
        F.count_if(v & (F.col("grp") == "A")).alias("n_a"),
        F.count_if(v & (F.col("grp") == "B")).alias("n_b"),
    )


def composition(stats: DataFrame, centers: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key..., cluster_id, center, n_a, n_b`` for every center, empty
    clusters included."""
    g = F.col("grp")
    per = stats.groupBy(*key, "cluster_id").agg(
        F.sum(F.when(g == "A", F.col("n"))).alias("n_a"),
        F.sum(F.when(g == "B", F.col("n"))).alias("n_b"),
    )
    return centers.select(*key, "cluster_id", "center").join(per, [*key, "cluster_id"], "left").select(
        *key,
        "cluster_id",
        "center",
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
    )


def objectives(stats: DataFrame, problems: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per problem in ``problems`` (even without points): ``n, n_a, n_b,
    delta, cost_a, cost_b, phi``."""
    costs = problem_costs(stats, key)
    return problems.select(*key).distinct().join(costs, key, "left").select(
        *key,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        "delta",
        F.coalesce("cost_a", F.lit(0.0)).alias("cost_a"),
        F.coalesce("cost_b", F.lit(0.0)).alias("cost_b"),
        F.coalesce("phi", F.lit(0.0)).alias("phi"),
    )


def cost_breakdown(stats: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per problem, cluster and group with points: ``n``, ``total_cost`` and
    ``share`` (total_cost over the group's size in the whole problem)."""
    per_group = Window.partitionBy(*key, "grp")
    return stats.select(
        *key,
        "cluster_id",
        "grp",
        F.col("n").cast("long").alias("n"),
        F.col("sum_sq").alias("total_cost"),
        (F.col("sum_sq") / F.sum("n").over(per_group)).alias("share"),
    )


def representation(comp: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per cluster: counts, B share and balance against the problem's mix.

    ``balance = min(n_a*NB, n_b*NA) / max(n_a*NB, n_b*NA)``, products taken
    in double precision; null for an empty cluster or when a group is empty
    in the whole problem.
    """
    per_problem = Window.partitionBy(*key)
    w = comp.select(
        *key,
        "cluster_id",
        "n_a",
        "n_b",
        F.sum("n_a").over(per_problem).alias("NA"),
        F.sum("n_b").over(per_problem).alias("NB"),
    )
    size = F.col("n_a") + F.col("n_b")
    p = F.col("n_a").cast("double") * F.col("NB").cast("double")
    q = F.col("n_b").cast("double") * F.col("NA").cast("double")
    balance = F.when((size > 0) & (F.col("NA") > 0) & (F.col("NB") > 0), F.least(p, q) / F.greatest(p, q))
    return w.select(
        *key,
        "cluster_id",
        "n_a",
        "n_b",
        F.when(size > 0, F.col("n_b") / size).alias("b_share"),
        balance.alias("balance"),
    )
