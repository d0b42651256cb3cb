"""Clustering jobs over the labelled point store and the starting centers.

A *run* (``run_id``) clusters the valid points of one dataset from its
starting centers.  Runs that share a dataset each get their own rows.  The
point side is read once per pass and joined to the runs of its dataset; the
runs' centers are a parameter-sized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.operators import metrics as mx
from equistat.operators.assign import Problems, assign, cluster_stats
from equistat.operators.fair_update import moments, update
from equistat.operators.lloyd import LloydResult, lloyd
from equistat.plans import tables
from equistat.sources.points import dataset_dimensions, valid_points

KEY = ["run_id"]
SCOPE = "dataset"
MAX_ITER = 20
TOL = 1e-4


def run_inputs(spark: SparkSession, tables_dir: str):
    centers = tables.start_centers(spark, tables_dir)
    dims = dataset_dimensions(centers)
    points = valid_points(tables.labelled_points(spark, tables_dir), dims)
    return centers, points


def _start_stats(spark: SparkSession, tables_dir: str):
    centers, points = run_inputs(spark, tables_dir)
    problems = Problems.from_frame(centers, KEY, SCOPE)
    return problems.flat, cluster_stats(points, problems)


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows, valid points and group sizes."""
    centers = tables.start_centers(spark, tables_dir)
    return mx.group_totals(tables.labelled_points(spark, tables_dir), dataset_dimensions(centers))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid point of each run, with its nearest starting center."""
    centers, points = run_inputs(spark, tables_dir)
    return assign(points, Problems.from_frame(centers, KEY, SCOPE), keep=["point_id"]).select(
        "run_id", "point_id", "cluster_id", "sq_dist"
    )


def standard_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta per run: mean squared distance to the nearest starting center."""
    centers, stats = _start_stats(spark, tables_dir)
    return mx.objectives(stats, centers, KEY).select("run_id", "n", "delta")


def group_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and group (A and B, both always present): size and mean cost."""
    centers, stats = _start_stats(spark, tables_dir)
    o = mx.objectives(stats, centers, KEY)
    return o.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.lit("A").alias("grp"), F.col("n_a").alias("n"), F.col("cost_a").alias("cost")),
                F.struct(F.lit("B").alias("grp"), F.col("n_b").alias("n"), F.col("cost_b").alias("cost")),
            )
        ).alias("g"),
    ).select("run_id", "g.grp", "g.n", "g.cost")


def fair_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phi per run: the larger of the two groups' mean costs."""
    centers, stats = _start_stats(spark, tables_dir)
    return mx.objectives(stats, centers, KEY).select("run_id", "phi")


def cluster_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A and B counts nearest to each starting center, empty ones included."""
    centers, stats = _start_stats(spark, tables_dir)
    return mx.composition(stats, centers, KEY)


def cluster_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, cluster and group: count, mean and squared error."""
    centers, stats = _start_stats(spark, tables_dir)
    return moments(stats, centers, KEY)


def cluster_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, cluster and group: points, summed cost and share of the
    group's cost."""
    _, stats = _start_stats(spark, tables_dir)
    return mx.cost_breakdown(stats, KEY)


def cluster_representation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each cluster's A/B mix compares with its run's."""
    centers, stats = _start_stats(spark, tables_dir)
    return mx.representation(mx.composition(stats, centers, KEY), KEY)


def fairness_audit_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: sizes, Delta, both group costs, Phi, worse group."""
    centers, stats = _start_stats(spark, tables_dir)
    runs = centers.groupBy("run_id").agg(
        F.first("dataset").alias("dataset"), F.count(F.lit(1)).cast("int").alias("k")
    )
    o = mx.objectives(stats, centers, KEY)
    return runs.join(o, "run_id").select(
        "run_id",
        "dataset",
        "k",
        "n",
        "n_a",
        "n_b",
        "delta",
        "cost_a",
        "cost_b",
        "phi",
        F.when(F.col("cost_a") >= F.col("cost_b"), "A").otherwise("B").alias("worse_grp"),
    )


def _fair_update(spark: SparkSession, tables_dir: str, coupling: str) -> DataFrame:
    centers, stats = _start_stats(spark, tables_dir)
    stepped = update(stats, centers, KEY, SCOPE, "fair", coupling)
    return stepped.select(
        "run_id", "cluster_id", F.col("new_center").alias("center"), "moved", "mixed"
    )


def fair_center_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fair Lloyd step from the starting centers, cluster by cluster."""
    return _fair_update(spark, tables_dir, "cluster")


def fair_center_update_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fair step with one balancing weight shared by a run's clusters."""
    return _fair_update(spark, tables_dir, "global")


def _lloyd(spark, tables_dir, method, coupling="cluster", shift="mixed") -> LloydResult:
    centers, points = run_inputs(spark, tables_dir)
    return lloyd(
        points, centers, KEY, SCOPE, method=method, max_iter=MAX_ITER, tol=TOL, coupling=coupling, shift=shift
    )


def standard_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard Lloyd from each run's starting centers: final centers, their
    point counts and the number of iterations."""
    res = _lloyd(spark, tables_dir, "standard")
    comp = mx.composition(res.stats, res.centers, KEY)
    return res.centers.join(comp.drop("center"), KEY + ["cluster_id"]).select(
        "run_id", "cluster_id", "center", (F.col("n_a") + F.col("n_b")).alias("n"), "iterations"
    )


def _fair_centers(res: LloydResult) -> DataFrame:
    comp = mx.composition(res.stats, res.centers, KEY)
    return res.centers.join(comp.drop("center"), KEY + ["cluster_id"]).select(
        "run_id", "cluster_id", "center", "n_a", "n_b", "iterations"
    )


def fair_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair Lloyd from each run's starting centers until the mixed clusters'
    shift falls below the tolerance."""
    return _fair_centers(_lloyd(spark, tables_dir, "fair"))


def fair_kmeans_shift_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair Lloyd whose stopping shift counts every center's move."""
    return _fair_centers(_lloyd(spark, tables_dir, "fair", shift="all"))


def fair_kmeans_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair Lloyd with one balancing weight shared by all clusters of a run."""
    return _fair_centers(_lloyd(spark, tables_dir, "fair", coupling="global"))


def fair_kmeans_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and iteration of fair Lloyd: shift, Delta and Phi."""
    return _lloyd(spark, tables_dir, "fair").trace


def clustering_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fairness audit of standard k-means: final centers, their A/B make-up
    and the run's totals, Delta and Phi on every row."""
    res = _lloyd(spark, tables_dir, "standard")
    comp = mx.composition(res.stats, res.centers, KEY)
    o = mx.objectives(res.stats, res.centers, KEY)
    return comp.join(o, KEY).select(
        "run_id",
        "cluster_id",
        "center",
        comp["n_a"],
        comp["n_b"],
        "n",
        o["n_a"].alias("n_a_total"),
        o["n_b"].alias("n_b_total"),
        "delta",
        "phi",
    )


def fair_vs_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phi and Delta of standard and of fair k-means from the same start.

    Both methods are problems of one Lloyd run, so each pass over the
    validated points serves both.
    """
    centers, points = run_inputs(spark, tables_dir)
    both = with_methods(centers)
    res = lloyd(points, both, ["method", *KEY], SCOPE, max_iter=MAX_ITER, tol=TOL, method_col="method")
    o = mx.objectives(res.stats, both, ["method", *KEY])
    return o.select("run_id", "method", "n", "n_a", "n_b", "phi", "delta")


def with_methods(centers: DataFrame) -> DataFrame:
    """The centers once per method, with a ``method`` column."""
    return centers.select(F.explode(F.array(F.lit("standard"), F.lit("fair"))).alias("method"), "*")


def cost_by_k(spark: SparkSession, tables_dir: str, run_id: int = 7, max_k: int = 7) -> DataFrame:
    """Delta and Phi of standard and fair k-means for K = 1..max_k, starting
    from the first K centers of one run."""
    centers, points = run_inputs(spark, tables_dir)
    run = centers.where((F.col("run_id") == run_id) & (F.col("cluster_id") < max_k))
    # center c belongs to every problem K > c
    by_k = run.select(
        F.explode(F.sequence(F.col("cluster_id") + 1, F.lit(max_k))).alias("k"), SCOPE, "cluster_id", "center"
    )
    both = with_methods(by_k)
    res = lloyd(points, both, ["method", "k"], SCOPE, max_iter=MAX_ITER, tol=TOL, method_col="method")
    it = res.centers.groupBy("method", "k").agg(F.max("iterations").alias("iterations"))
    o = mx.objectives(res.stats, both, ["method", "k"])
    return o.join(it, ["method", "k"]).select("method", "k", "delta", "phi", "iterations")


def fair_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid point labelled with its cluster under the fair centers."""
    res = _lloyd(spark, tables_dir, "fair")
    _, points = run_inputs(spark, tables_dir)
    return assign(points, Problems.from_frame(res.centers, KEY, SCOPE), keep=["point_id"]).select(
        "run_id", "point_id", "grp", "cluster_id", "sq_dist"
    )
