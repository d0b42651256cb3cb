"""Clustering jobs started from randomized seeding, and the generator
experiment.

K per dataset is the number of starting centers of the dataset's first run
in the starting-center table; the seed is fixed so runs repeat.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.operators import metrics as mx
from equistat.operators.assign import Problems, cluster_stats
from equistat.operators.lloyd import lloyd
from equistat.operators.seeding import fit_centers
from equistat.plans.clustering import MAX_ITER, TOL, run_inputs, with_methods
from equistat.sources.generator import RADIUS, generate_points

SEED = 42
KEY = ["dataset"]
# The generator experiment: points per cluster ring and start run.
GENERATOR_DATASET = "ring_synthetic"
GENERATOR_RUN = 7
GENERATOR_K = 5


def _k_by_dataset(centers: DataFrame) -> dict:
    first = centers.groupBy("dataset").agg(F.min("run_id").alias("run_id"))
    rows = centers.join(first, ["dataset", "run_id"]).groupBy("dataset").agg(F.count(F.lit(1)).alias("k")).collect()
    return {r["dataset"]: int(r["k"]) for r in rows}


def seed_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K starting centers per dataset by k-means|| seeding, no Lloyd step."""
    centers, points = run_inputs(spark, tables_dir)
    return fit_centers(points, _k_by_dataset(centers), max_iter=0, seed=SEED)


def _scored(points: DataFrame, fitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    problems = Problems.from_frame(fitted.withColumn("scope", F.col("dataset")), KEY, "scope")
    stats = cluster_stats(points.withColumn("scope", F.col("dataset")), problems)
    return problems.flat, stats


def standard_kmeans_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard k-means per dataset with k-means|| seeding (Spark ML):
    ``dataset, cluster_id, center, n``."""
    centers, points = run_inputs(spark, tables_dir)
    fitted = fit_centers(points, _k_by_dataset(centers), max_iter=MAX_ITER, seed=SEED, tol=TOL)
    flat, stats = _scored(points, fitted)
    comp = mx.composition(stats, flat, KEY)
    return comp.select("dataset", "cluster_id", "center", (F.col("n_a") + F.col("n_b")).alias("n"))


def clustering_audit_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of seeded standard k-means: per cluster its center and A/B
    make-up, with the dataset's totals, Delta and Phi on every row."""
    centers, points = run_inputs(spark, tables_dir)
    fitted = fit_centers(points, _k_by_dataset(centers), max_iter=MAX_ITER, seed=SEED, tol=TOL)
    flat, stats = _scored(points, fitted)
    comp = mx.composition(stats, flat, KEY)
    o = mx.objectives(stats, flat, KEY)
    return comp.join(o, KEY).select(
        "dataset",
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


def fair_kmeans_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair k-means per dataset started from k-means|| seeds."""
    centers, points = run_inputs(spark, tables_dir)
    seeds = fit_centers(points, _k_by_dataset(centers), max_iter=0, seed=SEED)
    res = lloyd(
        points.withColumn("scope", F.col("dataset")),
        seeds.withColumn("scope", F.col("dataset")),
        KEY,
        "scope",
        method="fair",
        max_iter=MAX_ITER,
        tol=TOL,
    )
    comp = mx.composition(res.stats, res.centers, KEY)
    return res.centers.join(comp.drop("center"), KEY + ["cluster_id"]).select(
        "dataset", "cluster_id", "center", "n_a", "n_b", "iterations"
    )


def generate_and_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imbalance experiment at the size of the stored ring data.

    Generates as many synthetic A/B points as the ring dataset has valid
    points, in K clusters on a circle of radius 10, then runs standard and
    fair k-means from the ring run's first K starting centers and reports
    sizes, Phi, Delta and iterations of each.
    """
    centers, points = run_inputs(spark, tables_dir)
    n = points.where(F.col("dataset") == GENERATOR_DATASET).count()
    gen = generate_points(spark, n, GENERATOR_K, SEED).select(
        F.lit("generated").alias("scope"), "features", "grp"
    ).persist()
    start = centers.where((F.col("run_id") == GENERATOR_RUN) & (F.col("cluster_id") < GENERATOR_K)).select(
        F.lit("generated").alias("experiment"), F.lit("generated").alias("scope"), "cluster_id", "center"
    )
    both = with_methods(start)
    res = lloyd(gen, both, ["method", "experiment"], "scope", max_iter=MAX_ITER, tol=TOL, method_col="method")
    it = res.centers.groupBy("method").agg(F.max("iterations").alias("iterations"))
    out = res.costs.join(it, "method").select("method", "n", "n_a", "n_b", "phi", "delta", "iterations")
    gen.unpersist()
    return out


def generated_fairness_by_k(spark: SparkSession, tables_dir: str, k_values: tuple = (2, 3, 4, 5, 6, 7)) -> DataFrame:
    """The imbalance experiment across K.

    For every K, generates as many synthetic A/B points as the ring dataset
    has valid points (K clusters on a circle of radius 10), then runs
    standard and fair k-means from the K true cluster centers.  All K and
    both methods are problems of one Lloyd run, so each pass over the
    generated points serves them all.  Returns ``k, method, n, n_a, n_b,
    phi, delta, iterations``.
    """
    _, points = run_inputs(spark, tables_dir)
    n = points.where(F.col("dataset") == GENERATOR_DATASET).count()
    gen = None
    starts = []
    for k in k_values:
        part = generate_points(spark, n, k, SEED).select(F.lit(k).alias("scope"), "features", "grp")
        gen = part if gen is None else gen.unionByName(part)
        for i in range(k):
            angle = 2 * math.pi * i / k
            starts.append((k, k, i, [RADIUS * math.cos(angle), RADIUS * math.sin(angle)]))
    gen = gen.persist()
    start = spark.createDataFrame(starts, "k int, scope int, cluster_id int, center array<double>")
    both = with_methods(start)
    res = lloyd(gen, both, ["method", "k"], "scope", max_iter=MAX_ITER, tol=TOL, method_col="method")
    it = res.centers.groupBy("method", "k").agg(F.max("iterations").alias("iterations"))
    out = res.costs.join(it, ["method", "k"]).select("k", "method", "n", "n_a", "n_b", "phi", "delta", "iterations")
    gen.unpersist()
    return out
