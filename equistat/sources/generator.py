"""Synthetic imbalanced point sets: K Gaussian clusters on a circle.

Cluster ``i`` is centered at radius 10 and angle ``2*pi*i/K`` and holds
``N div K`` points, plus one when ``i < N mod K``.  Group A gets
``NA = floor(10N/11)`` points overall and group B the rest.  Each cluster asks
for ``floor(0.95 * size)`` A points, taken in cluster order but never beyond
what either group has left, which in running sums is::

    cumA_i = greatest(least(cumWanted_i, NA), cumSize_i - NB)

A points spread with sigma 0.8 per axis and B points with sigma 2.0, so B
bears a higher cost under standard clustering.

The quota table has K rows and is computed by Spark; every point is made by
``spark.range`` and its noise comes from hashing ``(id, seed, axis)``, so the
output does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RADIUS = 10.0
SIGMA_A = 0.8
SIGMA_B = 2.0
A_SHARE = 0.95


def cluster_quotas(spark: SparkSession, n: int, k: int) -> DataFrame:
    """``cluster_id, size, n_a, n_b, first_id``: the A/B quota of each cluster."""
    if k < 2:
        raise ValueError("the generator needs K >= 2")
    na_total = (10 * n) // 11
    nb_total = n - na_total
    base, rem = divmod(n, k)
    w = Window.orderBy("cluster_id").rowsBetween(Window.unboundedPreceding, 0)
    q = (
        spark.range(k)
        .select(F.col("id").cast("int").alias("cluster_id"))
        .withColumn("size", F.lit(base) + F.when(F.col("cluster_id") < rem, 1).otherwise(0))
        .withColumn("wanted", F.floor(F.col("size") * F.lit(A_SHARE)).cast("long"))
        .withColumn("cum_size", F.sum("size").over(w))
        .withColumn("cum_wanted", F.sum("wanted").over(w))
        .withColumn(
            "cum_a",
            F.greatest(F.least(F.col("cum_wanted"), F.lit(na_total)), F.col("cum_size") - F.lit(nb_total)),
        )
        .withColumn("prev_a", F.coalesce(F.lag("cum_a").over(Window.orderBy("cluster_id")), F.lit(0)))
        .select(
            "cluster_id",
            F.col("size").cast("long"),
            (F.col("cum_a") - F.col("prev_a")).alias("n_a"),
            (F.col("size") - F.col("cum_a") + F.col("prev_a")).alias("n_b"),
            (F.col("cum_size") - F.col("size")).alias("first_id"),
        )
    )
    return q


def _uniform(id_col, seed: int, stream: int):
    """A uniform number in (0, 1] from a 64-bit hash of (id, seed, stream)."""
    h = F.xxhash64(id_col, F.lit(seed), F.lit(stream))
    # 53 random bits -> (0, 1]
    return (F.shiftrightunsigned(h, 11).cast("double") + 1.0) / F.lit(float(2**53))


def generate_points(spark: SparkSession, n: int, k: int, seed: int = 42) -> DataFrame:
    """``point_id, cluster_id, features array<double>, grp`` for N points.

    Points ``first_id .. first_id+n_a-1`` of a cluster are A, the rest B.  The
    K-row quota table is broadcast; each point is generated independently.
    """
    quotas = cluster_quotas(spark, n, k)
    base, rem = divmod(n, k)
    big = rem * (base + 1)
    pid = F.col("id")
    # Cluster of each id in closed form: the first ``rem`` clusters hold
    # base+1 ids, the others base.  An equi-join to the K-row quota table
    # (a parameter-sized broadcast) then adds the quotas.
    cid = F.when(pid < big, F.floor(pid / F.lit(base + 1))).otherwise(
        F.lit(rem) + F.floor((pid - F.lit(big)) / F.lit(max(base, 1)))
    )
    ids = spark.range(n).select(pid.alias("point_id"), cid.cast("int").alias("cluster_id"))
    joined = ids.join(F.broadcast(quotas), "cluster_id")
    angle = F.lit(2 * math.pi) * F.col("cluster_id") / F.lit(k)
    is_a = F.col("point_id") < F.col("first_id") + F.col("n_a")
    sigma = F.when(is_a, F.lit(SIGMA_A)).otherwise(F.lit(SIGMA_B))
    r = F.sqrt(F.lit(-2.0) * F.log(_uniform(F.col("point_id"), seed, 0)))
    theta = F.lit(2 * math.pi) * _uniform(F.col("point_id"), seed, 1)
    x = F.lit(RADIUS) * F.cos(angle) + sigma * r * F.cos(theta)
    y = F.lit(RADIUS) * F.sin(angle) + sigma * r * F.sin(theta)
    return joined.select(
        "point_id",
        "cluster_id",
        F.array(x, y).alias("features"),
        F.when(is_a, "A").otherwise("B").alias("grp"),
    )
