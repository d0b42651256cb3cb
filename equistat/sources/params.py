"""Small parameter tables: sketch shapes and starting centers.

Both are sized by parameters (sketch rows, runs times K), not by data, so the
operators collect them to the driver or broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sketch_specs(spark: SparkSession, path: str) -> DataFrame:
    """Sketch shapes: one row per (spec_id, row_id) with hash coefficients."""
    return spark.read.parquet(path).select(
        F.col("spec_id").cast("int"),
        F.col("depth").cast("int"),
        F.col("width").cast("int"),
        F.col("prime").cast("long"),
        F.col("row_id").cast("int"),
        F.col("cm_a").cast("long"),
        F.col("cm_b").cast("long"),
        F.col("cs_a").cast("long"),
        F.col("cs_b").cast("long"),
        F.col("sign_a").cast("long"),
        F.col("sign_b").cast("long"),
    ).dropDuplicates(["spec_id", "row_id"])


def read_start_centers(spark: SparkSession, path: str) -> DataFrame:
    """Starting centers: one row per (run_id, cluster_id)."""
    return spark.read.parquet(path).select(
        F.col("run_id").cast("int"),
        F.col("dataset"),
        F.col("cluster_id").cast("int"),
        F.col("center").cast("array<double>"),
    ).dropDuplicates(["run_id", "cluster_id"])


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A small input stored as one Parquet row group loads into one partition,
    which would leave every core but one idle.  Inputs that already have
    enough partitions (any large table) are returned unchanged, so this adds
    no shuffle at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
