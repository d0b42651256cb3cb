"""The typed point store: labelled points of several datasets.

A dataset's dimension comes from its starting centers.  A row is a valid
point when its features are present, have that dimension and hold only
finite numbers, and its group label is present.  Exactly ``'A'`` is group A;
every other label is group B (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.functions.vectors import all_finite


def read_labelled_points(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("point_id").cast("long"),
        F.col("dataset"),
        F.col("features").cast("array<double>"),
        F.col("grp"),
    )


def dataset_dimensions(centers: DataFrame) -> DataFrame:
    """``dataset, dim``: the length of each dataset's starting centers."""
    return centers.groupBy("dataset").agg(F.max(F.size("center")).alias("dim"))


def ab_group(label) -> "F.Column":
    """'A' for a label of exactly 'A', 'B' for any other non-null label."""
    return F.when(label.isNull(), F.lit(None)).when(label == "A", "A").otherwise("B")


def point_is_valid(features, grp, dim) -> "F.Column":
    return (
        features.isNotNull()
        & dim.isNotNull()
        & (F.size(features) == dim)
        & all_finite(features)
        & grp.isNotNull()
    )


def mark_points(points: DataFrame, dims: DataFrame) -> DataFrame:
    """Every point row with ``dim``, ``valid`` and ``grp`` normalised to A/B.

    ``dims`` has one row per dataset (a parameter-sized table) and is
    broadcast; the point side is never shuffled.
    """
    return (
        points.join(F.broadcast(dims), "dataset", "left")
        .withColumn("valid", F.coalesce(point_is_valid(F.col("features"), F.col("grp"), F.col("dim")), F.lit(False)))
        .withColumn("grp", ab_group(F.col("grp")))
    )


def valid_points(points: DataFrame, dims: DataFrame) -> DataFrame:
    """``point_id, dataset, features, grp`` of the valid points only."""
    return (
        mark_points(points, dims)
        .where("valid")
        .select("point_id", "dataset", "features", "grp")
    )
