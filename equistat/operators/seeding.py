"""Randomized seeding and standard k-means through Spark ML.

Spark ML's k-means uses the parallel k-means++ seeding ("k-means||") by
default.  ``max_iter=0`` returns the seeds without any Lloyd step.  Seeding
may return fewer than K centers (for example when points repeat), and the
result then has fewer rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from equistat.operators.literal import values_frame

CENTERS_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("cluster_id", IntegerType()),
        StructField("center", ArrayType(DoubleType())),
    ]
)


def fit_centers(points: DataFrame, k_by_dataset: dict, max_iter: int, seed: int, tol: float = 1e-4) -> DataFrame:
    """Fit k-means per dataset: ``dataset, cluster_id, center``.

    ``points``: ``dataset, features, grp`` (valid rows).  Each dataset is one
    distributed Spark ML fit over its own points; only the K centers come
    back to the driver.
    """
    rows = []
    for dataset, k in sorted(k_by_dataset.items()):
        part = points.where(F.col("dataset") == dataset).select(array_to_vector("features").alias("features"))
        if k == 1:  # Spark ML refuses one center; k-means ends at the mean from any start
            centers = [part.select(Summarizer.mean(F.col("features"))).first()[0]]
        else:
            centers = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol).fit(part).clusterCenters()
        for i, c in enumerate(centers):
            rows.append((dataset, i, [float(x) for x in c]))
    return values_frame(points.sparkSession, rows, CENTERS_SCHEMA)
