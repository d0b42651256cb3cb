"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def sq_norm(a: Column) -> Column:
    """Squared Euclidean norm of an array."""
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def all_finite(arr: Column) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(
        arr,
        lambda x: x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf"))),
    )
