"""Short-lived temporary views for statements built as SQL text."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def temp_views(spark: SparkSession, **frames: DataFrame):
    """Register DataFrames under unique view names for the ``with`` block.

    Yields a dict from the given names to the view names.  DataFrames made
    inside the block keep their analysed plans after the views are dropped.
    """
    names = {k: f"eq_{k}_{uuid.uuid4().hex[:12]}" for k in frames}
    for k, df in frames.items():
        df.createOrReplaceTempView(names[k])
    try:
        yield names
    finally:
        for n in names.values():
            spark.catalog.dropTempView(n)
