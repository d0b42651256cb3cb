"""Exact frequencies and top-K over parsed feed items.

All functions take the good items of a feed (``port, batch_no, item`` ...)
and group by a list of key columns (``port`` by default), so the same code
serves per-feed and all-feeds reports.

Top-K uses ``row_number()`` filters; Spark plans these with a partial
per-partition limit before the shuffle, so only K rows of a task cross the
network and no task sorts a whole feed's items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_frequencies(items: DataFrame, keys: Sequence[str] = ("port",), weight: str | None = None) -> DataFrame:
    """``keys..., item, freq``: exact count (or summed ``weight``) per item."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return items.groupBy(*keys, "item").agg(agg.cast("long").alias("freq"))


def stream_totals(parsed: DataFrame, keys: Sequence[str] = ("port",)) -> DataFrame:
    """``keys..., n_rows, n_items, n_distinct`` from a parsed feed.

    One pass: rows are first counted per (keys, item), bad rows falling into
    a null item, then rolled up per key.
    """
    per_item = parsed.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("_n"))
    return per_item.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("item").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_items"),
        F.count("item").cast("long").alias("n_distinct"),
    )


def top_k_with_ties(df: DataFrame, keys: Sequence[str], value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the K-th largest within their keys.

    Each row takes one place, so ties at place K are all kept and a group
    may return more than K rows; groups with fewer than K rows keep all.
    """
    if k < 1:
        raise ValueError("K must be at least 1")
    w = Window.partitionBy(*keys).orderBy(F.desc(value))
    first = df.select(*keys, value, F.row_number().over(w).alias("_place")).where(F.col("_place") <= k)
    least = first.groupBy(*keys).agg(F.min(value).alias("_least"))
    # ties stay where they are: only K rows a key reach the window
    least = least.select("_least", *[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)])
    # a null key is a group too
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(keys)]
    found = df.join(least, same) if keys else df.crossJoin(F.broadcast(least))
    return found.where(F.col(value) >= F.col("_least")).select(*df.columns)


def heavy_hitters(counts: DataFrame, k: int, keys: Sequence[str] = ("port",)) -> DataFrame:
    """Exact top-K items per key with ties: ``keys..., item, freq``."""
    return top_k_with_ties(counts, keys, "freq", k).select(*keys, "item", "freq")


def top_k_listing(counts: DataFrame, k: int, keys: Sequence[str] = ("port",)) -> DataFrame:
    """At most K items per key by freq, ties broken by the smaller item.

    ``keys..., rank, item, freq`` with rank 1..K.
    """
    if k < 1:
        raise ValueError("K must be at least 1")
    w = Window.partitionBy(*keys).orderBy(F.desc("freq"), F.asc("item"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, F.col("rank").cast("int"), "item", "freq")
    )


def per_batch_counts(items: DataFrame) -> DataFrame:
    """``port, batch_no, item, freq``: item counts within each batch."""
    return items.groupBy("port", "batch_no", "item").agg(F.count(F.lit(1)).cast("long").alias("freq"))


def feed_batch_report(parsed: DataFrame) -> DataFrame:
    """Per port and batch: rows, good items, bad rows, distinct items and the
    running total of good items up to and including the batch.

    The running sum is a window over one port's batches, one small row per
    batch, not over items.
    """
    per_item = parsed.groupBy("port", "batch_no", "item").agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_item.groupBy("port", "batch_no").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("item").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_items"),
        F.count("item").cast("long").alias("n_distinct"),
    )
    w = Window.partitionBy("port").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "port",
        "batch_no",
        "n_rows",
        "n_items",
        (F.col("n_rows") - F.col("n_items")).alias("n_bad"),
        "n_distinct",
        F.sum("n_items").over(w).cast("long").alias("total_items"),
    )
