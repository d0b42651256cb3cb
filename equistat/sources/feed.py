"""The recorded integer feed: one row per line a feed server sent.

Each line should hold one integer.  ``parse_feed`` turns the raw ``value`` into
a 64-bit ``item`` (null when the line is bad); ``split_feed`` separates good
items from the quarantine of bad lines.  The same functions work on a batch
DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from equistat.functions.text import parse_int64

FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("port", IntegerType()),
        StructField("batch_no", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("value", StringType()),
    ]
)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a recorded feed table (Parquet) with its explicit schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of recorded feed Parquet files (or one such file) as a
    stream, with the explicit feed schema.

    Files are taken in the order the file source lists them (modification
    time); each file is expected to hold whole, consecutive batches.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not _is_dir(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or ".")
    return reader.parquet(path)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``item``: the line's 64-bit integer, or null for a bad line."""
    return feed.withColumn("item", parse_int64(F.col("value")))


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good items, bad lines) of a raw feed.

    Good: ``seq, port, batch_no, item``, one row per good line, repeats kept.
    Bad: ``seq, port, batch_no, value`` with the value exactly as stored.
    Every input row lands in exactly one of the two.
    """
    parsed = parse_feed(feed)
    good = parsed.where(F.col("item").isNotNull()).select("seq", "port", "batch_no", "item")
    bad = parsed.where(F.col("item").isNull()).select("seq", "port", "batch_no", "value")
    return good, bad


def read_item_lines_stream(
    spark: SparkSession, fmt: str = "socket", port_value: int | None = None, **options
) -> DataFrame:
    """A stream of raw item lines from any line source, shaped like the feed.

    ``fmt`` and ``options`` go to ``spark.readStream`` (for example
    ``fmt="socket", host=..., port=...`` or ``fmt="kafka"`` with its
    options); the line text becomes ``value``.  ``seq`` and ``batch_no`` are
    null (a live source has no recorded numbering) and ``port`` is
    ``port_value``.  :func:`parse_feed` then applies the item rule.
    """
    raw = spark.readStream.format(fmt).options(**options).load()
    text = raw["value"].cast("string")
    return raw.select(
        F.lit(None).cast("long").alias("seq"),
        F.lit(port_value).cast("int").alias("port"),
        F.lit(None).cast("long").alias("batch_no"),
        F.current_timestamp().alias("sent_at"),
        text.alias("value"),
    )
