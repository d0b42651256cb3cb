"""Table locations and readers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equistat.sources.feed import parse_feed, read_feed
from equistat.sources.params import read_sketch_specs, read_start_centers, spread
from equistat.sources.point_files import read_point_lines
from equistat.sources.points import read_labelled_points


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded feed with parsed ``item`` (null for bad lines)."""
    return parse_feed(spread(read_feed(spark, table_path(tables_dir, "item_feed"))))


def good_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir).where("item is not null").select("seq", "port", "batch_no", "item")


def specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sketch_specs(spark, table_path(tables_dir, "sketch_specs"))


def start_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_start_centers(spark, table_path(tables_dir, "start_centers"))


def labelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_labelled_points(spark, table_path(tables_dir, "labelled_points")))


def point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_point_lines(spark, table_path(tables_dir, "point_files")))
