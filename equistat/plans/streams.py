"""Streaming jobs over the recorded feed, run to the end of the input.

Each job reads ``item_feed`` as a stream with its explicit schema, keeps its
checkpoint and outputs in a new folder under the session's shared folder,
and returns the final result as a batch DataFrame over those outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.operators import frequency as fq
from equistat.operators import sketch as sk
from equistat.operators.arrivals import hourly_changes
from equistat.plans import tables
from equistat.session import job_dir
from equistat.sources.feed import read_feed, read_feed_stream
from equistat.streaming import feed_stream as fs

THRESHOLD = 200_000
REPORT_SPEC = 5
TOP_K = 10


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_stream(spark, tables.table_path(tables_dir, "item_feed"))


def parse_item_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good feed lines as 64-bit items, parsed by a streaming job."""
    out = job_dir(spark, "parse_item_feed")
    fs.parse_stream(_stream(spark, tables_dir), out)
    return fs.read_epochs(spark, f"{out}/items", "seq bigint, port int, batch_no bigint, item bigint").drop(fs.EPOCH)


def rejected_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of bad feed lines written by the streaming parser."""
    out = job_dir(spark, "rejected_feed_values")
    fs.parse_stream(_stream(spark, tables_dir), out)
    return fs.read_epochs(spark, f"{out}/rejected", "seq bigint, port int, batch_no bigint, value string").drop(
        fs.EPOCH
    )


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact item counts per feed kept as checkpointed streaming state."""
    out = job_dir(spark, "running_counts")
    fs.running_counts(_stream(spark, tables_dir), out)
    return fs.current_counts(spark, out)


def running_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-Min and Count Sketch cells per feed kept as streaming state."""
    out = job_dir(spark, "running_sketches")
    fs.running_sketches(_stream(spark, tables_dir), tables.specs(spark, tables_dir), out)
    return fs.current_sketches(spark, out)


def per_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts of every recorded batch, written by a streaming job."""
    out = job_dir(spark, "per_batch_counts")
    fs.per_batch_counts(_stream(spark, tables_dir), out)
    return fs.stored_batch_counts(spark, out)


def _accepted(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    feeds = read_feed(spark, tables.table_path(tables_dir, "item_feed")).select("port").distinct()
    ports = [r["port"] for r in feeds.collect()]
    fs.ingest_until_threshold(_stream(spark, tables_dir), THRESHOLD, out, ports=ports)
    return fs.accepted_counts(spark, out, THRESHOLD)


def ingest_until_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, counts over whole batches accepted until the threshold."""
    out = job_dir(spark, "ingest_until_threshold")
    return _accepted(spark, tables_dir, out)


def hourly_item_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending items: per feed and hour, the counts that changed most against the hour before."""
    out = job_dir(spark, "hourly_item_changes")
    fs.first_arrivals(_stream(spark, tables_dir), out)
    return hourly_changes(fs.arrived_lines(spark, out), TOP_K)


def frequency_report(accepted: DataFrame, specs: DataFrame, spec_id: int, k: int) -> tuple[DataFrame, DataFrame]:
    """Report and top-K listing over accepted counts
    (``port, item, freq, last_batch``).

    Report: ``port, n_items, n_distinct, n_hitters, avg_err_cm, avg_err_cs,
    last_batch``; listing: ``port, rank, item, freq, est_cm``.  Sketches of
    the chosen spec are built from the accepted counts.
    """
    counts = accepted.select("port", "item", "freq")
    hitters = fq.heavy_hitters(counts, k)
    cm = sk.build_sketch(counts, specs, "cm", weight="freq", spec_ids=[spec_id])
    cs = sk.build_sketch(counts, specs, "cs", weight="freq", spec_ids=[spec_id])
    est_cm = sk.estimate(hitters, cm, specs, "cm", spec_ids=[spec_id])
    est_cs = sk.estimate(hitters, cs, specs, "cs", spec_ids=[spec_id])
    acc = sk.sketch_accuracy(hitters, est_cm, est_cs).drop("spec_id")
    totals = accepted.groupBy("port").agg(
        F.sum("freq").cast("long").alias("n_items"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.first("last_batch").alias("last_batch"),
    )
    report = totals.join(acc, "port", "left").select(
        "port",
        "n_items",
        "n_distinct",
        F.coalesce("n_hitters", F.lit(0)).cast("long").alias("n_hitters"),
        F.coalesce("avg_err_cm", F.lit(0.0)).alias("avg_err_cm"),
        F.coalesce("avg_err_cs", F.lit(0.0)).alias("avg_err_cs"),
        "last_batch",
    )
    listing = fq.top_k_listing(counts, k)
    est = sk.estimate(listing, cm, specs, "cm", spec_ids=[spec_id]).drop("spec_id")
    listing = listing.join(est, ["port", "item"]).select("port", "rank", "item", "freq", "est_cm")
    return report, listing


def _report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    out = job_dir(spark, "stream_frequency_report")
    accepted = _accepted(spark, tables_dir, out)
    return frequency_report(accepted, tables.specs(spark, tables_dir), REPORT_SPEC, TOP_K)


def stream_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming frequency job: per feed, read until the threshold, then
    totals, heavy hitters and both sketches' errors."""
    return _report(spark, tables_dir)[0]


def stream_top_k_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming report's listing of each feed's K most frequent items."""
    return _report(spark, tables_dir)[1]


def live_frequency_report(feeds: dict[int, DataFrame], specs: DataFrame, live: bool = True) -> DataFrame:
    """The frequency job on live feeds of plain lines, one stream for each port.

    Every port is read until it has the threshold's items, or its input ends with
    ``live=False``.  Per port with good items: ``reached`` and the figures of
    :func:`stream_frequency_report` over the lines taken in.
    """
    spark = specs.sparkSession
    out = job_dir(spark, "live_frequency_report")
    fs.take_live_feeds(feeds, THRESHOLD, out, live)
    report, _ = frequency_report(fs.live_counts(spark, feeds, THRESHOLD, out), specs, REPORT_SPEC, TOP_K)
    return report.select("port", (F.col("n_items") >= THRESHOLD).alias("reached"), "n_items", "n_distinct", "n_hitters", "avg_err_cm", "avg_err_cs")
