"""How the lines of a feed arrived: late ones, resent ones, and changes from hour to hour.

A *line* is a port and its ``seq``.  A receiver that restarts sends lines again, in a
later batch; rows of one line in the same batch are copies of one arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equistat.session import job_dir

_LINE = ["port", "seq"]
#: Rows that one task sorts, in some 200 MB; a longer feed makes more tasks, not larger ones.
TASK_ROWS = 500_000


def late_lines(feed: DataFrame, batch_start: str, late_after: int = 60) -> DataFrame:
    """Per port and batch: ``n_lines``, ``n_late``, ``n_resent`` and ``n_runs``.

    Batch b starts b seconds after ``batch_start``; an arrival is late if it was sent more
    than ``late_after`` seconds before.  A run is a longest stretch of neighbouring lines,
    by ``seq``, that all were resent; it counts in the batch of its earliest resend.

    Lines are dealt out by ranges, so a port with most of the lines is spread over many
    tasks.  Between two lines that were not resent lies at most one run, so their number
    so far names a run, also where it crosses ranges.
    """
    spark, path = feed.sparkSession, job_dir(feed.sparkSession, "late_lines")
    tasks = max(spark.sparkContext.defaultParallelism, -(-feed.count() // TASK_ROWS))
    arrivals = feed.repartition(tasks, *_LINE).groupBy(*_LINE, "batch_no").agg(F.min("sent_at").alias("sent_at"))
    in_turn = Window.partitionBy(*_LINE).orderBy("batch_no")
    arrivals = arrivals.select("*", F.row_number().over(in_turn).alias("nth"), F.lead("batch_no").over(in_turn).alias("resent"))
    arrivals.write.parquet(f"{path}/arrivals")
    arrivals = spark.read.parquet(f"{path}/arrivals")

    starts = F.unix_micros(F.lit(batch_start).cast("timestamp")) + F.col("batch_no") * 1_000_000
    batches = arrivals.groupBy("port", "batch_no").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.unix_micros("sent_at") < starts - late_after * 1_000_000).alias("n_late"),
        F.count_if(F.col("nth") > 1).alias("n_resent"),
    )

    lines = arrivals.where("nth = 1").select(*_LINE, "resent").repartitionByRange(tasks, *_LINE).sortWithinPartitions(*_LINE)
    numbered = lines.select("port", "resent").mapInArrow(_numbered, "port int, resent long, before long")
    numbered.withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/resent")
    resent = spark.read.schema("port int, resent long, before long, range int").parquet(f"{path}/resent")
    # one row for each range
    ranges = resent.where("resent is null").select("range", (F.sum("before").over(Window.orderBy("range")) - F.col("before")).alias("earlier"))
    runs = resent.where("resent is not null").join(F.broadcast(ranges), "range").groupBy("port", F.col("before") + F.col("earlier"))
    runs = runs.agg(F.min("resent").alias("batch_no")).groupBy("port", "batch_no").agg(F.count("*").alias("n_runs"))
    return batches.join(runs, ["port", "batch_no"], "left").fillna(0, ["n_runs"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The resent lines of a sorted range, with the number of other lines ``before`` them;
    a last row without ``resent`` has their number in the whole range."""
    before = 0
    for batch in batches:
        other = batch["resent"].is_null().to_numpy(zero_copy_only=False)
        count = before + np.cumsum(other)
        before = int(count[-1]) if len(count) else before
        yield pa.record_batch({"port": batch["port"], "resent": batch["resent"], "before": pa.array(count, pa.int64())}).filter(pa.array(~other))
    last = {"port": pa.array([None], pa.int32()), "resent": pa.array([None], pa.int64()), "before": pa.array([before], pa.int64())}
    yield pa.record_batch(last)


def hourly_changes(lines: DataFrame, k: int) -> DataFrame:
    """Per port and hour the ``k`` items whose counts changed most against the hour before.

    ``lines`` has a row for each line: ``port, sent_at, item``.  Hours in which nothing came
    have no rows.  Equal changes go by the smaller item.
    """
    counts = lines.groupBy("port", F.date_trunc("hour", "sent_at").alias("hour"), "item").agg(F.count("*").alias("freq"))
    none, next_hour = F.lit(0).cast("long"), F.col("hour") + F.expr("interval 1 hour")
    # every count stands for its own hour, and for the next one as what was before
    both = counts.select("port", "hour", "item", "freq", none.alias("prev_freq")).union(
        counts.select("port", next_hour, "item", none, "freq")
    )
    both = both.groupBy("port", "hour", "item").agg(F.sum("freq").alias("freq"), F.sum("prev_freq").alias("prev_freq"))
    filled = counts.select("port", "hour").distinct()
    changed = both.withColumn("change", F.col("freq") - F.col("prev_freq")).where("change <> 0").join(filled, ["port", "hour"], "left_semi")
    largest = Window.partitionBy("port", "hour").orderBy(F.desc(F.abs("change")), "item")
    ranked = changed.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k)
    return ranked.select("port", "hour", "rank", "item", "freq", "prev_freq", "change")
