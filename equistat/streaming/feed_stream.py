"""Streaming jobs over the integer feed.

Every job reads the feed as a stream with an explicit schema and writes its
output under an output folder that also holds the query's checkpoint, so a
job stopped at any point resumes from the last completed micro-batch when it
is started again with the same folder.

Sinks are exactly-once by micro-batch id: each micro-batch (epoch) writes a
new folder ``epoch=<id>/attempt=<uuid>``, and a micro-batch that already has
a completed attempt (one with a ``_SUCCESS`` marker) is not written again
when it is replayed.  Readers take the completed attempt of every epoch and
ignore attempts cut short by a failure, so nothing is ever deleted.

* :func:`parse_stream` splits good items from the quarantine of bad lines.
* :func:`running_counts` keeps exact per-item counts as checkpointed state.
* :func:`running_sketches` keeps Count-Min and Count Sketch cells as state;
  the state is bounded by the sketch size, not by the number of items.
* :func:`per_batch_counts` writes each recorded batch's item counts.
* :func:`ingest_until_threshold` accepts whole recorded batches per feed
  until the accepted items reach a threshold, deciding from the stored
  counts, never from driver memory; :func:`take_live_feeds` does so for feeds
  that are read live, each by its own query.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equistat.operators.sketch import partial_sketches, spec_rows
from equistat.sources.feed import parse_feed

EPOCH = "epoch"


def _completed(spark: SparkSession, root: str, epoch: str = "*") -> list[str]:
    """Folders of the completed attempts under ``root`` (one per epoch)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{EPOCH}={epoch}/attempt=*/_SUCCESS")
    fs_ = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs_.globStatus(pattern)
    by_epoch: dict = {}
    for st in found or []:
        folder = st.getPath().getParent().toString()
        e = folder.rsplit(f"/{EPOCH}=", 1)[1].split("/", 1)[0]
        by_epoch.setdefault(e, folder)
    return sorted(by_epoch.values())


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's output once: skipped when the epoch already
    has a completed attempt, otherwise written to a new attempt folder."""
    if _completed(df.sparkSession, root, str(int(epoch_id))):
        return
    df.write.parquet(f"{root}/{EPOCH}={int(epoch_id)}/attempt={uuid.uuid4().hex}")


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The completed output of every epoch under ``root``, with an ``epoch``
    column; empty with the given schema when nothing was written."""
    folders = _completed(spark, root)
    if not folders:
        return spark.createDataFrame([], f"{schema}, {EPOCH} int")
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .withColumn(EPOCH, F.regexp_extract(F.col("_metadata.file_path"), f"/{EPOCH}=([0-9]+)/", 1).cast("int"))
    )


def start(stream: DataFrame, checkpoint: str, sink: Callable, output_mode: str = "append", live: bool = False) -> StreamingQuery:
    """Start a streaming query that calls ``sink(batch_df, epoch_id)`` once per
    micro-batch (possibly again for a replayed one).

    Progress is checkpointed, so starting again with the same checkpoint only
    processes new input.  By default the query ends with the input that is there now;
    with ``live=True`` it goes on until someone stops it.
    """
    writer = stream.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": "1 second"} if live else {"availableNow": True}
    return writer.trigger(**trigger).start()


def finish(queries: dict[StreamingQuery, Event | None]) -> None:
    """Wait until all queries have ended; one whose event is set is stopped."""
    while running := [q for q in queries if q.isActive]:
        running[0].awaitTermination(0.2)
        for q in running:
            if queries[q] is not None and queries[q].is_set():
                q.stop()
    for q, done in queries.items():
        # a stopped query may have been interrupted in a micro-batch that it skipped
        if q.exception() is not None and not (done and done.is_set()):
            raise RuntimeError(f"streaming query failed: {q.exception()}")


def run_to_end(stream: DataFrame, checkpoint: str, sink: Callable, output_mode: str = "append") -> None:
    """Run a streaming query over all input that is there now."""
    finish({start(stream, checkpoint, sink, output_mode): None})


def parse_stream(feed_stream: DataFrame, out: str) -> None:
    """Write good items to ``out/items`` and bad lines to ``out/rejected``."""

    def sink(df: DataFrame, epoch_id: int) -> None:
        parsed = parse_feed(df).persist()
        good = parsed.where(F.col("item").isNotNull()).select("seq", "port", "batch_no", "item")
        bad = parsed.where(F.col("item").isNull()).select("seq", "port", "batch_no", "value")
        write_epoch(good, f"{out}/items", epoch_id)
        write_epoch(bad, f"{out}/rejected", epoch_id)
        parsed.unpersist()

    run_to_end(feed_stream, f"{out}/_checkpoint", sink)


def quarantine_stream(feed_stream: DataFrame, out: str) -> None:
    """Write the bad lines of a feed stream to ``out/rejected``."""

    def sink(df: DataFrame, epoch_id: int) -> None:
        bad = parse_feed(df).where(F.col("item").isNull()).select("seq", "port", "batch_no", "value")
        write_epoch(bad, f"{out}/rejected", epoch_id)

    run_to_end(feed_stream, f"{out}/_checkpoint_rejected", sink)


def running_counts(feed_stream: DataFrame, out: str) -> None:
    """Exact counts per (port, item) as streaming state.

    Update mode emits only the counts a micro-batch changed; each epoch's
    changes are written under ``out/updates``.  Counts only grow, so the
    current count of an item is the largest one written.  Bad lines are set
    aside under ``out/rejected`` by a second query on the same source.
    """
    quarantine_stream(feed_stream, out)
    counts = (
        parse_feed(feed_stream)
        .where(F.col("item").isNotNull())
        .groupBy("port", "item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )

    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, f"{out}/updates", epoch_id)

    run_to_end(counts, f"{out}/_checkpoint", sink, output_mode="update")


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """``port, item, freq`` as of the last completed micro-batch."""
    ups = read_epochs(spark, f"{out}/updates", "port int, item bigint, freq bigint")
    return ups.groupBy("port", "item").agg(F.max("freq").cast("long").alias("freq"))


def first_arrivals(feed_stream: DataFrame, out: str) -> None:
    """Each line as it first arrived, kept as streaming state.

    A line is a port and ``seq``; its first arrival is the one with the lowest
    ``batch_no``, in whatever order batches come.  Bad lines are set aside under
    ``out/rejected``.
    """
    quarantine_stream(feed_stream, out)
    arrival = F.struct("batch_no", "sent_at", "item")
    first = parse_feed(feed_stream).groupBy("port", "seq").agg(F.min(arrival).alias("first"))

    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, f"{out}/updates", epoch_id)

    run_to_end(first, f"{out}/_checkpoint", sink, output_mode="update")


def arrived_lines(spark: SparkSession, out: str) -> DataFrame:
    """``port, seq, sent_at, item`` of every good line, as it first arrived."""
    kind = "first struct<batch_no: bigint, sent_at: timestamp, item: bigint>"
    ups = read_epochs(spark, f"{out}/updates", f"port int, seq bigint, {kind}")
    first = ups.groupBy("port", "seq").agg(F.min("first").alias("first"))
    return first.select("port", "seq", "first.sent_at", "first.item").where("item is not null")


def running_sketches(feed_stream: DataFrame, specs: DataFrame, out: str) -> None:
    """Count-Min and Count Sketch cells per feed as streaming state.

    Every good item adds 1 (Count-Min) or its sign (Count Sketch) to one
    cell per hash row of every spec; the state holds one counter per cell.
    """
    rows = spec_rows(specs)
    items = parse_feed(feed_stream).where(F.col("item").isNotNull()).select("port", "item")
    cells = (
        partial_sketches(items, rows)
        .groupBy("kind", "port", "spec_id", "row_id", "bucket")
        .agg(F.sum("counter").alias("counter"))
    )

    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, f"{out}/updates", epoch_id)

    run_to_end(cells, f"{out}/_checkpoint", sink, output_mode="update")


def current_sketches(spark: SparkSession, out: str) -> DataFrame:
    """``kind, port, spec_id, row_id, bucket, counter``, non-zero cells, as of
    the last completed micro-batch (the latest value written for a cell)."""
    ups = read_epochs(
        spark, f"{out}/updates", "kind string, port int, spec_id int, row_id int, bucket int, counter bigint"
    )
    latest = ups.groupBy("kind", "port", "spec_id", "row_id", "bucket").agg(
        F.max_by("counter", EPOCH).cast("long").alias("counter")
    )
    return latest.where(F.col("counter") != 0)


def per_batch_counts(feed_stream: DataFrame, out: str) -> None:
    """Item counts of every recorded batch, written per micro-batch."""

    def sink(df: DataFrame, epoch_id: int) -> None:
        counts = (
            parse_feed(df)
            .where(F.col("item").isNotNull())
            .groupBy("port", "batch_no", "item")
            .agg(F.count(F.lit(1)).cast("long").alias("freq"))
        )
        write_epoch(counts, f"{out}/counts", epoch_id)

    run_to_end(feed_stream, f"{out}/_checkpoint", sink)


def stored_batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """``port, batch_no, item, freq`` over all micro-batches written."""
    c = read_epochs(spark, f"{out}/counts", "port int, batch_no bigint, item bigint, freq bigint")
    return c.groupBy("port", "batch_no", "item").agg(F.sum("freq").cast("long").alias("freq"))


_COUNTS = "port int, batch_no bigint, item bigint, freq bigint"


def accepted_batches(counts: DataFrame, threshold: int) -> DataFrame:
    """Per port of ``port, batch_no, item, freq``: ``last_batch``, the last batch that is
    accepted, ``total``, the items up to it, and ``closed``.

    Batches count in the order of their numbers, however late they came.  A port is
    closed once it has the threshold and a later batch has begun, so that the last
    accepted one is complete.
    """
    batches = counts.groupBy("port", "batch_no").agg(F.sum("freq").alias("n"))
    earlier = Window.partitionBy("port").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("n").over(earlier), F.lit(0)) < threshold
    judged = batches.withColumn("taken", taken).groupBy("port").agg(
        F.max(F.when(F.col("taken"), F.col("batch_no"))).alias("last_batch"),
        F.sum(F.when(F.col("taken"), F.col("n"))).alias("total"),
        F.bool_or(~F.col("taken")).alias("closed"),
    )
    return judged


def ingest_until_threshold(
    feed_stream: DataFrame,
    threshold: int,
    out: str,
    ports: list | None = None,
    live: bool = False,
) -> None:
    """Take in whole recorded batches per feed until ``threshold`` items.

    Batches (rows sharing a ``batch_no``) of a port count in ``batch_no`` order; a batch
    is accepted when the good items of the port's earlier batches sum to less than the
    threshold, so the total may pass it.  The counts of each micro-batch are stored
    under ``out/counts`` by port and batch, and what is accepted follows from the stored
    counts.  So a batch may be split over several micro-batches, or come after later
    ones, and replaying a micro-batch changes nothing.

    Lines of a port past its last accepted batch are dropped unparsed.  Once all feeds in
    ``ports`` are closed the query stops, and input that is not read yet stays unread.
    Without them it ends with the input; with ``live=True`` it never ends on its own.
    """
    wanted = set(ports or ())
    finish(dict([_take_in(feed_stream, threshold, out, live, lambda gate: wanted and wanted <= {r["port"] for r in gate if r["closed"]})]))


def gate_of(spark: SparkSession, out: str, threshold: int) -> list[Row]:
    """The rows of :func:`accepted_batches` over all that was taken in, one for each feed."""
    return accepted_batches(read_epochs(spark, f"{out}/counts", _COUNTS), threshold).collect()


def _take_in(
    feed_stream: DataFrame, threshold: int, out: str, live: bool, enough: Callable[[list[Row]], bool]
) -> tuple[StreamingQuery, Event]:
    """A running query, and an event that is set after the micro-batch that makes the gate ``enough``."""
    if threshold < 1:
        raise ValueError("the threshold must be at least 1")
    done, gate = Event(), gate_of(feed_stream.sparkSession, out, threshold)

    def sink(df: DataFrame, epoch_id: int) -> None:
        nonlocal gate
        if done.is_set():
            return
        # lines read live carry no batch number; each micro-batch is one batch then
        lines = df.withColumn("batch_no", F.coalesce("batch_no", F.lit(epoch_id).cast("long")))
        for feed in gate:
            if feed["closed"]:
                lines = lines.where(~F.col("port").eqNullSafe(feed["port"]) | (F.col("batch_no") <= feed["last_batch"]))
        # bad lines count nothing, but their batch is there
        counts = parse_feed(lines).groupBy("port", "batch_no", "item").agg(F.count("item").alias("freq"))
        write_epoch(counts, f"{out}/counts", epoch_id)
        gate = gate_of(df.sparkSession, out, threshold)
        if enough(gate):
            done.set()

    return start(feed_stream, f"{out}/_checkpoint", sink, live=live), done


def accepted_counts(spark: SparkSession, out: str, threshold: int) -> DataFrame:
    """``port, item, freq, last_batch`` over all accepted batches."""
    counts = read_epochs(spark, f"{out}/counts", _COUNTS)
    gate = accepted_batches(counts, threshold).select(F.col("port").alias("_port"), "last_batch")
    taken = counts.join(F.broadcast(gate), F.col("port").eqNullSafe(F.col("_port"))).where("batch_no <= last_batch and item is not null")
    return taken.groupBy("port", "item").agg(F.sum("freq").alias("freq"), F.first("last_batch").alias("last_batch"))


def take_live_feeds(feeds: dict[int, DataFrame], threshold: int, out: str, live: bool = True) -> None:
    """Take in several live feeds at once, each by a query of its own until it has
    ``threshold`` items; then that feed is read no further.

    Each micro-batch is one batch.  With ``live=False`` a feed also ends with the input
    that is there now.  :func:`live_counts` reads what was taken in.
    """

    enough = lambda gate: any(r["total"] >= threshold for r in gate)
    finish(dict([_take_in(feed, threshold, f"{out}/{port}", live, enough) for port, feed in feeds.items()]))


def live_counts(spark: SparkSession, ports: Iterable[int], threshold: int, out: str) -> DataFrame:
    """``port, item, freq, last_batch`` of all feeds that :func:`take_live_feeds` took in."""
    return reduce(DataFrame.union, [accepted_counts(spark, f"{out}/{port}", threshold) for port in ports])
