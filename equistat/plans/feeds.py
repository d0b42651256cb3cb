"""Batch jobs over the recorded integer feed and the sketch specs.

Each feed (``port``) is reported separately unless the job says otherwise.
K = 10 for every top-K; the listing's Count-Min estimates use spec 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.operators import frequency as fq
from equistat.operators import sketch as sk
from equistat.operators.arrivals import late_lines
from equistat.plans import tables
from equistat.sources.feed import read_feed

TOP_K = 10
LISTING_SPEC = 3
#: When batch 0 started; the others follow second by second.
FEED_START = "2026-11-06 06:00:00+00:00"


def item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of every good item per feed: ``port, item, freq``."""
    return fq.item_frequencies(tables.good_items(spark, tables_dir))


def stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, good items and distinct good items."""
    return fq.stream_totals(tables.feed(spark, tables_dir))


def heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-K items per feed, ties with the K-th kept."""
    return fq.heavy_hitters(item_frequencies(spark, tables_dir), TOP_K)


def _cm_cells(spark, tables_dir, counts, spec_ids=None, keys=("port",)):
    return sk.build_sketch(counts, tables.specs(spark, tables_dir), "cm", keys=keys, weight="freq", spec_ids=spec_ids)


def top_k_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed the K most frequent items (ties to the smaller item) with
    true counts and Count-Min estimates: ``port, rank, item, freq, est_cm``."""
    counts = item_frequencies(spark, tables_dir)
    listing = fq.top_k_listing(counts, TOP_K)
    cells = _cm_cells(spark, tables_dir, counts, [LISTING_SPEC])
    est = sk.estimate(listing, cells, tables.specs(spark, tables_dir), "cm", spec_ids=[LISTING_SPEC])
    return listing.join(est.drop("spec_id"), ["port", "item"]).select(
        "port", "rank", "item", "freq", "est_cm"
    )


def count_min_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-Min cells of each feed for every sketch shape."""
    return _cm_cells(spark, tables_dir, item_frequencies(spark, tables_dir))


def count_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count Sketch cells (signed) of each feed for every sketch shape."""
    return sk.build_sketch(
        item_frequencies(spark, tables_dir), tables.specs(spark, tables_dir), "cs", weight="freq"
    )


def _estimates(spark, tables_dir, kind, counts=None):
    counts = counts if counts is not None else item_frequencies(spark, tables_dir)
    specs = tables.specs(spark, tables_dir)
    cells = sk.build_sketch(counts, specs, kind, weight="freq")
    return sk.estimate(counts, cells, specs, kind)


def count_min_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-Min estimate of every distinct item per feed and shape."""
    return _estimates(spark, tables_dir, "cm")


def count_sketch_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count Sketch estimate of every distinct item per feed and shape."""
    return _estimates(spark, tables_dir, "cs")


def sketch_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean relative error of both sketches over each feed's heavy hitters."""
    counts = item_frequencies(spark, tables_dir)
    hitters = fq.heavy_hitters(counts, TOP_K)
    est_cs = _estimates_for(spark, tables_dir, "cs", counts, hitters)
    est_cm = _estimates_for(spark, tables_dir, "cm", counts, hitters)
    return sk.sketch_accuracy(hitters, est_cm, est_cs)


def _estimates_for(spark, tables_dir, kind, counts, wanted):
    """Estimates for the ``wanted`` items from the sketch of all ``counts``."""
    specs = tables.specs(spark, tables_dir)
    cells = sk.build_sketch(counts, specs, kind, weight="freq")
    return sk.estimate(wanted, cells, specs, kind)


def sketch_memory_vs_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sketch shape: its counters, those in use, and both sketches' mean error
    over the heavy hitters of all feeds, to choose a shape for a memory budget."""
    counts = item_frequencies(spark, tables_dir)
    hitters = fq.heavy_hitters(counts, TOP_K)
    specs = tables.specs(spark, tables_dir)
    shapes = specs.groupBy("spec_id").agg(F.max("depth").alias("depth"), F.max("width").alias("width"))
    errors = hitters
    for kind in ("cm", "cs"):
        cells = sk.build_sketch(counts, specs, kind, weight="freq")
        shapes = shapes.join(cells.groupBy("spec_id").agg(F.count("*").alias(f"used_{kind}")), "spec_id", "left")
        on = ["port", "item"] if kind == "cm" else ["port", "item", "spec_id"]
        errors = errors.join(sk.estimate(hitters, cells, specs, kind), on)
    means = [F.avg(sk.relative_error(F.col("freq"), F.col(f"est_{k}"))).alias(f"avg_err_{k}") for k in ("cm", "cs")]
    found = shapes.join(errors.groupBy("spec_id").agg(F.count("*").alias("n_hitters"), *means), "spec_id", "left").na.fill(0)
    cells = (F.col("depth").cast("long") * F.col("width")).alias("cells")
    return found.select("spec_id", "depth", "width", cells, "used_cm", "used_cs", "n_hitters", "avg_err_cm", "avg_err_cs")


def sketch_error_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, shape and item: true count, both estimates and their errors."""
    counts = item_frequencies(spark, tables_dir)
    est_cm = _estimates_for(spark, tables_dir, "cm", counts, counts)
    est_cs = _estimates_for(spark, tables_dir, "cs", counts, counts)
    return (
        counts.join(est_cm, ["port", "item"])
        .join(est_cs, ["port", "spec_id", "item"])
        .select(
            "port",
            "spec_id",
            "item",
            "freq",
            "est_cm",
            "est_cs",
            sk.relative_error(F.col("freq"), F.col("est_cm")).alias("err_cm"),
            sk.relative_error(F.col("freq"), F.col("est_cs")).alias("err_cs"),
        )
    )


def merge_port_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Count-Min sketch of all feeds: per-feed sketches added cell by cell."""
    return sk.merge_sketches(count_min_sketch(spark, tables_dir), keys=("port",))


def heavy_hitters_all_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-K over all feeds together, with merged Count-Min estimates
    of spec 3: ``item, freq, est_cm``."""
    per_port = item_frequencies(spark, tables_dir)
    merged_cells = sk.merge_sketches(_cm_cells(spark, tables_dir, per_port, [LISTING_SPEC]), keys=("port",))
    overall = fq.item_frequencies(per_port, keys=(), weight="freq")
    hitters = fq.heavy_hitters(overall, TOP_K, keys=())
    est = sk.estimate(hitters, merged_cells, tables.specs(spark, tables_dir), "cm", keys=(), spec_ids=[LISTING_SPEC])
    return hitters.join(est.drop("spec_id"), "item").select("item", "freq", "est_cm")


def _sketch_candidates(spark, tables_dir, kind):
    est = _estimates(spark, tables_dir, kind)
    col = "est_cm" if kind == "cm" else "est_cs"
    return fq.top_k_with_ties(est, ["port", "spec_id"], col, TOP_K).select("port", "spec_id", "item", col)


def sketch_heavy_hitters_cm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and shape, the top-K items by Count-Min estimate, ties kept."""
    return _sketch_candidates(spark, tables_dir, "cm")


def sketch_heavy_hitters_cs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and shape, the top-K items by Count Sketch estimate, ties kept."""
    return _sketch_candidates(spark, tables_dir, "cs")


def sketch_hitter_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many true heavy hitters each sketch's top-K candidates find."""
    true = heavy_hitters(spark, tables_dir)
    cm = sketch_heavy_hitters_cm(spark, tables_dir).select("port", "spec_id", "item", F.lit(True).alias("_cm"))
    cs = sketch_heavy_hitters_cs(spark, tables_dir).select("port", "spec_id", "item", F.lit(True).alias("_cs"))
    ids = sorted({r["spec_id"] for r in sk.spec_rows(tables.specs(spark, tables_dir))})
    n_true = true.groupBy("port").agg(F.count(F.lit(1)).cast("long").alias("n_true"))
    # every feed with good items (hence with true hitters), once per spec
    grid = n_true.withColumn("spec_id", F.explode(F.array(*[F.lit(i).cast("int") for i in ids])))
    cand = cm.join(cs, ["port", "spec_id", "item"], "full")
    found = cand.join(true.select("port", "item", F.lit(True).alias("_true")), ["port", "item"], "left")
    per = found.groupBy("port", "spec_id").agg(
        F.count_if(F.col("_cm")).cast("long").alias("n_cand_cm"),
        F.count_if(F.col("_cs")).cast("long").alias("n_cand_cs"),
        F.count_if(F.col("_cm") & F.col("_true")).cast("long").alias("found_cm"),
        F.count_if(F.col("_cs") & F.col("_true")).cast("long").alias("found_cs"),
    )
    return grid.join(per, ["port", "spec_id"], "left").select(
        "port",
        "spec_id",
        "n_true",
        F.coalesce("n_cand_cm", F.lit(0)).cast("long").alias("n_cand_cm"),
        F.coalesce("n_cand_cs", F.lit(0)).cast("long").alias("n_cand_cs"),
        F.coalesce("found_cm", F.lit(0)).cast("long").alias("found_cm"),
        F.coalesce("found_cs", F.lit(0)).cast("long").alias("found_cs"),
        (F.coalesce("found_cm", F.lit(0)) / F.col("n_true")).alias("recall_cm"),
        (F.coalesce("found_cs", F.lit(0)) / F.col("n_true")).alias("recall_cs"),
    )


def feed_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and batch: rows, good items, bad lines, distinct items and
    the running total of good items."""
    return fq.feed_batch_report(tables.feed(spark, tables_dir))


def feed_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and batch: lines sent more than a minute before the batch, and resent ones,
    to watch late arrivals and restarts of the receiver."""
    return late_lines(read_feed(spark, tables.table_path(tables_dir, "item_feed")), FEED_START)
