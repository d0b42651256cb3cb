"""Interleaving sources so that every stretch of the output keeps their target shares.

Documents of a source are dealt in blocks.  As in proportionate-fair scheduling,
the j-th block of a source with share w may not come before slot j / w and must
come by slot (j + 1) / w; of the blocks that may come, the one with the earliest
deadline does.  At any slot each source is then less than one block away from its
share, however small that is.  The order is worked out once, for blocks and not for
documents; placing the documents is a join with that table.

When a source runs out, the others go on with their shares scaled up.  No
document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Shares are whole parts of this, too many for their rounding to add up to a block.
PARTS = 1 << 40
#: Blocks of a source whose slots stand in one row of the timetable.
ROW_BLOCKS = 1000
BLOCK_DOCS = 16
#: Documents are ranked within buckets of about this many.
BUCKET_DOCS = 20_000


def whole_parts(shares: Mapping[str, float], period: int) -> dict[str, int]:
    """Slots each source gets in a period: at least one, together all of them."""
    total = sum(shares.values())
    exact = {s: w / total * period for s, w in shares.items()}
    parts = {s: max(1, int(x)) for s, x in exact.items()}
    # what rounding leaves is nothing to the largest source
    parts[max(parts, key=lambda s: (parts[s], s))] += period - sum(parts.values())
    return parts


def served(parts: Mapping[str, int]) -> Iterator[str]:
    """The source of every slot, without end: earliest deadline first among the released blocks."""
    period = sum(parts.values())
    waiting = [(0, s, 0) for s in sorted(parts)]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    for slot in count():
        while waiting and waiting[0][0] <= slot:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // parts[s]), s, j))
        _, s, j = heapq.heappop(ready)
        yield s
        heapq.heappush(waiting, ((j + 1) * period // parts[s], s, j + 1))


def period_order(parts: Mapping[str, int]) -> list[str]:
    """The source of every slot of one period."""
    return list(islice(served(parts), sum(parts.values())))


def timetable(blocks: Mapping[str, int], shares: Mapping[str, float]) -> list[tuple[str, int, array]]:
    """Rows (source, number of the row, slots of its ROW_BLOCKS blocks)."""
    left, slot = {s: n for s, n in blocks.items() if n}, 0
    slots = {s: array("q") for s in left}
    while len(left) > 1:
        for s in served(whole_parts({s: shares[s] for s in left}, PARTS)):
            slots[s].append(slot)
            slot += 1
            left[s] -= 1
            if not left[s]:  # the others share its slots from now on
                del left[s]
                break
    for s, n in left.items():
        slots[s].extend(range(slot, slot + n))
    return [(s, i // ROW_BLOCKS, at[i : i + ROW_BLOCKS]) for s, at in slots.items() for i in range(0, len(at), ROW_BLOCKS)]


def _placed(
    docs: DataFrame, weights: Mapping[str, float] | None, temperature: float, block_docs: int, id_col: str, source_col: str
) -> DataFrame:
    """Columns ``row`` (the document), ``slot`` and ``place`` (its number in the block)."""
    spark = docs.sparkSession
    # a leading mark keeps a null source apart from an empty one
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), source.alias("source"), F.xxhash64(id_col).alias("hash"), F.col(id_col).alias("id"))
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights is None:
        shares = {s: n**temperature for s, n in sizes.items()}
    else:
        shares = {s: max(weights.get(s[1:], 0), 1e-9) for s in sizes}
    blocks = {s: -(-n // block_docs) for s, n in sizes.items()}
    names, parts, slots = zip(*timetable(blocks, shares), strict=True) if blocks else [()] * 3
    columns = [pa.array(names, pa.string()), pa.array(parts, pa.int64()), pa.array(slots, pa.list_(pa.int64()))]
    # an Arrow table needs no Python worker
    table = spark.createDataFrame(pa.table(columns, names=["source", "part", "slots"]))
    buckets = max(1, sum(sizes.values()) // BUCKET_DOCS)
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").count().select("source", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    turn = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("hash", "id")) - 1
    ranked = rows.withColumn("turn", turn).join(starts, ["source", "bucket"]).withColumn("rank", F.col("start") + F.col("turn"))
    ranked = ranked.select("row", "source", F.expr(f"rank div {block_docs}").alias("block"), (F.col("rank") % block_docs).alias("place"))
    ranked = ranked.withColumn("part", F.expr(f"block div {ROW_BLOCKS}"))
    found = ranked.join(F.broadcast(table), ["source", "part"])  # one number for each block of documents
    return found.select("row", F.get("slots", (F.col("block") % ROW_BLOCKS).cast("int")).alias("slot"), "place")


def mixing_order(
    docs: DataFrame, *, weights: Mapping[str, float] | None = None, temperature: float = 0.7,
    block_docs: int = BLOCK_DOCS, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """Where each document goes: its id and source, ``slot`` and ``position``.

    ``weights`` gives the sources' target shares; a source without one comes last.
    By default a source's share is its number of documents to the power
    ``temperature``, which lifts small sources.  Positions ascend in the mixed
    order; they skip numbers where a source's last block is not full.  Documents
    without a source form a source of their own.
    """
    placed = _placed(docs.select(id_col, source_col), weights, temperature, block_docs, id_col, source_col)
    return placed.select(f"row.{id_col}", f"row.{source_col}", "slot", (F.col("slot") * block_docs + F.col("place")).alias("position"))


def mixed(
    docs: DataFrame, *, weights: Mapping[str, float] | None = None, temperature: float = 0.7,
    block_docs: int = BLOCK_DOCS, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """All documents with all their columns, sorted into the mixed order; see mixing_order."""
    placed = _placed(docs, weights, temperature, block_docs, id_col, source_col)
    return placed.orderBy("slot", "place").select("row.*")


def corpus_mixing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed order of the whole corpus."""
    return mixing_order(spark.read.parquet(f"{tables_dir}/documents.parquet"))
