"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Every vector belongs to its nearest pivot.  A cell's summary (how many vectors,
how far from the pivot, how long) bounds the inner product any of its vectors can
have with a query.  A query is first solved in its own cell; its k-th best score
there is one that others must reach, so it is sent on only to cells whose bound
does.  Cells are cut into blocks of bounded size, and each block is solved as one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equistat.session import job_dir

PIVOTS = 64
#: Pivots are the centers of this many vectors at most; all vectors are then assigned.
SAMPLE_ROWS = 4096
#: Vectors, and queries, that meet in one block.
BLOCK_ROWS = 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def centers(x: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """k-means centers of the rows, started from the first k."""
    pivots = x[:k].copy()
    for _ in range(rounds):
        cell = np.argmin((pivots**2).sum(axis=1) - 2 * x @ pivots.T, axis=1)
        size = np.bincount(cell, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, cell, x)
        pivots = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], pivots)
    return pivots


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest entries; of equal ones the first columns win."""
    if scores.shape[1] <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    above, equal = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= room))


def _solve(k: int, width: int):
    def block(data: pa.Table, queries: pa.Table) -> pa.Table:
        order = np.argsort(data["id"].to_numpy(), kind="stable")
        ids, found = data["id"].to_numpy()[order], []
        x, query = matrix(data["v"], width)[order], queries["id"].to_numpy()
        for i in range(0, len(query) if len(ids) else 0, 256):
            scores = matrix(queries["v"][i : i + 256], width) @ x.T
            scores[query[i : i + 256, None] == ids] = -np.inf  # no vector is its own neighbour
            row, column = best(scores, k)
            real = scores[row, column] > -np.inf
            found.append((query[i + row[real]], ids[column[real]], scores[row, column][real]))
        q, v, s = (np.concatenate(c) for c in zip(*found, strict=True)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    return block


def nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has a long ``id`` and an array of doubles ``v``; the SQL condition
    ``is_query`` picks the queries.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; of equal scores the smaller id ranks first.  Vectors
    that are null, empty or hold a null or non-finite component take no part, nor
    do rows without an id; repeated rows count once.
    """
    spark = vectors.sparkSession
    finite = "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = vectors.where(f"id is not null and size(v) > 0 and {finite}").select("id", "v")
    width, rows = vectors.agg(F.coalesce(F.max(F.size("v")), F.lit(1)), F.count("*")).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()
    pivots = centers(matrix(sample["v"], width), min(PIVOTS, max(1, rows))) if rows else np.zeros((1, width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["v"], width)
            apart = np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T, 0))
            cell = apart.argmin(axis=1)
            columns = [batch["id"], batch["v"], cell, apart[np.arange(len(x)), cell], np.sqrt((x**2).sum(axis=1))]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "v", "cell", "apart", "length"])

    path = f"{job_dir(spark, 'vector_search')}/cells"
    vectors.dropDuplicates(["id"]).mapInArrow(assign, "id long, v array<double>, cell long, apart double, length double").write.parquet(path)
    cells = spark.read.parquet(path)
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("r"), F.max("length").alias("longest")).toArrow()
    number, radius, longest = summary["cell"].to_numpy(), summary["r"].to_numpy(), summary["longest"].to_numpy()
    blocks = spark.createDataFrame(
        [(int(c), -(-int(n) // BLOCK_ROWS)) for c, n in zip(number, summary["n"].to_numpy(), strict=True)], "cell long, blocks long"
    )
    blocks = F.broadcast(blocks)  # a row for each pivot
    data = cells.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    queries = spark.read.parquet(path).where(is_query)

    def solved(sent: DataFrame) -> DataFrame:
        """Queries against whole cells: every block of vectors meets every block of queries."""
        parts = sent.groupBy("cell").agg(F.expr(f"ceil(count(*) / {BLOCK_ROWS})").alias("parts"))
        sent = sent.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        sent = sent.join(blocks, "cell").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
        met = data.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
        keys = ["cell", "block", "part"]
        left, right = met.select("id", "v", *keys).groupBy(*keys), sent.select("id", "v", *keys).groupBy(*keys)
        found = left.cogroup(right).applyInArrow(_solve(k, width), "query_id long, vec_id long, score double")
        turn = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", turn).where(f"rank <= {k}")

    home = solved(queries.select("id", "v", "cell"))
    home.write.parquet(f"{path}-home")
    home = spark.read.parquet(f"{path}-home")
    reached = home.where(f"rank = {k}").select(F.col("query_id").alias("id"), F.col("score").alias("reached"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, length = matrix(batch["v"], width), batch["length"].to_numpy()[:, None]
            most = np.minimum(x @ pivots[number].T + length * radius, length * longest)
            least = batch["reached"].to_numpy(zero_copy_only=False).astype(float)[:, None]
            worth = np.isnan(least) | (most * (1 + 1e-9) + 1e-6 >= least)
            worth &= batch["cell"].to_numpy()[:, None] != number
            row, column = np.nonzero(worth)
            at = pa.array(row)
            yield pa.record_batch({"id": batch["id"].take(at), "v": batch["v"].take(at), "cell": pa.array(number[column])})

    away = queries.join(reached, "id", "left").select("id", "v", "cell", "length", "reached")
    others = solved(away.mapInArrow(send, "id long, v array<double>, cell long"))
    turn = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return home.union(others).withColumn("rank", turn).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, on components rounded to 1/256."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> case when isnan(x) or abs(x) = double('infinity') then double(x) else double(floor(256 * double(x))) end)").alias("v")
    )
    return nearest(vectors, "id % 50 = 0", 5).withColumn("score", F.col("score").cast("long"))
