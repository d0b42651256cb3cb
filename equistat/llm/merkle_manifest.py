"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

The rows of each group, in order, are the leaves of a tree in which every ``ARITY``
neighbours have a parent, the digest of theirs.  The groups' topmost digests form a last
tree above them.  A row's proof lists, level by level, the digests beside its own: with
them anyone can recompute the root from the row alone, without the rest of the data.

Proofs are put together by pointer jumping.  At first every node knows the digests beside
it and points to its parent.  Then the table of nodes is joined with itself, again and
again: a node appends what the node it points to knows, and points where that one does.
Each pass doubles the distance, so twenty levels take five passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equistat.session import job_dir

ARITY = 8
#: A node that more nodes point to is joined in several parts.
MAX_POINTERS = 512
_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: every value as its UTF-8 length, ``:`` and itself, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda at, step: digest(step["before"], at, step["after"]))


class _Store:
    """Tables of one run, written once, so that a lost executor never changes what others read."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path, self.count = spark, job_dir(spark, "merkle_manifest"), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        table.write.parquet(f"{self.path}/{self.count}")
        return self.spark.read.parquet(f"{self.path}/{self.count}")


def _placed(store: _Store, rows: DataFrame) -> DataFrame:
    """Add to rows with ``group`` and ``order``: ``tree``, where their group begins among all
    rows; ``place``, their number within it; and ``size``, how many rows it has.

    Rows are dealt out by ranges, so no task has to hold a whole group.
    """
    by = ["group", "order"]
    rows = store.keep(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumns({"part": F.shiftright("at", 33), "at": F.expr("at & (1L << 33) - 1")})
    # one row for each part of the range, then one for each group in a part
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    parts = rows.groupBy("part").agg(F.count("*").alias("rows")).select("part", before.alias("before"))
    pieces = rows.groupBy("part", "group").agg(F.count("*").alias("n"), F.min("at").alias("first")).join(parts, "part")
    whole = Window.partitionBy("group")
    pieces = pieces.select(
        "part", "group", "before", F.min(F.col("before") + F.col("first")).over(whole).alias("tree"), F.sum("n").over(whole).alias("size")
    )
    placed = rows.join(pieces, ["part", "group"])
    return store.keep(placed.withColumn("place", F.col("before") + F.col("at") - F.col("tree")).drop("part", "group", "order", "at", "before"))


def _runs(store: _Store, leaves: DataFrame, arity: int) -> tuple[DataFrame, int]:
    """Every node above the leaves: its tree, level, place there, the ``size`` of that level,
    its own digest and its children's.  Also the number of levels."""
    nodes, size, height = leaves, leaves.agg(F.coalesce(F.max("size"), F.lit(0))).head()[0], 0
    every = None
    while every is None or size > 1:
        height, size = height + 1, -(-size // arity)
        grouped = nodes.where("size > 1").groupBy("tree", F.expr(f"(size + {arity - 1}) div {arity}").alias("size"), F.expr(f"place div {arity}").alias("place"))
        runs = grouped.agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
        nodes = store.keep(runs.withColumns({"digest": digest(F.array_join("children", "")), "level": F.lit(height)}))
        every = nodes if every is None else every.unionByName(nodes)
    return every, height


def _topmost(leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """The last node of each tree; in a tree of one leaf, the leaf."""
    return leaves.where("size = 1").selectExpr("tree", "0 level", "digest").union(runs.where("size = 1").select("tree", "level", "digest"))


def _beside(children: str, at: str) -> str:
    """What a node's proof needs of its neighbours, as an SQL expression."""
    after = f"slice({children}, int({at}) + 2, size({children}))"
    return f"named_struct('before', array_join(slice({children}, 1, int({at})), ''), 'after', array_join({after}, ''))"


def _prove(store: _Store, leaves: DataFrame, runs: DataFrame, height: int, above: DataFrame, arity: int, max_pointers: int) -> DataFrame:
    """Add ``subroot`` and ``steps`` up to the root to leaves.

    ``above`` holds for the topmost node of each tree its level and the steps that lead on.
    """
    place, up = F.expr(f"place * {arity} + at"), F.col("place").alias("up")
    below = runs.where("level > 1").select("*", F.posexplode("children").alias("at", "child"))
    nodes = below.select(
        "tree", (F.col("level") - 1).alias("level"), place.alias("place"), F.array(F.expr(_beside("children", "at"))).alias("steps"),
        F.col("level").alias("up_level"), up, F.lit(None).cast("string").alias("subroot"),
    )
    ends = above.selectExpr("tree", "level", "0L place", "steps", "cast(null as int) up_level", "cast(null as long) up", "subroot")
    nodes = store.keep(nodes.unionByName(ends))
    distance = 1
    while distance < height:
        # every pointer spans this distance now, so this many nodes may point to one
        parts = max(1, arity**distance // max_pointers)
        upper = nodes.where(F.col("level") > distance).selectExpr(
            "tree", "level up_level", "place up", f"explode(sequence(0L, {parts - 1}L)) part",
            "steps more", "up_level next_level", "up next", "subroot top",
        )
        lower = nodes.where("up is not null").withColumn("part", F.expr(f"place % {parts}")).drop("subroot")
        jumped = lower.join(upper, ["tree", "up_level", "up", "part"]).selectExpr(
            "tree", "level", "place", "concat(steps, more) steps", "next_level up_level", "next up", "top subroot"
        )
        nodes = store.keep(nodes.where("up is null").unionByName(jumped))
        distance *= 2
    # a leaf's own neighbours, then what its parent knows
    parents = nodes.where("level <= 1").join(runs.where("level = 1").select("tree", "level", "place", "children"), ["tree", "level", "place"], "left")
    parents = parents.select("tree", "level", F.col("place").alias("up"), "children", F.col("steps").alias("more"), "subroot")
    own = F.expr(f"if(size > 1, array({_beside('children', f'place % {arity}')}), array())").cast(_STEPS)
    leaves = leaves.withColumns({"level": F.expr("if(size > 1, 1, 0)"), "up": F.expr(f"place div {arity}")})
    return leaves.join(parents, ["tree", "level", "up"]).withColumn("steps", F.concat(own, "more")).drop("level", "up", "children", "more")


def with_proofs(
    leaves: DataFrame, *, group: Sequence[str] = (), order: Sequence[str] = (), digest_col: str = "leaf",
    arity: int = ARITY, max_pointers: int = MAX_POINTERS,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their own digest.

    Rows with equal ``group`` columns form a tree in ascending ``order``, equal ones by
    digest; its topmost digest is their subroot, in a tree of one row that row's digest.
    The subroots, in order of their group, form the tree of the root.  Nulls come first in
    both orders.  ``proof`` holds for each level up to the root the joined digests
    ``before`` and ``after`` one's own; :func:`folded` computes the root from it.  Columns of
    these names are replaced.  No rows give no rows.
    """
    store = _Store(leaves.sparkSession)
    row = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "proof")])
    key = lambda *names: F.struct(F.lit(0), *[F.col(c).alias(f"k{i}") for i, c in enumerate(names)])
    # stored first: dealing rows out by ranges reads them twice, and digests of long texts take time
    rows = store.keep(leaves.select(row.alias("row"), key(*group).alias("group"), key(*order, digest_col).alias("order"), F.col(digest_col).alias("digest")))
    rows = _placed(store, rows)
    runs, height = _runs(store, rows, arity)
    # the order of groups is that of the places where they begin
    subroots = _topmost(rows, runs).selectExpr("struct(tree below, level below_level) row", "struct(0) group", "struct(tree) order", "digest")
    subroots = _placed(store, subroots)
    top_runs, top_height = _runs(store, subroots, arity)
    root = _topmost(subroots, top_runs)
    end = root.select("tree", "level", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("subroot"))
    above = store.keep(_prove(store, subroots, top_runs, top_height, end, arity, max_pointers))
    above = above.selectExpr("row.below tree", "row.below_level level", "steps", "digest subroot")
    proven = _prove(store, rows, runs, height, above, arity, max_pointers)
    return proven.crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))).select("row.*", "subroot", "root", F.col("steps").alias("proof"))
