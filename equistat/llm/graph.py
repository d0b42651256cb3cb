"""Connected components of a large graph, by repeated re-hanging of edges.

Each pass hangs every node's larger, then its smaller neighbours on the smallest
node it can see, which turns every component into a star around its smallest
member.  Only tables of edges are kept, under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.session import shared_dir


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as it ends, for queries built in this context.

    A loop of many queries whose results are checkpointed would otherwise fill the
    disks until the driver's garbage collection comes around to them.  A frame that is
    to run more than once, such as a result to return, is better built outside.

    A query whose result turns out empty early would leave stages running that look for
    the deleted files and hold their cores for minutes, so such queries run to their end.
    """
    rules = "spark.sql.adaptive.optimizer.excludedRules"
    excluded = spark.conf.get(rules, "")
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        rules: ",".join(filter(None, [excluded, "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"])),
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rehang(edges: DataFrame) -> DataFrame:
    """One pass over edges ``a``, ``b``: the same components, in fewer steps from their smallest nodes.

    In the result every ``b`` is smaller than its ``a``.
    """
    both = edges.selectExpr("stack(2, a, b, b, a) as (a, b)")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    larger = both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()
    down = larger.where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").selectExpr("b a", "m b").union(least).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest node of its component) for edges ``a``, ``b``.

    Nodes without an edge to another node do not appear.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b")
    while True:
        edges = rehang(edges).checkpoint()
        ends = edges.selectExpr("stack(2, a, 1, 0, b, 0, 1) as (node, up, down)")
        unfinished = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        # in a finished star, nodes hang on one root, which hangs on none
        if unfinished.where("up > 1 or up = 1 and down = 1").isEmpty():
            return edges.selectExpr("stack(2, a, b, b, b) as (node, root)").distinct()
