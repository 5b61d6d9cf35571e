"""Connected components of a link table by alternating star contractions.

Every round replaces links by links to smaller neighbours until each component is a star
around its smallest node. A round's links are written to the session's shared folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.workspace import new_run_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of them and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.where("b > a") if large else around
    moved = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        moved = moved.unionByName(smallest.select("a", F.col("low").alias("b")))
    return (moved.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); root is the component's smallest node.

    Links may repeat and point either way; a null end or a node linked to itself is ignored.
    Without links the result is empty.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    before = None
    for _ in range(100):
        path = new_run_dir(spark, "components")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        # A star forest stays as it is, so equal sums over two rounds end the loop.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _star(_star(links, large=True), large=False)
    else:
        raise RuntimeError("components are not complete after 100 rounds")
    roots = links.select(F.col("a").alias("root")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        roots.select(F.col("root").alias("node"), "root"))
