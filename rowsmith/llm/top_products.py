"""Exact top-k search by inner product as a Voronoi join of queries and data.

Pivots divide the data into cells; a summary of each cell holds its radius and the smallest
distances to its pivot. From these every query gets a score that its k-th best row surely
reaches, and an upper bound for each cell. Queries are grouped by their own pivots, and a
group receives only the cells that one of its queries may need. Large groups and large cells
are dealt over several tasks, of which a query is sent to those of the cells that it needs;
the partial results meet at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices
from rowsmith.llm.vectors import matrix, vector_table
from rowsmith.workspace import new_run_dir

PIVOTS = 64
GROUP_QUERIES = 1024
BLOCK_ROWS = 8192


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def top_inner_products(data: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k data rows of highest inner product.

    Rows with the query's own id are no candidates; ties go to the smaller id; a query with
    fewer candidates gets them all. Rows without an id, with a null vector, with null or
    non-finite components, or of another length than most take no part. Repeated rows are
    candidates each. Scores are exact while products and sums of components stay below 2^53.
    """
    spark = data.sparkSession
    data = vector_table(data, key, vector)
    pivots = np.array([r.vec for r in data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()])
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    shared = spark.sparkContext.broadcast(pivots)

    def assign(batch: pa.RecordBatch) -> dict:
        vectors, pivots = matrix(batch["vec"]), shared.value
        squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)
        cell = squares.argmin(1)
        gap = np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))
        return {"cell": cell, "gap": gap, "id": batch["id"], "vec": batch["vec"]}

    schema = "cell int, gap double, id long, vec array<double>"
    path = new_run_dir(spark, "vector-cells")
    map_slices(data, assign, schema, rows=4096).write.parquet(path)
    cells = spark.read.parquet(path)
    # One row more than k per cell, since the query itself may be among them.
    closest = cells.withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("gap"))).where(F.col("n") <= k + 1)
    near = np.full((len(pivots), k + 1), np.inf)
    for row in closest.select("cell", "n", "gap").collect():
        near[row.cell, row.n - 1] = row.gap
    radius, parts_of_cell = np.zeros(len(pivots)), []
    for row in cells.groupBy("cell").agg(F.max("gap").alias("gap"), F.count("*").alias("n")).collect():
        radius[row.cell] = row.gap
        parts_of_cell.append((row.cell, -(-row.n // BLOCK_ROWS)))
    summary = spark.sparkContext.broadcast((near, radius))

    def needed(batch: pa.RecordBatch) -> dict:
        (near, radius), pivots, vectors = summary.value, shared.value, matrix(batch["vec"])
        product, norm = vectors @ pivots.T, np.sqrt((vectors**2).sum(1))[:, None]
        sure = (product[:, :, None] - norm[:, :, None] * near).reshape(len(vectors), -1)
        # k + 1 rows surely reach this score, so k others than the query do; rounding gets some slack.
        floor = -np.partition(-sure, k, axis=1)[:, k : k + 1] if sure.shape[1] > k else np.full((len(vectors), 1), -np.inf)
        may = product + norm * radius >= floor - 1e-6 * (1 + np.abs(floor))
        return {"cell": batch["cell"], "id": batch["id"], "vec": batch["vec"],
                "cells": [np.flatnonzero(m) for m in may]}

    asked = map_slices(map_slices(vector_table(queries, key, vector), assign, schema, rows=4096), needed,
                       "cell int, id long, vec array<double>, cells array<int>", rows=4096)
    path = new_run_dir(spark, "vector-queries")
    asked.write.parquet(path)
    asked = spark.read.parquet(path)
    # Small query cells share a group; a large one is split by id.
    first, parts, group, size = {}, {}, 0, 0
    for row in asked.groupBy("cell").count().orderBy("cell").collect():
        if size and size + row["count"] > GROUP_QUERIES:
            group, size = group + 1, 0
        first[row.cell], parts[row.cell] = group, -(-row["count"] // GROUP_QUERIES)
        group, size = group + parts[row.cell] - 1, size + row["count"] if parts[row.cell] == 1 else GROUP_QUERIES
    if not first:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    groups = spark.createDataFrame([(c, first[c], parts[c]) for c in first], "cell int, first int, parts int")
    asked = asked.join(F.broadcast(groups), "cell").withColumn(
        "group", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int"))
    dealt = F.broadcast(spark.createDataFrame(parts_of_cell, "cell int, parts int"))
    asking = asked.select("group", F.explode("cells").alias("cell"), "id", "vec").join(dealt, "cell")
    sent = cells.join(asking.select("group", "cell", "parts").distinct(), "cell").select(
        (F.col("group") + 0).alias("group"), (F.col("cell") + 0).alias("cell"), F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int").alias("part"), "id", "vec")
    asking = asking.select("group", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vec")

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right["id"].to_numpy()
        own = left["id"].to_numpy()
        scores = matrix(left["vec"].combine_chunks()) @ matrix(right["vec"].combine_chunks()).T if len(ids) and len(own) \
            else np.empty((len(own), 0))
        out = []
        for query, row in zip(own, scores):
            other = np.flatnonzero(ids != query)
            best = other[best_rows(row[other], ids[other], k)]
            out.append((np.full(len(best), query), ids[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    partial = asking.groupBy("group", "cell", "part").cogroup(sent.groupBy("group", "cell", "part")).applyInArrow(
        solve, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
