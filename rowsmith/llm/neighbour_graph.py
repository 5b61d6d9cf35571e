"""Approximate nearest neighbours: a neighbour graph built by NN-descent, searched greedily.

The graph starts from vectors that lie close along random directions. Each round then lets
every node introduce its neighbours to each other, since a neighbour's neighbour is likely a
neighbour, and each node keeps its nearest, until few links change. A query walks the graph:
it looks at the neighbours of the nearest nodes seen so far until the best ones bring nothing
new. It starts from its own node if it has one, from nodes close to it along the same random
directions, and from some fixed nodes, so it also reaches groups that no link leads to.

Equal vectors are one node. Graph and walk use components rounded to 8 bits by a scale of
each vector's own; the final order comes from distances between the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices, slices
from rowsmith.llm.vectors import matrix, vector_table
from rowsmith.workspace import new_run_dir

NEIGHBOURS = 24
DESCENT_ROUNDS = 12
SETTLED_SHARE = 0.02
START_DIRECTIONS = 4
START_BLOCK = 128
ENTRY_NODES = 256
ENTRIES_PER_QUERY = 8
ENTRY_BLOCK = 1024
SEEN_KEPT = 384
EXPANDED_AT_ONCE = 48
MAX_STEPS = 16
LINK = "node long, other long, gap float"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def codes(column: pa.Array) -> np.ndarray:
    """Binary vectors, each a float scale and signed bytes, as a float matrix."""
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return packed[:, 4:].view(np.int8) * np.ascontiguousarray(packed[:, :4]).view("<f4")


def pack(vectors: np.ndarray, unit: float) -> list[bytes]:
    """The vectors, measured in `unit`, in the form that `codes` reads."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    small = np.rint(vectors / largest * 127).astype(np.int8)
    # Squared distances must stay within 32-bit floats.
    scales = np.clip(largest / unit, 1e-15, 1e15) / 127
    return [scale.tobytes() + v.tobytes() for scale, v in zip(scales.astype("<f4"), small)]


def gaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of one matrix to all rows of the other."""
    return np.maximum((left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 0)


def map_runs(frame: DataFrame, column: str, function: Callable[[pa.Table], dict], schema: pa.Schema, ddl: str) -> DataFrame:
    """Apply `function` to each run of equal `column` values of a sorted frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            value = table[column].to_numpy()
            cuts = np.flatnonzero(np.diff(value)) + 1
            out = [function(table.slice(a, b - a)) for a, b in zip([0, *cuts[:-1]], cuts)]
            if out:
                yield pa.RecordBatch.from_pydict({c: np.concatenate([o[c] for o in out]) for c in schema.names}, schema=schema)
            held = table.slice(cuts[-1] if len(cuts) else 0)
        if held is not None and held.num_rows:
            yield pa.RecordBatch.from_pydict(function(held), schema=schema)

    return frame.mapInArrow(run, ddl)


LINK_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("gap", pa.float32())])


def nearest_links(nodes: np.ndarray, vectors: np.ndarray, worst: np.ndarray, count: int) -> dict:
    """Links from each node to its `count` nearest among the others, if nearer than its `worst`."""
    between = gaps(vectors, vectors)
    between[nodes[:, None] == nodes] = np.inf
    count = min(count, len(nodes) - 1)
    if count < 1:
        return {"node": np.empty(0, int), "other": np.empty(0, int), "gap": np.empty(0, np.float32)}
    near = np.argpartition(between, count - 1, axis=1)[:, :count]
    gap = np.take_along_axis(between, near, axis=1)
    row, place = np.nonzero((gap < worst[:, None]) & np.isfinite(gap))
    return {"node": nodes[row], "other": nodes[near[row, place]], "gap": gap[row, place]}


def keep_nearest(links: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("node").orderBy("gap", "other"))
    return links.groupBy("node", "other").agg(F.min("gap").alias("gap")).withColumn("rank", rank).where(F.col("rank") <= count)


def place(frame: DataFrame, column: str) -> DataFrame:
    """(column, code, along): the rows of `frame` with their places along the random directions."""
    width = frame.select(F.octet_length("code") - 4).first()
    directions = np.random.default_rng(5).normal(size=(START_DIRECTIONS, width[0] if width else 1)).astype(np.float32)

    def project(batch: pa.RecordBatch) -> dict:
        return {column: batch[column], "code": batch["code"], "along": list(codes(batch["code"]) @ directions.T) if batch.num_rows else []}

    return stored(map_slices(frame.select(column, "code"), project, f"{column} long, code binary, along array<float>", rows=4096), "graph-start")


def build_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = DESCENT_ROUNDS) -> DataFrame:
    """(node, other, gap, rank): each node's nearest others found by NN-descent.

    `nodes` has (node, code); a table of one node has no links. The descent ends when a round
    changes at most SETTLED_SHARE of the links, or after `rounds`.
    """
    spark = nodes.sparkSession
    placed = place(nodes, "node")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, START_BLOCK):
                part = batch.slice(start, START_BLOCK)
                yield pa.RecordBatch.from_pydict(nearest_links(
                    part["node"].to_numpy(), codes(part["code"]), np.full(part.num_rows, np.inf), neighbours // 2), schema=LINK_SCHEMA)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = None
    for i in range(START_DIRECTIONS):
        line = placed.select("node", "code", F.col("along")[i].alias("along"))
        found = line.repartitionByRange(parts, "along").sortWithinPartitions("along").select("node", "code").mapInArrow(block, LINK)
        links = found if links is None else links.unionByName(found)
    graph = stored(keep_nearest(links, neighbours), "graph")

    def introduce(group: pa.Table) -> dict:
        return nearest_links(group["other"].to_numpy(), codes(group["code"]), group["worst"].to_numpy(), neighbours // 2)

    for _ in range(rounds):
        # A node is introduced to those it names and to the nearest of those that name it.
        named_by = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "gap")
        around = keep_nearest(graph.select("node", "other", "gap").unionByName(named_by), neighbours + neighbours // 2)
        worst = graph.groupBy("node").agg(F.when(F.count("*") >= neighbours, F.max("gap")).otherwise(float("inf")).cast("float").alias("worst"))
        facts = nodes.join(worst, "node", "left").select(
            F.col("node").alias("other"), "code", F.coalesce("worst", F.lit(float("inf")).cast("float")).alias("worst"))
        meeting = around.select("node", "other").join(facts, "other").repartition("node").sortWithinPartitions("node")
        found = map_runs(meeting, "node", introduce, LINK_SCHEMA, LINK)
        before = graph
        graph = stored(keep_nearest(graph.select("node", "other", "gap").unionByName(found), neighbours), "graph")
        if graph.join(before, ["node", "other"], "left_anti").count() <= SETTLED_SHARE * graph.count():
            break
    return graph


def entries_nearby(nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, node, gap, open): each query's own node and the nearest of those beside it along each direction."""
    schema = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("gap", pa.float32()), ("open", pa.bool_())])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ENTRY_BLOCK):
            asking, there = part.filter(part["query"].is_valid()), part.filter(part["node"].is_valid())
            if asking.num_rows and there.num_rows:
                between = gaps(codes(asking["code"]), codes(there["code"]))
                near = np.argsort(between, axis=1, kind="stable")[:, :ENTRIES_PER_QUERY]
                yield pa.RecordBatch.from_pydict({
                    "query": np.repeat(asking["query"].to_numpy(), near.shape[1]), "node": there["node"].to_numpy()[near].ravel(),
                    "gap": np.take_along_axis(between, near, 1).ravel(), "open": np.ones(near.size, bool)}, schema=schema)

    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = place(nodes, "node").unionByName(place(queries, "query"), allowMissingColumns=True)
    own = nodes.groupBy("code").agg(F.min("node").alias("node"))
    found = queries.join(own, "code").select("query", "node", F.lit(0.0).cast("float").alias("gap"), F.lit(True).alias("open"))
    for i in range(START_DIRECTIONS):
        line = both.select("node", "query", "code", F.col("along")[i].alias("along"))
        found = found.unionByName(line.repartitionByRange(parts, "along").sortWithinPartitions("along").mapInArrow(
            meet, "query long, node long, gap float, open boolean"))
    return found


def search_graph(nodes: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, node): the nearest nodes that a greedy walk from each query (query, code) has seen."""
    spark = nodes.sparkSession
    both = graph.select("node", "other").unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other")).join(
        graph.where("rank <= 4").select(F.col("other").alias("node"), F.col("node").alias("other")), ["node", "other"], "left_semi"))
    around = stored(both.distinct().join(nodes.select(F.col("node").alias("other"), "code"), "other")
                    .groupBy("node").agg(F.collect_list("other").alias("others"), F.collect_list("code").alias("codes")), "graph-walk")
    entries = nodes.orderBy(F.xxhash64("node"), "node").limit(ENTRY_NODES).toPandas()
    start = spark.sparkContext.broadcast((entries["node"].to_numpy(np.int64), [bytes(c) for c in entries["code"]]))

    def enter(batch: pa.RecordBatch) -> dict:
        ids, entry_codes = start.value
        between = gaps(codes(batch["code"]), codes(pa.array(entry_codes)))
        near = np.argsort(between, axis=1, kind="stable")[:, :ENTRIES_PER_QUERY]
        return {"query": np.repeat(batch["query"].to_numpy(), near.shape[1]), "node": ids[near].ravel(),
                "gap": np.take_along_axis(between, near, 1).ravel(), "open": np.ones(near.size, bool)}

    def look(batch: pa.RecordBatch) -> dict:
        out = {"query": [], "node": [], "gap": []}
        for query, code, others, near in zip(batch["query"].to_pylist(), batch["code"].to_pylist(),
                                             batch["others"].to_pylist(), batch["codes"].to_pylist()):
            out["query"] += [query] * len(others)
            out["node"] += others
            out["gap"].append(gaps(codes(pa.array([code])), codes(pa.array(near)))[0])
        return out | {"gap": np.concatenate(out["gap"]) if out["gap"] else [], "open": [True] * len(out["node"])}

    seen_type = "query long, node long, gap float, open boolean"
    first = map_slices(queries, enter, seen_type).unionByName(entries_nearby(nodes, queries))
    seen = stored(first.groupBy("query", "node").agg(F.min("gap").alias("gap"), F.min("open").alias("open")), "graph-seen")
    order = Window.partitionBy("query").orderBy("gap", "node")
    for _ in range(MAX_STEPS):
        ranked = seen.where("open").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= EXPANDED_AT_ONCE)
        ranked = stored(ranked.select("query", "node"), "graph-frontier")
        if ranked.isEmpty():
            break
        met = map_slices(ranked.join(queries, "query").join(around, "node").select("query", "code", "others", "codes"), look, seen_type)
        done = ranked.withColumn("done", F.lit(True))
        closed = seen.join(done, ["query", "node"], "left").select("query", "node", "gap", (F.col("open") & F.col("done").isNull()).alias("open"))
        merged = closed.unionByName(met).groupBy("query", "node").agg(F.min("gap").alias("gap"), F.min("open").alias("open"))
        seen = stored(merged.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SEEN_KEPT).drop("place"), "graph-seen")
    return seen.select("query", "node")


def nearest_neighbours(data: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): about the k nearest data rows of each query by Euclidean distance.

    Rows with the query's own id are no candidates; ties go to the smaller id. Scores are
    exact distances. Rows without an id, with a null or zero vector, with null or non-finite
    components, or of another length than most take no part. An empty table gives no rows.
    """
    nonzero = F.exists("vec", lambda x: x != 0)
    rows = stored(vector_table(data, key, vector).where(nonzero), "vectors")
    asked = stored(vector_table(queries, key, vector).where(nonzero).withColumnRenamed("id", "query"), "vectors")
    unit = rows.agg(F.percentile_approx(F.array_max(F.transform("vec", F.abs)), 0.5)).first()[0] or 1.0
    digest = F.sha2(F.to_json("vec"), 256)
    # Equal vectors are one node; k + 1 ids of each are enough for any query's result.
    same = rows.withColumn("digest", digest).withColumn(
        "place", F.row_number().over(Window.partitionBy("digest").orderBy("id"))).where(F.col("place") <= k + 1)
    copies = stored(same.groupBy("digest").agg(
        F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids"), F.first("vec").alias("vec")), "vectors")

    def shrink(column: str) -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            return {column: batch[column], "code": pack(matrix(batch["vec"]), unit) if batch.num_rows else []}
        return run

    nodes = stored(map_slices(copies.select("node", "vec"), shrink("node"), "node long, code binary", rows=4096), "nodes")
    asking = stored(map_slices(asked.select("query", "vec"), shrink("query"), "query long, code binary", rows=4096).dropDuplicates(["query"]), "nodes")
    found = search_graph(nodes, build_graph(nodes), asking)
    pairs = found.join(copies.select("node", "ids", F.col("vec").alias("other")), "node").join(asked, "query")
    distance = F.sqrt(F.aggregate(F.zip_with("vec", "other", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    scored = pairs.select(F.col("query").alias("query_id"), F.explode("ids").alias("id"), distance.alias("score")).where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
