"""Hard negatives for contrastive training, found through angles to reference directions.

A row's score is its integer inner product with an anchor: both norms times the cosine of the
angle between them. That angle is at least the difference of both angles to a common reference
direction, and at most their sum (or what the sum leaves of a full turn). So a wanted range of
scores leaves a window of angles to each direction, and only rows inside it can score there.

Rows are stored in blocks, sorted by nearest direction and by the angle to it. Anchors are
sent to the groups of blocks whose angles overlap their windows, and only the overlapping
part of a block is scored. Windows are widened by SLACK against rounding; scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices, slices
from rowsmith.llm.vectors import matrix, usable
from rowsmith.workspace import new_run_dir

DIRECTIONS = 64
# Rows whose scores tell what the best rows reach at least.
SAMPLE_ROWS = 4096
BLOCK_ROWS = 2048
GROUP_BLOCKS = 8
ANCHORS_SENT = 256
SLACK = 1e-6


def ratio(bound: np.ndarray, size: np.ndarray, if_zero: float) -> np.ndarray:
    """bound / size, where a size of 0 gives an infinity of the bound's sign, or `if_zero`."""
    sign = np.where(bound > 0, np.inf, np.where(bound < 0, -np.inf, if_zero))
    return np.where(size > 0, bound / np.where(size > 0, size, 1), sign)


def angle_windows(angle, norm, low, high, least, most) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest angle to a direction at which a row can score from `low` to `high`.

    `angle` and `norm` are the anchor's, `least` and `most` bound the rows' norms. All
    arguments broadcast; an impossible range gives an empty window.
    """
    reach = ratio(low, norm * np.where(low > 0, most, least), -np.inf)
    limit = ratio(high, norm * np.where(high >= 0, least, most), np.inf)
    nearest = np.arccos(np.clip(limit, -1, 1)) - SLACK
    farthest = np.arccos(np.clip(reach, -1, 1)) + SLACK
    start = np.maximum(angle - farthest, nearest - angle)
    end = np.minimum(angle + farthest, 2 * np.pi - nearest - angle)
    possible = (reach <= 1 + SLACK) & (limit >= -1 - SLACK) & (low <= high)
    return np.where(possible, start, np.inf), np.where(possible, end, -np.inf)


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of each vector to each direction (a right one for a zero vector), and the norms."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    cosines = vectors @ directions.T / np.maximum(norms, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), norms


def best_in_ranges(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """(row, column) of the k highest wanted scores within each row's range; columns ascend by id."""
    # One number per score that also prefers the smaller id; 2048 rows leave scores 51 bits.
    keyed = scores.astype(np.int64) * len(ids) + np.arange(len(ids))[::-1]
    none = np.iinfo(np.int64).min
    keyed = np.where(wanted & (scores >= low[:, None]) & (scores <= high[:, None]), keyed, none)
    if keyed.shape[1] > k:
        top = np.argpartition(keyed, keyed.shape[1] - k, axis=1)[:, -k:]
    else:
        top = np.broadcast_to(np.arange(keyed.shape[1]), keyed.shape)
    row, place = np.nonzero(np.take_along_axis(keyed, top, axis=1) > none)
    return row, top[row, place]


class AngleIndex:
    """The labelled rows in blocks, with what the driver knows about the groups of blocks."""

    def __init__(self, rows: DataFrame, copies: int):
        """`rows` (id, label, vec). Of equal rows, `copies` with the smallest ids are enough."""
        spark = self.spark = rows.sparkSession
        first = Window.partitionBy("label", "vec").orderBy("id")
        rows = rows.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= copies).drop("copy")
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        ids, labels = (sample[c].to_numpy() for c in ("id", "label"))
        order = np.argsort(ids)
        vectors = matrix(sample["vec"].combine_chunks())
        norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        directions = (vectors / np.maximum(norms, 1e-300))[norms[:, 0] > 0][:DIRECTIONS]
        if not len(directions):
            directions = np.ones((1, vectors.shape[1] if vectors.size else 1))
        self.sample = spark.sparkContext.broadcast((directions, ids[order], labels[order], vectors[order] if len(ids) else vectors))
        path = new_run_dir(spark, "angle-blocks")
        self.store_blocks(rows, path)
        self.blocks = spark.read.parquet(path)
        self.summary = spark.sparkContext.broadcast(self.summarize(len(directions)))

    def store_blocks(self, rows: DataFrame, path: str) -> None:
        sample = self.sample

        def assign(batch: pa.RecordBatch) -> dict:
            angles, _ = angles_to(matrix(batch["vec"]), sample.value[0])
            return {"cell": angles.argmin(axis=1), "angle": angles.min(axis=1),
                    "id": batch["id"], "label": batch["label"], "vec": batch["vec"]}

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []

            def block() -> pa.RecordBatch:
                rows = pa.Table.from_batches(held).combine_chunks()
                vectors = matrix(rows["vec"].combine_chunks())
                angles, norms = angles_to(vectors, sample.value[0])
                values = {c: rows[c].to_numpy() for c in ("cell", "angle", "id", "label")}
                return pa.RecordBatch.from_pydict({
                    "cell": pa.array(values["cell"][:1], pa.int32()), "turn": pa.array([int(values["id"][0]) % (1 << 20)], pa.int32()),
                    "ids": [values["id"]], "labels": [values["label"]], "angles": [values["angle"]], "vectors": [vectors.ravel()],
                    "low": [angles.min(axis=0)], "high": [angles.max(axis=0)], "norms": [np.array([norms.min(), norms.max()])]})

            for batch in batches:
                cells = batch["cell"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
                for start, end in zip(cuts, cuts[1:]):
                    if held and held[0]["cell"][0] != batch["cell"][start]:
                        yield block()
                        held = []
                    while start < end:
                        take = min(end - start, BLOCK_ROWS - sum(map(len, held)))
                        held.append(batch.slice(start, take))
                        start += take
                        if sum(map(len, held)) == BLOCK_ROWS:
                            yield block()
                            held = []
            if held:
                yield block()

        assigned = map_slices(rows, assign, "cell int, angle double, id long, label long, vec array<double>", rows=4096)
        order = ["cell", "angle", "id"]
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        assigned.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
            pack, "cell int, turn int, ids array<long>, labels array<long>, angles array<double>, vectors array<double>, "
                  "low array<double>, high array<double>, norms array<double>").write.parquet(path)

    def summarize(self, directions: int) -> dict[str, np.ndarray]:
        """Per cell: its angles to every direction, its norms, and into how many groups its blocks are dealt."""
        found = {"low": np.full((directions, directions), np.inf), "high": np.full((directions, directions), -np.inf),
                 "norms": np.zeros((directions, 2)), "groups": np.zeros(directions, int)}
        ranges = self.blocks.select("cell", F.posexplode(F.arrays_zip("low", "high")).alias("at", "r"))
        for row in ranges.groupBy("cell", "at").agg(F.min("r.low").alias("low"), F.max("r.high").alias("high")).collect():
            found["low"][row.cell, row.at], found["high"][row.cell, row.at] = row.low, row.high
        sizes = self.blocks.groupBy("cell").agg(
            F.min(F.col("norms")[0]).alias("least"), F.max(F.col("norms")[1]).alias("most"), F.count("*").alias("n"))
        for row in sizes.collect():
            found["norms"][row.cell], found["groups"][row.cell] = (row.least, row.most), -(-row.n // GROUP_BLOCKS)
        return found

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """(anchor, slot, rank, id, score): the k highest scores in each range of each anchor.

        `anchors` has (id, label, vec, lows, highs); slot counts its ranges from 0. Rows with
        the anchor's own id are left out, as are those of the same (or of another) label.
        """
        sample, summary = self.sample, self.summary

        def wanted(left_ids, left_labels, ids, labels) -> np.ndarray:
            return ((left_labels[:, None] == labels) == same_label) & (left_ids[:, None] != ids)

        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            directions, ids, labels, vectors = sample.value
            cells = summary.value
            for batch in slices(batches, ANCHORS_SENT):
                own = matrix(batch["vec"])
                angles, norms = angles_to(own, directions)
                lows, highs = matrix(batch["lows"]).copy(), matrix(batch["highs"])
                scores = own @ vectors.T
                others = wanted(batch["id"].to_numpy(), batch["label"].to_numpy(), ids, labels)
                needed = np.zeros(len(cells["groups"]), bool)
                for slot in range(lows.shape[1]):
                    row, column = best_in_ranges(scores, ids, others, lows[:, slot], highs[:, slot], k)
                    full = np.bincount(row, minlength=len(own)) >= k
                    reached = np.full(len(own), np.inf)
                    np.minimum.at(reached, row, scores[row, column])
                    lows[full, slot] = np.maximum(lows[full, slot], reached[full])
                    least, most = cells["norms"].T[:, None, :, None]
                    start, end = angle_windows(angles[:, None, :], norms[:, None, None], lows[:, slot, None, None],
                                               highs[:, slot, None, None], least, most)
                    needed |= ((start <= cells["high"]) & (end >= cells["low"])).all(axis=2).any(axis=0)
                targets = [(c, g) for c in np.flatnonzero(needed).tolist() for g in range(cells["groups"][c])]
                yield pa.RecordBatch.from_pydict({
                    "targets": pa.array([[{"cell": c, "group": g} for c, g in targets]],
                                        pa.list_(pa.struct([("cell", pa.int32()), ("group", pa.int32())]))),
                    "own_ids": [batch["id"].to_numpy()], "own_labels": [batch["label"].to_numpy()], "own": [own.ravel()],
                    "lows": [lows.ravel()], "highs": [highs.ravel()]})

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            directions = sample.value[0]
            for batch in slices(batches, 1):
                row = {c: batch[c].flatten().to_numpy() for c in
                       ("own_ids", "own_labels", "own", "lows", "highs", "ids", "labels", "angles", "vectors", "norms")}
                own, vectors = row["own"].reshape(len(row["own_ids"]), -1), row["vectors"].reshape(len(row["ids"]), -1)
                lows, highs = (row[c].reshape(len(own), -1) for c in ("lows", "highs"))
                cell = batch["cell"][0].as_py()
                angles, norms = angles_to(own, directions[cell : cell + 1])
                start, end = angle_windows(angles, norms[:, None], lows, highs, *row["norms"])
                first, last = np.searchsorted(row["angles"], start), np.searchsorted(row["angles"], end, side="right")
                asking = np.flatnonzero((first < last).any(axis=1))
                if not len(asking):
                    continue
                open_ranges = first[asking] < last[asking]
                part = slice(int(first[asking][open_ranges].min()), int(last[asking][open_ranges].max()))
                order = np.argsort(row["ids"][part])
                ids, labels, near = row["ids"][part][order], row["labels"][part][order], vectors[part][order]
                scores = own[asking] @ near.T
                others = wanted(row["own_ids"][asking], row["own_labels"][asking], ids, labels)
                for slot in range(lows.shape[1]):
                    at, column = best_in_ranges(scores, ids, others, lows[asking, slot], highs[asking, slot], k)
                    yield pa.RecordBatch.from_pydict({
                        "anchor": row["own_ids"][asking][at], "slot": np.full(len(at), slot, np.int32), "id": ids[column],
                        "score": scores[at, column].astype(np.int64)})

        chunks = anchors.select("id", "label", "vec", "lows", "highs").mapInArrow(
            plan, "targets array<struct<cell:int,group:int>>, own_ids array<long>, own_labels array<long>, own array<double>, "
                  "lows array<double>, highs array<double>")
        sent = chunks.select(F.explode("targets").alias("to"), "own_ids", "own_labels", "own", "lows", "highs").select("to.*", "*").drop("to")
        groups = self.spark.createDataFrame([(c, int(n)) for c, n in enumerate(summary.value["groups"])], "cell int, groups int")
        blocks = self.blocks.drop("low", "high").join(F.broadcast(groups), "cell").withColumn(
            "group", F.pmod("turn", "groups"))
        found = sent.join(blocks, ["cell", "group"]).select(
            "cell", "own_ids", "own_labels", "own", "lows", "highs", "ids", "labels", "angles", "vectors", "norms",
        ).mapInArrow(solve, "anchor long, slot int, id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("anchor", "slot", "rank", "id", "score")


def labelled_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, vec): usable rows, each component x as floor(scale * x), one row per id."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vec"))
    rows = rows.where(usable("vec") & F.col("id").isNotNull() & F.col("label").isNotNull())
    length = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    whole = F.transform("vec", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    one = rows.where(F.size("vec") == (length.n if length else 0)).groupBy("id").agg(F.min(F.struct("label", whole.alias("vec"))).alias("r"))
    return one.select("id", "r.label", "r.vec")


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the rows of its label with the highest scores. For each one, the
    negatives are the highest scoring rows of other labels whose score lies between
    `low_percent` and `high_percent` of the positive's. Ties go to the smaller id; where there
    are fewer, all are returned.

    `anchors` lists ids of `rows` in the column `key`. Rows without an id or label, with a null
    vector, null or non-finite components, or of another length than most take no part. Of rows
    sharing an id, the one with the smallest label and vector counts. Labels are whole numbers.
    Other columns are ignored. Scores are exact while they stay below 2^51.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "labelled-vectors")
    labelled_vectors(rows, key, label, vector, scale).write.parquet(path)
    stored = spark.read.parquet(path)
    index = AngleIndex(stored, copies=max(positives, negatives) + 1)
    asking = stored.join(anchors.select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    every = asking.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    path = new_run_dir(spark, "positives")
    index.search(every, positives, same_label=True).write.parquet(path)
    near = spark.read.parquet(path)
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))

    def bounds(percent: int, rounded: Callable[[Column], Column], missing: float) -> Column:
        # A positive that the anchor lacks gets a range that nothing can meet.
        return F.array(*[
            F.coalesce(rounded(F.get("found.score", F.lit(i)) * percent / 100).cast("double"), F.lit(missing))
            for i in range(positives)])

    ranges = asking.join(scores, "id").withColumns({"lows": bounds(low_percent, F.ceil, float("inf")), "highs": bounds(high_percent, F.floor, float("-inf"))})
    found = index.search(ranges, negatives, same_label=False)
    chosen = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
