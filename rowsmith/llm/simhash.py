"""Near-duplicate groups of documents by SimHash and a generalised pigeonhole search.

A fingerprint holds, per bit, the majority over the hashes of all word shingles. Two
fingerprints within `distance` bits must agree closely in at least one part of the bits:
if part i allows t_i differing bits and the sum of (t_i + 1) is distance + 1, some part has
at most t_i. Correlated bits are put in the same part, and the thresholds are chosen by
dynamic programming on the candidates that the bits' joint frequencies predict. Fingerprints
that may agree so meet through shared signatures: the part's bits with t_i of them masked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices
from rowsmith.llm.components import connected_components
from rowsmith.workspace import new_run_dir

BITS = 64
SEED = 42
# Relative costs of shuffling one signature and of comparing one pair of fingerprints.
SIGNATURE_COST = 1.0
PAIR_COST = 0.01
SHORT_RUN = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the ASCII-lower-cased text's word shingles; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends, end = [], -1
    for size in map(len, words):
        end += size + 1
        ends.append(end)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1 :] or [len(joined)]
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, last)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def joint_ones(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""
    def count(batch: pa.RecordBatch) -> dict:
        values = batch["fp"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
        return {"pair": [*range(BITS * BITS), -1], "n": [*(bits.T @ bits).ravel().astype(int).tolist(), len(bits)]}

    rows = map_slices(fingerprints.select("fp"), count, "pair int, n long", rows=1 << 20)
    sums = {r.pair: r.n for r in rows.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of even size, each grown by its most correlated free bit."""
    free, out = set(range(BITS)), []
    for i in range(parts):
        part = [min(free)]
        free.remove(part[0])
        while len(part) < (BITS + parts - 1 - i) // parts:
            part.append(max(sorted(free), key=lambda b: correlation[part, b].sum()))
            free.remove(part[-1])
        out.append(part)
    return out


def agreement(part: list[int], share: np.ndarray) -> np.ndarray:
    """Chance that two fingerprints differ in d bits of the part, for each d.

    `share` holds the joint frequencies of set bits. Each bit is taken to depend on the one before it.
    """
    def differ(a: int, b: int) -> np.ndarray:
        both = share[a, b]
        table = np.array([[1 - share[a, a] - share[b, b] + both, share[b, b] - both], [share[a, a] - both, both]])
        out = np.zeros((2, 2))
        for x in (0, 1):
            for y in (0, 1):
                out[x, y] = (table * (table[::-1] if x else table)[:, :: -1 if y else 1]).sum()
        return out

    one = share[part[0], part[0]]
    state = np.zeros((2, len(part) + 1))  # by whether the last bit differs, and how many do
    state[0, 0], state[1, 1] = one**2 + (1 - one) ** 2, 2 * one * (1 - one)
    for before, bit in zip(part, part[1:]):
        step = differ(before, bit)
        step = step / np.maximum(step.sum(axis=1, keepdims=True), 1e-12)
        state = np.array([step[:, 0] @ state, np.append(0, (step[:, 1] @ state)[:-1])])
    return state.sum(axis=0)


def choose_masks(rows: int, joint: np.ndarray, distance: int) -> list[int]:
    """Bit masks of the signatures with the least predicted cost for this many fingerprints."""
    rows = max(rows, 1)  # without any, all plans would cost the same
    share = joint / rows
    spread = np.sqrt(np.maximum(np.diag(share) * (1 - np.diag(share)), 1e-12))
    correlation = np.abs(share - np.outer(np.diag(share), np.diag(share))) / np.outer(spread, spread)
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, distance + 2):
        split = correlated_parts(correlation, parts)
        # plans[u]: cheapest thresholds so far whose sum of (t + 1) is u
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for part in split:
            near = np.cumsum(agreement(part, share))
            after: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for allowed in range(-1, distance - used + 1):
                    masks = comb(len(part), allowed) if allowed >= 0 else 0
                    pairs = rows * rows / 2 * near[allowed] * max(1, allowed) if allowed >= 0 else 0
                    plan = (cost + SIGNATURE_COST * rows * masks + PAIR_COST * pairs, [*chosen, (part, allowed)])
                    if plan[0] < after.get(used + allowed + 1, (float("inf"),))[0]:
                        after[used + allowed + 1] = plan
            plans = after
        best = min(best, plans[distance + 1], key=lambda p: p[0])
    return [sum(1 << b for b in part) - sum(1 << b for b in masked)
            for part, allowed in best[1] if allowed >= 0 for masked in combinations(part, allowed)]


def run_links(run: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near values of each run (equal numbers in the sorted `run`).

    Short runs are compared pair by pair. In long ones a search from a value only looks at
    values not yet reached, and links them to the search's start, so a dense group of n
    gives n - 1 links.
    """
    starts = np.flatnonzero(np.diff(run, prepend=run[0] - 1)) if len(run) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(run)))
    left, right = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    values_short, run_short = values[short], run[short]
    for lag in range(1, min(SHORT_RUN, int(sizes.max(initial=1)))):
        near = (run_short[lag:] == run_short[:-lag]) & (
            np.bitwise_count(values_short[lag:] ^ values_short[:-lag]) <= distance)
        left.append(values_short[:-lag][near])
        right.append(values_short[lag:][near])
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        unreached = values[start : start + size]
        while len(unreached):
            root, unreached = unreached[0], unreached[1:]
            queue = [root]
            while queue and len(unreached):
                near = np.bitwise_count(unreached ^ queue.pop()) <= distance
                found = unreached[near]
                if len(found):
                    unreached = unreached[~near]
                    queue.extend(found)
                    left.append(np.full(len(found), root))
                    right.append(found)
    if not left:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect every two of the distinct fingerprints `fp` within `distance` bits."""
    rows, joint = joint_ones(fingerprints)
    masks = choose_masks(rows, joint, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    signature = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)]))
    rows = fingerprints.select("fp", signature.alias("s")).select("s.mask", "s.part", "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, "<i8")] * 3
        def found(columns: list[np.ndarray]) -> pa.RecordBatch:
            mask, part, fp = columns
            run = np.cumsum((np.diff(mask, prepend=-1) != 0) | (np.diff(part, prepend=0) != 0))
            a, b = run_links(run, fp.view(np.uint64), distance)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            new = [batch[c].to_numpy().astype("<i8") for c in ("mask", "part", "fp")]
            # The last signature may go on in the next batch.
            open_run = (new[0] == new[0][-1]) & (new[1] == new[1][-1])
            cut = int(np.argmax(open_run))
            if cut or len(held[0]) and (held[0][-1], held[1][-1]) != (new[0][0], new[1][0]):
                yield found([np.append(h, n[:cut]) for h, n in zip(held, new)])
                held = [n[cut:] for n in new]
            else:
                held = [np.append(h, n) for h, n in zip(held, new)]
        if len(held[0]):
            yield found(held)

    return rows.repartition("mask", "part").sortWithinPartitions("mask", "part", "fp").mapInArrow(
        link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) per row; component_id is the smallest key of its group.

    Documents are linked when their fingerprints differ in at most `distance` bits, and
    grouped with all they reach. Texts without words (null ones too) share fingerprint 0.
    A text shorter than a shingle is one shingle. Repeated rows stay repeated; null keys
    never name a group that has another key. Other columns are ignored.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType.simpleString()

    def digest(batch: pa.RecordBatch) -> dict:
        values = [fingerprint(t, shingle_words) for t in batch["text"].to_pylist()]
        return {"key": batch["key"], "fp": np.array(values, np.uint64).view(np.int64)}

    path = new_run_dir(spark, "fingerprints")
    map_slices(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), digest,
               f"key {key_type}, fp long").write.parquet(path)
    stored = spark.read.parquet(path)
    path = new_run_dir(spark, "fingerprints")
    stored.groupBy("fp").agg(F.min("key").alias("first_key")).write.parquet(path)
    distinct = spark.read.parquet(path)
    groups = connected_components(near_links(distinct, distance))
    linked = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_key", F.coalesce("root", "fp").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_key").alias("component_id"))
    by_fingerprint = linked.join(smallest, "root").select("fp", "component_id")
    return stored.join(by_fingerprint, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
