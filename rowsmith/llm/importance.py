"""Drawing documents so that they resemble a target corpus (importance resampling).

Word runs of each text fall into hashed buckets. A bucket's gain is the scaled log ratio of
its shares in the target and in the corpus; a document's weight is the mean gain of its runs.
Adding Gumbel noise to the weights and taking the highest sums draws without replacement,
in proportion to the weights' exponentials.

The sums of gains are bit-sliced: bit i of all bucket counts of a document makes one plane of
bits, and so does each bit of the gains, apart for positive and negative ones. The number of
common bits of two planes, times their powers of two, adds up to the exact sum.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices, slices
from rowsmith.workspace import new_run_dir

BUCKETS = 10_000
# Letters, digits and everything beyond ASCII; works on UTF-8 since its long characters are all beyond.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLACE_BITS = 33  # what monotonically_increasing_id leaves for the row within a partition


def bucket_hashes(text: str | None) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of one or two consecutive words."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    single = list(map(crc32, words))
    # The checksum of a pair goes on from that of its first word and a space.
    return len(words), single + list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))


def bucket_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and a matrix of the runs per text and bucket."""
    sizes, counts = [], np.zeros((len(texts), BUCKETS), np.int64)
    for row, text in enumerate(texts):
        size, hashes = bucket_hashes(text)
        sizes.append(size)
        counts[row] = np.bincount(np.array(hashes, np.uint32) % BUCKETS, minlength=BUCKETS)
    return np.array(sizes, np.int64), counts


def corpus_counts(docs: DataFrame, text: str) -> np.ndarray:
    """Runs per bucket over all texts; every task sends one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, 64):
            for value in batch["text"].to_pylist():
                total += np.bincount(np.array(bucket_hashes(value)[1], np.uint32) % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": total})

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln(share in the target / share in the corpus)), one run added to each bucket."""
    here, there = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * here / ((s + 1) * there)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The bits of non-negative numbers: (..., buckets) to (bits, ..., 64-bit words)."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    values = values.astype(np.min_scalar_type((1 << bits) - 1))
    planes = np.stack([np.packbits((values >> bit & 1).astype(bool), axis=-1) for bit in range(bits)])
    padding = [(0, 0)] * (planes.ndim - 1) + [(0, -planes.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(planes, padding)).view(np.uint64)


def sliced_sums(counts: np.ndarray, gain_planes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The sum of counts times gains per row, from the planes of positive and of negative gains."""
    total = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(bit_planes(counts)):
        for sign, planes in zip((1, -1), gain_planes):
            for j, gains in enumerate(planes):
                total += sign * (np.bitwise_count(plane & gains).sum(axis=-1, dtype=np.int64) << (i + j))
    return total


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
    key: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """(key, n_features, weight, score, rank) per row of `docs`; `rank` numbers the drawn ones from 1.

    Of the documents with at least `min_words` words, `percent` in a hundred are drawn, highest
    score first, ties to the smaller key. Others have no rank. A null or empty text has no
    features and weight 0. Noise depends on seed and key alone, so rows sharing a key share it;
    a null key counts as empty. Repeated rows are drawn each; other columns are ignored. An
    empty table gives no rows; an empty target makes all words equally unwanted.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    gains = bucket_gains(corpus_counts(docs, text), corpus_counts(target, target_text))
    planes = spark.sparkContext.broadcast((bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))))

    def weigh(batch: pa.RecordBatch) -> dict:
        words, counts = bucket_counts(batch["text"].to_pylist())
        features = counts.sum(axis=1)
        return {"key": batch["key"], "n_words": words, "n_features": features,
                "weight": sliced_sums(counts, planes.value) // np.maximum(features, 1)}

    key_type = docs.schema[key].dataType.simpleString()
    weighed = map_slices(rows, weigh, f"key {key_type}, n_words long, n_features long, weight long", rows=64)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighed.select("key", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                            (F.col("n_words") < min_words).alias("short"))
    # Stored first, since cutting the order into ranges reads its input twice.
    path = new_run_dir(spark, "weighed")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    # A row's rank is its place in its range of the order, plus the rows of all ranges before.
    order = [F.col("short"), F.col("score").desc(), F.col("key").asc_nulls_last()]
    path = new_run_dir(spark, "ranked")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scored.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumns({
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id().bitwiseAND((1 << PLACE_BITS) - 1),
    }).write.parquet(path)
    ranked = spark.read.parquet(path)
    before, eligible, starts = 0, 0, []
    for row in ranked.groupBy("part").agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long")).orderBy("part").collect():
        starts.append((row.part, before))
        before, eligible = before + row.n, eligible + row.long
    start = F.broadcast(spark.createDataFrame(starts, "part int, before long"))
    rank = F.col("before") + F.col("place") + 1
    return ranked.join(start, "part").select(
        F.col("key").alias(key), "n_features", "weight", "score",
        F.when(rank <= percent * eligible // 100, rank).alias("rank"))
