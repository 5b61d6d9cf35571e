"""Compressed files of token ids: written in document order, read back in independent blocks.

The files are Parquet, so any store that Spark reaches can hold them. `blocks` has one row
per block of whole documents: the Huffman-coded ids, each document's key and length, and
the bit lengths of its segments, which are the decoder's checkpoints. `codebook` has one row
per token id in use with its code length, from which the canonical code follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices, slices
from rowsmith.llm.huffman import SEGMENT_IDS, HuffmanCoder, code_lengths
from rowsmith.llm.pieces import read_vocabulary, worker_encoder
from rowsmith.workspace import new_run_dir

BLOCK_IDS = 1 << 20


def encode_to_table(
    docs: DataFrame, vocabulary_path: str, end_id: int, path: str, key: str, text: str
) -> None:
    """Write (key, n_tokens, ids) per document and each task's counts of ids, in one pass."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        counts = np.zeros(0, np.int64)
        kind = None
        for batch in slices(batches):
            kind = batch["key"].type
            ids = [value + end for value in encoder.encode_all(batch["text"].to_pylist())]
            joined = np.frombuffer(b"".join(ids), "<u4")
            new = np.bincount(joined, minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
            small = b"".join(ids) if joined.max(initial=0) > 0xFFFF else joined.astype("<u2").tobytes()
            width = 4 if joined.max(initial=0) > 0xFFFF else 2
            ends = np.cumsum([len(i) // 4 for i in ids]) * width
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids": pa.array([small[e - len(i) // 4 * width : e] for e, i in zip(ends, ids)], pa.binary()),
                "counts": pa.nulls(batch.num_rows, pa.binary()),
            })
        if kind is not None:
            yield pa.RecordBatch.from_pydict({
                "key": pa.nulls(1, kind), "n_tokens": pa.nulls(1, pa.int64()), "ids": pa.nulls(1, pa.binary()),
                "counts": pa.array([counts.astype("<i8").tobytes()], pa.binary())})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    encoded = rows.mapInArrow(encode, f"key {key_type}, n_tokens long, ids binary, counts binary")
    encoded.write.option("compression", "zstd").parquet(path)


def count_ids(counts: DataFrame) -> np.ndarray:
    """Occurrences of each token id over all tasks; the result is as long as the vocabulary."""
    def spread(batch: pa.RecordBatch) -> dict:
        parts = [np.frombuffer(c, "<i8") for c in batch["counts"].to_pylist()]
        total = np.zeros(max(map(len, parts), default=0), np.int64)
        for part in parts:
            total[: len(part)] += part
        seen = np.flatnonzero(total)
        return {"id": seen, "n": total[seen]}

    rows = map_slices(counts, spread, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    out[rows["id"].to_numpy(np.int64)] = rows["n"]
    return out


def write_token_files(
    docs: DataFrame, vocabulary_path: str, path: str, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode each text, append end_id, and write the ids of all documents in ascending key order.

    Null and empty texts are the end id alone; null keys come first; documents sharing a key
    stand next to each other. Other columns are ignored. An empty table writes empty files.
    """
    spark = docs.sparkSession
    encoded_path = new_run_dir(spark, "token-ids")
    encode_to_table(docs, vocabulary_path, end_id, encoded_path, key, text)
    stored = spark.read.parquet(encoded_path)
    lengths = code_lengths(count_ids(stored.where("counts is not null").select("counts")))
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    documents = stored.where("counts is null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.select(F.percentile_approx(
        "key", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    # The number of cuts below a key is the number of its part; parts ascend with the keys.
    bounds = spark.sparkContext.broadcast(np.array(cuts))
    part_type = documents.schema["key"].dataType.simpleString()

    def number(batch: pa.RecordBatch) -> dict:
        keys = batch["key"].to_pylist()
        part = np.searchsorted(bounds.value, [bounds.value[0] if k is None else k for k in keys], side="left") \
            if len(bounds.value) else np.zeros(len(keys), int)
        part = [0 if k is None else int(p) for k, p in zip(keys, part)]
        return {"part": part, "key": batch["key"], "n_tokens": batch["n_tokens"], "ids": batch["ids"]}

    numbered = map_slices(documents, number, f"part int, key {part_type}, n_tokens long, ids binary", rows=8192)
    totals = map_slices(documents.select("key", "n_tokens", F.lit(None).cast("binary").alias("ids")), number,
                        f"part int, key {part_type}, n_tokens long, ids binary", rows=8192)
    before, first_id = 0, {}
    for row in totals.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        first_id[row.part] = before
        before += row.n
    code = spark.sparkContext.broadcast((lengths, first_id))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first_id = code.value
        coder = HuffmanCoder(lengths)
        part, start, size, held, kind = None, 0, 0, [], None

        def block() -> pa.RecordBatch:
            keys, ids = [k for k, _ in held], [i for _, i in held]
            coded = [coder.encode(i) for i in ids]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first_id": pa.array([start], pa.int64()),
                "keys": pa.array([keys], pa.list_(kind)),
                "n_tokens": pa.array([[len(i) for i in ids]], pa.list_(pa.int64())),
                "segment_bits": pa.array([b"".join(s.astype("<u2").tobytes() for _, s in coded)], pa.binary()),
                "payload": pa.array([b"".join(p for p, _ in coded)], pa.binary())})

        for batch in slices(batches):
            kind = batch["key"].type
            for p, k, n, ids in zip(*(batch[c].to_pylist() for c in ("part", "key", "n_tokens", "ids"))):
                if held and (p != part or size >= BLOCK_IDS):
                    yield block()
                    start, size, held = start + size, 0, []
                if p != part:
                    part, start = p, first_id[p]
                held.append((k, np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")))
                size += n
        if held:
            yield block()

    schema = f"part int, first_id long, keys array<{part_type}>, n_tokens array<long>, segment_bits binary, payload binary"
    (numbered.repartitionById(max(len(cuts) + 1, 1), F.col("part")).sortWithinPartitions("part", "key", "ids")
     .mapInArrow(blocks, schema).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(
    spark: SparkSession, path: str, summarize: Callable[[np.ndarray], int] | None = None
) -> DataFrame:
    """(key, start, n_tokens, ids) per document, or with `summarize` its value of the ids instead.

    `start` counts the ids of all documents before. Each block is decoded on its own.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["id"].to_numpy(np.int64)] = book["bits"]
    code = spark.sparkContext.broadcast(lengths)
    stored = spark.read.parquet(f"{path}/blocks")
    key_type = stored.schema["keys"].dataType.elementType.simpleString()
    value_type = pa.int64() if summarize else pa.list_(pa.int32())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCoder(code.value)
        for batch in slices(batches, 1):
            block = {c: batch[c][0].as_py() for c in ("first_id", "n_tokens", "segment_bits", "payload")}
            n_tokens = np.array(block["n_tokens"], np.int64)
            bits = np.frombuffer(block["segment_bits"], "<u2").astype(np.int64)
            segments = -(-n_tokens // SEGMENT_IDS)
            owner = np.repeat(np.arange(len(n_tokens)), segments)
            first = np.cumsum(segments) - segments
            sizes = np.full(len(bits), SEGMENT_IDS)
            sizes[first + segments - 1] = n_tokens - (segments - 1) * SEGMENT_IDS
            # Each document starts on a whole byte.
            in_doc = np.cumsum(bits) - bits
            in_doc -= in_doc[first][owner]
            doc_bytes = (np.add.reduceat(bits, first) + 7) // 8
            ids = coder.decode(block["payload"], in_doc + 8 * (np.cumsum(doc_bytes) - doc_bytes)[owner], sizes)
            ends = np.cumsum(n_tokens)
            each = [ids[e - n : e] for e, n in zip(ends, n_tokens)]
            yield pa.RecordBatch.from_pydict({
                "key": batch["keys"].flatten(), "start": pa.array(block["first_id"] + ends - n_tokens),
                "n_tokens": pa.array(n_tokens),
                "ids": pa.array([summarize(i) if summarize else i.astype(np.int32) for i in each], value_type)})

    ids_type = "long" if summarize else "array<int>"
    return stored.mapInArrow(decode, f"key {key_type}, start long, n_tokens long, ids {ids_type}")
