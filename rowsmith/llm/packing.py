"""Packing of documents into fixed-length training sequences.

Each task packs its documents one by one. A document's full windows are cut off first; the
rest goes to an open window by the sum-of-squares rule: of all fill levels that have room,
take the one after which the squared counts of partially filled windows sum to the least.
The counts per level stand in one array, so a placement is one vector operation.

When a task ends, or too many windows are open, the open windows' pieces are poured one
after the other into full windows, cut where a window ends. What then remains is less than
one window; it becomes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import slices
from rowsmith.llm.pieces import read_vocabulary, worker_encoder

MAX_OPEN_WINDOWS = 1024
SEQUENCES_PER_TASK = 1 << 40

# (row of the document's facts, start in it, token ids)
Piece = tuple[tuple, int, np.ndarray]


class Packer:
    """Places documents' tokens into windows of `window` tokens.

    `placed` collects (document, start, ids, sequence, offset), each id exactly once.
    """

    def __init__(self, window: int, first_sequence: int = 0):
        self.window = window
        self.next_sequence = first_sequence
        self.counts = np.zeros(window + 1, np.int64)  # open windows per fill level
        self.open: dict[int, list[list[Piece]]] = {}
        self.placed: list[tuple] = []

    def best_level(self, size: int) -> int:
        """The fill level (0: a new window) to which a piece of `size` tokens goes."""
        counts, room = self.counts, self.window - size
        # Moving a window from level h to h + size changes the sum by
        # 2 * (counts[h + size] - counts[h] + 1); a full window leaves the sum.
        change = 2 * (counts[size:] - counts[: room + 1] + 1)
        change[0] = 2 * counts[size] + 1
        change[room] = 1 - 2 * counts[room] if room else 0
        change[1:][counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
        return room - int(np.argmin(change[::-1]))  # of ties, the fullest

    def add(self, document: tuple, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.emit([(document, start, ids[start : start + self.window])])
        size = len(ids) - whole
        if not size:
            return
        level = self.best_level(size)
        pieces: list[Piece] = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append((document, whole, ids[whole:].copy()))
        if level + size == self.window:
            self.emit(pieces)
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self.counts[level + size] += 1
            if self.counts.sum() > MAX_OPEN_WINDOWS:
                self.pour()

    def emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for document, start, ids in pieces:
            self.placed.append((document, start, ids, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def pour(self) -> None:
        """Empty all open windows into full ones and a rest in power-of-two lengths."""
        pieces = [p for level in sorted(self.open) for window in self.open[level] for p in window]
        self.open.clear()
        self.counts[:] = 0
        left = sum(len(ids) for _, _, ids in pieces)
        pieces.reverse()
        while left:
            length = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= length
            taken: list[Piece] = []
            while length:
                document, start, ids = pieces.pop()
                if len(ids) > length:
                    pieces.append((document, start + length, ids[length:]))
                    ids = ids[:length]
                taken.append((document, start, ids))
                length -= len(ids)
            self.emit(taken)


def pack_documents(
    docs: DataFrame, vocabulary_path: str, end_id: int = 2, window: int = 4096,
    key: str = "doc_id", text: str = "text", with_ids: bool = True,
) -> DataFrame:
    """One row per placed piece: (key, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]).

    Each document is encoded and closed with `end_id`; `start` counts its tokens before the
    piece, `offset` the tokens before it in its sequence, without gaps. A null or empty text
    is the end id alone. Repeated rows are packed each, null keys stay null, other columns
    are ignored, and an empty table gives no rows. ids_crc32 is taken over the piece's ids
    as little-endian unsigned 32-bit integers. with_ids=False leaves the ids out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    key_type = docs.schema[key].dataType.simpleString()
    schema = (f"key {key_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)

    def rows(packer: Packer, arrow_type: pa.DataType) -> pa.RecordBatch:
        placed, packer.placed = packer.placed, []
        columns = {
            "key": pa.array([d[0] for d, *_ in placed], arrow_type),
            "start": pa.array([p[1] for p in placed], pa.int64()),
            "length": pa.array([len(p[2]) for p in placed], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(p[2].tobytes()) for p in placed], pa.int64()),
            "doc_tokens": pa.array([d[1] for d, *_ in placed], pa.int64()),
            "sequence_id": pa.array([p[3] for p in placed], pa.int64()),
            "offset": pa.array([p[4] for p in placed], pa.int64()),
        }
        if with_ids:
            columns["ids"] = pa.array([p[2].astype(np.int32) for p in placed], pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        arrow_type = None
        for batch in slices(batches):
            arrow_type = batch["key"].type
            for doc, value in zip(batch["key"].to_pylist(), encoder.encode_all(batch["text"].to_pylist())):
                ids = np.frombuffer(value + end, "<u4")
                packer.add((doc, len(ids)), ids)
            yield rows(packer, arrow_type)
        if arrow_type is not None:
            packer.pour()
            yield rows(packer, arrow_type)

    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("key", key)
