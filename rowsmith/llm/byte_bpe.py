"""Byte-level BPE with Spark's higher-order functions.

Texts are first turned into blocks: the numbers of the words of some documents, and the words
that no earlier block of the task has held, cut into bytes. Spark folds the ranked merges over
the bytes of those words, and the next step of the same task, which gets the blocks in the same order,
keeps the ids of all words numbered so far. So a task folds a word once, nothing is shuffled,
and a lost task is simply run again.

The fold keeps an array with one number per piece of the word: the rank of its pair with the
next piece, where it starts, and its own id. The smallest number is then the pair to join, the
leftmost of equal ones, and joining changes only the two pairs beside it. The ranks are a literal
array, in which a pair's place is the sum of a number for its left token and the id of its right
one. Decoding looks up each id's bytes in a literal array and concatenates them.

Spark computes a lambda's expression anew wherever it stands, so the fold binds what it uses often.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import slices
from rowsmith.llm.pieces import CACHED_PIECE_CHARS, SPACED_WORDS

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
TRIED_BASES = 256
BLOCK_CHARS = 1_000_000
# A task with this many words and pieces of text forgets the latest quarter, so that its memory
# stays bounded. The earliest are mostly the frequent ones.
KEPT_WORDS = 600_000
# A fold takes time by the square of the word's length; the library encodes the few longer words.
FOLDED_BYTES = 1000

# Parts of the fold's numbers: rank << 40 | start << 20 | id.
PART_BITS = 20
PART = (1 << PART_BITS) - 1
NO_RANK = PART
# Stands before the first piece, so that each piece has one before it.
FRONT = NO_RANK << 2 * PART_BITS | PART


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary in tiktoken's file format."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def literal(value: object, kind: str) -> Column:
    """A constant of a nested type; Spark evaluates it once when it plans the query."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def pair_table(ranks: dict[bytes, int]) -> tuple[list[int | None], list[int | None]]:
    """(bases, entries): two tokens with the ids a and b join to `entries[bases[a] + b]`, if a is in its upper bits.

    The rows of all left tokens share one array, each moved to where its entries meet free places.
    """
    rows: dict[int, list[tuple[int, int]]] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, []).append((right, rank))
    width = max(ranks.values(), default=0) + 1
    room = 4 * sum(map(len, rows.values())) + width
    taken = np.zeros(room + width + TRIED_BASES, bool)
    bases: list[int | None] = [None] * width
    entries: list[int | None] = [None] * len(taken)
    base = 0
    for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
        rights = np.array([right for right, _ in row])
        while not (free := ~taken[base + np.arange(TRIED_BASES)[:, None] + rights].any(axis=1)).any():
            base = (base + TRIED_BASES) % room
        bases[left] = base + int(free.argmax())
        taken[bases[left] + rights] = True
        for right, rank in row:
            entries[bases[left] + right] = left << PART_BITS | rank
        base = (base + 4 * TRIED_BASES - 1) % room
    return bases, entries


def whole(value: int) -> Column:
    return F.lit(value).cast("bigint")


def pair_ranks(ranks: dict[bytes, int]) -> Callable[[Column, Column], Column]:
    """The rank of the token that two tokens form, given their ids; NO_RANK if they form none or one is null."""
    bases, entries = (literal(values, "array<bigint>") for values in pair_table(ranks))

    def rank(left: Column, right: Column) -> Column:
        # What another left token has put there differs in the upper bits and so exceeds NO_RANK.
        found = F.get(entries, F.get(bases, left) + right).bitwiseXOR(F.shiftleft(left, PART_BITS))
        return F.least(found, whole(NO_RANK))

    return rank


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merge_folder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a word's bytes to its tokens, both as pieces: a fold that joins the pair of lowest rank, one a step."""
    pair_rank = pair_ranks(ranks)

    def token(piece: Column) -> Column:
        return piece.bitwiseAND(whole(PART))

    def ranked(rank: Column, start_and_id: Column) -> Column:
        return F.shiftleft(rank, 2 * PART_BITS).bitwiseOR(start_and_id)

    def join_best(pieces: Column, _: Column) -> Column:
        def join(best: Column, at: Column) -> Column:
            """The pieces with `best`, the one numbered `at` from 1 on, and its successor as one."""
            own, before = F.shiftright(best, 2 * PART_BITS), F.get(pieces, at - 2)
            joined = ranked(pair_rank(own, token(F.get(pieces, at + 1))), best.bitwiseAND(whole(PART << PART_BITS)).bitwiseOR(own))
            ranked_before = ranked(pair_rank(token(before), own), before.bitwiseAND(whole((1 << 2 * PART_BITS) - 1)))
            # No two pieces are equal, since each has its start.
            others = F.array_remove(F.array_remove(F.array_remove(pieces, F.get(pieces, at)), best), before)
            return F.array_insert(F.array_insert(others, at - 1, ranked_before), at, joined)

        return with_value(F.array_min(pieces), lambda best: F.when(best >= whole(NO_RANK << 2 * PART_BITS), pieces).otherwise(
            with_value(F.array_position(pieces, best).cast("int"), lambda at: join(best, at))))

    return lambda pieces: F.aggregate(F.sequence(F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(2))), pieces, join_best)


def byte_cutter(ranks: dict[bytes, int]) -> Callable[[list[bytes]], pa.Array]:
    """A function from words to the pieces with which their folds begin, one a byte; null for words too long to fold."""
    ids = np.array([ranks.get(bytes([b]), 0) for b in range(256)])
    pairs = np.array([ranks.get(bytes([a, b]), NO_RANK) for a in range(256) for b in range(256)], np.int32)

    def cut(words: list[bytes]) -> pa.Array:
        sizes = np.array([len(w) if len(w) <= FOLDED_BYTES else 0 for w in words], np.int64)
        data = np.frombuffer(b"".join(w for w in words if len(w) <= FOLDED_BYTES), np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)
        rank = np.full(len(data), NO_RANK, np.int64)
        rank[:-1] = pairs[data[:-1] << 8 | data[1:]]
        rank[ends[sizes > 0] - 1] = NO_RANK
        start = np.arange(1, len(data) + 1) - np.repeat(ends - sizes, sizes)
        pieces = np.insert(rank << 2 * PART_BITS | start << PART_BITS | ids[data], (ends - sizes)[sizes > 0], FRONT)
        offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(pieces), mask=pa.array(sizes == 0))

    return cut


class WordNumbers(dict):
    """Maps a piece of text to the numbers of its words, four bytes each; `new` lists the words numbered lately.

    A word alone is a piece with one number, and most pieces are.
    """

    def __init__(self):
        super().__init__()
        self.count = 0
        self.new: list[bytes] = []

    def __missing__(self, piece: str) -> bytes:
        words = WORD.findall(piece)
        if len(words) > 1:
            value = b"".join(map(self.__getitem__, words))
            if len(piece) > CACHED_PIECE_CHARS:
                return value
        else:
            value = self.count.to_bytes(4, "little")
            self.count += 1
            self.new.append(piece.encode("utf-8", "replace"))
        self[piece] = value
        return value

    def forget(self, size: int, count: int) -> None:
        """Go back to when this had `size` pieces and `count` words."""
        while len(self) > size:
            self.popitem()
        self.count = count


def word_blocks(docs: DataFrame, key_type: str, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Blocks of documents: `places` numbers each one's words, `words` are the new ones, from number `first` on.

    `pieces` are the bytes of the new words as the fold takes them. In `words` a byte is the character of the same number.
    """
    cut = byte_cutter(ranks or {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, size, first, keys, places, kept = None, 0, 0, [], [], (0, 0)
        numbers = WordNumbers()

        def block() -> pa.RecordBatch:
            pieces = cut(numbers.new)
            return pa.RecordBatch.from_pydict({
                "keys": pa.array([keys], pa.list_(kind)), "places": pa.array([places], pa.list_(pa.binary())),
                "first": pa.array([first], pa.int32()), "words": pa.array([[w.decode("latin-1") for w in numbers.new]], pa.list_(pa.string())),
                "pieces": pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)})

        for batch in slices(batches, 64):
            kind = batch["key"].type
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                keys.append(key)
                places.append(b"".join(map(numbers.__getitem__, SPACED_WORDS.findall(text or ""))))
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield block()
                    size, keys, places = 0, [], []
                    numbers.new.clear()
                    if len(numbers) <= KEPT_WORDS * 3 // 4:
                        kept = len(numbers), numbers.count
                    elif len(numbers) >= KEPT_WORDS:
                        numbers.forget(*kept)
                    first = numbers.count
        if keys:
            yield block()

    return docs.mapInArrow(run, f"keys array<{key_type}>, places array<binary>, first int, words array<string>, pieces array<array<bigint>>")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) per row: the token ids of the whole text, special tokens being ordinary text.

    A null or empty text has no ids. Repeated rows stay repeated, null keys stay null, other
    columns are ignored, and an empty table gives an empty result. Token ids must be below 2^20 - 1.
    """
    key_type = docs.schema[key].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    blocks = word_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), key_type, ranks)
    fold = merge_folder(ranks)
    folded = F.transform("pieces", lambda pieces: F.when(pieces.isNotNull(), fold(pieces)))
    coded = blocks.select("keys", "places", "first", folded.alias("tokens"),
                          F.filter("words", lambda w: F.char_length(w) > FOLDED_BYTES).alias("long_words"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = None
        known: list[bytes] = []
        for batch in slices(batches, 1):
            first, tokens, long_words = batch["first"][0].as_py(), batch["tokens"].flatten(), batch["long_words"][0].as_py()
            del known[first:]
            ids = tokens.flatten().to_numpy() & PART
            data = ids[ids != PART].astype("<u4").tobytes()
            ends = (4 * np.cumsum(tokens.value_lengths().fill_null(1).to_numpy() - 1)).tolist()
            known += [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
            if long_words:
                library = library or tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
                for at, word in zip(np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), long_words):
                    known[first + at] = np.array(library.encode_ordinary(word.encode("latin-1").decode()), "<u4").tobytes()
            keys, places = batch["keys"].flatten(), batch["places"].flatten()
            for start in range(0, len(keys), 256):
                joined = [b"".join(map(known.__getitem__, np.frombuffer(p.as_py(), "<u4").tolist())) for p in places[start : start + 256]]
                offsets = np.cumsum([0, *[len(j) // 4 for j in joined]]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(joined), "<i4"))
                yield pa.RecordBatch.from_pydict({"key": keys[start : start + 256], "ids": pa.ListArray.from_arrays(offsets, values)})

    return coded.mapInArrow(place, f"key {key_type}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of an array of token ids."""
    tokens = [""] * (max(ranks.values(), default=0) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.decode("latin-1")
    pieces = literal(tokens, "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), "ISO-8859-1")
