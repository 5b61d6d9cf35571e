"""Token counts per document by a two-tier lookup, with no shuffle of words.

The first tier is a broadcast table of the token counts of frequent words. Words it lacks
go to the second tier, a cache in each Python worker in front of the tokenizer. The table
only saves time: any table gives the same counts, so it is gathered from a bounded sample.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices
from rowsmith.llm.pieces import PieceCache, read_vocabulary, worker_encoder

FREQUENT_WORDS = 50_000
SAMPLE_DOCUMENTS = 4_000
SAMPLE_TASKS = 8


class WordLengths(dict):
    """Frequent words' token counts; a miss asks the worker's cache."""

    def __init__(self, frequent: dict[str, int], encoder):
        super().__init__(frequent)
        self.rare = PieceCache(lambda word: len(encoder.encode_whole(word)) // 4)

    def __missing__(self, word: str) -> int:
        return self.rare[word]


_lengths: dict[int, WordLengths] = {}


def frequent_word_lengths(docs: DataFrame, text: str, vocabulary) -> dict[str, int]:
    """Token counts of the most frequent words in a sample of about SAMPLE_DOCUMENTS texts."""
    rows = docs.count()
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, SAMPLE_DOCUMENTS / max(rows, 1)), seed=7)

    def count_words(batch: pa.RecordBatch) -> dict:
        encoder = worker_encoder(vocabulary.value)
        counts: Counter = Counter()
        for value in batch["text"].to_pylist():
            counts.update(word for word in encoder.pieces(value or "") if len(word) <= 32)
        top = counts.most_common(FREQUENT_WORDS // SAMPLE_TASKS)
        return {"word": [w for w, _ in top], "n": [n for _, n in top],
                "tokens": [len(encoder.encode_whole(w)) // 4 for w, _ in top]}

    parts = map_slices(sample.coalesce(SAMPLE_TASKS), count_words, "word string, n long, tokens int",
                       rows=SAMPLE_DOCUMENTS)
    top = parts.groupBy("word", "tokens").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
    return {row.word: row.tokens for row in top.limit(FREQUENT_WORDS).collect()}


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int = 512, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Columns (key, n_bytes, n_tokens, over_limit), one row per input row.

    A null or empty text has no bytes and no tokens. Repeated rows stay repeated, null keys
    stay null, other columns are ignored, and an empty table gives an empty result.
    over_limit is n_tokens > limit.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(read_vocabulary(vocabulary_path))
    frequent = context.broadcast(frequent_word_lengths(docs, text, vocabulary))
    key_type = docs.schema[key].dataType.simpleString()

    def count(batch: pa.RecordBatch) -> dict:
        encoder = worker_encoder(vocabulary.value)
        if frequent.value is not _lengths.get("table"):
            _lengths.update(table=frequent.value, lengths=WordLengths(frequent.value, encoder))
        length_of = _lengths["lengths"].__getitem__
        return {"key": batch["key"], "n_bytes": batch["n_bytes"],
                "n_tokens": [sum(map(length_of, encoder.pieces(t or ""))) for t in batch["text"].to_pylist()]}

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_slices(rows, count, f"key {key_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
