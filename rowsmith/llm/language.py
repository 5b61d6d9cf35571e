"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text; a document's distribution is the mean over all its
positions. It reads words on their own (long ones in segments), so a word that repeats is
labelled once per worker and counted as often as it occurs.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices
from rowsmith.llm.byte_gru import Weights, position_probabilities, train

UNDETERMINED = "und"
SEGMENT_BYTES = 24
TRAINING_DOCUMENTS = 3_000
LEAST_PER_LANGUAGE = 50
DRAWING_STEPS = 1_000_000_000_000
WORDS_PER_LANGUAGE = 20_000
TRAINING_STEPS = 300
CACHED_WORDS = 500_000
EVALUATED_AT_ONCE = 8_192


def segments_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Padded byte segments of the words, and the word that each belongs to."""
    parts, owner = [], []
    for i, word in enumerate(words):
        data = word.encode("utf-8", "replace")
        for start in range(0, len(data), SEGMENT_BYTES):
            parts.append(data[start : start + SEGMENT_BYTES])
            owner.append(i)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    out = np.full((len(parts), SEGMENT_BYTES), 256, np.int16)
    out[np.arange(SEGMENT_BYTES) < sizes[:, None]] = np.frombuffer(b"".join(parts), np.uint8)
    return out, np.array(owner, np.int64)


class WordLabels:
    """Per word, its positions' class probabilities summed; kept for words seen before."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.rows: dict[str, int] = {}
        self.sums = np.empty((0, weights["out"].shape[1]), np.float32)

    def add(self, words: list[str]) -> None:
        segments, owner = segments_of(words)
        sizes = (segments < 256).sum(1)
        new = np.zeros((len(words), self.sums.shape[1]), np.float32)
        order = np.argsort(sizes, kind="stable")
        for start in range(0, len(order), EVALUATED_AT_ONCE):
            part = order[start : start + EVALUATED_AT_ONCE]
            bytes_ = segments[part, : sizes[part].max()]
            found = position_probabilities(self.weights, bytes_) * (bytes_ < 256)[:, :, None]
            np.add.at(new, owner[part], found.sum(axis=1))
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.sums = np.concatenate([self.sums, new])

    def pooled(self, texts: list[list[str]]) -> np.ndarray:
        """Mean class distribution over all positions of each text, given as its words."""
        distinct = set(chain.from_iterable(texts))
        new = distinct.difference(self.rows)
        if len(self.rows) + len(new) > CACHED_WORDS:
            self.rows, self.sums, new = {}, self.sums[:0], distinct
        if new:
            self.add(sorted(new))
        out = np.zeros((len(texts), self.sums.shape[1]))
        for i, words in enumerate(texts):
            if words:
                total = self.sums[list(map(self.rows.__getitem__, words))].sum(axis=0, dtype=np.float64)
                out[i] = total / total.sum()
        return out


def learn_languages(examples: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], Weights]:
    """Fit the network to a sample of about TRAINING_DOCUMENTS distinct texts with a known language.

    Every language has an equal share of them, LEAST_PER_LANGUAGE at least, or all its texts
    if it has fewer, so rare languages are learned from tables of any size. Each language
    gives up to WORDS_PER_LANGUAGE words, drawn as often as they occur.
    """
    known = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\S"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    share = max(TRAINING_DOCUMENTS / max(len(sizes), 1), LEAST_PER_LANGUAGE)
    limits = examples.sparkSession.createDataFrame(
        [(r.lang, math.ceil(min(1.0, share / r.n) * DRAWING_STEPS)) for r in sizes], "lang string, below long")
    # Rows and words are drawn by hash, so the sample does not depend on how the table is stored.
    # Of a long text it keeps some words, drawn from all of it.
    drawn = F.slice(F.array_sort(F.transform(F.split(F.lower("text"), r"\s+"), lambda w, i: F.struct(
        F.xxhash64(w, i).alias("order"), w.alias("word")))), 1, 200)["word"].alias("words")
    sample = known.join(F.broadcast(limits), "lang").where(F.pmod("hash", F.lit(DRAWING_STEPS)) < F.col("below"))
    rows = sample.select("lang", drawn).distinct().orderBy("lang", "words").collect()
    words: dict[str, list[str]] = {}
    for row in rows:
        words.setdefault(row.lang, []).extend(w for w in row.words if w)
    languages = sorted(k for k, w in words.items() if w)
    if not languages:
        return [], {}
    random = np.random.default_rng(2)
    parts, labels = [], []
    for i, language in enumerate(languages):
        segments, _ = segments_of(words[language])
        parts.append(segments[random.integers(0, len(segments), WORDS_PER_LANGUAGE)])
        labels.append(np.full(WORDS_PER_LANGUAGE, i))
    return languages, train(np.concatenate(parts), np.concatenate(labels), len(languages), TRAINING_STEPS)


_labels: dict[str, object] = {}


def identify_languages(
    docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(key, lang_pred, score) per row: the likeliest learned language and its share of all positions.

    Only `examples` teach; of `docs` just the text is read. A text that is null or has no
    letter is `und` with score 0, and so is every text if no example has a language.
    Repeated rows stay repeated, null keys stay null, other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(examples, text, lang))
    key_type = docs.schema[key].dataType.simpleString()

    def label(batch: pa.RecordBatch) -> dict:
        languages, weights = model.value
        if _labels.get("model") is not model.value:
            _labels.update(model=model.value, words=WordLabels(weights) if languages else None)
        texts = [t if t and languages and any(map(str.isalpha, t)) else "" for t in batch["text"].to_pylist()]
        if not languages:
            return {"key": batch["key"], "lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
        shares = _labels["words"].pooled([t.lower().split() for t in texts])
        return {"key": batch["key"], "score": shares.max(axis=1),
                "lang_pred": [languages[i] if t else UNDETERMINED for i, t in zip(shares.argmax(axis=1), texts)]}

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_slices(rows, label, f"key {key_type}, lang_pred string, score double", rows=256).withColumnRenamed("key", key)
