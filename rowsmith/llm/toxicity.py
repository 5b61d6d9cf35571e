"""Toxicity of documents by a weighted grammar of hostile clauses.

Which words insult is learned: word beginnings that are far more frequent in texts labelled
toxic than in others, each with its log ratio as its strength. The grammar (see
:mod:`rowsmith.llm.toxicity_grammar`) weighs every clause that holds an insult or a threat. A
logistic curve, fitted on labelled texts that the words were not learned from, turns a
document's total and its total per word into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices, slices
from rowsmith.llm.pieces import PieceCache
from rowsmith.llm.toxicity_grammar import GRAMMAR, INSULT, THREAT, WORD_CLASSES
from rowsmith.workspace import new_run_dir

# About this many texts of each label are learned from; more are not needed for word statistics.
TRAINING_TEXTS = 5_000
STEM_LETTERS = range(3, 10)
STEMS_HELD = 400_000
MIN_TOXIC_TEXTS = 5
# A text counts a stem no more often than this, so one that repeats a word does not decide.
COUNTED_PER_TEXT = 5
MIN_STRENGTH = 2.0
MAX_STEMS = 20_000

TOKEN = re.compile(r"[^\W\d_]+|[.;:!?\n]")
CLAUSE_END = -1


def stems(word: str) -> list[str]:
    """The word's beginnings, and the word itself with an end mark."""
    return [word[:size] for size in STEM_LETTERS if size <= len(word)] + [word + "$"]


def insulting_stems(texts: DataFrame) -> dict[str, float]:
    """Strength per stem, from `texts` (text, toxic): a careful estimate of the log ratio of its rates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def flush() -> pa.RecordBatch:
            rows = [(stem, toxic, what, n) for (stem, toxic, what), n in held.items()]
            held.clear()
            columns = zip(*rows) if rows else [[]] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.bool_(), pa.bool_(), pa.int64()))],
                ["stem", "toxic", "texts", "n"])

        for batch in slices(batches, 64):
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = Counter(t.lower() for t in TOKEN.findall(text or "") if t.isalpha())
                found: Counter = Counter()
                for word, n in words.items():
                    for stem in stems(word):
                        found[stem] += n
                for stem, n in found.items():
                    held[stem, toxic, True] += 1
                    held[stem, toxic, False] += min(n, COUNTED_PER_TEXT)
                held["", toxic, False] += words.total()
            if len(held) > STEMS_HELD:
                yield flush()
        yield flush()

    rows = texts.select("text", "toxic").mapInArrow(count, "stem string, toxic boolean, texts boolean, n long")
    counted = rows.groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") & F.col("texts"), F.col("n")).otherwise(0)).alias("texts"),
        F.sum(F.when(F.col("toxic") & ~F.col("texts"), F.col("n")).otherwise(0)).alias("there"),
        F.sum(F.when(~F.col("toxic") & ~F.col("texts"), F.col("n")).otherwise(0)).alias("elsewhere"))
    path = new_run_dir(texts.sparkSession, "stems")
    counted.where((F.col("texts") >= MIN_TOXIC_TEXTS) | (F.col("stem") == "")).write.parquet(path)
    counted = texts.sparkSession.read.parquet(path)
    total = counted.where("stem = ''").first()
    if total is None or not total.there or not total.elsewhere:
        return {}
    there, elsewhere = F.col("there") + 0.5, F.col("elsewhere") + 0.5
    strength = F.log(there / total.there * total.elsewhere / elsewhere) - 1.5 * F.sqrt(1 / there + 1 / elsewhere)
    found = counted.where("stem <> ''").select("stem", strength.alias("strength")).where(F.col("strength") >= MIN_STRENGTH)
    return {r.stem: r.strength for r in found.orderBy(F.desc("strength"), "stem").limit(MAX_STEMS).collect()}


class ClauseReader:
    """Sums the grammar's weights over a text's clauses."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.strengths = [0.0] * INSULT  # by symbol; a symbol from INSULT on is an insult of its own strength
        self.strengths[THREAT] = MIN_STRENGTH
        self.symbols = PieceCache(self.symbol)

    def symbol(self, token: str) -> int:
        if not token.isalpha():
            return CLAUSE_END
        word = token.lower()
        strength = max((self.lexicon.get(stem, 0.0) for stem in stems(word)), default=0.0)
        if not strength:
            return WORD_CLASSES.get(word, 0)
        number = INSULT + round(10 * strength)
        self.strengths += [0.0] * (number + 1 - len(self.strengths))
        self.strengths[number] = round(10 * strength) / 10
        return number

    def read(self, text: str | None) -> tuple[float, int]:
        """The summed weights of the text's clauses, and its number of words and clause ends."""
        symbols = list(map(self.symbols.__getitem__, TOKEN.findall(text or "")))
        if max(symbols, default=0) < THREAT:
            return 0.0, len(symbols)
        total, clause = 0.0, []
        for symbol in [*symbols, CLAUSE_END]:
            if symbol != CLAUSE_END:
                clause.append(symbol)
            else:
                if max(clause, default=0) >= THREAT:
                    total += GRAMMAR.best([(min(s, INSULT), self.strengths[s]) for s in clause])
                clause = []
        return total, len(symbols)


_readers: list[ClauseReader] = []


def worker_reader(lexicon: dict[str, float]) -> ClauseReader:
    """The reader of this Python worker, kept between tasks for the words it knows."""
    if not _readers or _readers[0].lexicon is not lexicon:
        _readers[:] = [ClauseReader(lexicon)]
    return _readers[0]


def features(total: float, size: int) -> list[float]:
    return [1.0, np.log1p(total), np.log1p(100 * total / max(size, 1))]


def fit_curve(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method.

    A silent text without toxicity and a very hostile toxic one are added, which fix the
    direction where labels are few or of one kind.
    """
    rows = np.vstack([rows, features(0.0, 100), features(50.0, 100)])
    toxic = np.append(toxic, [0.0, 1.0])
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - 1e-2 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-2 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """(key, score, predicted, hostility) per row of `docs`.

    `labels` (key, toxic) names the documents to learn from: 1 for toxic, 0 for not; others and
    null ones are ignored. `score` is from 0 to 1, `predicted` is 1 from a half on, and
    `hostility` is the grammar's total. Null and empty texts are scored like others without any
    insult. Repeated rows stay repeated, null keys stay null, other columns are ignored, and an
    empty table gives no rows. Without labels of both kinds only threats count.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labels = labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), (F.col(toxic) == 1).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("key", F.lit(3)), F.lit(1 << 20)) / (1 << 20)
    chosen = labels.where(F.when(F.col("toxic"), draw * sizes.get(True, 0)).otherwise(draw * sizes.get(False, 0)) < TRAINING_TEXTS)
    path = new_run_dir(spark, "labelled-texts")
    rows.join(F.broadcast(chosen), "key").select(
        "text", "toxic", (F.xxhash64("key", F.lit(5)) % 2 == 0).alias("for_words")).write.parquet(path)
    labelled = spark.read.parquet(path)
    lexicon = insulting_stems(labelled.where("for_words"))
    sent = spark.sparkContext.broadcast(lexicon)

    def read(batch: pa.RecordBatch) -> dict:
        found = list(map(worker_reader(sent.value).read, batch["text"].to_pylist()))
        return {batch.schema.names[0]: batch[0], "hostility": [f[0] for f in found], "size": [f[1] for f in found]}

    examples = map_slices(labelled.where("NOT for_words").select("toxic", "text"), read,
                          "toxic boolean, hostility double, size long", rows=64).toPandas()
    curve = fit_curve(np.array([features(*r) for r in zip(examples["hostility"], examples["size"])]).reshape(-1, 3),
                      examples["toxic"].to_numpy(float))

    key_type = docs.schema[key].dataType.simpleString()
    found = map_slices(rows, read, f"key {key_type}, hostility double, size long", rows=64)
    sums = [F.lit(1.0), F.log1p("hostility"), F.log1p(100 * F.col("hostility") / F.greatest("size", F.lit(1)))]
    score = 1 / (1 + F.exp(-sum(float(w) * s for w, s in zip(curve, sums))))
    return found.select(F.col("key").alias(key), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "hostility")
