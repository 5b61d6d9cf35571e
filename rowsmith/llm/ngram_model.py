"""Character n-gram models with interpolated modified Kneser-Ney smoothing, counted in Spark.

The model reads a text as its words with one space after each, and predicts every character
from the ORDER - 1 before it, across words, so it tells usual sequences of words from others.
Before a text's start it sees spaces.

A character is a code of 12 bits, so a whole n-gram is one number: its own code point up to
U+0FFF, beyond which characters share codes. Counts are grouped and joined by these numbers
and so spread over all executors; only a few counts of counts per language reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import slices
from rowsmith.workspace import new_run_dir

ORDER = 5
CODE_BITS = 12
ALPHABET = 1 << CODE_BITS
KEYS_HELD = 4_000_000


def character_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts, each behind ORDER - 1 spaces, and the number of predicted ones per text."""
    joined = [" ".join((text or "").split()) for text in texts]
    sizes = np.array([len(text) + 1 if text else 0 for text in joined], np.int64)
    whole = "".join(" " * (ORDER - 1) + text + " " for text in joined if text)
    points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where(points < ALPHABET, points, points % (ALPHABET - 1) + 1), sizes


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram of full length that ends at each predicted character, text by text, and their number per text."""
    codes, sizes = character_codes(texts)
    grams = np.zeros(max(len(codes) - ORDER + 1, 0), np.int64)
    for i in range(ORDER if len(grams) else 0):
        grams = grams << CODE_BITS | codes[i : i + len(grams)]
    # Between two texts lie ORDER - 1 n-grams that belong to neither.
    filled = sizes[sizes > 0]
    inside = np.repeat(np.tile([True, False], len(filled)), np.stack([filled, np.full(len(filled), ORDER - 1)], axis=1).ravel())
    return grams[inside[: len(grams)]], sizes


def count_grams(texts: DataFrame) -> DataFrame:
    """(lang, gram, n) over all of `texts` (lang, text), added up in each task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
                for at in range(0, len(grams), 1 << 18):
                    part = slice(at, at + (1 << 18))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(grams[part]), pa.string()), "gram": grams[part], "n": counts[part]})
            held.clear()

        for batch in slices(batches):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, group in by_lang.items():
                held.setdefault(lang, []).append(np.unique(text_grams(group)[0], return_counts=True))
            if sum(len(g) for parts in held.values() for g, _ in parts) > KEYS_HELD:
                yield from flush()
        yield from flush()

    found = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounts(level: DataFrame) -> dict[str, tuple[float, float, float]]:
    """Per language, what is taken off counts of one, two, and three or more."""
    out = {}
    rows = level.groupBy("lang").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).collect()
    for r in rows:
        share = r.n1 / (r.n1 + 2 * r.n2) if r.n1 and r.n2 else 0.5
        def off(i: int, here: int, above: int) -> float:
            return min(max(i - (i + 1) * share * above / here, 0.05), i - 0.05) if here else 0.5 * i
        out[r.lang] = (off(1, r.n1, r.n2), off(2, r.n2, r.n3), off(3, r.n3, r.n4))
    return out


def without_first(gram: str, size: int) -> Column:
    """An n-gram of `size` characters without its first one."""
    return F.col(gram).bitwiseAND((1 << CODE_BITS * (size - 1)) - 1)


def train_model(texts: DataFrame) -> DataFrame:
    """(lang, size, gram, logp, backoff) from trusted `texts` (lang, text).

    logp is the log probability of the n-gram's last character after the others; backoff is
    the log weight left to shorter contexts after the whole n-gram.
    """
    spark = texts.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "ngrams")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    levels = {ORDER: stored(count_grams(texts))}
    for size in range(ORDER - 1, 0, -1):
        # Below the top, an n-gram counts the different characters seen before it.
        levels[size] = stored(levels[size + 1].groupBy("lang", without_first("gram", size + 1).alias("gram")).agg(F.count("*").alias("n")))
    lower, parts = None, []
    for size in range(1, ORDER + 1):
        level = levels[size].withColumn("context", F.shiftright("gram", CODE_BITS))
        taken = F.lit(None).cast("double")
        for lang, off in discounts(levels[size]).items():
            by_count: Column = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
            taken = F.when(F.col("lang") == lang, by_count).otherwise(taken)
        level = level.withColumn("taken", taken)
        totals = level.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left"))
        level = level.join(totals, ["lang", "context"])
        if lower is None:
            shorter = F.lit(1 / ALPHABET)
        else:
            below = lower.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
            level = level.withColumn("suffix", without_first("gram", size)).join(below, ["lang", "suffix"])
            shorter = F.col("shorter")
        lower = stored(level.select("lang", "gram", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * shorter).alias("p")))
        none = F.lit(None).cast("double")
        parts.append(lower.select("lang", F.lit(size).alias("size"), "gram", F.log("p").alias("logp"), none.alias("backoff")))
        parts.append(totals.select("lang", F.lit(size - 1).alias("size"), F.col("context").alias("gram"), none.alias("logp"), F.log("left").alias("backoff")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return stored(model)
