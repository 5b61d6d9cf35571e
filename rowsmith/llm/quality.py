"""Quality classification of documents by how well trusted text predicts them.

A language model of trusted text gives each document a surprise: the mean negative log
probability per character, whose exponential is the perplexity. Documents far above what is
usual among the trusted texts of their language are rejected. The bound is a fence on the
quantiles of that language: upper quartile plus FENCE times the distance between quartiles.
Short texts are pulled towards the median as if they had SHRINK_CHARS usual characters
more, since few characters say little.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrow_maps import map_slices
from rowsmith.llm.ngram_model import ALPHABET, CODE_BITS, ORDER, text_grams, train_model
from rowsmith.llm.selection import sized
from rowsmith.workspace import new_run_dir

SHARD_GRAMS = 4_000_000
# Fewest errors on labelled documents that were held out from training.
FENCE = 5.0
SHRINK_CHARS = 100

# Sorted n-grams with a value each.
Table = tuple[np.ndarray, np.ndarray]


def look_up(table: Table, grams: np.ndarray) -> np.ndarray:
    """The value of each n-gram, NaN for those that the table lacks."""
    keys, values = table
    if not len(keys):
        return np.full(len(grams), np.nan, np.float32)
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    return np.where(keys[at] == grams, values[at], np.float32(np.nan))


class LanguageModel:
    """One language's shard of the model: per size, log probabilities and the weights left to shorter contexts."""

    def __init__(self, logp: dict[int, Table], backoff: dict[int, Table]):
        self.logp, self.backoff = logp, backoff

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Negative log probability of the last character of each n-gram of full length."""
        total = -look_up(self.logp[ORDER], grams)
        open_at = np.flatnonzero(np.isnan(total))
        total[open_at] = 0
        for size in range(ORDER - 1, -1, -1):
            if not len(open_at):
                break
            # The context has one character less than the n-gram that was not found.
            context = grams[open_at] >> CODE_BITS & ((1 << CODE_BITS * size) - 1)
            total[open_at] -= np.nan_to_num(look_up(self.backoff[size], context), nan=0.0)
            if size:
                found = look_up(self.logp[size], grams[open_at] & ((1 << CODE_BITS * size) - 1))
            else:
                found = np.full(len(open_at), -math.log(ALPHABET))
            seen = ~np.isnan(found)
            total[open_at[seen]] -= found[seen]
            open_at = open_at[~seen]
        return total


def load_shard(model: DataFrame, languages: list[str], shard: int, shards: int) -> dict[str, LanguageModel]:
    """The n-grams that one shard needs: those whose last but one character belongs to it."""
    def here(shift: int) -> Column:
        return F.shiftright("gram", shift).bitwiseAND(ALPHABET - 1) % shards == shard

    out = {}
    for lang in languages:
        tables = []
        for value, always, shift in (("logp", 1, CODE_BITS), ("backoff", 0, 0)):
            rows = model.where((F.col("lang") == lang) & F.col(value).isNotNull() & ((F.col("size") <= always) | here(shift)))
            found = rows.select("size", "gram", F.col(value).cast("float").alias("value")).toArrow()
            sizes, grams, values = (found[c].to_numpy() for c in ("size", "gram", "value"))
            by_size = {}
            for size in range(ORDER + 1):
                mine = np.flatnonzero(sizes == size)
                mine = mine[np.argsort(grams[mine])]
                by_size[size] = (grams[mine], values[mine])
            tables.append(by_size)
        out[lang] = LanguageModel(*tables)
    return out


def score_shard(docs: DataFrame, languages: list[str], sent: Broadcast, shard: int, shards: int) -> DataFrame:
    """(key, lang, digest, sums, chars): each text's surprise by this shard, per language.

    A text of a known language has only that language's sum, or none if the model lacks it.
    """
    def score(batch: pa.RecordBatch) -> dict:
        known = np.array(batch["lang"].to_pylist(), object)
        grams, sizes = text_grams(batch["text"].to_pylist())
        sums: list[list[float | None]] = [[None] * len(languages) for _ in known]
        owner = np.repeat(np.arange(len(known)), sizes)
        if shards > 1:
            mine = (grams >> CODE_BITS & (ALPHABET - 1)) % shards == shard
            grams, owner = grams[mine], owner[mine]
        for place, name in enumerate(languages):
            rows = np.array([lang is None or lang == name for lang in known], bool)
            if not rows.any():
                continue
            asked = rows[owner] if not rows.all() else slice(None)
            found = np.bincount(owner[asked], sent.value[name].surprise(grams[asked]), minlength=len(known))
            for row in np.flatnonzero(rows):
                sums[row][place] = float(found[row])
        return {"key": batch["key"], "lang": batch["lang"], "digest": batch["digest"], "sums": sums, "chars": sizes}

    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary")) if shards > 1 else F.lit("")
    key_type = docs.schema["key"].dataType.simpleString()
    return map_slices(docs.select("key", "lang", "text", digest.alias("digest")), score,
                      f"key {key_type}, lang string, digest string, sums array<double>, chars long", rows=64)


def surprise(docs: DataFrame, model: DataFrame, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """(key, lang, surprise, chars) per row of `docs` (key, lang, text).

    The model is sent out in shards of about `shard_grams` n-grams, one pass over the texts
    for each. A shard has all n-grams with certain last-but-one characters, so the sums of
    the passes add up. A text without a language gets the best fitting one; a text of a
    language that the model lacks has no surprise.
    """
    languages = sorted(r.lang for r in model.select("lang").distinct().collect())
    shards = max(1, math.ceil(model.count() / shard_grams))
    context = docs.sparkSession.sparkContext
    passes = [score_shard(docs, languages, context.broadcast(load_shard(model, languages, i, shards)), i, shards)
              for i in range(shards)]
    found = passes[0]
    if shards > 1:
        for other in passes[1:]:
            found = found.unionByName(other)
        # Rows repeated in `docs` add up to one here and are then repeated again.
        found = found.groupBy("key", "lang", "digest").agg(
            F.array(*[F.sum(F.col("sums")[i]) * shards / F.count("*") for i in range(len(languages))]).alias("sums"),
            F.first("chars").alias("chars"), (F.count("*") / shards).cast("int").alias("copies"))
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    best = F.array_min(F.filter(F.transform("sums", lambda s, i: F.struct(s.alias("sum"), i.alias("place"))),
                                lambda x: x["sum"].isNotNull()))
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    return found.withColumn("best", best).select(
        "key", F.get(names, F.col("best.place")).alias("lang"), F.col("best.sum").alias("surprise"), "chars")


def classify_quality(
    docs: DataFrame, trusted: DataFrame, fence: float = FENCE, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(key, model_lang, perplexity, limit, keep) per row of `docs`.

    `trusted` lists the keys of the trusted documents; all of their texts train the model,
    apart from those without a language. A text without words has no perplexity and is
    rejected. Texts of a language without any trusted text cannot be judged: they have no
    perplexity and are kept. Repeated rows stay repeated; rows without a key are scored too.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    trusted = trusted.select(F.col(key).alias("key")).where("key is not null").distinct()
    trusted = sized(trusted)
    model = train_model(rows.where("lang is not null").join(trusted, "key", "left_semi"))
    path = new_run_dir(spark, "surprise")
    surprise(rows, model).write.parquet(path)
    scored = spark.read.parquet(path)
    usual = scored.where("chars > 0").join(trusted, "key", "left_semi")
    middle = F.broadcast(usual.groupBy("lang").agg(F.median(F.col("surprise") / F.col("chars")).alias("middle")))
    mean = (F.col("surprise") + SHRINK_CHARS * F.col("middle")) / (F.col("chars") + SHRINK_CHARS)
    quarters = usual.join(middle, "lang").groupBy("lang").agg(F.percentile_approx(mean, [0.25, 0.75], 10_000).alias("q"))
    limits = F.broadcast(middle.join(quarters, "lang").select(
        "lang", "middle", (F.col("q")[1] + fence * (F.col("q")[1] - F.col("q")[0])).alias("limit")))
    return scored.join(limits, "lang", "left").select(
        F.col("key").alias(key), F.col("lang").alias("model_lang"),
        F.exp(F.when(F.col("chars") > 0, F.coalesce(mean, F.col("surprise") / F.col("chars")))).alias("perplexity"),
        F.exp("limit").alias("limit"), ((F.col("chars") > 0) & F.coalesce(mean <= F.col("limit"), F.lit(True))).alias("keep"))
