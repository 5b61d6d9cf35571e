"""The text operators applied to a folder of corpus tables, one job per operator.

Each job takes (spark, tables_dir), reads `<tables_dir>/<table>.parquet` whole and returns one
result table. Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import (
    byte_bpe, importance, language, neighbour_graph, packing, quality, simhash, token_counts, token_files, top_products, toxicity,
)
from rowsmith.workspace import new_run_dir


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 512-token context."""
    return token_counts.count_tokens(documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by four-word SimHash within four bits."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed files and describe them as read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"), path)
    read = token_files.read_token_files(spark, path, summarize=lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return read.selectExpr("key AS doc_id", "start", "n_tokens", "ids AS ids_crc32")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return packing.pack_documents(
        documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), with_ids=False)


def top_products_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth embedding with all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.when(
            ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double"))).cast("double")).alias("embedding"))
    found = top_products.top_inner_products(rows, rows.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 10 nearest other embeddings of every hundredth one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = neighbour_graph.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def held_out() -> Column:
    """A fifth of all documents, chosen by id, from which no model may learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = documents(spark, tables_dir)
    found = language.identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    found = toxicity.score_toxicity(documents(spark, tables_dir), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    return importance.resample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and the verdict."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.classify_quality(documents(spark, tables_dir), labels.where("quality = 1"))


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode_documents(documents(spark, tables_dir), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
