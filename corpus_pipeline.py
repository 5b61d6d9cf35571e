"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last one
returns the pieces of the training sequences. Between stages the documents are written to the
session's shared folder, so a lost executor never costs more than one stage.

Each row is judged by its own text: different texts may share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.corpus_jobs import documents, vocabulary
from rowsmith.llm.language import UNDETERMINED, identify_languages
from rowsmith.llm.packing import pack_documents
from rowsmith.llm.quality import classify_quality
from rowsmith.llm.selection import IDENTITY, keep_accepted, keep_group_heads, sized, with_identity
from rowsmith.llm.simhash import near_duplicate_groups
from rowsmith.workspace import new_run_dir

# Below this share of positions for the likeliest language, a text is a mixture or noise.
MIN_LANGUAGE_SHARE = 0.4


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like the trusted texts of their language."""
    rows = with_identity(docs)
    labelled = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    path = new_run_dir(spark, "trusted")
    rows.join(sized(labelled), "doc_id", "left_semi").select(IDENTITY).write.parquet(path)
    verdicts = classify_quality(rows, spark.read.parquet(path), key=IDENTITY)
    return keep_accepted(rows, verdicts, F.col("keep"), IDENTITY).drop(IDENTITY)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages."""
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    rows = with_identity(docs)
    return keep_accepted(rows, identify_languages(rows, docs, key=IDENTITY), clear, IDENTITY).drop(IDENTITY)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = with_identity(docs)
    return keep_group_heads(rows, near_duplicate_groups(rows, key=IDENTITY), IDENTITY).drop(IDENTITY)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 4096."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_text),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir`."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
