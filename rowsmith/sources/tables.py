"""Readers for the dump's tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsmith.specs import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table under a folder of ``<name>.parquet`` datasets."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema: no footer-driven inference, and columns
    the query does not use are pruned from the scan."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known dump tables (see :data:`rowsmith.specs.TABLE_SCHEMAS`)."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def badge_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badge_awards")


def badge_attr_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badge_attr_strings")


def badge_xml_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badge_xml_lines")


def site_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_users")


def badge_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badge_deltas")
