"""Cleaning: rename, retype, normalize and derive the partition column.

All steps are column expressions in one ``select``, so Catalyst collapses the chain
into a single projection inside whole-stage code generation and nothing is
dropped, deduplicated or repaired: one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.parsing import (
    lenient_bool,
    lenient_int,
    lenient_long,
    lenient_timestamp,
    strict_int,
)
from rowsmith.functions.temporal import utc_year
from rowsmith.functions.text import normalize_name, strip_spaces
from rowsmith.specs import BADGES_SPEC, ColumnSpec, TableSpec


def _normalized(c: Column, how: str | None) -> Column:
    if how == "trim_lower":
        return normalize_name(c)
    if how == "trim":
        return strip_spaces(c)
    return c


def _strict_cast(c: Column, spec: ColumnSpec) -> Column:
    if spec.dtype == "int":
        return strict_int(c, spec.source)
    return c.cast(spec.dtype)


def standardize(df: DataFrame, spec: TableSpec = BADGES_SPEC, normalize: bool = False) -> DataFrame:
    """Select, rename and retype the spec's columns; any other column is dropped.

    Narrowing casts fail the query on a value that does not fit instead of changing
    it. With ``normalize`` the spec's text normalization is applied too.
    """
    cols = []
    for cs in spec.columns:
        c = F.col(cs.source)
        if normalize:
            c = _normalized(c, cs.normalize)
        cols.append(_strict_cast(c, cs).alias(cs.target))
    return df.select(*cols)


_LENIENT = {
    "bigint": lenient_long,
    "int": lenient_int,
    "timestamp": lenient_timestamp,
    "boolean": lenient_bool,
}


def lenient_standardize(df: DataFrame, spec: TableSpec = BADGES_SPEC) -> DataFrame:
    """Turn string attributes into the spec's types, NULL where a value does not fit.

    Strings are kept unchanged; every other value first loses leading and trailing
    characters U+0000 to U+0020.
    """
    cols = []
    for cs in spec.columns:
        c = F.col(cs.source)
        typed = c if cs.dtype == "string" else _LENIENT[cs.dtype](c)
        cols.append(typed.alias(cs.target))
    return df.select(*cols)


def with_partition_year(df: DataFrame, spec: TableSpec = BADGES_SPEC) -> DataFrame:
    """Add the spec's partition column: the UTC calendar year of its timestamp."""
    return df.withColumn(spec.partition_column, utc_year(spec.partition_source))


def clean_table(df: DataFrame, spec: TableSpec = BADGES_SPEC) -> DataFrame:
    """Standardize, normalize text and add the partition year, keeping every row."""
    return with_partition_year(standardize(df, spec, normalize=True), spec)
