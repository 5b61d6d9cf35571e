"""Type checks: declared against actual types, and text values against a type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.parsing import lenient_bool, lenient_int, lenient_long, lenient_timestamp

# How a text value is read as each type; a value conforms when this is non-NULL.
CONFORMANCE = {
    "bigint": lenient_long,
    "int": lenient_int,
    "timestamp": lenient_timestamp,
    "boolean": lenient_bool,
    "string": lambda c: c,
}


def type_report(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Per expected column: expected type, actual type (NULL if absent), match flag.

    Reads only the schema; no job runs until the small result is used.
    """
    actual = dict(df.dtypes)
    rows = [(c, t, actual.get(c), actual.get(c) == t) for c, t in expected.items()]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, matches boolean"
    )


def type_expectations(inferred: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Compare an inferred ``(column_name, data_type)`` table with expected types.

    Expected columns missing from the inference get a NULL actual type.
    """
    spark = inferred.sparkSession
    exp = spark.createDataFrame(list(expected.items()), "column_name string, expected_type string")
    joined = exp.join(inferred, "column_name", "left")
    return joined.select(
        "column_name",
        "expected_type",
        F.col("data_type").alias("actual_type"),
        F.coalesce(F.col("data_type") == F.col("expected_type"), F.lit(False)).alias("matches"),
    )


def _conforms(c: Column, dtype: str) -> Column:
    return CONFORMANCE[dtype](c).isNotNull()


def type_conformance(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Per column: non-NULL text values, and how many cannot take the expected type.

    All columns are checked by one aggregate in a single scan.
    """
    cols = list(expected)
    wide = df.agg(
        *[F.count(F.col(c)).alias(f"__v{i}") for i, c in enumerate(cols)],
        *[
            F.count_if(F.col(c).isNotNull() & ~_conforms(F.col(c), expected[c])).alias(f"__u{i}")
            for i, c in enumerate(cols)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(expected[c]).alias("expected_type"),
                F.col(f"__v{i}").alias("n_values"),
                F.col(f"__u{i}").alias("n_uncastable"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.explode(rows).alias("p")).select("p.*")


def nonconforming_values(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Each distinct raw value that cannot take its column's type, with its rows.

    Columns are stacked into (column, value) pairs and only misfits survive the
    filter, so the grouped count sees a small fraction of the table and combines
    map-side.
    """
    cols = [c for c in expected if expected[c] != "string"]
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        (F.col(c).isNotNull() & ~_conforms(F.col(c), expected[c])).alias("bad"),
                    )
                    for c in cols
                ]
            )
        ).alias("p")
    ).where(F.col("p.bad"))
    return pairs.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
