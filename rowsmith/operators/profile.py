"""Generic table profiling: counts, NULLs, keys, distributions, ranges, top values.

Every function takes a DataFrame and column names and returns a lazy DataFrame.
Grouped figures use ``groupBy`` so Spark aggregates map-side before the shuffle:
a hot value (one badge name holding a tenth of all rows) becomes one partial count
per task, not a hot partition. NULL is always a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.temporal import render_utc


def _rows() -> Column:
    return F.count(F.lit(1))


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row: the number of rows, repeated rows included; 0 for an empty input."""
    return df.agg(_rows().alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "n_rows") -> DataFrame:
    """One row: rows for which ``predicate`` is true (NULL counts as false)."""
    return df.agg(F.count_if(predicate).alias(name))


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One wide row: NULLs per column, same names. Empty strings are not NULL."""
    cols = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def null_percentages(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per column: NULL count and its share of all rows in percent (0 when empty).

    One aggregate computes every count in a single scan; the one wide row is then
    exploded into one row per column.
    """
    cols = list(columns or df.columns)
    wide = df.agg(
        _rows().alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    return null_shares(wide, {c: f"__n{i}" for i, c in enumerate(cols)}, "__total")


def null_shares(counts: DataFrame, count_columns: Mapping[str, str], total: str) -> DataFrame:
    """(column_name, n_null, null_pct) from a one-row table of NULL counts.

    ``count_columns`` maps each reported column name to the field holding its NULL
    count; ``total`` names the field holding the row count.
    """
    long = counts.select(
        F.col(total).alias("__total"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(n).alias("n_null"))
                    for c, n in count_columns.items()
                ]
            )
        ).alias("p"),
    )
    pct = F.coalesce(F.try_divide(F.col("p.n_null"), F.col("__total")) * 100.0, F.lit(0.0))
    return long.select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.n_null").cast("long").alias("n_null"),
        pct.cast("double").alias("null_pct"),
    )


def value_counts(df: DataFrame, columns: str | list[str], name: str = "n_rows") -> DataFrame:
    """Rows per distinct value (or value combination), NULL as a group."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.groupBy(*cols).agg(_rows().alias(name))


def sorted_value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """:func:`value_counts` in ascending value order, NULL first."""
    return value_counts(df, column, name).orderBy(F.col(column).asc_nulls_first())


def duplicate_keys(df: DataFrame, keys: str | list[str], name: str = "n_rows") -> DataFrame:
    """Key values held by more than one row, with their row counts (NULL is a key)."""
    counts = value_counts(df, keys, name)
    return counts.where(F.col(name) > 1)


def duplicate_key_count(df: DataFrame, keys: str | list[str], name: str = "duplicate_ids") -> DataFrame:
    """How many key values repeat (not how many rows are surplus)."""
    return duplicate_keys(df, keys).agg(_rows().alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str, name: str = "n_distinct") -> DataFrame:
    """Distinct values compared exactly, NULL counting as one value when present.

    A distinct-then-count rather than ``count_distinct``: the distinct aggregates
    map-side and keeps NULL as a value.
    """
    return df.select(column).distinct().agg(_rows().alias(name))


def value_range(df: DataFrame, column: str, low: str, high: str) -> DataFrame:
    """Smallest and largest non-NULL value; both NULL when there is none."""
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


def top_values(df: DataFrame, column: str, k: int = 20, name: str = "n_rows") -> DataFrame:
    """The ``k`` most frequent values: count descending, then value ascending by code
    point with NULL first, so ties at the cut are decided by the value order.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``), never a
    full sort of the groups.
    """
    return top_counts(value_counts(df, column, name), column, k, name)


def top_counts(counts: DataFrame, column: str, k: int = 20, name: str = "n_rows") -> DataFrame:
    """The ``k`` largest rows of a (value, count) table, ties broken by the value."""
    return counts.orderBy(F.col(name).desc(), F.col(column).asc_nulls_first()).limit(k)


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """A repeatable first look: ``n`` rows in the given column order, NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def _render(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return render_utc(c)
    return c.cast("string")


def _distinct_key(c: str, dtype: str) -> Column:
    """What to compare in place of the value: a digest of a text longer than one.

    Digests have 64 characters and texts kept as they are have fewer, so the two never meet.
    """
    if dtype != "string":
        return F.col(c)
    return F.when(F.octet_length(F.col(c)) < 64, F.col(c)).otherwise(F.sha2(F.col(c).cast("binary"), 256))


def column_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column: type, rows, NULLs, distinct non-NULL values and range.

    Minimum and maximum are taken on the typed value and rendered as text
    afterwards, so numbers and times order by value and strings by code point.
    Counts and extremes share one aggregate; the exact distinct counts have their
    own, read as a single struct-valued scalar subquery. Kept apart, the distinct
    aggregate's row expansion (one copy per column) carries only the column being
    counted, not every wide column of the row, and of long texts only a digest.
    """
    types = dict(df.dtypes)
    cols = list(columns or df.columns)
    aggs = [_rows().alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"__null{i}"),
            _render(F.min(c), types[c]).alias(f"__min{i}"),
            _render(F.max(c), types[c]).alias(f"__max{i}"),
        ]
    distinct = df.agg(
        F.struct(*[F.count_distinct(_distinct_key(c, types[c])).alias(f"d{i}") for i, c in enumerate(cols)]).alias("d")
    ).scalar()
    wide = df.agg(*aggs).select("*", distinct.alias("__ndv"))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col("__rows").alias("n_rows"),
                F.col(f"__null{i}").alias("n_null"),
                F.col(f"__ndv.d{i}").alias("n_distinct"),
                F.col(f"__min{i}").alias("min_value"),
                F.col(f"__max{i}").alias("max_value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.explode(rows).alias("p")).select("p.*")


def text_anomalies(df: DataFrame, columns: Iterable[str], checks: Mapping[str, callable]) -> DataFrame:
    """Per text column, how many values each named check flags; one scan for all.

    ``checks`` maps an output name to a function from a column to a predicate.
    """
    cols = list(columns)
    names = list(checks)
    wide = df.agg(
        *[
            F.count_if(checks[n](F.col(c))).alias(f"__{n}{i}")
            for i, c in enumerate(cols)
            for n in names
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"__{n}{i}").alias(n) for n in names])
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.explode(rows).alias("p")).select("p.*")
