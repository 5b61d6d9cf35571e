"""The badge profiling job: one summary row plus the detailed side reports.

Lazily (:func:`profile_summary`) the summary's row-level
figures share a single aggregate and the two figures that need their own grouping
(distinct names, repeated ids) are scalar subqueries, each reading only its column
from Parquet. When the reports are written (:func:`write_badge_profile`), five
scans of the raw table feed all of them and everything else is derived from the
small stored results. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import is_padded
from rowsmith.operators import profile as P
from rowsmith.operators.quality import invalid_class, negative
from rowsmith.operators.types import type_expectations, type_report
from rowsmith.plans.dump_jobs import read_dump
from rowsmith.sources import xml_dump as X
from rowsmith.sources.tables import read_parquet, table_path
from rowsmith.specs import BADGE_AWARDS, BADGE_COLUMNS, BADGE_DUMP_TYPES, BADGES_SPEC
from rowsmith.workspace import new_run_dir


def profile_summary(raw: DataFrame) -> DataFrame:
    """One row: rows, distinct raw names (NULL as one), repeated ids (NULL as one),
    invalid classes, NULL dates, NULL users, negative users and padded names."""
    unique_names = P.distinct_count(raw, "_Name").scalar()
    duplicate_ids = P.duplicate_key_count(raw, "_Id").scalar()
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(invalid_class("_Class")).alias("invalid_class"),
        F.count_if(F.col("_Date").isNull()).alias("null_dates"),
        F.count_if(F.col("_UserId").isNull()).alias("null_user_ids"),
        F.count_if(negative("_UserId")).alias("negative_user_ids"),
        F.count_if(is_padded("_Name")).alias("padded_names"),
    )
    return counts.select(
        "total_rows",
        unique_names.alias("unique_names"),
        duplicate_ids.alias("duplicate_ids"),
        "invalid_class",
        "null_dates",
        "null_user_ids",
        "negative_user_ids",
        "padded_names",
    )


def row_figures(raw: DataFrame) -> DataFrame:
    """Every row-level figure of the profile in one aggregate: rows, NULLs per
    column, invalid classes, negative users, padded names, date and user ranges."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null{c}") for c in raw.columns],
        F.count_if(invalid_class("_Class")).alias("invalid_class"),
        F.count_if(negative("_UserId")).alias("negative_user_ids"),
        F.count_if(is_padded("_Name")).alias("padded_names"),
        F.min("_Date").alias("min_date"),
        F.max("_Date").alias("max_date"),
        F.min("_UserId").alias("min_user_id"),
        F.max("_UserId").alias("max_user_id"),
    )


def write_badge_profile(
    raw: DataFrame, types: DataFrame, report_dir: str, replace: bool = False
) -> DataFrame:
    """Write the profile's reports under ``report_dir`` and return the stored summary.

    The raw table is scanned five times, each scan reading only the columns it
    needs: one aggregate for every row-level figure, a grouped count by name, one
    by id, and one each by class and flag. The summary, NULL counts and shares,
    ranges and top names are then derived from those small results. ``types`` is the
    report of actual against expected types; it comes first, so it is there to explain
    a read that fails on a column of the wrong type.
    """
    spark = raw.sparkSession
    mode = "overwrite" if replace else "errorifexists"
    root = report_dir.rstrip("/")

    def put(name: str, df: DataFrame) -> DataFrame:
        df.write.mode(mode).parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    put("type_report", types)
    cols = list(raw.columns)
    # Two small intermediates (one row; one row per distinct name) are kept in
    # executor memory while the reports are derived; a lost block is recomputed.
    figures = row_figures(raw).persist()
    names = P.value_counts(raw, "_Name").persist()
    repeated = put("duplicate_ids", P.duplicate_keys(raw, "_Id"))
    put("class_distribution", P.sorted_value_counts(raw, "_Class"))
    put("flag_distribution", P.value_counts(raw, "_TagBased"))
    put("null_counts", figures.select(*[F.col(f"null{c}").alias(c) for c in cols]))
    put("null_percentages", P.null_shares(figures, {c: f"null{c}" for c in cols}, "total_rows"))
    put("date_range", figures.select("min_date", "max_date"))
    put("user_id_range", figures.select("min_user_id", "max_user_id"))
    put("top_names", P.top_counts(names, "_Name", 20))
    summary = figures.select(
        "total_rows",
        names.agg(F.count(F.lit(1))).scalar().alias("unique_names"),
        repeated.agg(F.count(F.lit(1))).scalar().alias("duplicate_ids"),
        "invalid_class",
        F.col("null_Date").alias("null_dates"),
        F.col("null_UserId").alias("null_user_ids"),
        "negative_user_ids",
        "padded_names",
    )
    try:
        return put("summary", summary)
    finally:
        figures.unpersist()
        names.unpersist()


def run_badge_profile(
    spark: SparkSession,
    input_path: str,
    report_dir: str | None = None,
    replace: bool = False,
    input_format: str = "parquet",
) -> DataFrame:
    """Profile raw badges: a Parquet table (``parquet``), a table of numbered dump lines
    (``lines``) or a folder of dump files (``xml``).

    Dump lines are parsed once into the shared work folder and profiled from there. The
    type report compares the expected types with those stored in the Parquet files, or
    with those that all values of the dump fit.

    With ``report_dir`` every report is written there as Parquet, one folder each
    (see :func:`write_badge_profile`), and the stored summary is returned; without
    it the summary is returned as a lazy DataFrame.
    """
    if input_format == "parquet":
        types = type_report(spark.read.parquet(input_path), BADGE_DUMP_TYPES)
        raw = read_parquet(spark, input_path, BADGE_AWARDS)
    else:
        parsed = parse_with_text(read_dump(spark, input_path, input_format, BADGES_SPEC.dump_file))
        types, raw = dump_types(parsed), dump_rows(parsed)
    if report_dir:
        return write_badge_profile(raw, types, report_dir, replace)
    return profile_summary(raw)


def parse_with_text(lines: DataFrame) -> DataFrame:
    """Element and corrupt lines, parsed once and stored: the typed attributes, ``kind``, and
    ``text`` with the attributes as written, which tells unreadable values from missing ones."""
    decoded = X.decode_elements(lines).where(F.col("kind").isin("element", "corrupt"))
    typed = X.type_attributes(decoded, extra=["kind", F.struct(*BADGE_COLUMNS).alias("text")], keys=())
    path = new_run_dir(lines.sparkSession, "parsed-dump")
    typed.write.partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(typed.schema).parquet(path)


def dump_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("kind = 'element'").select(*BADGE_COLUMNS)


def dump_types(parsed: DataFrame) -> DataFrame:
    """Expected types against those that all values of the dump fit."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"text.{c}").alias("value")) for c in BADGE_COLUMNS]))
    pairs = parsed.where("kind = 'element'").select(values.alias("p")).select("p.*").where("value IS NOT NULL")
    return type_expectations(X.infer_types(pairs), BADGE_DUMP_TYPES)


def unreadable_counts(parsed: DataFrame) -> DataFrame:
    """One row: per typed column, values that are present but do not read as the column's type;
    and the number of corrupt lines."""
    return parsed.agg(
        *[F.count_if(F.col(f"text.{c}").isNotNull() & F.col(c).isNull()).alias(c)
          for c, kind in BADGE_DUMP_TYPES.items() if kind != "string"],
        F.count_if(F.col("kind") == "corrupt").alias("corrupt_lines"))


def profile_dump(lines: DataFrame, report_dir: str, replace: bool = False) -> DataFrame:
    """Profile dump lines before any conversion; the stored summary row.

    Beside the reports of :func:`write_badge_profile`, ``report_dir`` gets ``unreadable``
    (see :func:`unreadable_counts`) and ``dump_summary``, the summary with both of its totals.
    """
    spark = lines.sparkSession
    parsed = parse_with_text(lines)
    summary = write_badge_profile(dump_rows(parsed), dump_types(parsed), report_dir, replace)
    mode, root = "overwrite" if replace else "errorifexists", report_dir.rstrip("/")
    unreadable_counts(parsed).write.mode(mode).parquet(f"{root}/unreadable")
    unreadable = spark.read.parquet(f"{root}/unreadable")
    total = sum(F.col(c) for c in unreadable.columns if c != "corrupt_lines")
    summary.select(
        "*", unreadable.select(total).scalar().alias("unreadable_values"),
        unreadable.select("corrupt_lines").scalar().alias("corrupt_lines"),
    ).write.mode(mode).parquet(f"{root}/dump_summary")
    return spark.read.parquet(f"{root}/dump_summary")


def run_dump_profile(spark: SparkSession, input_path: str, report_dir: str, input_format: str = "xml") -> DataFrame:
    """Job entry point: profile a dump file or a folder of dump files (``xml``), or numbered ``lines``."""
    return profile_dump(read_dump(spark, input_path, input_format, BADGES_SPEC.dump_file), report_dir)


def badge_dump_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the dump lines under ``tables_dir`` into a fresh folder; the stored summary row."""
    return run_dump_profile(spark, table_path(tables_dir, "badge_xml_lines"), new_run_dir(spark, "dump-profile"), "lines")


def badge_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw badge table under ``tables_dir``: the side reports go to a
    fresh folder under the shared work folder; the stored summary row is returned."""
    return run_badge_profile(spark, table_path(tables_dir, "badge_awards"), new_run_dir(spark, "profile"))


# Reference SQL (DuckDB) for the summary row of the profiling job.
BADGE_PROFILE_JOB_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT _Name FROM badge_awards)) AS unique_names,
       (SELECT count(*) FROM (SELECT _Id FROM badge_awards GROUP BY _Id HAVING count(*) > 1)) AS duplicate_ids,
       count(*) FILTER (WHERE _Class NOT IN (1, 2, 3)) AS invalid_class,
       count(*) - count(_Date) AS null_dates,
       count(*) - count(_UserId) AS null_user_ids,
       count(*) FILTER (WHERE _UserId < 0) AS negative_user_ids,
       count(*) FILTER (WHERE _Name <> trim(_Name, ' ')) AS padded_names
FROM badge_awards
"""
