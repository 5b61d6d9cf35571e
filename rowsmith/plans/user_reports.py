"""Reports over the user dump (Users.xml as a table), functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import is_blank, is_padded, is_placeholder
from rowsmith.operators import duplicates as D
from rowsmith.operators import profile as P
from rowsmith.sources.tables import read_parquet, site_users, table_path
from rowsmith.specs import SITE_USERS, USER_COLUMNS, USER_TEXT_COLUMNS
from rowsmith.workspace import new_run_dir


def users_profile_summary(users: DataFrame) -> DataFrame:
    """One row: rows, repeated ids, negative ids, NULL names, locations and accounts,
    distinct raw names (NULL as one), padded and placeholder names."""
    duplicate_ids = P.duplicate_key_count(users, "_Id").scalar()
    unique_names = P.distinct_count(users, "_DisplayName").scalar()
    counts = users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_Id") < 0).alias("negative_ids"),
        F.count_if(F.col("_DisplayName").isNull()).alias("null_display_names"),
        F.count_if(F.col("_Location").isNull()).alias("null_locations"),
        F.count_if(F.col("_AccountId").isNull()).alias("null_account_ids"),
        F.count_if(is_padded("_DisplayName")).alias("padded_display_names"),
        F.count_if(is_placeholder("_DisplayName")).alias("placeholder_display_names"),
    )
    return counts.select(
        "total_rows",
        duplicate_ids.alias("duplicate_ids"),
        "negative_ids",
        "null_display_names",
        "null_locations",
        "null_account_ids",
        unique_names.alias("unique_display_names"),
        "padded_display_names",
        "placeholder_display_names",
    )


def write_users_profile(users: DataFrame, report_dir: str, replace: bool = False) -> DataFrame:
    """Write the summary, NULL counts and NULL shares under ``report_dir``; return
    the stored summary. One aggregate over the table feeds all row-level figures;
    repeated ids and distinct names add one grouped scan each."""
    spark = users.sparkSession
    mode = "overwrite" if replace else "errorifexists"
    root = report_dir.rstrip("/")
    cols = list(users.columns)
    figures = users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null{c}") for c in cols],
        F.count_if(F.col("_Id") < 0).alias("negative_ids"),
        F.count_if(is_padded("_DisplayName")).alias("padded_display_names"),
        F.count_if(is_placeholder("_DisplayName")).alias("placeholder_display_names"),
    ).persist()
    try:
        figures.select(*[F.col(f"null{c}").alias(c) for c in cols]).write.mode(mode).parquet(
            f"{root}/null_counts"
        )
        P.null_shares(figures, {c: f"null{c}" for c in cols}, "total_rows").write.mode(mode).parquet(
            f"{root}/null_percentages"
        )
        summary = figures.select(
            "total_rows",
            P.duplicate_key_count(users, "_Id").scalar().alias("duplicate_ids"),
            "negative_ids",
            F.col("null_DisplayName").alias("null_display_names"),
            F.col("null_Location").alias("null_locations"),
            F.col("null_AccountId").alias("null_account_ids"),
            P.distinct_count(users, "_DisplayName").scalar().alias("unique_display_names"),
            "padded_display_names",
            "placeholder_display_names",
        )
        summary.write.mode(mode).parquet(f"{root}/summary")
    finally:
        figures.unpersist()
    return spark.read.schema(summary.schema).parquet(f"{root}/summary")


def run_users_profile(
    spark: SparkSession, input_path: str, report_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Profile a user-dump Parquet table read with its declared schema; with
    ``report_dir`` the NULL counts and shares are written beside the summary."""
    users = read_parquet(spark, input_path, SITE_USERS)
    if report_dir:
        return write_users_profile(users, report_dir, replace)
    return users_profile_summary(users)


def site_users_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dump's profile summary row; side reports go to a fresh folder."""
    return run_users_profile(spark, table_path(tables_dir, "site_users"), new_run_dir(spark, "users-profile"))


def users_null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user-dump column: NULL count and share in percent."""
    return P.null_percentages(site_users(spark, tables_dir))


def users_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids in more than one row, with rows and distinct versions."""
    return D.key_versions(site_users(spark, tables_dir), "_Id", only_conflicts=False)


USER_TEXT_CHECKS = {
    "n_null": lambda c: c.isNull(),
    "n_blank": is_blank,
    "n_padded": is_padded,
    "n_placeholder": is_placeholder,
}


def users_text_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per free-text user column: NULL, blank, padded and placeholder values."""
    return P.text_anomalies(site_users(spark, tables_dir), USER_TEXT_COLUMNS, USER_TEXT_CHECKS)


def users_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent locations as written, NULL included."""
    return P.top_values(site_users(spark, tables_dir), "_Location", 20)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user-dump column: type, NULLs, distinct values and range as text."""
    return P.column_profile(site_users(spark, tables_dir))


def users_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows whose last visit lies before their sign-up, repeated rows repeating."""
    users = site_users(spark, tables_dir)
    return users.where(F.col("_LastAccessDate") < F.col("_CreationDate")).select(
        "_Id", "_CreationDate", "_LastAccessDate"
    )


# Reference SQL (DuckDB, tables registered as views under their names).

SITE_USERS_PROFILE_JOB_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT _Id FROM site_users GROUP BY _Id HAVING count(*) > 1)) AS duplicate_ids,
       count(*) FILTER (WHERE _Id < 0) AS negative_ids,
       count(*) - count(_DisplayName) AS null_display_names,
       count(*) - count(_Location) AS null_locations,
       count(*) - count(_AccountId) AS null_account_ids,
       (SELECT count(*) FROM (SELECT DISTINCT _DisplayName FROM site_users)) AS unique_display_names,
       count(*) FILTER (WHERE _DisplayName <> trim(_DisplayName, ' ')) AS padded_display_names,
       count(*) FILTER (WHERE lower(trim(_DisplayName, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', ''))
         AS placeholder_display_names
FROM site_users
"""

_USER_COLS = USER_COLUMNS

USERS_NULL_PERCENTAGES_SQL = (
    "SELECT column_name, n_null, CASE WHEN total = 0 THEN 0.0 ELSE n_null / total * 100 END AS null_pct "
    "FROM (SELECT count(*) AS total, "
    + ", ".join(f"count(*) - count({c}) AS {c}" for c in _USER_COLS)
    + " FROM site_users) UNPIVOT (n_null FOR column_name IN (" + ", ".join(_USER_COLS) + "))"
)

USERS_DUPLICATE_KEYS_SQL = (
    "SELECT _Id, sum(n) AS n_rows, count(*) AS n_versions FROM ("
    "SELECT " + ", ".join(_USER_COLS) + ", count(*) AS n FROM site_users GROUP BY ALL"
    ") GROUP BY _Id HAVING sum(n) > 1"
)

USERS_TEXT_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS n_blank, "
    f"count(*) FILTER (WHERE {c} <> trim({c}, ' ')) AS n_padded, "
    f"count(*) FILTER (WHERE lower(trim({c}, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', '')) AS n_placeholder "
    f"FROM site_users"
    for c in USER_TEXT_COLUMNS
)

USERS_TOP_LOCATIONS_SQL = """
SELECT _Location, count(*) AS n_rows FROM site_users GROUP BY _Location
ORDER BY n_rows DESC, _Location ASC NULLS FIRST LIMIT 20
"""


def _render_sql(c: str, t: str) -> str:
    if t == "timestamp":
        return f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({c} AS VARCHAR)"


_USER_TYPES = {c: ("string" if c in USER_TEXT_COLUMNS
                   else "timestamp" if c.endswith("Date") else "bigint") for c in _USER_COLS}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
    f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct, "
    f"{_render_sql(f'min({c})', t)} AS min_value, {_render_sql(f'max({c})', t)} AS max_value "
    f"FROM site_users"
    for c, t in _USER_TYPES.items()
)

USERS_TIME_ANOMALIES_SQL = """
SELECT _Id, _CreationDate, _LastAccessDate FROM site_users WHERE _LastAccessDate < _CreationDate
"""
