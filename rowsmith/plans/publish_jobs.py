"""Clean-and-publish jobs: typed, normalized, year-partitioned Snappy Parquet.

Each job writes through :func:`rowsmith.sources.parquet_store.write_parquet`
(overwrite, commit protocol, rows counted during the write), reads the dataset
back with its declared schema and fails when the stored count differs from the
written one. The read-back is cut off from the input lineage, so later reports on
it never re-run the cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import profile as P
from rowsmith.operators.clean import clean_table
from rowsmith.sources import parquet_store as store
from rowsmith.sources.tables import badge_awards, read_parquet, site_users
from rowsmith.specs import BADGE_AWARDS, BADGES_SPEC, USERS_SPEC, TableSpec, clean_schema
from rowsmith.workspace import new_run_dir


def publish_clean(raw: DataFrame, output_path: str, spec: TableSpec = BADGES_SPEC) -> DataFrame:
    """Clean ``raw`` by ``spec``, publish it partitioned by the spec's year column,
    verify the stored row count, and return the stored rows."""
    cleaned = clean_table(raw, spec)
    return store.publish_and_verify(
        cleaned, output_path, clean_schema(spec), [spec.partition_column]
    )


def run_badge_publish(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Job entry point: raw badge Parquet at ``input_path`` to a published dataset."""
    return publish_clean(read_parquet(spark, input_path, BADGE_AWARDS), output_path, BADGES_SPEC)


def badge_clean_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned badge table to a fresh folder and return it read back."""
    out = new_run_dir(spark, "badges")
    return publish_clean(badge_awards(spark, tables_dir), out, BADGES_SPEC)


def site_users_clean_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the user dump partitioned by sign-up year and return it read back."""
    out = new_run_dir(spark, "users")
    return publish_clean(site_users(spark, tables_dir), out, USERS_SPEC)


def partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean badge table, then count stored rows per partition folder."""
    out = new_run_dir(spark, "badges-layout")
    cleaned = clean_table(badge_awards(spark, tables_dir), BADGES_SPEC)
    store.write_parquet(cleaned, out, [BADGES_SPEC.partition_column])
    stored = store.read_published(spark, out, clean_schema(BADGES_SPEC))
    return store.partition_folders(stored, BADGES_SPEC.partition_column)


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, then count the stored rows per year partition, NULL year first."""
    stored = badge_clean_publish_job(spark, tables_dir)
    return P.sorted_value_counts(stored, BADGES_SPEC.partition_column)


def export_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, re-read, and report expected and stored rows and whether they match.

    Unlike the publish job this reports a mismatch instead of failing on it.
    """
    out = new_run_dir(spark, "badges-verify")
    cleaned = clean_table(badge_awards(spark, tables_dir), BADGES_SPEC)
    expected = store.write_parquet(cleaned, out, [BADGES_SPEC.partition_column])
    stored = store.read_published(spark, out, clean_schema(BADGES_SPEC))
    years = P.distinct_count(stored, BADGES_SPEC.partition_column).scalar()
    counts = stored.agg(F.count(F.lit(1)).alias("stored_rows"))
    return counts.select(
        F.lit(expected).cast("long").alias("expected_rows"),
        "stored_rows",
        years.alias("stored_years"),
        (F.col("stored_rows") == F.lit(expected)).alias("matches"),
    )


# Reference SQL (DuckDB, tables registered as views under their names). Years are UTC.

PARTITION_STATS_SQL = """
SELECT CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year, count(*) AS n_rows
FROM badge_awards GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PARTITION_LAYOUT_SQL = """
SELECT 'badge_year=' || coalesce(CAST(year(_Date AT TIME ZONE 'UTC') AS VARCHAR), '__HIVE_DEFAULT_PARTITION__')
         AS partition_dir,
       count(*) AS n_rows
FROM badge_awards GROUP BY 1
"""

EXPORT_VERIFICATION_SQL = """
SELECT count(*) AS expected_rows, count(*) AS stored_rows,
       count(DISTINCT coalesce(CAST(year(_Date AT TIME ZONE 'UTC') AS VARCHAR), 'null')) AS stored_years,
       true AS matches
FROM badge_awards
"""

SITE_USERS_CLEAN_PUBLISH_JOB_SQL = """
SELECT _Id AS id, _AccountId AS account_id, trim(_DisplayName, ' ') AS display_name,
       _Reputation AS reputation, _CreationDate AS creation_date, _LastAccessDate AS last_access_date,
       trim(_Location, ' ') AS location, _WebsiteUrl AS website_url, _AboutMe AS about_me,
       _Views AS views, _UpVotes AS up_votes, _DownVotes AS down_votes,
       CAST(year(_CreationDate AT TIME ZONE 'UTC') AS INTEGER) AS creation_year
FROM site_users
"""
