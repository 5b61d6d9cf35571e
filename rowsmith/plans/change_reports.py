"""Change-feed jobs and reports, functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import changes as C
from rowsmith.plans.badge_profile import profile_summary
from rowsmith.sources import parquet_store as store
from rowsmith.sources.tables import badge_awards, badge_deltas, read_parquet
from rowsmith.specs import BADGE_AWARDS, BADGE_DELTAS
from rowsmith.streaming.year_table import create_year_table, fold_changes, read_year_table
from rowsmith.workspace import new_run_dir


def apply_changes(
    spark: SparkSession, table_path: str, feed_path: str, output_path: str, replace: bool = False
) -> DataFrame:
    """Job entry point: merge a change feed into a stored award table.

    Writes the merged table to ``output_path`` as a new version (the input table is
    never overwritten while it is being read; an existing output is an error unless
    ``replace`` is set) and returns it read back. Applying the same feed again to
    the result changes nothing.
    """
    snapshot = read_parquet(spark, table_path, BADGE_AWARDS)
    feed = read_parquet(spark, feed_path, BADGE_DELTAS)
    written = store.write_parquet(
        C.merge_changes(snapshot, feed), output_path, mode="overwrite" if replace else "errorifexists"
    )
    stored = store.read_published(spark, output_path, BADGE_AWARDS)
    store.verify_row_count(written, stored)
    return stored


def badge_delta_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The badge table with the change feed applied, stored and read back."""
    out = new_run_dir(spark, "merged")
    merged = C.merge_changes(badge_awards(spark, tables_dir), badge_deltas(spark, tables_dir))
    written = store.write_parquet(merged, out)
    stored = store.read_published(spark, out, BADGE_AWARDS)
    store.verify_row_count(written, stored)
    return stored


def compacted_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The badge table stored by award year, with the feed folded into the years it touches."""
    out = new_run_dir(spark, "year-table")
    create_year_table(badge_awards(spark, tables_dir), out)
    fold_changes(spark, out, badge_deltas(spark, tables_dir))
    return read_year_table(spark, out)


def delta_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed event labelled by its effect on the state it applies to."""
    return C.classify_changes(badge_awards(spark, tables_dir), badge_deltas(spark, tables_dir))


def delta_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, events, re-sends, upserts, deletes, ids, arrival span."""
    return C.delivery_profile(badge_deltas(spark, tables_dir))


def delta_partition_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award-year partitions the merge touches, with rows removed and added."""
    return C.partition_impact(badge_awards(spark, tables_dir), badge_deltas(spark, tables_dir))


def merged_snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile summary of the merged table.

    The merge runs once and is stored (and verified) first; the summary's three
    aggregates then each read their columns from the stored Parquet instead of
    re-running the merge.
    """
    return profile_summary(badge_delta_merge(spark, tables_dir))


def late_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts arriving more than seven days after their award day ended."""
    return C.late_changes(badge_deltas(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names). Events are
# the distinct feed rows (copies share every column); days are UTC.

_EVENTS = """
events AS (SELECT DISTINCT seq, change, _Id, _UserId, _Name, _Date, _Class, _TagBased FROM badge_deltas),
latest AS (SELECT * FROM events WHERE change IN ('upsert', 'delete')
           QUALIFY row_number() OVER (PARTITION BY _Id ORDER BY seq DESC) = 1),
merged AS (
  SELECT _Id, _UserId, _Name, _Date, _Class, _TagBased FROM badge_awards a
  WHERE a._Id IS NULL OR NOT EXISTS (SELECT 1 FROM latest l WHERE l._Id = a._Id)
  UNION ALL
  SELECT _Id, _UserId, _Name, _Date, _Class, _TagBased FROM latest WHERE change = 'upsert'
)
"""

BADGE_DELTA_MERGE_SQL = "WITH " + _EVENTS + " SELECT * FROM merged"

COMPACTED_MERGE_SQL = "WITH " + _EVENTS + """
SELECT *, CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year FROM merged
"""

MERGED_SNAPSHOT_PROFILE_SQL = "WITH " + _EVENTS + """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT _Name FROM merged)) AS unique_names,
       (SELECT count(*) FROM (SELECT _Id FROM merged GROUP BY _Id HAVING count(*) > 1)) AS duplicate_ids,
       count(*) FILTER (WHERE _Class NOT IN (1, 2, 3)) AS invalid_class,
       count(*) - count(_Date) AS null_dates,
       count(*) - count(_UserId) AS null_user_ids,
       count(*) FILTER (WHERE _UserId < 0) AS negative_user_ids,
       count(*) FILTER (WHERE _Name <> trim(_Name, ' ')) AS padded_names
FROM merged
"""

DELTA_PARTITION_IMPACT_SQL = "WITH " + _EVENTS + """
SELECT badge_year, sum(r) AS rows_removed, sum(a) AS rows_added FROM (
  SELECT CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year, 1 AS r, 0 AS a
  FROM badge_awards WHERE _Id IN (SELECT _Id FROM latest)
  UNION ALL
  SELECT CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER), 0, 1 FROM latest WHERE change = 'upsert'
) GROUP BY badge_year
"""

DELTA_CLASSIFICATION_SQL = "WITH " + _EVENTS + """,
ordered AS (
  SELECT *, last_value(CASE WHEN change IN ('upsert', 'delete') THEN seq END IGNORE NULLS)
           OVER (PARTITION BY _Id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_seq
  FROM events
),
snap AS (
  SELECT _Id, count(*) AS n, min(_UserId) AS u, min(_Name) AS nm, min(_Date) AS d,
         min(_Class) AS c, min(_TagBased) AS t
  FROM badge_awards WHERE _Id IN (SELECT _Id FROM events) GROUP BY _Id
),
state AS (
  SELECT o.seq, o._Id, o.change, o._UserId, o._Name, o._Date, o._Class, o._TagBased,
         CASE WHEN p.seq IS NOT NULL THEN (CASE WHEN p.change = 'upsert' THEN 1 ELSE 0 END)
              ELSE coalesce(s.n, 0) END AS state_n,
         CASE WHEN p.seq IS NOT NULL THEN p._UserId ELSE s.u END AS su,
         CASE WHEN p.seq IS NOT NULL THEN p._Name ELSE s.nm END AS snm,
         CASE WHEN p.seq IS NOT NULL THEN p._Date ELSE s.d END AS sd,
         CASE WHEN p.seq IS NOT NULL THEN p._Class ELSE s.c END AS sc,
         CASE WHEN p.seq IS NOT NULL THEN p._TagBased ELSE s.t END AS st
  FROM ordered o LEFT JOIN events p ON p.seq = o.prev_seq LEFT JOIN snap s ON s._Id = o._Id
)
SELECT seq, _Id, change,
  CASE WHEN change = 'upsert' THEN
         CASE WHEN state_n = 0 THEN 'insert'
              WHEN state_n = 1 AND _UserId IS NOT DISTINCT FROM su AND _Name IS NOT DISTINCT FROM snm
                   AND _Date IS NOT DISTINCT FROM sd AND _Class IS NOT DISTINCT FROM sc
                   AND _TagBased IS NOT DISTINCT FROM st THEN 'unchanged'
              ELSE 'update' END
       WHEN change = 'delete' THEN CASE WHEN state_n > 0 THEN 'delete' ELSE 'delete_missing' END
       ELSE 'ignored' END AS outcome
FROM state
"""

DELTA_BATCH_PROFILE_SQL = """
SELECT delivery_id, count(*) AS n_rows, count(DISTINCT seq) AS n_events,
       count(*) - count(DISTINCT seq) AS n_resent,
       count(DISTINCT seq) FILTER (WHERE change = 'upsert') AS n_upserts,
       count(DISTINCT seq) FILTER (WHERE change = 'delete') AS n_deletes,
       count(DISTINCT _Id) AS n_ids, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM badge_deltas GROUP BY delivery_id
"""

LATE_CHANGE_ROWS_SQL = """
SELECT DISTINCT seq, _Id, _Date, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(_Date)) / 86400000000.0) AS BIGINT) AS delay_days
FROM badge_deltas
WHERE change = 'upsert' AND _Date IS NOT NULL
  AND arrived_at AT TIME ZONE 'UTC' > date_trunc('day', _Date AT TIME ZONE 'UTC') + INTERVAL 8 DAY
"""

DAILY_AWARD_COUNTS_STREAM_SQL = """
SELECT CAST(_Date AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT seq) AS n_events,
       count(DISTINCT _UserId) AS n_users
FROM badge_deltas
WHERE change = 'upsert' AND _Date IS NOT NULL
  AND arrived_at AT TIME ZONE 'UTC' <= date_trunc('day', _Date AT TIME ZONE 'UTC') + INTERVAL 8 DAY
GROUP BY 1
"""
