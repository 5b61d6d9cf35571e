"""Analyses across users: badges held together, activity since sign-up, chance of another award."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import normalize_name
from rowsmith.operators import activity_model as M
from rowsmith.operators.affinity import frequent_pairs
from rowsmith.operators.cohorts import cohort_activity, earning_times
from rowsmith.sources.tables import badge_awards, site_users
from rowsmith.workspace import new_run_dir

ACTIVITY_CUT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def badge_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badges that at least one in a hundred users hold together, and how much more often than by chance."""
    named = badge_awards(spark, tables_dir).select("_UserId", normalize_name("_Name").alias("name"))
    return frequent_pairs(named, "_UserId", "name").withColumnsRenamed({"item_a": "name_a", "item_b": "name_b"})


def signup_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sign-up year, how many of its users earn badges in each later year."""
    return cohort_activity(site_users(spark, tables_dir), badge_awards(spark, tables_dir))


def badge_earning_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per badge, how long after sign-up users first earn it, and who earns it within a year."""
    named = badge_awards(spark, tables_dir).select("_UserId", "_Date", normalize_name("_Name").alias("name"))
    return earning_times(site_users(spark, tables_dir), named)


def run_activity_model(awards: DataFrame, output_path: str, cut: datetime = ACTIVITY_CUT) -> DataFrame:
    """Train on the year before ``cut``, score every user known by then, and report the quality.

    Under ``output_path``, ``model`` holds the fitted model for :func:`score_with_stored_model`,
    ``scores`` the stored result, ``quality`` and ``calibration`` its comparison with the year
    from the cut on. Awards from the cut on have no bearing on the scores.
    """
    spark = awards.sparkSession
    path = new_run_dir(spark, "user-history")
    M.user_history(awards, {"before": M.years_from(cut, -1), "now": cut}).write.parquet(path)
    history = spark.read.parquet(path)
    M.fit_activity(M.with_features(history, "before")).write().save(f"{output_path}/model")
    M.score_activity(PipelineModel.load(f"{output_path}/model"), M.with_features(history, "now")).select(
        "user_id", "score", "was_active", "n").write.parquet(f"{output_path}/scores")
    scored = spark.read.parquet(f"{output_path}/scores")
    M.quality_report(scored).write.parquet(f"{output_path}/quality")
    M.calibration(scored).write.parquet(f"{output_path}/calibration")
    return scored.select("user_id", "score", "was_active")


def score_with_stored_model(awards: DataFrame, model_path: str, cut: datetime) -> DataFrame:
    """(user_id, score): the chance of an award in the year from ``cut`` on, by a stored model."""
    history = M.user_history(awards, {"now": cut})
    return M.score_activity(PipelineModel.load(model_path), M.with_features(history, "now")).select("user_id", "score")


def award_activity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of another award within a year for every user, checked on a year kept back."""
    return run_activity_model(badge_awards(spark, tables_dir), new_run_dir(spark, "activity-model"))


# Reference SQL (DuckDB). Years are UTC.

SIGNUP_COHORT_ACTIVITY_SQL = """
WITH users AS (
  SELECT _Id, min(_CreationDate) AS signup FROM site_users WHERE _Id IS NOT NULL GROUP BY _Id
), sizes AS (
  SELECT year(signup AT TIME ZONE 'UTC') AS cohort, count(*) AS n FROM users GROUP BY 1
), active AS (
  SELECT year(signup AT TIME ZONE 'UTC') AS cohort, year(_Date AT TIME ZONE 'UTC') AS award_year,
         count(DISTINCT _Id) AS n
  FROM users JOIN (SELECT _UserId, _Date FROM badge_awards) ON _UserId = _Id AND _Date >= signup
  GROUP BY ALL
)
SELECT CAST(cohort AS INTEGER) AS cohort_year, CAST(award_year - cohort AS INTEGER) AS years_since,
       sizes.n AS cohort_users, active.n AS active_users, active.n / sizes.n AS active_share
FROM active JOIN sizes USING (cohort)
"""
