"""Badges that each user is likely to earn next, checked on a year kept back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import is_placeholder, normalize_name
from rowsmith.operators import suggestions as S
from rowsmith.operators.activity_model import years_from
from rowsmith.sources.tables import badge_awards
from rowsmith.workspace import new_run_dir

CUT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def named_awards(awards: DataFrame) -> DataFrame:
    """(user_id, name, time) of the awards that tell all three."""
    known = awards.dropna(subset=["_UserId", "_Name", "_Date"]).where(~is_placeholder("_Name"))
    return known.select(F.col("_UserId").alias("user_id"), normalize_name("_Name").alias("name"), F.col("_Date").alias("time"))


def run_suggestions(awards: DataFrame, output_path: str, cut: datetime = CUT) -> DataFrame:
    """Learn from the year before ``cut``, suggest badges to all users, and check them on the year after.

    Under ``output_path``, ``model`` holds the ranking for :func:`suggest_with_stored_model`,
    ``suggestions`` the result, and ``quality`` how many suggestions were earned, beside the
    number had every user got the badges with most holders.
    """
    spark, path = awards.sparkSession, new_run_dir(awards.sparkSession, "holdings")
    taken = named_awards(awards)
    for name, until in (("before", years_from(cut, -1)), ("now", cut)):
        S.holdings(taken, F.lit(until)).write.parquet(f"{path}/{name}")
    before, now = (spark.read.parquet(f"{path}/{name}") for name in ("before", "now"))
    S.fit_ranking(before, now).write.parquet(f"{output_path}/model")
    earned = taken.where((F.col("time") >= F.lit(cut)) & (F.col("time") < F.lit(years_from(cut, 1)))).select(
        "user_id", "name", F.lit(True).alias("was_earned")).distinct()

    def checked(suggested: DataFrame) -> DataFrame:
        return suggested.join(earned, ["user_id", "name"], "left").select(
            "user_id", "rank", "name", F.coalesce("was_earned", F.lit(False)).alias("was_earned"))

    checked(S.suggest(now, spark.read.parquet(f"{output_path}/model"))).write.parquet(f"{output_path}/suggestions")
    stored = spark.read.parquet(f"{output_path}/suggestions")
    plain = checked(S.suggest(now.withColumn("group", F.lit(0)), S.popularity(now)))
    stored.agg(F.count_if("was_earned").alias("earned"), F.count(F.lit(1)).alias("suggested")).withColumn(
        "earned_by_popularity", plain.agg(F.count_if("was_earned")).scalar()).write.parquet(f"{output_path}/quality")
    return stored


def suggest_with_stored_model(awards: DataFrame, model_path: str, cut: datetime) -> DataFrame:
    """(user_id, rank, name) for the users of a later dump, by a stored ranking."""
    held = S.holdings(named_awards(awards), F.lit(cut))
    return S.suggest(held, awards.sparkSession.read.parquet(model_path))


def badge_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five badges each user is likeliest to earn next, and whether it earned them within a year."""
    return run_suggestions(badge_awards(spark, tables_dir), new_run_dir(spark, "suggestions"))
