"""Predicting which users will earn another award within a year.

The model learns from the past alone: what users had done a year before the cut, and whether
they were active in the year up to it. It is then applied to what they have done up to the
cut. Counts and times are put on a coarse logarithmic scale, so users fall into a limited
number of cells. Training needs one weighted row per cell, however many users there are.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["awards", "awards_squared", "recent", "quiet", "age"]
MICROS_PER_DAY = 86_400_000_000


def years_from(moment: datetime, years: int) -> datetime:
    return (pd.Timestamp(moment) + pd.DateOffset(years=years)).to_pydatetime()


def log_scale(value: Column, steps: int) -> Column:
    """ln(1 + value), rounded to a multiple of 1 / steps."""
    return F.round(F.log1p(value) * steps) / steps


def user_history(awards: DataFrame, cuts: dict[str, datetime]) -> DataFrame:
    """Per user and named cut, a struct of what it did before the cut, and whether it was active
    in the year from the cut on. One pass over the awards serves all cuts.
    """
    def days(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY

    figures = []
    for name, cut in cuts.items():
        at = F.lit(cut)
        earlier = F.col("_Date") < at
        figures.append(F.struct(
            F.count_if(earlier).alias("n"),
            F.count_if(earlier & (F.col("_Date") >= F.lit(years_from(cut, -1)))).alias("n_recent"),
            days(F.max(F.when(earlier, F.col("_Date"))), at).alias("quiet_days"),
            days(F.min(F.when(earlier, F.col("_Date"))), at).alias("age_days"),
            (F.count_if(~earlier & (F.col("_Date") < F.lit(years_from(cut, 1)))) > 0).alias("was_active"),
        ).alias(name))
    known = awards.where("_UserId IS NOT NULL AND _Date IS NOT NULL")
    return known.groupBy(F.col("_UserId").alias("user_id")).agg(*figures)


def with_features(history: DataFrame, cut: str) -> DataFrame:
    """(user_id, n, was_active, features...) of the users with an award before the named cut."""
    seen = history.select("user_id", f"{cut}.*").where("n > 0")
    awards = log_scale(F.col("n"), 16)
    return seen.select(
        "user_id", "n", "was_active", awards.alias("awards"), (awards * awards).alias("awards_squared"),
        log_scale(F.col("n_recent"), 4).alias("recent"), log_scale(F.col("quiet_days"), 2).alias("quiet"),
        log_scale(F.col("age_days"), 2).alias("age"))


def fit_activity(examples: DataFrame) -> PipelineModel:
    """Logistic regression on the cells of ``examples`` (was_active and the features).

    One active and one inactive user without any history are added, so the model also
    exists for tables in which only one outcome, or no user at all, occurs.
    """
    cells = examples.groupBy(*FEATURES, F.col("was_active").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("users"))
    prior = examples.sparkSession.range(2).select(
        *[F.lit(0.0).alias(c) for c in FEATURES], F.col("id").cast("double").alias("label"), F.lit(1.0).alias("users"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="users", regParam=1e-4),
    ]).fit(cells.unionByName(prior))


def score_activity(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``users`` (from :func:`with_features`) with ``score``, the predicted chance of an award."""
    return model.transform(users).withColumn("score", vector_to_array("probability")[1])


def ranking_quality(scored: DataFrame, score: str) -> Column:
    """Chance that an active user ranks above an inactive one, ties counting half; NULL
    without both. Users are counted by score first, so the ordered window stays small."""
    counts = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if("was_active").alias("on"), F.count_if(~F.col("was_active")).alias("off"))
    below = F.sum("off").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)) - F.col("off") / 2
    wins = counts.select("on", "off", (F.col("on") * below).alias("wins"))
    return wins.agg(F.try_divide(F.sum("wins"), F.sum("on").cast("double") * F.sum("off"))).scalar()


def quality_report(scored: DataFrame) -> DataFrame:
    """One row: users, share of active ones, mean score, and how well the score ranks users
    compared with their number of awards."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.col("was_active").cast("double")).alias("active_share"),
        F.avg("score").alias("mean_score"),
    ).select("*", ranking_quality(scored, "score").alias("ranking"), ranking_quality(scored, "n").alias("ranking_by_awards"))


def calibration(scored: DataFrame) -> DataFrame:
    """Per tenth of the score scale: users, their mean score and the share that was active."""
    tenth = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return scored.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("score").alias("mean_score"),
        F.avg(F.col("was_active").cast("double")).alias("active_share"))
