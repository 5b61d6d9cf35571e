"""What people do across all sites on which they have accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = {"n_gold": 1, "n_silver": 2, "n_bronze": 3}


def awards_by_person(users: DataFrame, awards: DataFrame) -> DataFrame:
    """One row per ``_AccountId`` with its sites, first sign-up and awards.

    Both tables have a ``site``; a user id means a person only together with it. Repeated user
    rows count once, repeated awards each time. Awards are counted per account before the
    join, so an account with a third of them is one row there.
    """
    figures = ["n_awards", *CLASSES]
    listed = users.where("_AccountId IS NOT NULL").groupBy(
        F.col("_AccountId").alias("account_id"), "site", F.col("_Id").alias("user_id")).agg(F.min("_CreationDate").alias("joined"))
    held = awards.where("_UserId IS NOT NULL").groupBy("site", F.col("_UserId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_awards"), *[F.count_if(F.col("_Class") == c).alias(n) for n, c in CLASSES.items()])
    by_site = listed.join(held, ["site", "user_id"], "left").groupBy("account_id", "site").agg(
        F.min("joined").alias("joined"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in figures])
    awarded = F.col("n_awards") > 0
    return by_site.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_sites"), F.min("joined").alias("first_joined"), *[F.sum(n).alias(n) for n in figures],
        F.count_if(awarded).alias("n_award_sites"),
        F.min(F.when(awarded, F.struct(-F.col("n_awards"), "site"))).getField("site").alias("main_site"))
