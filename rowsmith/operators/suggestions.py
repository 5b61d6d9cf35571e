"""Which names a user is likely to take next, learned from what users like it took before.

Users are grouped by how many names they hold. For each group the model ranks all names by the
share of its users that took a name within the training year, among those that lacked it. A
user then gets the best ranked names that it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUGGESTED = 5
LARGEST_GROUP = 8
# A group's own share counts as much as that of all users once this many of its users lacked the name.
PRIOR_USERS = 2000


def holdings(taken: DataFrame, until: Column) -> DataFrame:
    """(user_id, name, group): the names taken before ``until``, each once, with the user's group."""
    held = taken.where(F.col("time") < until).select("user_id", "name").distinct()
    sizes = held.groupBy("user_id").agg(F.least(F.floor(F.log2(F.count(F.lit(1)))), F.lit(LARGEST_GROUP)).cast("int").alias("group"))
    return held.join(sizes, "user_id")


def ranked(names: DataFrame, *order: Column) -> DataFrame:
    """Names numbered from 1 within each group; equal ones go by name. One row per group and name."""
    best_first = Window.partitionBy("group").orderBy(*order, "name")
    return names.withColumn("place", F.row_number().over(best_first))


def popularity(held: DataFrame) -> DataFrame:
    """The plain ranking by number of holders, as one group 0 for everyone."""
    return ranked(held.groupBy("name").agg(F.count(F.lit(1)).alias("holders")).withColumn("group", F.lit(0)), F.desc("holders"))


def fit_ranking(before: DataFrame, after: DataFrame) -> DataFrame:
    """(group, name, place, share) from the holdings at the start and at the end of the training year."""
    users = before.select("user_id", "group").distinct()
    sizes = users.groupBy("group").agg(F.count(F.lit(1)).alias("users"))
    new = after.select("user_id", "name").join(users, "user_id").join(before.select("user_id", "name"), ["user_id", "name"], "left_anti")
    counts = before.groupBy("group", "name").agg(F.count(F.lit(1)).alias("held"), F.lit(0).cast("long").alias("taken")).unionByName(
        new.groupBy("group", "name").agg(F.lit(0).cast("long").alias("held"), F.count(F.lit(1)).alias("taken")))
    # Every group ranks every name, also those that none of its users has taken.
    groups = F.explode(F.sequence(F.lit(0), F.lit(LARGEST_GROUP))).alias("group")
    names = after.groupBy("name").agg(F.count(F.lit(1)).alias("holders")).select("name", "holders", groups)
    figures = names.join(sizes, "group", "left").join(
        counts.groupBy("group", "name").agg(F.sum("held").alias("held"), F.sum("taken").alias("taken")), ["group", "name"], "left"
    ).fillna(0, ["users", "held", "taken"]).withColumn("lacking", F.col("users") - F.col("held"))
    everyone = Window.partitionBy("name")
    # Half of what all users show is the year's count, half what the name's holders of all years let expect.
    yearly = new.agg(F.count(F.lit(1))).scalar() / F.greatest(after.agg(F.count(F.lit(1))).scalar(), F.lit(1))
    overall = (F.sum("taken").over(everyone) + yearly * F.col("holders")) / (
        2 * F.greatest(F.sum("lacking").over(everyone), F.lit(1)))
    share = (F.col("taken") + PRIOR_USERS * overall) / (F.col("lacking") + PRIOR_USERS)
    return ranked(figures.withColumn("share", share), F.desc("share"), F.desc("holders")).select("group", "name", "place", "share")


def suggest(held: DataFrame, ranking: DataFrame) -> DataFrame:
    """(user_id, rank, name): each user's best ranked names that it lacks, at most SUGGESTED.

    If the i-th best name that a user holds has place p, it lacks p - i better ones. So the
    place of the k-th name it lacks is k plus the number of held names with p - i below k.
    """
    own = held.join(ranking.select("group", "name", "place"), ["group", "name"])
    order = Window.partitionBy("user_id").orderBy("place")
    better = own.withColumn("better", F.col("place") - F.row_number().over(order))
    places = better.groupBy("user_id", "group").agg(F.array(*[
        (F.count_if(F.col("better") < k) + k).cast("int") for k in range(1, SUGGESTED + 1)]).alias("places"))
    lacked = places.select("user_id", "group", F.posexplode("places").alias("at", "place"))
    return lacked.join(ranking.select("group", "name", "place"), ["group", "place"]).select(
        "user_id", (F.col("at") + 1).alias("rank"), "name")
