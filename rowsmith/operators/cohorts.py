"""How users behave after signing up, by the time since then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.temporal import utc_day_number, utc_year, whole_days_between

DAYS_OF_YEAR = 365


def signups(users: DataFrame) -> DataFrame:
    """(user_id, signup): each listed user once, with its earliest sign-up time."""
    known = users.where("_Id IS NOT NULL AND _CreationDate IS NOT NULL")
    return known.groupBy(F.col("_Id").alias("user_id")).agg(F.min("_CreationDate").alias("signup"))


def cohort_activity(users: DataFrame, awards: DataFrame) -> DataFrame:
    """(cohort_year, years_since, cohort_users, active_users, active_share).

    A user is active in a UTC year if one of its awards dates from that year and not from
    before its sign-up. The latest award of a year decides that, so each user sends one row
    per year to the join, however many awards it has.
    """
    joined = signups(users)
    sizes = joined.groupBy(utc_year("signup").alias("cohort_year")).agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        awards.where("_UserId IS NOT NULL AND _Date IS NOT NULL")
        .groupBy(F.col("_UserId").alias("user_id"), utc_year("_Date").alias("year"))
        .agg(F.max("_Date").alias("latest"))
        .join(joined, "user_id").where("latest >= signup")
        .groupBy(utc_year("signup").alias("cohort_year"), (F.col("year") - utc_year("signup")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_year").select(
        "cohort_year", "years_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("active_share"))


def earning_times(users: DataFrame, awards: DataFrame, badge: str = "name") -> DataFrame:
    """(name, n_earners, median_wait, n_observed, year_share) per badge that listed users earned.

    A user earns a badge with its earliest award not from before its sign-up; the wait is in full
    days. ``year_share`` covers only the ``n_observed`` users that signed up a year or more before
    the latest award. ``awards`` has ``_UserId``, ``_Date`` and the column ``badge``.

    Awards shrink to one row per user, badge and UTC day before the join, so an account with a
    third of all awards stays small. On the day of the sign-up the latest award tells whether
    one followed it, with a wait of 0.
    """
    joined = signups(users).withColumn(
        "observed", whole_days_between("signup", awards.agg(F.max("_Date")).scalar()) >= DAYS_OF_YEAR)
    waits = (
        awards.where(F.col("_UserId").isNotNull() & F.col("_Date").isNotNull() & F.col(badge).isNotNull())
        .groupBy(F.col("_UserId").alias("user_id"), F.col(badge).alias("name"), utc_day_number("_Date").alias("day"))
        .agg(F.min("_Date").alias("first"), F.max("_Date").alias("last"))
        .join(joined, "user_id").where("last >= signup")
        .groupBy("name", "user_id", "observed")
        .agg(F.min(whole_days_between("signup", F.greatest("first", "signup"))).alias("wait"))
    )
    n_observed = joined.agg(F.count_if("observed")).scalar()
    return waits.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_earners"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").cast("long").alias("median_wait"),
        n_observed.alias("n_observed"),
        F.try_divide(F.count_if(F.col("observed") & (F.col("wait") < DAYS_OF_YEAR)), n_observed).alias("year_share"))
