"""Award statistics over badge tables: by time, by badge name and by user.

Distinct counts inside a group (distinct recipients per month or per site) use a
single ``count_distinct``, which Spark plans in two levels: it first shuffles on
(group, value), spreading one hot group across many tasks, and only then on the
group, over one small partial per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.temporal import utc_month_start, utc_year
from rowsmith.functions.text import is_padded, is_placeholder, normalize_name
from rowsmith.operators.quality import invalid_class, negative

GOLD, SILVER, BRONZE = 1, 2, 3


def _rows() -> Column:
    return F.count(F.lit(1))


def yearly_class_distribution(clean: DataFrame) -> DataFrame:
    """Cleaned awards per (badge_year, badge_class), NULL and invalid classes included."""
    return clean.groupBy("badge_year", "badge_class").agg(_rows().alias("n_rows"))


def yearly_quality_profile(raw: DataFrame) -> DataFrame:
    """Per UTC award year: rows and the main defect counts of the profile."""
    return raw.groupBy(utc_year("_Date").alias("badge_year")).agg(
        _rows().alias("n_rows"),
        F.count_if(F.col("_UserId").isNull()).alias("null_user_ids"),
        F.count_if(negative("_UserId")).alias("negative_user_ids"),
        F.count_if(invalid_class("_Class")).alias("invalid_class"),
        F.count_if(F.col("_Name").isNull()).alias("null_names"),
        F.count_if(is_padded("_Name")).alias("padded_names"),
        F.count_if(is_placeholder("_Name")).alias("placeholder_names"),
    )


def monthly_award_counts(raw: DataFrame) -> DataFrame:
    """Per UTC calendar month with awards: awards and distinct recipients."""
    dated = raw.where(F.col("_Date").isNotNull())
    return dated.groupBy(utc_month_start("_Date").alias("month")).agg(
        _rows().alias("n_awards"), F.count_distinct("_UserId").alias("n_users")
    )


def name_year_counts(clean: DataFrame) -> DataFrame:
    """Cleaned awards per (name, badge_year), NULL in either as its own group."""
    return clean.groupBy("name", "badge_year").agg(_rows().alias("n_rows"))


def name_variant_groups(raw: DataFrame) -> DataFrame:
    """Per clean name: the raw spellings that map to it, sorted by code point."""
    named = raw.select(normalize_name("_Name").alias("name"), "_Name").where(F.col("name").isNotNull())
    spellings = named.groupBy("name", "_Name").agg(_rows().alias("__n"))
    return spellings.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("__n").cast("long").alias("n_rows"),
        F.sort_array(F.collect_list("_Name")).alias("variants"),
    )


def first_award_per_name(raw: DataFrame) -> DataFrame:
    """Per clean name: earliest award time, and the id and user of the row holding it.

    Ties on time go to the smallest id, then the smallest user, NULLs last. A
    ``min`` over a struct is a partial aggregate, so the hot badge name is reduced
    map-side like any other.
    """
    named = raw.select(normalize_name("_Name").alias("name"), "_Date", "_Id", "_UserId").where(
        F.col("name").isNotNull() & F.col("_Date").isNotNull()
    )
    order_key = F.struct(
        F.col("_Date").alias("d"),
        F.col("_Id").isNull().alias("id_null"),
        F.col("_Id").alias("id"),
        F.col("_UserId").isNull().alias("user_null"),
        F.col("_UserId").alias("user"),
    )
    first = named.groupBy("name").agg(F.min(order_key).alias("k"), _rows().alias("n_rows"))
    return first.select(
        "name",
        F.col("k.d").alias("first_date"),
        F.col("k.id").alias("first_id"),
        F.col("k.user").alias("first_user_id"),
        "n_rows",
    )


def name_class_conflicts(raw: DataFrame) -> DataFrame:
    """Clean names recorded with at least two distinct non-NULL classes."""
    named = raw.select(normalize_name("_Name").alias("name"), "_Class").where(F.col("name").isNotNull())
    per_class = named.groupBy("name", "_Class").agg(_rows().alias("__n"))
    per_name = per_class.groupBy("name").agg(
        F.sort_array(F.collect_list("_Class")).alias("classes"),
        F.sum("__n").cast("long").alias("n_rows"),
    )
    return per_name.where(F.size("classes") >= 2)


def tag_flag_conflicts(raw: DataFrame) -> DataFrame:
    """Clean names flagged both as tag-based and as not tag-based."""
    named = raw.select(normalize_name("_Name").alias("name"), "_TagBased").where(F.col("name").isNotNull())
    flags = named.groupBy("name").agg(
        F.count_if(F.col("_TagBased") == F.lit(True)).alias("n_true"),
        F.count_if(F.col("_TagBased") == F.lit(False)).alias("n_false"),
        F.count_if(F.col("_TagBased").isNull()).alias("n_null"),
    )
    return flags.where((F.col("n_true") > 0) & (F.col("n_false") > 0))


def user_award_counts(raw: DataFrame) -> DataFrame:
    """Per recipient: awards, awards per valid class, first and last award time."""
    return (
        raw.where(F.col("_UserId").isNotNull())
        .groupBy(F.col("_UserId").alias("user_id"))
        .agg(
            _rows().alias("n_awards"),
            F.count_if(F.col("_Class") == GOLD).alias("n_gold"),
            F.count_if(F.col("_Class") == SILVER).alias("n_silver"),
            F.count_if(F.col("_Class") == BRONZE).alias("n_bronze"),
            F.min("_Date").alias("first_award"),
            F.max("_Date").alias("last_award"),
        )
    )


def awards_per_user(raw: DataFrame, include_negative: bool = True) -> DataFrame:
    """(user_id, n_awards) for every non-NULL recipient."""
    users = raw.where(F.col("_UserId").isNotNull())
    if not include_negative:
        users = users.where(F.col("_UserId") >= 0)
    return users.groupBy(F.col("_UserId").alias("user_id")).agg(_rows().alias("n_awards"))


def top_award_holders(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most awards, system (negative) accounts left out.

    The top-k runs first (``TakeOrderedAndProject``); the rank is numbered over at
    most ``k`` rows.
    """
    top = (
        awards_per_user(raw, include_negative=False)
        .orderBy(F.col("n_awards").desc(), F.col("user_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("n_awards").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "n_awards")


def awards_per_user_histogram(raw: DataFrame) -> DataFrame:
    """How many users hold exactly k awards, for every k that occurs."""
    per_user = awards_per_user(raw)
    return per_user.groupBy("n_awards").agg(_rows().alias("n_users"))


def orphan_award_users(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Recipients missing from the user dump, with their award rows.

    Awards are reduced to one row per user before the anti join, so the join sees
    distinct users on both sides; AQE turns it into a broadcast join at run time
    when the user side measures small, and a sort-merge join otherwise.
    """
    per_user = awards_per_user(raw)
    known = users.select(F.col("_Id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return per_user.join(known, "user_id", "left_anti")


def awards_before_signup(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Award rows dated before their recipient's earliest recorded sign-up.

    Users are first reduced to one row per id (the earliest sign-up over repeated
    rows), so the join sees unique keys on that side; AQE broadcasts it when it
    measures small and otherwise splits the awards side of a hot recipient (the
    system account) across tasks.
    """
    signup = users.where(F.col("_Id").isNotNull()).groupBy(F.col("_Id").alias("_UserId")).agg(
        F.min("_CreationDate").alias("creation_date")
    )
    dated = raw.where(F.col("_UserId").isNotNull() & F.col("_Date").isNotNull())
    joined = dated.join(signup, "_UserId")
    return joined.where(F.col("_Date") < F.col("creation_date")).select(
        "_Id", "_UserId", "_Date", "creation_date"
    )


def awards_by_reputation(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Users, award holders and awards per reputation band (powers of ten).

    Awards are counted per recipient and users reduced to one row per id (their highest
    reputation) before the join, so both sides have unique keys and a hot recipient is
    one row. Recipients missing from the users form the NULL band; users without a
    reputation are in band 0.
    """
    held = raw.groupBy(F.col("_UserId").alias("id")).agg(
        _rows().alias("n_awards"),
        F.count_if(F.col("_Class") == GOLD).alias("n_gold"),
        F.count_if(F.col("_Class") == SILVER).alias("n_silver"),
        F.count_if(F.col("_Class") == BRONZE).alias("n_bronze"),
    )
    reputation = F.max("_Reputation")
    power = F.rpad(F.lit("1"), F.length(reputation.cast("string")), F.lit("0")).cast("bigint")
    bands = users.where(F.col("_Id").isNotNull()).groupBy(F.col("_Id").alias("id")).agg(
        F.when(reputation >= 1, power).otherwise(F.lit(0).cast("bigint")).alias("rep_from")
    )
    counts = ["n_awards", "n_gold", "n_silver", "n_bronze"]
    return held.join(bands, "id", "full").groupBy("rep_from").agg(
        F.count("id").alias("n_users"),
        F.count_if(F.col("id").isNotNull() & F.col("n_awards").isNotNull()).alias("n_holders"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
    )


def site_award_summary(parsed: DataFrame) -> DataFrame:
    """Per dump file (site): awards, recipients, classes, tag awards and time span."""
    return parsed.groupBy("file_name").agg(
        _rows().alias("n_awards"),
        F.count_distinct("_UserId").alias("n_users"),
        F.count_if(F.col("_Class") == GOLD).alias("n_gold"),
        F.count_if(F.col("_Class") == SILVER).alias("n_silver"),
        F.count_if(F.col("_Class") == BRONZE).alias("n_bronze"),
        F.count_if(F.col("_TagBased") == F.lit(True)).alias("n_tag_based"),
        F.min("_Date").alias("first_date"),
        F.max("_Date").alias("last_date"),
    )
