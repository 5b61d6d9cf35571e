"""Named reports over the raw badge table, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the dump's tables as ``<name>.parquet``; every
report reads them with declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import is_blank, is_padded, is_placeholder, normalize_name
from rowsmith.functions.temporal import utc_year
from rowsmith.operators import awards as A
from rowsmith.operators import duplicates as D
from rowsmith.operators import profile as P
from rowsmith.operators import sketches as S
from rowsmith.operators import types as T
from rowsmith.operators.clean import clean_table, standardize
from rowsmith.operators.clean import lenient_standardize as lenient_standardize_op
from rowsmith.operators.quality import invalid_class, negative, required_null_counts as _required
from rowsmith.operators.quality import rows_failing
from rowsmith.sources.tables import badge_attr_strings, badge_awards, site_users
from rowsmith.specs import BADGE_COLUMNS, BADGE_EXPECTED_TYPES


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw badge table, repeated rows and rows with NULLs included."""
    return P.row_count(badge_awards(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per badge column as one wide row; empty and placeholder text are not NULL."""
    return P.null_counts(badge_awards(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per badge column: NULL count and its share of all rows in percent."""
    return P.null_percentages(badge_awards(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award ids held by more than one row (NULL as one id), with their row counts."""
    return P.duplicate_keys(badge_awards(spark, tables_dir), "_Id")


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many award ids repeat, NULL counting as one id."""
    return P.duplicate_key_count(badge_awards(spark, tables_dir), "_Id")


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class value, invalid and NULL classes included, ascending with NULL first."""
    return P.sorted_value_counts(badge_awards(spark, tables_dir), "_Class")


def flag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per tag-based flag value, NULL included."""
    return P.value_counts(badge_awards(spark, tables_dir), "_TagBased")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct tag-based flag values present, to spot unexpected ones."""
    return P.distinct_values(badge_awards(spark, tables_dir), "_TagBased")


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw badge names compared exactly, NULL counting as one."""
    return P.distinct_count(badge_awards(spark, tables_dir), "_Name")


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest award time, ignoring NULL."""
    return P.value_range(badge_awards(spark, tables_dir), "_Date", "min_date", "max_date")


def user_id_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest recipient id, negative system ids included."""
    return P.value_range(badge_awards(spark, tables_dir), "_UserId", "min_user_id", "max_user_id")


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent raw names; ties at the cut go to the smaller name."""
    return P.top_values(badge_awards(spark, tables_dir), "_Name", 20)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten raw rows in a repeatable order: id, then every other column, NULLs last."""
    return P.preview(badge_awards(spark, tables_dir), BADGE_COLUMNS, 10)


def required_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing a date, a user or a name."""
    return _required(
        badge_awards(spark, tables_dir),
        {"_Date": "null_dates", "_UserId": "null_user_ids", "_Name": "null_names"},
    )


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, class) of every row whose class is not NULL and not gold, silver or bronze."""
    return rows_failing(badge_awards(spark, tables_dir), invalid_class("_Class"), ["_Id", "_Class"])


def negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, user, name) of every award given to a negative user id."""
    return rows_failing(badge_awards(spark, tables_dir), negative("_UserId"), ["_Id", "_UserId", "_Name"])


def blank_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names empty once outer U+0020 spaces are removed (NULL is not blank)."""
    return P.count_where(badge_awards(spark, tables_dir), is_blank("_Name"))


def padded_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with leading or trailing U+0020 spaces."""
    return P.count_where(badge_awards(spark, tables_dir), is_padded("_Name"))


def placeholder_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that are text stand-ins for a missing value (nan, null, n/a, ...)."""
    return P.count_where(badge_awards(spark, tables_dir), is_placeholder("_Name"))


def placeholder_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows whose name is a placeholder; the cleaner keeps them."""
    return rows_failing(badge_awards(spark, tables_dir), is_placeholder("_Name"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name) with names trimmed of U+0020 spaces and lower-cased."""
    raw = badge_awards(spark, tables_dir)
    return raw.select(F.col("_Id").alias("id"), normalize_name("_Name").alias("name"))


def derive_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, date, badge_year) with the UTC calendar year of each award."""
    raw = badge_awards(spark, tables_dir)
    return raw.select(
        F.col("_Id").alias("id"), F.col("_Date").alias("date"), utc_year("_Date").alias("badge_year")
    )


def standardize_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns renamed to clean names, class narrowed to int (failing on overflow)."""
    return standardize(badge_awards(spark, tables_dir))


def clean_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned badge table, before publishing."""
    return clean_table(badge_awards(spark, tables_dir))


def year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned awards per UTC award year, ascending with NULL first."""
    return P.sorted_value_counts(clean_badges(spark, tables_dir), "badge_year")


def yearly_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned awards per (year, class)."""
    return A.yearly_class_distribution(clean_badges(spark, tables_dir))


def yearly_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC award year: rows and the profile's defect counts."""
    return A.yearly_quality_profile(badge_awards(spark, tables_dir))


def monthly_award_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month with awards: awards and distinct recipients."""
    return A.monthly_award_counts(badge_awards(spark, tables_dir))


def badge_name_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned awards per (clean name, year)."""
    return A.name_year_counts(clean_badges(spark, tables_dir))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean name: the raw spellings that merge into it."""
    return A.name_variant_groups(badge_awards(spark, tables_dir))


def first_award_per_badge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean name: first award time and the id and user holding it."""
    return A.first_award_per_name(badge_awards(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows occurring more than once with every column equal, with their copies."""
    return D.exact_duplicate_rows(badge_awards(spark, tables_dir))


def duplicate_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids shared by rows that differ, with rows and distinct versions."""
    raw = badge_awards(spark, tables_dir).where(F.col("_Id").isNotNull())
    return D.key_versions(raw, "_Id", only_conflicts=True)


def distinct_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row once; rows that merely share an id stay."""
    return D.distinct_rows(badge_awards(spark, tables_dir))


def name_class_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean names recorded with more than one class."""
    return A.name_class_conflicts(badge_awards(spark, tables_dir))


def tag_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean names flagged both tag-based and not."""
    return A.tag_flag_conflicts(badge_awards(spark, tables_dir))


def user_award_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipient: awards, awards per valid class, first and last award."""
    return A.user_award_counts(badge_awards(spark, tables_dir))


def top_award_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred users with most awards, system accounts left out, ranked."""
    return A.top_award_holders(badge_awards(spark, tables_dir), 100)


def awards_per_user_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users hold exactly k awards, for every k."""
    return A.awards_per_user_histogram(badge_awards(spark, tables_dir))


def orphan_award_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients missing from the user dump, with their award rows."""
    return A.orphan_award_users(badge_awards(spark, tables_dir), site_users(spark, tables_dir))


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL names (HLL sketch, one pass, exact when few)."""
    return S.approx_distinct(badge_awards(spark, tables_dir), "_Name", "n_distinct_est")


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL recipients (HLL sketch, one pass, exact when few)."""
    return S.approx_distinct(badge_awards(spark, tables_dir), "_UserId", "n_users_est")


DATE_QUANTILES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
AWARDS_PER_USER_QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]


def approx_date_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of award time; exact minimum and maximum."""
    return S.approx_quantiles(badge_awards(spark, tables_dir), "_Date", DATE_QUANTILES, "date_q")


def approx_awards_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of awards per user; exact maximum."""
    per_user = A.awards_per_user(badge_awards(spark, tables_dir))
    return S.approx_quantiles(per_user, "n_awards", AWARDS_PER_USER_QUANTILES, "awards_q")


def approx_top_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names holding at least 1% of all awards, with their counts."""
    return S.heavy_hitters(badge_awards(spark, tables_dir), "_Name", 0.01, "n_rows_est")


def row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning, and the difference (the cleaner drops none)."""
    raw = badge_awards(spark, tables_dir)
    rows_out = P.row_count(clean_table(raw), "n").scalar()
    return P.row_count(raw, "rows_in").select(
        "rows_in",
        rows_out.alias("rows_out"),
        (F.col("rows_in") - rows_out).alias("rows_removed"),
    )


def lenient_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String attributes typed leniently: values that do not fit become NULL."""
    return lenient_standardize_op(badge_attr_strings(spark, tables_dir))


def type_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute: non-NULL text values and how many cannot take the expected type."""
    return T.type_conformance(badge_attr_strings(spark, tables_dir), BADGE_EXPECTED_TYPES)


def nonconforming_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct text value that cannot take its column's type, with its rows."""
    return T.nonconforming_values(badge_attr_strings(spark, tables_dir), BADGE_EXPECTED_TYPES)


def awards_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award rows dated before their recipient's earliest recorded sign-up."""
    return A.awards_before_signup(badge_awards(spark, tables_dir), site_users(spark, tables_dir))


def users_award_join_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, award holders and awards per reputation band."""
    return A.awards_by_reputation(badge_awards(spark, tables_dir), site_users(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the reports above return. Years and months are taken in UTC; trims remove U+0020
# only. Reports that lower-case non-ASCII text have none: DuckDB's case mapping of
# final sigma and dotted capital I differs from Spark's full Unicode rules.

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM badge_awards"

NULL_COUNTS_SQL = """
SELECT count(*) - count(_Id) AS _Id, count(*) - count(_UserId) AS _UserId,
       count(*) - count(_Name) AS _Name, count(*) - count(_Date) AS _Date,
       count(*) - count(_Class) AS _Class, count(*) - count(_TagBased) AS _TagBased
FROM badge_awards
"""

NULL_PERCENTAGES_SQL = """
SELECT column_name, n_null,
       CASE WHEN total = 0 THEN 0.0 ELSE n_null / total * 100 END AS null_pct
FROM (
  SELECT count(*) AS total,
         count(*) - count(_Id) AS _Id, count(*) - count(_UserId) AS _UserId,
         count(*) - count(_Name) AS _Name, count(*) - count(_Date) AS _Date,
         count(*) - count(_Class) AS _Class, count(*) - count(_TagBased) AS _TagBased
  FROM badge_awards
) UNPIVOT (n_null FOR column_name IN (_Id, _UserId, _Name, _Date, _Class, _TagBased))
"""

DUPLICATE_KEYS_SQL = """
SELECT _Id, count(*) AS n_rows FROM badge_awards GROUP BY _Id HAVING count(*) > 1
"""

DUPLICATE_KEY_COUNT_SQL = """
SELECT count(*) AS duplicate_ids
FROM (SELECT _Id FROM badge_awards GROUP BY _Id HAVING count(*) > 1)
"""

CLASS_DISTRIBUTION_SQL = """
SELECT _Class, count(*) AS n_rows FROM badge_awards GROUP BY _Class ORDER BY _Class NULLS FIRST
"""

FLAG_DISTRIBUTION_SQL = "SELECT _TagBased, count(*) AS n_rows FROM badge_awards GROUP BY _TagBased"

DISTINCT_VALUES_SQL = "SELECT DISTINCT _TagBased FROM badge_awards"

DISTINCT_COUNT_SQL = "SELECT count(*) AS n_distinct FROM (SELECT DISTINCT _Name FROM badge_awards)"

DATE_RANGE_SQL = "SELECT min(_Date) AS min_date, max(_Date) AS max_date FROM badge_awards"

USER_ID_RANGE_SQL = "SELECT min(_UserId) AS min_user_id, max(_UserId) AS max_user_id FROM badge_awards"

YEAR_DISTRIBUTION_SQL = """
SELECT CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year, count(*) AS n_rows
FROM badge_awards GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_VALUES_SQL = """
SELECT _Name, count(*) AS n_rows FROM badge_awards GROUP BY _Name
ORDER BY n_rows DESC, _Name ASC NULLS FIRST LIMIT 20
"""

PREVIEW_SQL = """
SELECT * FROM badge_awards
ORDER BY _Id NULLS LAST, _UserId NULLS LAST, _Name NULLS LAST, _Date NULLS LAST,
         _Class NULLS LAST, _TagBased NULLS LAST
LIMIT 10
"""

YEARLY_CLASS_DISTRIBUTION_SQL = """
SELECT CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year,
       CAST(_Class AS INTEGER) AS badge_class, count(*) AS n_rows
FROM badge_awards GROUP BY 1, 2
"""

YEARLY_QUALITY_PROFILE_SQL = """
SELECT CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year,
       count(*) AS n_rows,
       count(*) FILTER (WHERE _UserId IS NULL) AS null_user_ids,
       count(*) FILTER (WHERE _UserId < 0) AS negative_user_ids,
       count(*) FILTER (WHERE _Class NOT IN (1, 2, 3)) AS invalid_class,
       count(*) FILTER (WHERE _Name IS NULL) AS null_names,
       count(*) FILTER (WHERE _Name <> trim(_Name, ' ')) AS padded_names,
       count(*) FILTER (WHERE lower(trim(_Name, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', ''))
         AS placeholder_names
FROM badge_awards GROUP BY 1
"""

MONTHLY_AWARD_COUNTS_SQL = """
SELECT CAST(date_trunc('month', _Date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_awards, count(DISTINCT _UserId) AS n_users
FROM badge_awards WHERE _Date IS NOT NULL GROUP BY 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT _Id, _UserId, _Name, _Date, _Class, _TagBased, count(*) AS n_copies
FROM badge_awards GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_ID_CONFLICTS_SQL = """
SELECT _Id, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT _Id, _UserId, _Name, _Date, _Class, _TagBased, count(*) AS n
      FROM badge_awards WHERE _Id IS NOT NULL GROUP BY ALL)
GROUP BY _Id HAVING count(*) >= 2
"""

DISTINCT_AWARDS_SQL = "SELECT DISTINCT * FROM badge_awards"

USER_AWARD_COUNTS_SQL = """
SELECT _UserId AS user_id, count(*) AS n_awards,
       count(*) FILTER (WHERE _Class = 1) AS n_gold,
       count(*) FILTER (WHERE _Class = 2) AS n_silver,
       count(*) FILTER (WHERE _Class = 3) AS n_bronze,
       min(_Date) AS first_award, max(_Date) AS last_award
FROM badge_awards WHERE _UserId IS NOT NULL GROUP BY _UserId
"""

TOP_AWARD_HOLDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_awards DESC, user_id) AS INTEGER) AS rank, user_id, n_awards
FROM (SELECT _UserId AS user_id, count(*) AS n_awards FROM badge_awards
      WHERE _UserId >= 0 GROUP BY _UserId)
ORDER BY n_awards DESC, user_id LIMIT 100
"""

AWARDS_PER_USER_HISTOGRAM_SQL = """
SELECT n_awards, count(*) AS n_users
FROM (SELECT _UserId, count(*) AS n_awards FROM badge_awards WHERE _UserId IS NOT NULL GROUP BY _UserId)
GROUP BY n_awards
"""

ORPHAN_AWARD_USERS_SQL = """
SELECT _UserId AS user_id, count(*) AS n_awards FROM badge_awards a
WHERE _UserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_users u WHERE u._Id = a._UserId)
GROUP BY _UserId
"""

REQUIRED_NULL_COUNTS_SQL = """
SELECT count(*) - count(_Date) AS null_dates, count(*) - count(_UserId) AS null_user_ids,
       count(*) - count(_Name) AS null_names
FROM badge_awards
"""

DOMAIN_VIOLATIONS_SQL = "SELECT _Id, _Class FROM badge_awards WHERE _Class NOT IN (1, 2, 3)"

NEGATIVE_VALUES_SQL = "SELECT _Id, _UserId, _Name FROM badge_awards WHERE _UserId < 0"

BLANK_STRINGS_SQL = "SELECT count(*) AS n_rows FROM badge_awards WHERE trim(_Name, ' ') = ''"

PADDED_STRINGS_SQL = "SELECT count(*) AS n_rows FROM badge_awards WHERE _Name <> trim(_Name, ' ')"

PLACEHOLDER_COUNT_SQL = """
SELECT count(*) AS n_rows FROM badge_awards
WHERE lower(trim(_Name, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', '')
"""

PLACEHOLDER_ROWS_SQL = """
SELECT * FROM badge_awards
WHERE lower(trim(_Name, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', '')
"""

DERIVE_YEAR_SQL = """
SELECT _Id AS id, _Date AS date, CAST(year(_Date AT TIME ZONE 'UTC') AS INTEGER) AS badge_year
FROM badge_awards
"""

STANDARDIZE_SCHEMA_SQL = """
SELECT _Id AS id, _UserId AS user_id, _Name AS name, _Date AS date,
       CAST(_Class AS INTEGER) AS badge_class, _TagBased AS tag_based
FROM badge_awards
"""

ROW_RECONCILIATION_SQL = """
SELECT count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS rows_removed FROM badge_awards
"""

AWARDS_BEFORE_SIGNUP_SQL = """
SELECT a._Id, a._UserId, a._Date, u.creation_date
FROM badge_awards a
JOIN (SELECT _Id, min(_CreationDate) AS creation_date FROM site_users WHERE _Id IS NOT NULL GROUP BY _Id) u
  ON u._Id = a._UserId
WHERE a._Date < u.creation_date
"""

USERS_AWARD_JOIN_PROFILE_SQL = """
WITH users AS (
  SELECT _Id, max(_Reputation) AS rep FROM site_users WHERE _Id IS NOT NULL GROUP BY _Id
), bands AS (
  SELECT _Id, CASE WHEN rep >= 1
    THEN (SELECT max(CAST(10 ** i AS BIGINT)) FILTER (WHERE CAST(10 ** i AS BIGINT) <= rep) FROM range(0, 19) AS powers(i))
    ELSE 0 END AS rep_from
  FROM users
), joined AS (
  SELECT coalesce(u._Id, a._UserId) AS id, u.rep_from, a.n, a._Class, a._UserId
  FROM bands u FULL JOIN (SELECT 1 AS n, _UserId, _Class FROM badge_awards) a ON a._UserId = u._Id
)
SELECT rep_from, count(DISTINCT id) AS n_users, count(DISTINCT _UserId) AS n_holders,
       count(n) AS n_awards, count(*) FILTER (WHERE _Class = 1) AS n_gold,
       count(*) FILTER (WHERE _Class = 2) AS n_silver, count(*) FILTER (WHERE _Class = 3) AS n_bronze
FROM joined GROUP BY rep_from
"""
