"""Publishing whole site dumps: awards and users together, with a report per site.

A site is the folder that holds its Badges.xml and Users.xml. Everything that one run makes
lies under one folder, which takes its place by a single rename once both tables have been
read back and counted. So readers see both tables of one dump, never a mixture.

    awards, users                  published rows, Snappy Parquet by award and sign-up year
    corrupt_awards, corrupt_users  quarantined lines with file and line number
    placeholders                   stored rows whose name stands for a missing value
    sites                          the report
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import is_placeholder, strip_control
from rowsmith.operators.accounts import awards_by_person
from rowsmith.operators.clean import clean_table
from rowsmith.plans.dump_jobs import classify_dump, parse_once, read_dump
from rowsmith.sources import parquet_store as store
from rowsmith.sources.replace import beside, drop_own, replace_folder
from rowsmith.sources.tables import read_table
from rowsmith.specs import BADGES_SPEC, USERS_SPEC, ColumnSpec, TableSpec, clean_schema
from rowsmith.workspace import new_run_dir

FIGURES = ["n_awards", "n_users", "corrupt_award_lines", "corrupt_user_lines",
           "placeholder_badge_names", "placeholder_user_names", "unlisted_recipients"]


def site_of(file_name: str) -> Column:
    """The folder part of a dump file's name; empty without one."""
    return F.regexp_extract(file_name, r"(?s)^(.*)/[^/]*$", 1)


def with_site(spec: TableSpec) -> TableSpec:
    return replace(spec, columns=(ColumnSpec("site", "site", "string"), *spec.columns))


def store_table(lines: DataFrame, spec: TableSpec, folder: str, name: str) -> DataFrame:
    """Parse, quarantine, clean and store one table's dump lines; the stored rows, counted."""
    spark = lines.sparkSession
    types = {c.source: c.dtype for c in spec.columns}
    parsed = parse_once(classify_dump(lines, types, spec.name))
    store.write_parquet(parsed.where("kind = 'corrupt'").select("file_name", "line_no", "line"), f"{folder}/corrupt_{name}")
    spec = with_site(spec)
    rows = parsed.where("kind = 'element'").withColumn("site", site_of("file_name"))
    written = store.write_parquet(clean_table(rows, spec), f"{folder}/{name}", [spec.partition_column])
    stored = store.read_published(spark, f"{folder}/{name}", clean_schema(spec))
    store.verify_row_count(written, stored)
    return stored


def unlisted_recipients(awards: DataFrame, users: DataFrame) -> DataFrame:
    """(site, unlisted_recipients): awards whose user is not among the same site's users.

    Awards are counted per user first, so the account that holds a third of them is one row.
    """
    held = awards.where("user_id IS NOT NULL").groupBy("site", "user_id").agg(F.count(F.lit(1)).alias("n"))
    listed = users.select("site", F.col("id").alias("user_id")).distinct()
    return held.join(listed, ["site", "user_id"], "left_anti").groupBy("site").agg(F.sum("n").alias("unlisted_recipients"))


def site_report(awards: DataFrame, users: DataFrame, folder: str, sites: DataFrame) -> DataFrame:
    """One row per site of ``sites`` with the FIGURES, 0 where there is nothing to count."""
    spark = awards.sparkSession

    def corrupt(name: str, figure: str) -> DataFrame:
        lines = spark.read.schema("file_name string").parquet(f"{folder}/corrupt_{name}")
        return lines.groupBy(site_of("file_name").alias("site")).agg(F.count(F.lit(1)).alias(figure))

    def rows(table: DataFrame, figure: str, name: str, stand_ins: str) -> DataFrame:
        return table.groupBy("site").agg(
            F.count(F.lit(1)).alias(figure), F.count_if(is_placeholder(strip_control(F.col(name)))).alias(stand_ins))

    parts = [
        sites, rows(awards, "n_awards", "name", "placeholder_badge_names"),
        rows(users, "n_users", "display_name", "placeholder_user_names"),
        corrupt("awards", "corrupt_award_lines"), corrupt("users", "corrupt_user_lines"),
        unlisted_recipients(awards, users),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("site").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FIGURES])


def publish_site_dumps(award_lines: DataFrame, user_lines: DataFrame, output_path: str) -> DataFrame:
    """Publish both tables of all sites at ``output_path`` and return the report per site.

    Of each input, only the lines of files named like the table's dump file are read. Values
    are typed as written; nothing is deduplicated. If anything fails, what was published
    before stays in place.
    """
    spark = award_lines.sparkSession
    own = [lines.where(F.substring_index("file_name", "/", -1) == spec.dump_file)
           for lines, spec in ((award_lines, BADGES_SPEC), (user_lines, USERS_SPEC))]
    folder = beside(output_path, "publishing")
    try:
        awards = store_table(own[0], BADGES_SPEC, folder, "awards")
        users = store_table(own[1], USERS_SPEC, folder, "users")
        stand_ins = [table.where(is_placeholder(strip_control(F.col(name)))).select(
            F.lit(kind).alias("table"), "site", "id", F.col(name).alias("name"))
            for table, name, kind in ((awards, "name", "awards"), (users, "display_name", "users"))]
        stand_ins[0].unionByName(stand_ins[1]).write.parquet(f"{folder}/placeholders")
        sites = own[0].select(site_of("file_name").alias("site")).unionByName(
            own[1].select(site_of("file_name").alias("site"))).distinct()
        site_report(awards, users, folder, sites).write.parquet(f"{folder}/sites")
        replace_folder(spark, folder, output_path)
    except Exception:
        drop_own(spark, folder)
        raise
    return spark.read.parquet(f"{output_path}/sites")


def run_site_publish(spark: SparkSession, dump_dir: str, output_path: str) -> DataFrame:
    """Job entry point: a folder of site folders with Badges.xml and Users.xml to published tables."""
    lines = [read_dump(spark, dump_dir, "xml", spec.dump_file) for spec in (BADGES_SPEC, USERS_SPEC)]
    return publish_site_dumps(*lines, output_path)


def site_dump_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dump lines of all sites to a fresh folder; return the report per site."""
    lines = [read_table(spark, tables_dir, name) for name in ("badge_xml_lines", "users_xml_lines")]
    return publish_site_dumps(*lines, new_run_dir(spark, "site-dumps"))


def network_account_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the sites it takes part in and what its accounts there have earned together."""
    def elements(table: str, spec: TableSpec) -> DataFrame:
        lines = classify_dump(read_table(spark, tables_dir, table), {c.source: c.dtype for c in spec.columns}, spec.name)
        return lines.where("kind = 'element'").withColumn("site", site_of("file_name"))

    return awards_by_person(elements("users_xml_lines", USERS_SPEC), elements("badge_xml_lines", BADGES_SPEC))
