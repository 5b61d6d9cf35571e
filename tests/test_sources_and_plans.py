"""Readers, publishing guarantees and the physical plans the reports compile to."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.functions.text import normalize_name
from rowsmith.operators.changes import merge_changes
from rowsmith.operators.clean import clean_table, standardize
from rowsmith.operators.sketches import approx_distinct
from rowsmith.plans import badge_reports as R
from rowsmith.plans.badge_profile import profile_summary
from rowsmith.sources import parquet_store as store
from rowsmith.sources.dump_files import read_numbered_lines
from rowsmith.sources.tables import badge_awards, badge_deltas
from rowsmith.specs import BADGE_AWARDS, BADGES_SPEC, clean_schema


def test_numbered_lines_survive_file_splits(spark, scratch):
    root = os.path.join(scratch, "dump")
    os.makedirs(os.path.join(root, "s1"))
    # Made-up lines of uneven length, CR-terminated, so splits fall mid-line.
    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 4001)]
    with open(os.path.join(root, "s1", "a.xml"), "w", newline="") as f:
        f.write("".join(l + "\r\n" for l in lines))
    with open(os.path.join(root, "b.xml"), "w", newline="") as f:
        f.write("only\n\nthree\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_numbered_lines(spark, root, root=root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = sorted((r.line_no, r.line) for r in got if r.file_name == "s1/a.xml")
    assert a == [(i, l + "\r") for i, l in enumerate(lines, start=1)]
    b = sorted((r.line_no, r.line) for r in got if r.file_name == "b.xml")
    assert b == [(1, "only"), (2, ""), (3, "three")]


# Made-up raw rows: NULL everywhere, a padded placeholder, a dotted capital I, a
# final sigma, an exact repeat and a NULL date.
ODD_ROWS = [
    (1, 5, " N/A ", dt.datetime(2008, 9, 15, 8, 55, 3, tzinfo=dt.timezone.utc), 3, False),
    (1, 5, " N/A ", dt.datetime(2008, 9, 15, 8, 55, 3, tzinfo=dt.timezone.utc), 3, False),
    (None, None, None, None, None, None),
    (2, -1, "İSTANBUL ΟΔΟΣ", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), 99, True),
    (3, 7, "\tTab\t", dt.datetime(2016, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc), 1, None),
]


def test_publish_rerun_keeps_one_copy_and_null_year(spark, scratch):
    out = os.path.join(scratch, "pub")
    raw = spark.createDataFrame(ODD_ROWS, BADGE_AWARDS)
    cleaned = clean_table(raw)
    for _ in range(2):
        stored = store.publish_and_verify(cleaned, out, clean_schema(BADGES_SPEC), ["badge_year"])
    assert stored.count() == len(ODD_ROWS)
    assert dict(stored.dtypes)["badge_year"] == "int"
    assert os.path.isdir(os.path.join(out, "badge_year=__HIVE_DEFAULT_PARTITION__"))
    names = {r.name for r in stored.collect()}
    assert "i̇stanbul οδος" in names and "\ttab\t" in names and "n/a" in names


def test_all_null_years_read_back_typed(spark, scratch):
    out = os.path.join(scratch, "pub")
    raw = spark.createDataFrame([(1, 1, "a", None, 1, True)], BADGE_AWARDS)
    stored = store.publish_and_verify(clean_table(raw), out, clean_schema(BADGES_SPEC), ["badge_year"])
    assert dict(stored.dtypes)["badge_year"] == "int"
    assert stored.first().badge_year is None


def test_class_outside_int_range_fails(spark):
    raw = spark.createDataFrame([(1, 1, "a", None, 3_000_000_000, True)], BADGE_AWARDS)
    with pytest.raises(Exception, match="int range"):
        standardize(raw).collect()


def test_profile_summary_of_empty_table_is_zeros(spark):
    empty = spark.createDataFrame([], BADGE_AWARDS)
    assert tuple(profile_summary(empty).first()) == (0,) * 8


def test_row_count_mismatch_raises(spark, scratch):
    out = os.path.join(scratch, "t")
    spark.range(3).write.parquet(out)
    with pytest.raises(store.RowCountMismatch):
        store.verify_row_count(4, spark.read.parquet(out))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t aZΣİ-/nN", max_size=6)), max_size=8))
def test_normalizing_twice_changes_nothing(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(normalize_name("n").alias("n"))
    twice = once.select(normalize_name("n").alias("n"))
    assert once.collect() == twice.collect()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for fn in (R.year_distribution, R.name_variant_groups, R.lenient_standardize, R.first_award_per_badge):
        plan = _plan(fn(spark, tables))
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(R.negative_values(spark, tables))
    assert "PushedFilters: [IsNotNull(_UserId), LessThan(_UserId,0)]" in plan
    assert "ReadSchema: struct<_Id:bigint,_UserId:bigint,_Name:string>" in plan


def test_top_values_is_a_top_k(spark, data_root):
    plan = _plan(R.top_values(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_merge_and_frequent_names_scan_the_awards_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    merged = merge_changes(badge_awards(spark, tables), badge_deltas(spark, tables))
    assert _plan(merged).count("FileScan parquet [_Id#") == 1
    assert _plan(R.approx_top_names(spark, tables)).count("FileScan parquet") == 1


def test_read_back_prunes_partitions(spark, scratch, data_root):
    out = os.path.join(scratch, "pub")
    raw = badge_awards(spark, os.path.join(data_root, "sf0.001"))
    stored = store.publish_and_verify(clean_table(raw), out, clean_schema(BADGES_SPEC), ["badge_year"])
    one_year = stored.where(F.col("badge_year") == 2015)
    assert "PartitionFilters: [isnotnull(badge_year" in _plan(one_year)
    assert one_year.count() == raw.where(F.year("_Date") == 2015).count()


def test_distinct_sketch_is_exact_for_small_counts(spark):
    # Made-up values: every count from 1 to 99, with repeats and NULLs mixed in.
    base = spark.range(0, 99).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), "id")
    for n in range(1, 100, 7):
        df = base.where(F.col("id") < n).unionByName(base.where(F.col("id") < n)).select("v")
        df = df.unionByName(spark.createDataFrame([(None,)], "v string"))
        assert approx_distinct(df, "v", "n").first().n == n


def _zone_free(df):
    """Rows with every timestamp as epoch microseconds, so rendering cannot differ."""
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(repr, df.select(*cols).collect()))


def test_empty_table_is_published(spark, scratch):
    none = spark.range(100).selectExpr("id", "id % 3 AS k").where("id * 2 = 7")
    assert store.write_parquet(none, scratch + "/empty", ["k"]) == 0
