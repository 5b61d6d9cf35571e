"""Job entry points: side reports, publishing from a path, applying a feed."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.operators import profile as P
from rowsmith.plans.badge_profile import run_badge_profile
from rowsmith.plans.change_reports import apply_changes
from rowsmith.plans.publish_jobs import run_badge_publish
from rowsmith.sources.tables import table_path
from rowsmith.specs import BADGE_AWARDS


def test_profile_job_writes_side_reports(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "sf0.001"), "badge_awards")
    summary = run_badge_profile(spark, src, scratch + "/report").first()
    for name in ("null_counts", "duplicate_ids", "top_names", "type_report", "summary"):
        assert os.path.isdir(os.path.join(scratch, "report", name))
    assert spark.read.parquet(scratch + "/report/summary").first() == summary
    with pytest.raises(Exception):
        run_badge_profile(spark, src, scratch + "/report")
    run_badge_profile(spark, src, scratch + "/report", replace=True)


def test_type_report_shows_stored_types(spark, scratch):
    # A made-up table whose class is an int and which lacks the names.
    odd = spark.range(3).select(F.col("id").alias("_Id"), F.lit(1).alias("_Class"))
    odd.write.parquet(scratch + "/odd")
    run_badge_profile(spark, scratch + "/odd", scratch + "/report")
    report = {r.column_name: (r.actual_type, r.matches) for r in spark.read.parquet(scratch + "/report/type_report").collect()}
    assert report["_Id"] == ("bigint", True)
    assert report["_Class"] == ("int", False)
    assert report["_Name"][0] is None and not report["_Name"][1]


def test_publish_and_apply_from_paths(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    raw = table_path(tables, "badge_awards")
    stored = run_badge_publish(spark, raw, scratch + "/pub")
    assert stored.count() == spark.read.parquet(raw).count()
    merged = apply_changes(spark, raw, table_path(tables, "badge_deltas"), scratch + "/merged")
    again = apply_changes(spark, scratch + "/merged", table_path(tables, "badge_deltas"), scratch + "/merged2")
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    with pytest.raises(Exception):
        apply_changes(spark, raw, table_path(tables, "badge_deltas"), scratch + "/merged")


# Made-up small tables: values drawn with NULLs and repeats.
_VAL = st.one_of(st.none(), st.integers(-2, 4))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_VAL, _VAL), max_size=30))
def test_distributions_sum_to_row_count(spark, rows):
    df = spark.createDataFrame([(a, None, None, None, b, None) for a, b in rows], BADGE_AWARDS)
    n = len(rows)
    assert sum(r.n_rows for r in P.sorted_value_counts(df, "_Class").collect()) == n
    dup = P.duplicate_keys(df, "_Id").collect()
    assert all(r.n_rows >= 2 for r in dup)
    assert P.duplicate_key_count(df, "_Id").first().duplicate_ids == len(dup)
    assert P.distinct_count(df, "_Id").first().n_distinct == len({a for a, _ in rows})
