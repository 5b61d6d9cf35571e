"""Every report that has reference SQL returns exactly what the SQL returns,
on the regular tables and on the small copy with NULLs and repeated keys."""

from __future__ import annotations

import os

import pytest

from rowsmith.plans import badge_profile as BP
from rowsmith.plans import badge_reports as R
from rowsmith.plans import change_reports as C
from rowsmith.plans import publish_jobs as PJ
from rowsmith.plans import user_reports as U
from tests.compare import assert_same

CASES = [
    (R.row_count, R.ROW_COUNT_SQL, False),
    (R.null_counts, R.NULL_COUNTS_SQL, False),
    (R.null_percentages, R.NULL_PERCENTAGES_SQL, False),
    (R.duplicate_keys, R.DUPLICATE_KEYS_SQL, False),
    (R.duplicate_key_count, R.DUPLICATE_KEY_COUNT_SQL, False),
    (R.class_distribution, R.CLASS_DISTRIBUTION_SQL, True),
    (R.flag_distribution, R.FLAG_DISTRIBUTION_SQL, False),
    (R.distinct_values, R.DISTINCT_VALUES_SQL, False),
    (R.distinct_count, R.DISTINCT_COUNT_SQL, False),
    (R.date_range, R.DATE_RANGE_SQL, False),
    (R.user_id_range, R.USER_ID_RANGE_SQL, False),
    (R.year_distribution, R.YEAR_DISTRIBUTION_SQL, True),
    (R.top_values, R.TOP_VALUES_SQL, True),
    (R.preview, R.PREVIEW_SQL, True),
    (R.yearly_class_distribution, R.YEARLY_CLASS_DISTRIBUTION_SQL, False),
    (R.yearly_quality_profile, R.YEARLY_QUALITY_PROFILE_SQL, False),
    (R.monthly_award_counts, R.MONTHLY_AWARD_COUNTS_SQL, False),
    (R.exact_duplicate_rows, R.EXACT_DUPLICATE_ROWS_SQL, False),
    (R.duplicate_id_conflicts, R.DUPLICATE_ID_CONFLICTS_SQL, False),
    (R.distinct_awards, R.DISTINCT_AWARDS_SQL, False),
    (R.user_award_counts, R.USER_AWARD_COUNTS_SQL, False),
    (R.top_award_holders, R.TOP_AWARD_HOLDERS_SQL, True),
    (R.awards_per_user_histogram, R.AWARDS_PER_USER_HISTOGRAM_SQL, False),
    (R.orphan_award_users, R.ORPHAN_AWARD_USERS_SQL, False),
    (R.required_null_counts, R.REQUIRED_NULL_COUNTS_SQL, False),
    (R.domain_violations, R.DOMAIN_VIOLATIONS_SQL, False),
    (R.negative_values, R.NEGATIVE_VALUES_SQL, False),
    (R.blank_strings, R.BLANK_STRINGS_SQL, False),
    (R.padded_strings, R.PADDED_STRINGS_SQL, False),
    (R.placeholder_count, R.PLACEHOLDER_COUNT_SQL, False),
    (R.placeholder_rows, R.PLACEHOLDER_ROWS_SQL, False),
    (R.derive_year, R.DERIVE_YEAR_SQL, False),
    (R.standardize_schema, R.STANDARDIZE_SCHEMA_SQL, False),
    (R.row_reconciliation, R.ROW_RECONCILIATION_SQL, False),
    (BP.badge_profile_job, BP.BADGE_PROFILE_JOB_SQL, False),
    (U.site_users_profile_job, U.SITE_USERS_PROFILE_JOB_SQL, False),
    (U.users_null_percentages, U.USERS_NULL_PERCENTAGES_SQL, False),
    (U.users_duplicate_keys, U.USERS_DUPLICATE_KEYS_SQL, False),
    (U.users_text_anomalies, U.USERS_TEXT_ANOMALIES_SQL, False),
    (U.users_top_locations, U.USERS_TOP_LOCATIONS_SQL, True),
    (U.column_profile, U.COLUMN_PROFILE_SQL, False),
    (C.badge_delta_merge, C.BADGE_DELTA_MERGE_SQL, False),
    (C.compacted_merge, C.COMPACTED_MERGE_SQL, False),
    (C.merged_snapshot_profile, C.MERGED_SNAPSHOT_PROFILE_SQL, False),
    (C.delta_partition_impact, C.DELTA_PARTITION_IMPACT_SQL, False),
    (C.delta_classification, C.DELTA_CLASSIFICATION_SQL, False),
    (C.delta_batch_profile, C.DELTA_BATCH_PROFILE_SQL, False),
    (C.late_change_rows, C.LATE_CHANGE_ROWS_SQL, False),
    (PJ.partition_stats, PJ.PARTITION_STATS_SQL, True),
    (PJ.partition_layout, PJ.PARTITION_LAYOUT_SQL, False),
    (PJ.export_verification, PJ.EXPORT_VERIFICATION_SQL, False),
    (PJ.site_users_clean_publish_job, PJ.SITE_USERS_CLEAN_PUBLISH_JOB_SQL, False),
    (U.users_time_anomalies, U.USERS_TIME_ANOMALIES_SQL, False),
    (R.users_award_join_profile, R.USERS_AWARD_JOIN_PROFILE_SQL, False),
    (R.awards_before_signup, R.AWARDS_BEFORE_SIGNUP_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, fn, sql, ordered):
    tables_dir = os.path.join(data_root, folder)
    assert_same(fn(spark, tables_dir), tables_dir, sql, ordered)
