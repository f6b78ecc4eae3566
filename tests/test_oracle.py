"""Each job against its DuckDB statement over the stored tables."""

import pytest

from regista import jobs
from regista.operators import duckdb_sql as op_sql
from regista.sources import duckdb_sql as src_sql
from tests.oracle import compare, data_dir

CASES = {
    "snapshot_scan": (jobs.snapshot_scan, src_sql.SNAPSHOT_SCAN_SQL),
    "header_detect": (jobs.header_detect, src_sql.HEADER_DETECT_SQL),
    "file_validation": (jobs.file_validation, src_sql.FILE_VALIDATION_SQL),
    "period_from_name": (jobs.period_from_name, src_sql.PERIOD_FROM_NAME_SQL),
    "period_shift": (jobs.period_shift_job, src_sql.PERIOD_SHIFT_SQL),
    "period_bounds": (jobs.period_bounds, src_sql.PERIOD_BOUNDS_SQL),
    "last_loaded_period": (jobs.last_loaded_period, src_sql.LAST_LOADED_PERIOD_SQL),
    "pending_snapshots": (jobs.pending_snapshots, src_sql.PENDING_SNAPSHOTS_SQL),
    "snapshot_order": (jobs.snapshot_order, src_sql.SNAPSHOT_ORDER_SQL),
    "late_file_report": (jobs.late_file_report, src_sql.LATE_FILE_REPORT_SQL),
    "period_gap_report": (jobs.period_gap_report, src_sql.PERIOD_GAP_REPORT_SQL),
    "lookup_scan": (jobs.lookup_scan, src_sql.LOOKUP_SCAN_SQL),
    "run_outcome_summary": (jobs.run_outcome_summary, src_sql.RUN_OUTCOME_SUMMARY_SQL),
    "normalize_text": (jobs.normalize_text_job, op_sql.NORMALIZE_TEXT_SQL),
    "parse_date_prefix": (jobs.parse_date_prefix_job, op_sql.PARSE_DATE_PREFIX_SQL),
    "null_future_dates": (jobs.null_future_dates_job, op_sql.NULL_FUTURE_DATES_SQL),
    "coerce_number": (jobs.coerce_number_job, op_sql.COERCE_NUMBER_SQL),
    "validate_key": (jobs.validate_key_job, op_sql.VALIDATE_KEY_SQL),
    "null_overlong": (jobs.null_overlong_job, op_sql.NULL_OVERLONG_SQL),
    "clean_snapshot": (jobs.clean_snapshot, op_sql.CLEAN_SNAPSHOT_SQL),
    "require_fields": (jobs.require_fields, op_sql.REQUIRE_FIELDS_SQL),
    "valid_key_filter": (jobs.valid_key_filter, op_sql.VALID_KEY_FILTER_SQL),
    "rejected_rows_quarantine": (jobs.rejected_rows_quarantine, op_sql.REJECTED_ROWS_QUARANTINE_SQL),
    "lookup_encode": (jobs.lookup_encode, op_sql.LOOKUP_ENCODE_SQL),
    "conform_schema": (jobs.conform_schema, op_sql.CONFORM_SCHEMA_SQL),
    "snapshot_dedupe": (jobs.snapshot_dedupe, op_sql.SNAPSHOT_DEDUPE_SQL),
    "duplicate_keys_report": (jobs.duplicate_keys_report, op_sql.DUPLICATE_KEYS_REPORT_SQL),
    "unmapped_values": (jobs.unmapped_values, op_sql.UNMAPPED_VALUES_SQL),
    "unmapped_label_trend": (jobs.unmapped_label_trend, op_sql.UNMAPPED_LABEL_TREND_SQL),
    "null_profile": (jobs.null_profile, op_sql.NULL_PROFILE_SQL),
    "invalid_key_rate": (jobs.invalid_key_rate, op_sql.INVALID_KEY_RATE_SQL),
    "key_validity_counts": (jobs.key_validity_counts, op_sql.KEY_VALIDITY_COUNTS_SQL),
    "rejected_row_stats": (jobs.rejected_row_stats, op_sql.REJECTED_ROW_STATS_SQL),
    "invalid_key_kinds": (jobs.invalid_key_kinds, op_sql.INVALID_KEY_KINDS_SQL),
    "hot_key_report": (jobs.hot_key_report, op_sql.HOT_KEY_REPORT_SQL),
    "cutoff_rejections": (jobs.cutoff_rejections, op_sql.CUTOFF_REJECTIONS_SQL),
    "current_versions": (jobs.current_versions, op_sql.CURRENT_VERSIONS_SQL),
    "new_keys": (jobs.new_keys, op_sql.NEW_KEYS_SQL),
    "matched_keys": (jobs.matched_keys, op_sql.MATCHED_KEYS_SQL),
    "changed_rows": (jobs.changed_rows, op_sql.CHANGED_ROWS_SQL),
    "absent_keys": (jobs.absent_keys, op_sql.ABSENT_KEYS_SQL),
    "close_versions": (jobs.close_versions, op_sql.CLOSE_VERSIONS_SQL),
    "stamp_versions": (jobs.stamp_versions, op_sql.STAMP_VERSIONS_SQL),
    "append_versions": (jobs.append_versions, op_sql.APPEND_VERSIONS_SQL),
    "history_as_of": (jobs.history_as_of, op_sql.HISTORY_AS_OF_SQL),
    "history_integrity_check": (jobs.history_integrity_check, op_sql.HISTORY_INTEGRITY_CHECK_SQL),
    "version_count_distribution": (jobs.version_count_distribution, op_sql.VERSION_COUNT_DISTRIBUTION_SQL),
    "company_lifecycle": (jobs.company_lifecycle, op_sql.COMPANY_LIFECYCLE_SQL),
    "snapshot_diff": (jobs.snapshot_diff, op_sql.SNAPSHOT_DIFF_SQL),
}

ODD_CASES = [
    "snapshot_scan", "header_detect", "file_validation", "clean_snapshot", "valid_key_filter",
    "rejected_rows_quarantine", "snapshot_dedupe", "unmapped_values", "cutoff_rejections",
    "changed_rows", "append_versions", "history_integrity_check", "snapshot_diff",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_smallest(spark, name):
    job, sql = CASES[name]
    base = data_dir("sf0.001")
    n_spark, n_sql, only_spark, only_sql = compare(job(spark, base), base, sql)
    assert (n_spark, only_spark, only_sql) == (n_sql, [], [])


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_odd(spark, name):
    job, sql = CASES[name]
    base = data_dir("odd")
    n_spark, n_sql, only_spark, only_sql = compare(job(spark, base), base, sql)
    assert (n_spark, only_spark, only_sql) == (n_sql, [], [])
