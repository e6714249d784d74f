"""Every job with a reference SQL statement, paired with it."""

import specimatch.plans.audit_jobs
import specimatch.plans.backfill_jobs
import specimatch.plans.cohort_jobs
import specimatch.plans.identity_jobs
import specimatch.plans.lookup_jobs
import specimatch.plans.coverage_jobs
import specimatch.plans.coverage_jobs_sql
import specimatch.plans.result_jobs
import specimatch.plans.result_jobs_sql
import specimatch.plans.report
import specimatch.streaming.alerts
import specimatch.streaming.arrivals
import specimatch.streaming.dedup
import specimatch.streaming.matching
import specimatch.plans.audit_jobs_sql
import specimatch.plans.backfill_jobs_sql
import specimatch.plans.cohort_jobs_sql
import specimatch.plans.lookup_jobs_sql
import specimatch.plans.report_sql
import specimatch.plans.study_jobs
import specimatch.plans.study_jobs_sql
import specimatch.streaming.streaming_sql

CHECKED = [
    ("cbc_extract", specimatch.plans.report.cbc_extract, specimatch.plans.report_sql.CBC_EXTRACT_SQL),
    ("micro_extract", specimatch.plans.report.micro_extract, specimatch.plans.report_sql.MICRO_EXTRACT_SQL),
    ("enrollment_report", specimatch.plans.report.enrollment_report, specimatch.plans.report_sql.ENROLLMENT_REPORT_SQL),
    ("enrollment_report_range", specimatch.plans.report.enrollment_report_range, specimatch.plans.report_sql.ENROLLMENT_REPORT_RANGE_SQL),
    ("report_csv_export", specimatch.plans.report.report_csv_export, specimatch.plans.report_sql.REPORT_CSV_EXPORT_SQL),
    ("report_html_digest", specimatch.plans.report.report_html_digest, specimatch.plans.report_sql.REPORT_HTML_DIGEST_SQL),
    ("code_decode", specimatch.plans.lookup_jobs.code_decode, specimatch.plans.lookup_jobs_sql.CODE_DECODE_SQL),
    ("result_type_tag", specimatch.plans.lookup_jobs.result_type_tag, specimatch.plans.lookup_jobs_sql.RESULT_TYPE_TAG_SQL),
    ("mrn_as_of", specimatch.plans.lookup_jobs.mrn_as_of, specimatch.plans.lookup_jobs_sql.MRN_AS_OF_SQL),
    ("long_text_plain", specimatch.plans.lookup_jobs.long_text_plain, specimatch.plans.lookup_jobs_sql.LONG_TEXT_PLAIN_SQL),
    ("accession_format", specimatch.plans.lookup_jobs.accession_format, specimatch.plans.lookup_jobs_sql.ACCESSION_FORMAT_SQL),
    ("numeric_result_format", specimatch.plans.lookup_jobs.numeric_result_format, specimatch.plans.lookup_jobs_sql.NUMERIC_RESULT_FORMAT_SQL),
    ("result_rendering", specimatch.plans.lookup_jobs.result_rendering, specimatch.plans.lookup_jobs_sql.RESULT_RENDERING_SQL),
    ("reference_range_bounds", specimatch.plans.lookup_jobs.reference_range_bounds, specimatch.plans.lookup_jobs_sql.REFERENCE_RANGE_BOUNDS_SQL),
    ("verified_results", specimatch.plans.lookup_jobs.verified_results, specimatch.plans.lookup_jobs_sql.VERIFIED_RESULTS_SQL),
    ("accepted_status_codes", specimatch.plans.lookup_jobs.accepted_status_codes, specimatch.plans.lookup_jobs_sql.ACCEPTED_STATUS_CODES_SQL),
    ("window_event_scan", specimatch.plans.lookup_jobs.window_event_scan, specimatch.plans.lookup_jobs_sql.WINDOW_EVENT_SCAN_SQL),
    ("local_time_rendering", specimatch.plans.lookup_jobs.local_time_rendering, specimatch.plans.lookup_jobs_sql.LOCAL_TIME_RENDERING_SQL),
    ("allow_list_filter", specimatch.plans.lookup_jobs.allow_list_filter, specimatch.plans.lookup_jobs_sql.ALLOW_LIST_FILTER_SQL),
    ("patient_events", specimatch.plans.lookup_jobs.patient_events, specimatch.plans.lookup_jobs_sql.PATIENT_EVENTS_SQL),
    ("event_mrn_at_arrival", specimatch.plans.lookup_jobs.event_mrn_at_arrival, specimatch.plans.lookup_jobs_sql.EVENT_MRN_AT_ARRIVAL_SQL),
    ("orphan_event_audit", specimatch.plans.audit_jobs.orphan_event_audit, specimatch.plans.audit_jobs_sql.ORPHAN_EVENT_AUDIT_SQL),
    ("unknown_code_audit", specimatch.plans.audit_jobs.unknown_code_audit, specimatch.plans.audit_jobs_sql.UNKNOWN_CODE_AUDIT_SQL),
    ("missing_reference_range_audit", specimatch.plans.audit_jobs.missing_reference_range_audit, specimatch.plans.audit_jobs_sql.MISSING_REFERENCE_RANGE_AUDIT_SQL),
    ("duplicate_event_audit", specimatch.plans.audit_jobs.duplicate_event_audit, specimatch.plans.audit_jobs_sql.DUPLICATE_EVENT_AUDIT_SQL),
    ("corrected_result_history", specimatch.plans.audit_jobs.corrected_result_history, specimatch.plans.audit_jobs_sql.CORRECTED_RESULT_HISTORY_SQL),
    ("mrn_overlap_audit", specimatch.plans.audit_jobs.mrn_overlap_audit, specimatch.plans.audit_jobs_sql.MRN_OVERLAP_AUDIT_SQL),
    ("accession_patient_conflicts", specimatch.plans.audit_jobs.accession_patient_conflicts, specimatch.plans.audit_jobs_sql.ACCESSION_PATIENT_CONFLICTS_SQL),
    ("allow_list_validation", specimatch.plans.audit_jobs.allow_list_validation, specimatch.plans.audit_jobs_sql.ALLOW_LIST_VALIDATION_SQL),
    ("quarantine_bad_events", specimatch.plans.audit_jobs.quarantine_bad_events, specimatch.plans.audit_jobs_sql.QUARANTINE_BAD_EVENTS_SQL),
    ("unit_daily_lab_census", specimatch.plans.audit_jobs.unit_daily_lab_census, specimatch.plans.audit_jobs_sql.UNIT_DAILY_LAB_CENSUS_SQL),
    ("daily_assay_stats", specimatch.plans.audit_jobs.daily_assay_stats, specimatch.plans.audit_jobs_sql.DAILY_ASSAY_STATS_SQL),
    ("result_status_breakdown", specimatch.plans.audit_jobs.result_status_breakdown, specimatch.plans.audit_jobs_sql.RESULT_STATUS_BREAKDOWN_SQL),
    ("enrolled_patients", specimatch.plans.cohort_jobs.enrolled_patients, specimatch.plans.cohort_jobs_sql.ENROLLED_PATIENTS_SQL),
    ("pending_cbc_specimens", specimatch.plans.cohort_jobs.pending_cbc_specimens, specimatch.plans.cohort_jobs_sql.PENDING_CBC_SPECIMENS_SQL),
    ("micro_without_cbc", specimatch.plans.cohort_jobs.micro_without_cbc, specimatch.plans.cohort_jobs_sql.MICRO_WITHOUT_CBC_SQL),
    ("cbc_panel_completeness", specimatch.plans.cohort_jobs.cbc_panel_completeness, specimatch.plans.cohort_jobs_sql.CBC_PANEL_COMPLETENESS_SQL),
    ("abnormal_cbc_results", specimatch.plans.cohort_jobs.abnormal_cbc_results, specimatch.plans.cohort_jobs_sql.ABNORMAL_CBC_RESULTS_SQL),
    ("dual_test_patients", specimatch.plans.cohort_jobs.dual_test_patients, specimatch.plans.cohort_jobs_sql.DUAL_TEST_PATIENTS_SQL),
    ("cross_unit_misses", specimatch.plans.cohort_jobs.cross_unit_misses, specimatch.plans.cohort_jobs_sql.CROSS_UNIT_MISSES_SQL),
    ("namesake_match_risk", specimatch.plans.cohort_jobs.namesake_match_risk, specimatch.plans.cohort_jobs_sql.NAMESAKE_MATCH_RISK_SQL),
    ("micro_order_volume_by_unit_hour", specimatch.plans.cohort_jobs.micro_order_volume_by_unit_hour, specimatch.streaming.streaming_sql.STREAMING_MICRO_ARRIVALS_SQL),
    ("top_micro_orders_per_unit", specimatch.plans.cohort_jobs.top_micro_orders_per_unit, specimatch.plans.cohort_jobs_sql.TOP_MICRO_ORDERS_PER_UNIT_SQL),
    ("lab_event_ingest", specimatch.plans.cohort_jobs.lab_event_ingest, specimatch.plans.cohort_jobs_sql.LAB_EVENT_INGEST_SQL),
    ("daily_enrollment_backfill", specimatch.plans.backfill_jobs.daily_enrollment_backfill, specimatch.plans.backfill_jobs_sql.DAILY_ENROLLMENT_BACKFILL_SQL),
    ("backfill_run_summary", specimatch.plans.backfill_jobs.backfill_run_summary, specimatch.plans.backfill_jobs_sql.BACKFILL_RUN_SUMMARY_SQL),
    ("enrollment_ledger_upsert", specimatch.plans.backfill_jobs.enrollment_ledger_upsert, specimatch.plans.backfill_jobs_sql.ENROLLMENT_LEDGER_UPSERT_SQL),
    ("unit_daily_match_counts", specimatch.plans.backfill_jobs.unit_daily_match_counts, specimatch.plans.backfill_jobs_sql.UNIT_DAILY_MATCH_COUNTS_SQL),
    ("window_overlap_repeats", specimatch.plans.backfill_jobs.window_overlap_repeats, specimatch.plans.backfill_jobs_sql.WINDOW_OVERLAP_REPEATS_SQL),
    ("window_gap_misses", specimatch.plans.backfill_jobs.window_gap_misses, specimatch.plans.backfill_jobs_sql.WINDOW_GAP_MISSES_SQL),
    ("specimen_age_at_match", specimatch.plans.backfill_jobs.specimen_age_at_match, specimatch.plans.backfill_jobs_sql.SPECIMEN_AGE_AT_MATCH_SQL),
    ("late_verification_loss", specimatch.plans.backfill_jobs.late_verification_loss, specimatch.plans.backfill_jobs_sql.LATE_VERIFICATION_LOSS_SQL),
    ("patient_identity_clusters", specimatch.plans.identity_jobs.patient_identity_clusters, specimatch.plans.audit_jobs_sql.PATIENT_IDENTITY_CLUSTERS_SQL),
    ("streaming_event_dedup", specimatch.streaming.dedup.streaming_event_dedup, specimatch.streaming.streaming_sql.STREAMING_EVENT_DEDUP_SQL),
    ("streaming_micro_arrivals", specimatch.streaming.arrivals.streaming_micro_arrivals, specimatch.streaming.streaming_sql.STREAMING_MICRO_ARRIVALS_SQL),
    ("streaming_new_match_alerts", specimatch.streaming.alerts.streaming_new_match_alerts, specimatch.streaming.streaming_sql.STREAMING_NEW_MATCH_ALERTS_SQL),
    ("streaming_enrollment_match", specimatch.streaming.matching.streaming_enrollment_match, specimatch.streaming.streaming_sql.STREAMING_ENROLLMENT_MATCH_SQL),
    ("unit_daily_match_rate", specimatch.plans.backfill_jobs.unit_daily_match_rate, specimatch.plans.backfill_jobs_sql.UNIT_DAILY_MATCH_RATE_SQL),
    ("lab_result_ingest", specimatch.plans.cohort_jobs.lab_result_ingest, specimatch.plans.study_jobs_sql.LAB_RESULT_INGEST_SQL),
    ("mrn_timeline", specimatch.plans.identity_jobs.mrn_timeline, specimatch.plans.study_jobs_sql.MRN_TIMELINE_SQL),
    ("enrollment_accrual", specimatch.plans.study_jobs.enrollment_accrual, specimatch.plans.study_jobs_sql.ENROLLMENT_ACCRUAL_SQL),
    ("specimen_request_list", specimatch.plans.study_jobs.specimen_request_list, specimatch.plans.study_jobs_sql.SPECIMEN_REQUEST_LIST_SQL),
    ("late_enrollment_catch_up", specimatch.plans.backfill_jobs.late_enrollment_catch_up, specimatch.plans.backfill_jobs_sql.LATE_ENROLLMENT_CATCH_UP_SQL),
    ("backfill_refresh", specimatch.plans.backfill_jobs.backfill_refresh, specimatch.plans.backfill_jobs_sql.BACKFILL_REFRESH_SQL),
    ("report_row_losses", specimatch.plans.coverage_jobs.report_row_losses, specimatch.plans.coverage_jobs_sql.REPORT_ROW_LOSSES_SQL),
    ("report_cutoff_comparison", specimatch.plans.coverage_jobs.report_cutoff_comparison, specimatch.plans.coverage_jobs_sql.REPORT_CUTOFF_COMPARISON_SQL),
    ("cell_counts_at_micro_order", specimatch.plans.result_jobs.cell_counts_at_micro_order, specimatch.plans.result_jobs_sql.CELL_COUNTS_AT_MICRO_ORDER_SQL),
]
