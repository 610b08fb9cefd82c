"""Every job with reference SQL returns exactly the SQL's rows, on DuckDB over the same tables.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from dxtally.plans import (
    audit_jobs,
    catalogue_jobs,
    encounter_jobs,
    encounter_sql,
    hospital_jobs,
    hospital_sql,
    service_jobs,
    service_sql,
)
from dxtally.streaming import reports as streaming_reports

from helpers import data_root, duck, normalised

CASES = {
    "valid_rows": (service_jobs.valid_rows, service_sql.VALID_ROWS_SQL),
    "keep_columns": (service_jobs.keep_columns, service_sql.KEEP_COLUMNS_SQL),
    "count_by_code": (service_jobs.count_by_code, service_sql.COUNT_BY_CODE_SQL),
    "distinct_code_labels": (service_jobs.distinct_code_labels, service_sql.DISTINCT_CODE_LABELS_SQL),
    "attach_labels": (service_jobs.attach_labels, service_sql.ATTACH_LABELS_SQL),
    "first_per_code": (catalogue_jobs.first_per_code_job, catalogue_jobs.FIRST_PER_CODE_SQL),
    "prepare_catalogue": (catalogue_jobs.prepare_catalogue, catalogue_jobs.PREPARE_CATALOGUE_SQL),
    "prepare_catalogue_regrouped": (
        catalogue_jobs.prepare_catalogue_regrouped,
        catalogue_jobs.PREPARE_CATALOGUE_REGROUPED_SQL,
    ),
    "catalogue_conflicts": (catalogue_jobs.catalogue_conflicts, catalogue_jobs.CATALOGUE_CONFLICTS_SQL),
    "catalogue_lookup": (service_jobs.catalogue_lookup, service_sql.CATALOGUE_LOOKUP_SQL),
    "category_window_sum": (service_jobs.category_window_sum, service_sql.CATEGORY_WINDOW_SUM_SQL),
    "category_totals": (service_jobs.category_totals, service_sql.CATEGORY_TOTALS_SQL),
    "join_category_totals": (service_jobs.join_category_totals, service_sql.JOIN_CATEGORY_TOTALS_SQL),
    "grand_total": (service_jobs.grand_total, service_sql.GRAND_TOTAL_SQL),
    "attach_total": (service_jobs.attach_total, service_sql.ATTACH_TOTAL_SQL),
    "share_within_category": (service_jobs.share_within_category, service_sql.SHARE_WITHIN_CATEGORY_SQL),
    "category_share_of_total": (service_jobs.category_share_of_total, service_sql.CATEGORY_SHARE_OF_TOTAL_SQL),
    "order_by_count": (service_jobs.order_by_count, service_sql.ORDER_BY_COUNT_SQL),
    "order_by_category": (service_jobs.order_by_category, service_sql.ORDER_BY_CATEGORY_SQL),
    "order_category_totals": (service_jobs.order_category_totals, service_sql.ORDER_CATEGORY_TOTALS_SQL),
    "order_by_total_and_count": (service_jobs.order_by_total_and_count, service_sql.ORDER_BY_TOTAL_AND_COUNT_SQL),
    "top_codes": (service_jobs.top_codes, service_sql.TOP_CODES_SQL),
    "code_frequency": (service_jobs.code_frequency, service_sql.CODE_FREQUENCY_SQL),
    "category_report": (service_jobs.category_report, service_sql.CATEGORY_REPORT_SQL),
    "category_report_matched": (service_jobs.category_report_matched, service_sql.CATEGORY_REPORT_MATCHED_SQL),
    "regrouped_category_report": (
        service_jobs.regrouped_category_report,
        service_sql.REGROUPED_CATEGORY_REPORT_SQL,
    ),
    "regrouped_report_matched": (service_jobs.regrouped_report_matched, service_sql.REGROUPED_REPORT_MATCHED_SQL),
    "merged_layout_report": (service_jobs.merged_layout_report, service_sql.MERGED_LAYOUT_REPORT_SQL),
    "blank_repeats": (service_jobs.blank_repeats, service_sql.BLANK_REPEATS_SQL),
    "run_spans": (service_jobs.run_spans, service_sql.RUN_SPANS_SQL),
    "all_services_report": (hospital_jobs.all_services_report, hospital_sql.ALL_SERVICES_REPORT_SQL),
    "all_services_report_matched": (
        hospital_jobs.all_services_report_matched,
        hospital_sql.ALL_SERVICES_REPORT_MATCHED_SQL,
    ),
    "all_services_code_frequency": (
        hospital_jobs.all_services_code_frequency,
        hospital_sql.ALL_SERVICES_CODE_FREQUENCY_SQL,
    ),
    "report_sink": (hospital_jobs.report_sink, hospital_sql.ALL_SERVICES_REPORT_SQL),
    "hospital_wide_report": (hospital_jobs.hospital_wide_report, hospital_sql.HOSPITAL_WIDE_REPORT_SQL),
    "hospital_wide_report_matched": (
        hospital_jobs.hospital_wide_report_matched,
        hospital_sql.HOSPITAL_WIDE_REPORT_MATCHED_SQL,
    ),
    "repeated_export_audit": (audit_jobs.repeated_export_audit, hospital_sql.REPEATED_EXPORT_AUDIT_SQL),
    "category_trend_by_month": (hospital_jobs.category_trend_by_month, hospital_sql.CATEGORY_TREND_BY_MONTH_SQL),
    "code_spelling_variants": (audit_jobs.code_spelling_variants, hospital_sql.CODE_SPELLING_VARIANTS_SQL),
    "top_codes_per_service": (hospital_jobs.top_codes_per_service, hospital_sql.TOP_CODES_PER_SERVICE_SQL),
    "category_summary_all_services": (
        hospital_jobs.category_summary_all_services,
        hospital_sql.CATEGORY_SUMMARY_ALL_SERVICES_SQL,
    ),
    "all_services_run_spans": (hospital_jobs.all_services_run_spans, hospital_sql.ALL_SERVICES_RUN_SPANS_SQL),
    "named_scan": (service_jobs.named_scan, service_sql.NAMED_SCAN_SQL),
    "report_with_workbook_headers": (
        service_jobs.report_with_workbook_headers,
        service_sql.REPORT_WITH_WORKBOOK_HEADERS_SQL,
    ),
    "normalized_extract": (service_jobs.normalized_extract, hospital_sql.NORMALIZED_EXTRACT_SQL),
    "unmatched_codes": (audit_jobs.unmatched_codes, hospital_sql.UNMATCHED_CODES_SQL),
    "catalogue_coverage": (audit_jobs.catalogue_coverage, hospital_sql.CATALOGUE_COVERAGE_SQL),
    "label_variants": (audit_jobs.label_variants, hospital_sql.LABEL_VARIANTS_SQL),
    "flag_value_profile": (audit_jobs.flag_value_profile, hospital_sql.FLAG_VALUE_PROFILE_SQL),
    "rejected_rows": (audit_jobs.rejected_rows, hospital_sql.REJECTED_ROWS_SQL),
    "double_count_audit": (audit_jobs.double_count_audit, hospital_sql.DOUBLE_COUNT_AUDIT_SQL),
    "encounter_based_report": (encounter_jobs.encounter_based_report, encounter_sql.ENCOUNTER_BASED_REPORT_SQL),
    "readmissions_by_category": (
        encounter_jobs.readmissions_by_category,
        encounter_sql.READMISSIONS_BY_CATEGORY_SQL,
    ),
    "emergency_to_inpatient_categories": (
        encounter_jobs.emergency_to_inpatient_categories,
        encounter_sql.EMERGENCY_TO_INPATIENT_CATEGORIES_SQL,
    ),
    "streaming_code_frequency": (
        streaming_reports.streaming_code_frequency,
        hospital_sql.STREAMING_CODE_FREQUENCY_SQL,
    ),
    "streaming_category_report": (
        streaming_reports.streaming_category_report,
        hospital_sql.STREAMING_CATEGORY_REPORT_SQL,
    ),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    result = job(spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    assert normalised(result.collect()) == normalised(expected)
