"""Every job with a DuckDB statement of its result, compared on two data sets.

The odd data set holds NULLs, repeated rows and repeated keys.
"""

import pytest

from quarry.plans import counters, departments, documents, live_tables, log_table, logs, payroll, people, staff, streams, text, users
from tests.oracle import assert_same_rows, duck

JOBS = [
    (text.text_word_count, text.TEXT_WORD_COUNT_SQL),
    (text.text_top_words, text.TEXT_TOP_WORDS_SQL),
    (text.text_trending_words, text.TEXT_TRENDING_WORDS_SQL),
    (text.text_line_tokens, text.TEXT_LINE_TOKENS_SQL),
    (text.text_line_length, text.TEXT_LINE_LENGTH_SQL),
    (departments.department_text_ingest, departments.DEPARTMENT_TEXT_INGEST_SQL),
    (departments.department_label, departments.DEPARTMENT_LABEL_SQL),
    (departments.staff_with_department, departments.STAFF_WITH_DEPARTMENT_SQL),
    (departments.department_staff_left, departments.DEPARTMENT_STAFF_LEFT_SQL),
    (departments.staff_department_enrich, departments.STAFF_DEPARTMENT_ENRICH_SQL),
    (departments.department_job_grid, departments.DEPARTMENT_JOB_GRID_SQL),
    (departments.department_payroll_report, departments.DEPARTMENT_PAYROLL_REPORT_SQL),
    (departments.department_shared_view, departments.DEPARTMENT_SHARED_VIEW_SQL),
    (staff.staff_json_ingest, staff.STAFF_JSON_INGEST_SQL),
    (staff.staff_json_schema, staff.STAFF_JSON_SCHEMA_SQL),
    (staff.staff_upsert_merge, staff.STAFF_UPSERT_MERGE_SQL),
    (staff.staff_change_history, staff.STAFF_CHANGE_HISTORY_SQL),
    (staff.staff_change_right, staff.STAFF_CHANGE_RIGHT_SQL),
    (staff.staff_change_reconcile, staff.STAFF_CHANGE_RECONCILE_SQL),
    (staff.department_cogroup, staff.DEPARTMENT_COGROUP_SQL),
    (staff.staff_json_overlap, staff.STAFF_JSON_OVERLAP_SQL),
    (staff.staff_dept_union, staff.STAFF_DEPT_UNION_SQL),
    (staff.job_watchlist_counts, staff.JOB_WATCHLIST_COUNTS_SQL),
    (staff.staff_ids_by_manager, staff.STAFF_IDS_BY_MANAGER_SQL),
    (staff.staff_count_by_job, staff.STAFF_COUNT_BY_JOB_SQL),
    (staff.staff_payroll_total, staff.STAFF_PAYROLL_TOTAL_SQL),
    (staff.staff_salary_avg_builtin, staff.STAFF_SALARY_AVG_BUILTIN_SQL),
    (staff.staff_names, staff.STAFF_NAMES_SQL),
    (staff.staff_raise_projection, staff.STAFF_RAISE_PROJECTION_SQL),
    (staff.staff_high_earners, staff.STAFF_HIGH_EARNERS_SQL),
    (staff.staff_by_empno_desc, staff.STAFF_BY_EMPNO_DESC_SQL),
    (staff.staff_salary_ranking, staff.STAFF_SALARY_RANKING_SQL),
    (staff.staff_write_with_totals, staff.STAFF_WRITE_WITH_TOTALS_SQL),
    (staff.staff_hiredate_normalized, staff.STAFF_HIREDATE_NORMALIZED_SQL),
    (staff.staff_reference_audit, staff.STAFF_REFERENCE_AUDIT_SQL),
    (staff.staff_text_export, staff.STAFF_TEXT_EXPORT_SQL),
    (staff.staff_json_whole_files, staff.STAFF_JSON_WHOLE_FILES_SQL),
    (people.people_text_ingest, people.PEOPLE_TEXT_INGEST_SQL),
    (people.teenager_sql, people.TEENAGER_SQL_SQL),
    (people.people_count_by_age, people.PEOPLE_COUNT_BY_AGE_SQL),
    (people.people_age_next_year, people.PEOPLE_AGE_NEXT_YEAR_SQL),
    (people.people_shortest_names, people.PEOPLE_SHORTEST_NAMES_SQL),
    (people.roster_csv_ingest, people.ROSTER_CSV_INGEST_SQL),
    (people.people_roster_match, people.PEOPLE_ROSTER_MATCH_SQL),
    (users.user_color_counts, users.USER_COLOR_COUNTS_SQL),
    (users.user_color_export, users.USER_COLOR_EXPORT_SQL),
    (users.user_parquet_sql, users.USER_PARQUET_SQL_SQL),
    (users.user_favorite_numbers_flat, users.USER_FAVORITE_NUMBERS_FLAT_SQL),
    (users.user_numbers_summary, users.USER_NUMBERS_SUMMARY_SQL),
    (payroll.staff_salary_mean_typed, payroll.STAFF_SALARY_MEAN_TYPED_SQL),
    (payroll.staff_salary_mean_sql, payroll.STAFF_SALARY_MEAN_SQL_SQL),
    (payroll.staff_salary_means_by_dept, payroll.STAFF_SALARY_MEANS_BY_DEPT_SQL),
    (payroll.staff_record_binding, payroll.STAFF_RECORD_BINDING_SQL),
    (payroll.staff_sal_scaled_batches, payroll.STAFF_SAL_SCALED_BATCHES_SQL),
    (payroll.staff_reporting_depth, payroll.STAFF_REPORTING_DEPTH_SQL),
    (payroll.staff_manager_span, payroll.STAFF_MANAGER_SPAN_SQL),
    (payroll.staff_pay_reports, payroll.STAFF_PAY_REPORTS_SQL),
    (logs.log_events_per_agent, logs.LOG_EVENTS_PER_AGENT_SQL),
    (logs.log_bytes_by_agent, logs.LOG_BYTES_BY_AGENT_SQL),
    (logs.log_event_dedup, logs.LOG_EVENT_DEDUP_SQL),
    (logs.log_first_events, logs.LOG_FIRST_EVENTS_SQL),
    (logs.log_event_sample, logs.LOG_EVENT_SAMPLE_SQL),
    (logs.log_event_lateness, logs.LOG_EVENT_LATENESS_SQL),
    (logs.log_status_field, logs.LOG_STATUS_FIELD_SQL),
    (logs.log_latency_cast, logs.LOG_LATENCY_CAST_SQL),
    (logs.log_status_by_service, logs.LOG_STATUS_BY_SERVICE_SQL),
    (logs.log_error_share_by_agent, logs.LOG_ERROR_SHARE_BY_AGENT_SQL),
    (logs.log_outage_periods, logs.LOG_OUTAGE_PERIODS_SQL),
    (streams.stream_event_time_traffic, streams.STREAM_EVENT_TIME_TRAFFIC_SQL),
    (streams.stream_log_push_ingest, streams.STREAM_LOG_PUSH_INGEST_SQL),
    (streams.stream_log_level_batches, streams.STREAM_LOG_LEVEL_BATCHES_SQL),
    (streams.stream_log_pull_ingest, streams.STREAM_LOG_PULL_INGEST_SQL),
    (streams.stream_batch_word_count, streams.STREAM_BATCH_WORD_COUNT_SQL),
    (streams.stream_running_word_count, streams.STREAM_RUNNING_WORD_COUNT_SQL),
    (streams.stream_word_counter_upsert, streams.STREAM_WORD_COUNTER_UPSERT_SQL),
    (streams.word_count_client_export, streams.WORD_COUNT_CLIENT_EXPORT_SQL),
    (streams.stream_batch_row_counts, streams.STREAM_BATCH_ROW_COUNTS_SQL),
    (counters.counter_delta_merge, counters.COUNTER_DELTA_MERGE_SQL),
    (text.text_next_words, text.TEXT_NEXT_WORDS_SQL),
    (documents.document_keywords, documents.DOCUMENT_KEYWORDS_SQL),
    (payroll.staff_pay_equity, payroll.STAFF_PAY_EQUITY_SQL),
    (log_table.log_event_table, log_table.LOG_EVENT_TABLE_SQL),
    (live_tables.stream_department_totals, live_tables.STREAM_DEPARTMENT_TOTALS_SQL),
    (live_tables.stream_purchase_clicks, live_tables.STREAM_PURCHASE_CLICKS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, job, sql, which):
    from tests.conftest import data_root
    import os

    d = os.path.join(data_root(), which)
    df = job(spark, d)
    assert_same_rows(df, duck(d, sql), ordered=df.columns[0] == "pos")
