"""Reference SQL by query name: DuckDB statements over the input tables
(registered as views under their table names) that state what each query
returns. Used by the test-suite to check the Spark results."""

from __future__ import annotations

from erario.plans import audits_sql as a
from erario.plans import quality_sql as q
from erario.plans import reports_sql as r


def reference_sql() -> dict[str, str]:
    return {
        "total_paid_in_year": r.TOTAL_PAID_IN_YEAR_SQL,
        "committed_in_month": r.COMMITTED_IN_MONTH_SQL,
        "top_agencies": r.TOP_AGENCIES_SQL,
        "month_expenses": r.MONTH_EXPENSES_SQL,
        "monthly_totals_by_agency": r.MONTHLY_TOTALS_BY_AGENCY_SQL,
        "execution_rates_by_agency_year": r.EXECUTION_RATES_BY_AGENCY_YEAR_SQL,
        "year_over_year_by_agency": r.YEAR_OVER_YEAR_BY_AGENCY_SQL,
        "cumulative_paid_by_month": r.CUMULATIVE_PAID_BY_MONTH_SQL,
        "month_over_month_change": r.MONTH_OVER_MONTH_CHANGE_SQL,
        "semester_totals": r.SEMESTER_TOTALS_SQL,
        "top_units_per_agency": r.TOP_UNITS_PER_AGENCY_SQL,
        "agency_share_of_year": r.AGENCY_SHARE_OF_YEAR_SQL,
        "monthly_pivot_by_agency": r.MONTHLY_PIVOT_BY_AGENCY_SQL,
        "spending_cube": r.SPENDING_CUBE_SQL,
        "carried_payables_balance": r.CARRIED_PAYABLES_BALANCE_SQL,
        "unpaid_verified_by_unit": r.UNPAID_VERIFIED_BY_UNIT_SQL,
        "posting_outliers": r.POSTING_OUTLIERS_SQL,
        "orphan_fact_keys": r.ORPHAN_FACT_KEYS_SQL,
        "paid_forecast_by_agency": r.PAID_FORECAST_BY_AGENCY_SQL,
        "star_join": r.STAR_JOIN_SQL,
        "format_brl": r.FORMAT_BRL_SQL,
        "row_to_text": r.ROW_TO_TEXT_SQL,
        "fact_month_freshness": r.FACT_MONTH_FRESHNESS_SQL,
        "query_answer": r.QUERY_ANSWER_SQL,
        "gold_sql": r.PAID_BY_YEAR_AND_AGENCY_SQL,
        "parse_brl_amounts": q.PARSE_BRL_AMOUNTS_SQL,
        "cast_code_columns": q.CAST_CODE_COLUMNS_SQL,
        "period_split": q.PERIOD_SPLIT_SQL,
        "bronze_day_summary": q.BRONZE_DAY_SUMMARY_SQL,
        "code_parse_failures": q.CODE_PARSE_FAILURES_SQL,
        "period_parse_failures": q.PERIOD_PARSE_FAILURES_SQL,
        "amount_parse_quarantine": q.AMOUNT_PARSE_QUARANTINE_SQL,
        "reload_duplicate_files": q.RELOAD_DUPLICATE_FILES_SQL,
        "duplicate_row_groups": q.DUPLICATE_ROW_GROUPS_SQL,
        "late_postings": q.LATE_POSTINGS_SQL,
        "stream_late_postings": q.LATE_ROWS_SQL,
        "spending_by_program_action": q.SPENDING_BY_PROGRAM_ACTION_SQL,
        "top_actions_in_year": q.TOP_ACTIONS_IN_YEAR_SQL,
        "spending_by_function": q.SPENDING_BY_FUNCTION_SQL,
        "economic_category_split": q.ECONOMIC_CATEGORY_SPLIT_SQL,
        "spending_by_subordinate_agency": q.SPENDING_BY_SUBORDINATE_AGENCY_SQL,
        "agency_hierarchy_rollup": q.AGENCY_HIERARCHY_ROLLUP_SQL,
        "distinct_counts_by_agency": q.DISTINCT_COUNTS_BY_AGENCY_SQL,
        "unit_activity_span": q.UNIT_ACTIVITY_SPAN_SQL,
        "annulments_by_agency": q.ANNULMENTS_BY_AGENCY_SQL,
        "code_name_conflicts": q.CODE_NAME_CONFLICTS_SQL,
        "column_quality_profile": q.COLUMN_QUALITY_PROFILE_SQL,
        "dim_orgao": q.DIM_ORGAO_SQL,
        "dim_gestao": q.DIM_GESTAO_SQL,
        "dim_unidade_gestora": q.DIM_UNIDADE_GESTORA_SQL,
        "dim_unidade_orcamentaria": q.DIM_UNIDADE_ORCAMENTARIA_SQL,
        "dim_tempo": q.DIM_TEMPO_SQL,
        "stream_monthly_totals": q.STREAM_MONTHLY_TOTALS_SQL,
        "stream_bronze_day_summary": q.STREAM_BRONZE_DAY_SUMMARY_SQL,
        "gold_bronze_reconciliation": a.GOLD_BRONZE_RECONCILIATION_SQL,
        "first_digit_audit": a.FIRST_DIGIT_AUDIT_SQL,
        "repeated_payments": a.REPEATED_PAYMENTS_SQL,
        "unpaid_ageing_by_unit": a.UNPAID_AGEING_BY_UNIT_SQL,
        "code_name_history": a.CODE_NAME_HISTORY_SQL,
    }
