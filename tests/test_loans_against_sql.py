"""Loans jobs against their reference SQL, on the sf0.01 tables and on the small odd-row copy."""

from __future__ import annotations

import os

import pytest

from curatio.plans import loans
from curatio.plans import loans_sql as sql
from tests.compare import assert_same, duckdb_over

CASES = [
    (loans.loans_missing_years, sql.MISSING_YEARS),
    (loans.loan_fetch_clean, sql.FETCH_CLEAN),
    (loans.loans_upsert_refresh, sql.UPSERT_REFRESH),
    (loans.loans_coverage_manifest, sql.COVERAGE_MANIFEST),
    (loans.loan_field_types, sql.FIELD_TYPES),
    (loans.loans_null_split, sql.NULL_SPLIT),
    (loans.loans_null_profile, sql.NULL_PROFILE),
    (loans.loans_null_map, sql.NULL_MAP),
    (loans.loans_column_duplication, sql.COLUMN_DUPLICATION),
    (loans.loans_value_counts, sql.VALUE_COUNTS),
    (loans.loans_yearly_totals, sql.YEARLY_TOTALS),
    (loans.loans_year_media_pivot, sql.YEAR_MEDIA_PIVOT),
    (loans.loans_contract_violations, sql.CONTRACT_VIOLATIONS),
    (loans.loans_box_summary, sql.BOX_SUMMARY),
    (loans.loans_iqr_outliers, sql.IQR_OUTLIERS),
    (loans.loans_log_z_outliers, sql.LOG_Z_OUTLIERS),
    (loans.loans_title_gini, sql.TITLE_GINI),
    (loans.loans_lorenz_curve, sql.LORENZ_CURVE),
    (loans.loans_pareto_rank, sql.PARETO_RANK),
    (loans.loans_period_movers, sql.PERIOD_MOVERS),
    (loans.loans_yoy_matrix, sql.YOY_MATRIX),
    (loans.loans_top_authors, sql.TOP_AUTHORS),
    (loans.loans_top_authors_per_audience, sql.TOP_AUTHORS_PER_AUDIENCE),
    (loans.loans_leaderboards, sql.LEADERBOARDS),
    (loans.loan_fetch_repair_report, sql.FETCH_REPAIR_REPORT),
    (loans.loans_branch_profile, sql.BRANCH_PROFILE),
    (loans.loans_title_trend, sql.TITLE_TREND),
    (loans.loans_top_years_per_segment, sql.TOP_YEARS_PER_SEGMENT),
    (loans.loan_year_availability, sql.YEAR_AVAILABILITY),
    (loans.loan_page_records, sql.PAGE_RECORDS),
    (loans.loan_request_status, sql.REQUEST_STATUS),
    (loans.loan_page_report, sql.PAGE_REPORT),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, query):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), duckdb_over(folder), query)
