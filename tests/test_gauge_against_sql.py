"""Gauge jobs against their reference SQL, on the sf0.01 tables and on the small odd-row copy."""

from __future__ import annotations

import os

import pytest

from curatio.plans import gauge
from curatio.plans import gauge_sql as sql
from tests.compare import assert_same, duckdb_over

CASES = [
    (gauge.gauge_alert_episodes, sql.ALERT_EPISODES),
    (gauge.gauge_longest_episodes, sql.LONGEST_EPISODES),
    (gauge.gauge_alert_summary, sql.ALERT_SUMMARY),
    (gauge.gauge_alert_seasonality, sql.ALERT_SEASONALITY),
    (gauge.gauge_series_coverage, sql.SERIES_COVERAGE),
    (gauge.gauge_monthly_mean, sql.MONTHLY_MEAN),
    (gauge.gauge_level_describe, sql.LEVEL_DESCRIBE),
    (gauge.gauge_level_moments, sql.LEVEL_MOMENTS),
    (gauge.gauge_level_top_tail, sql.LEVEL_TOP_TAIL),
    (gauge.gauge_group_z_outliers, sql.GROUP_Z_OUTLIERS),
    (gauge.gauge_outliers_in_alert_episodes, sql.OUTLIERS_IN_ALERT_EPISODES),
    (gauge.gauge_flood_flag, sql.FLOOD_FLAG),
    (gauge.gauge_label_mapping, sql.LABEL_MAPPING),
    (gauge.gauge_record_key, sql.RECORD_KEY),
    (gauge.gauge_missing_periods, sql.MISSING_PERIODS),
    (gauge.gauge_coverage_manifest, sql.COVERAGE_MANIFEST),
    (gauge.gauge_update_start, sql.UPDATE_START),
    (gauge.gauge_preferred_source, sql.PREFERRED_SOURCE),
    (gauge.gauge_top_levels, sql.TOP_LEVELS),
    (gauge.gauge_dense_daily_series, sql.DENSE_DAILY_SERIES),
    (gauge.gauge_interpolated_series, sql.INTERPOLATED_SERIES),
    (gauge.gauge_yearly_variability, sql.YEARLY_VARIABILITY),
    (gauge.gauge_stable_years, sql.STABLE_YEARS),
    (gauge.gauge_yearly_histograms, sql.YEARLY_HISTOGRAMS),
    (gauge.gauge_level_histogram, sql.LEVEL_HISTOGRAM),
    (gauge.gauge_validation_report, sql.VALIDATION_REPORT),
    (gauge.gauge_page_records, sql.PAGE_RECORDS),
    (gauge.gauge_new_rows, sql.NEW_ROWS),
    (gauge.gauge_revisions, sql.REVISIONS),
    (gauge.gauge_station_lag, sql.STATION_LAG),
    (gauge.gauge_year_day_matrix, sql.YEAR_DAY_MATRIX),
    (gauge.gauge_append_refresh, sql.APPEND_REFRESH),
    (gauge.gauge_site_z_outliers, sql.SITE_Z_OUTLIERS),
    (gauge.gauge_site_flood_return_periods, sql.SITE_FLOOD_RETURN_PERIODS),
    (gauge.gauge_seasonal_normals, sql.SEASONAL_NORMALS),
    (gauge.gauge_station_agreement, sql.STATION_AGREEMENT),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, query):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), duckdb_over(folder), query)
