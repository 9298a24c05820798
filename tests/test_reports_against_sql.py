"""Each report job against its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from loadcurve.plans import correlations as C
from loadcurve.plans import demand_reports as D
from tests.conftest import compare_with_sql

CASES = [
    (D.source_precedence, D.SOURCE_PRECEDENCE_SQL),
    (D.resample_hourly_mean, D.RESAMPLE_HOURLY_MEAN_SQL),
    (D.period_slice, D.PERIOD_SLICE_SQL),
    (D.hour_floor_join, D.HOUR_FLOOR_JOIN_SQL),
    (D.grain_match_counts, D.GRAIN_MATCH_COUNTS_SQL),
    (D.unmatched_periods, D.UNMATCHED_PERIODS_SQL),
    (D.pairing_preview, D.PAIRING_PREVIEW_SQL),
    (D.hourly_demand_weather, D.HOURLY_DEMAND_WEATHER_SQL),
    (D.hourly_profile, D.HOURLY_PROFILE_SQL),
    (D.day_type_summary, D.DAY_TYPE_SUMMARY_SQL),
    (D.weekday_mean_excl_holiday, D.WEEKDAY_MEAN_EXCL_HOLIDAY_SQL),
    (D.single_day_audit, D.SINGLE_DAY_AUDIT_SQL),
    (D.weekday_threshold_counts, D.WEEKDAY_THRESHOLD_COUNTS_SQL),
    (D.daily_exceedance, D.DAILY_EXCEEDANCE_SQL),
    (D.incomplete_days, D.INCOMPLETE_DAYS_SQL),
    (D.daily_peak_times, D.DAILY_PEAK_TIMES_SQL),
    (D.daily_area_report, D.DAILY_AREA_REPORT_SQL),
    (D.daily_demand_weather, D.DAILY_DEMAND_WEATHER_SQL),
    (D.intra_hour_ramps, D.INTRA_HOUR_RAMPS_SQL),
    (D.ramp_summary, D.RAMP_SUMMARY_SQL),
    (D.ramp_by_hour, D.RAMP_BY_HOUR_SQL),
    (D.top_ramps, D.TOP_RAMPS_SQL),
    (C.corr_pooled_native, C.CORR_POOLED_NATIVE_SQL),
    (C.corr_pooled_on_hour, C.CORR_POOLED_ON_HOUR_SQL),
    (C.corr_pooled_hourly_mean, C.CORR_POOLED_HOURLY_MEAN_SQL),
    (C.corr_by_hour_on_hour, C.CORR_BY_HOUR_ON_HOUR_SQL),
    (C.corr_by_hour_native, C.CORR_BY_HOUR_NATIVE_SQL),
    (C.corr_by_hour_hourly_mean, C.CORR_BY_HOUR_HOURLY_MEAN_SQL),
    (C.corr_grain_comparison, C.CORR_GRAIN_COMPARISON_SQL),
    (C.correlation_sign_check, C.CORRELATION_SIGN_CHECK_SQL),
    (C.temperature_response, C.TEMPERATURE_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    folder, duck = dataset
    compare_with_sql(job(spark, folder), duck, sql)
