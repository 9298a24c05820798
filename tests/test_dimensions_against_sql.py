"""Dimension and registry jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from loadcurve.plans import dimension_reports as M
from tests.conftest import compare_with_sql

CASES = [
    (M.project_columns, M.PROJECT_COLUMNS_SQL),
    (M.filter_threshold, M.FILTER_THRESHOLD_SQL),
    (M.filter_name_prefix, M.FILTER_NAME_PREFIX_SQL),
    (M.filter_is_null, M.FILTER_IS_NULL_SQL),
    (M.dimension_inner_join, M.DIMENSION_INNER_JOIN_SQL),
    (M.dimension_left_join, M.DIMENSION_LEFT_JOIN_SQL),
    (M.distinct_types, M.DISTINCT_TYPES_SQL),
    (M.top_k_by_capacity, M.TOP_K_BY_CAPACITY_SQL),
    (M.csv_permissive_scan, M.CSV_PERMISSIVE_SCAN_SQL),
    (M.capacity_by_type, M.CAPACITY_BY_TYPE_SQL),
    (M.filtered_csv_export, M.FILTERED_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    folder, duck = dataset
    compare_with_sql(job(spark, folder), duck, sql)
