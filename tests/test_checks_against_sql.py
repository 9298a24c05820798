"""Table checks and batch loads against their reference SQL."""

from __future__ import annotations

import pytest

from loadcurve.plans import batch_loads as L
from loadcurve.plans import table_checks as T
from tests.conftest import compare_with_sql

CASES = [
    (T.table_constraints_check, T.TABLE_CONSTRAINTS_CHECK_SQL),
    (T.key_uniqueness_check, T.KEY_UNIQUENESS_CHECK_SQL),
    (T.batch_scope_check, T.BATCH_SCOPE_CHECK_SQL),
    (T.range_check, T.RANGE_CHECK_SQL),
    (T.gap_ack_audit, T.GAP_ACK_AUDIT_SQL),
    (T.capture_gaps, T.CAPTURE_GAPS_SQL),
    (T.source_agreement, T.SOURCE_AGREEMENT_SQL),
    (T.backfill_derived_column, T.BACKFILL_DERIVED_COLUMN_SQL),
    (L.replace_month, L.REPLACE_MONTH_SQL),
    (L.replace_day, L.REPLACE_DAY_SQL),
    (L.upsert_by_key, L.UPSERT_BY_KEY_SQL),
    (L.batch_log_apply, L.BATCH_LOG_APPLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    folder, duck = dataset
    compare_with_sql(job(spark, folder), duck, sql)
