"""Receiver-log reports against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from radlog.operators import receiver_sql as Q
from radlog.plans import receiver as R
from tests.compare import assert_same_rows

CASES = [
    ("store_events", R.store_events, Q.STORE_EVENTS_SQL),
    ("store_rejects", R.store_rejects, Q.STORE_REJECTS_SQL),
    ("transfer_report", R.transfer_report, Q.TRANSFER_REPORT_SQL),
    ("study_transfer_summary", R.study_transfer_summary, Q.STUDY_TRANSFER_SUMMARY_SQL),
    ("series_transfer_summary", R.series_transfer_summary, Q.SERIES_TRANSFER_SUMMARY_SQL),
    ("distinct_series_keys", R.distinct_series_keys, Q.DISTINCT_SERIES_KEYS_SQL),
    ("distinct_accessions", R.distinct_accessions, Q.DISTINCT_ACCESSIONS_SQL),
    ("resent_instances", R.resent_instances, Q.RESENT_INSTANCES_SQL),
    ("split_instances", R.split_instances, Q.SPLIT_INSTANCES_SQL),
    ("hourly_store_volume", R.hourly_store_volume, Q.HOURLY_STORE_VOLUME_SQL),
    ("transfer_gaps", R.transfer_gaps, Q.TRANSFER_GAPS_SQL),
    ("transfer_sessions", R.transfer_sessions, Q.TRANSFER_SESSIONS_SQL),
    ("heavy_studies_topk", R.heavy_studies_topk, Q.HEAVY_STUDIES_TOPK_SQL),
    ("log_file_summary", R.log_file_summary, Q.LOG_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, folder), folder, sql)
    if name in ("store_events", "transfer_report"):
        assert n > 0


@pytest.mark.parametrize("job", [R.store_events, R.approx_instances_per_study])
def test_copies_are_removed_after_the_shuffle(spark, small, job):
    # Before it, a task would hold all events of its split to find copies that are rare.
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
