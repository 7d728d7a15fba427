"""Incremental merges and upserts end equal to the full recomputation, and reruns change nothing."""

from __future__ import annotations

import pytest

from radlog.operators import ai_sql, linked_sql, receiver_sql
from radlog.plans import incremental as I
from radlog.sources.tables import ai_lines, server_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_store_events_merge_equals_full_build(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(I.store_events_merge(spark, folder), folder, receiver_sql.STORE_EVENTS_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ai_timing_upsert_equals_full_report(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(I.ai_timing_upsert(spark, folder), folder, ai_sql.AI_TIMING_REPORT_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_study_key_upsert_equals_latest_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(I.study_key_upsert(spark, folder), folder, linked_sql.STUDY_KEY_UPSERT_SQL)


def test_repeated_batches_are_no_ops(spark, small, scratch):
    lines = server_lines(spark, small, "log_file", "line_no", "line", "collected_at")
    assert I.merge_store_events(spark, lines, scratch + "/ev", "a")
    assert not I.merge_store_events(spark, lines, scratch + "/ev", "a")
    n = I.read_parts(spark, scratch + "/ev", I._EVENT_SCHEMA).count()
    # A different batch holding the same lines adds no rows.
    I.merge_store_events(spark, lines, scratch + "/ev", "b")
    assert I.read_parts(spark, scratch + "/ev", I._EVENT_SCHEMA).count() == n
    ai = ai_lines(spark, small, "log_file", "line_no", "line", "collected_at")
    assert I.upsert_ai_timing(spark, ai, scratch + "/ai", "a")
    assert not I.upsert_ai_timing(spark, ai, scratch + "/ai", "a")
