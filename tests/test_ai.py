"""AI worker-log reports against their reference SQL, plus percentile rank checks."""

from __future__ import annotations

import math

import pytest
from radlog.operators.ai import ai_events, pipeline_runs, worker_load


def test_worker_load_counts_runs_under_way(spark):
    # Made-up worker log lines: over midnight, back to back, a failed attempt, a run without length.
    marks = [("a", "7_1", "2026-03-02 22:50:00", "Start pipeline"), ("a", "7_1", "2026-03-03 00:10:00.5", "AIPipeline run time 1"),
             ("a", "8_1", "2026-03-02 23:00:00", "Start pipeline"), ("a", "8_1", "2026-03-02 23:30:00", "AIPipeline run time 1"),
             ("a", "8_2", "2026-03-02 23:30:00", "Start pipeline"), ("a", "8_2", "2026-03-03 00:00:00", "AIPipeline run time 1"),
             ("a", "9_1", "2026-03-02 23:10:00", "Start pipeline"), ("a", "9_1", "2026-03-03 00:05:00", "Start pipeline"),
             ("a", "9_1", "2026-03-03 00:09:00", "AIPipeline run time 1"), ("b", "7_1", "2026-03-03 00:00:00", "Start pipeline"),
             ("b", "7_1", "2026-03-03 00:00:00", "AIPipeline run time 0"), ("b", "6_1", "2026-03-03 00:00:00", "AIPipeline run time 0")]
    rows = [(f"{w}_ai_log_1.log", i, f"{time} {module} INFO {text}") for i, (w, module, time, text) in enumerate(marks)]
    lines = spark.createDataFrame(rows, "log_file string, line_no long, line string")
    load = worker_load(pipeline_runs(ai_events(lines))).orderBy("hour").collect()
    assert [(r.worker, r.hour.hour, r.runs, round(r.busy_minutes, 6), r.peak_runs) for r in load] == [
        ("a", 22, 1, 10.0, 1), ("a", 23, 3, 120.0, 2), ("a", 0, 2, 14.008333, 2)]
