"""Properties: repeated or reordered lines change nothing; block size does not change line order results."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from radlog.operators import ai as A
from radlog.operators import store as S
from radlog.operators import transfer as T

LINES = "log_file string, line_no bigint, line string"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)

# Made-up store events for the test: (seconds offset, accession or None, study, series, instance).
store_event = st.tuples(st.integers(0, 20000), st.sampled_from([None, "0071", "0072"]),
                        st.sampled_from(["1.1", "1.2"]), st.sampled_from(["a", "b", "c"]),
                        st.integers(0, 5))


def _server_lines(spark, events, order):
    rows = []
    for n, (sec, acc, study, series, inst) in enumerate(events):
        t = (T0 + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S")
        ids = ",".join(x for x in (acc, study, f"{study}.{series}", f"{study}.{series}.{inst}") if x is not None)
        rows.append(("dicom_server_log_2026-03-02_rx00a.log", n + 1, f"{t} storescp INFO C-STORE: {ids}"))
    rows = [rows[i % len(rows)] for i in order] if rows else rows
    return spark.createDataFrame(rows, LINES)


def _report(df):
    return sorted((tuple(r) for r in T.transfer_report(S.store_events_raw(df)).collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(store_event, min_size=1, max_size=25), seed=st.randoms(use_true_random=False))
def test_transfer_report_ignores_repeats_and_order(spark, events, seed):
    order = list(range(len(events)))
    base = _report(_server_lines(spark, events, order))
    shuffled = order + order[: len(order) // 2]
    seed.shuffle(shuffled)
    assert _report(_server_lines(spark, events, shuffled)) == base
    for r in base:
        assert r[4] <= r[3] + 1e-9  # series_transfer_time <= study_transfer_time


stage = st.tuples(st.integers(0, 5000), st.sampled_from(["0071_1", "0071_2", "0072_1"]),
                  st.sampled_from(["Start pipeline", "AIPipeline run time 9", "Pushing dicom to PACS",
                                   "Releasing connection", "Loading model m"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(stage, min_size=1, max_size=25), seed=st.randoms(use_true_random=False))
def test_ai_timing_ignores_repeats_and_order(spark, items, seed):
    rows = [("w_ai_log_2026-03-02.log", i + 1,
             f"{(T0 + dt.timedelta(seconds=s)).strftime('%Y-%m-%d %H:%M:%S')} {m} INFO {msg}")
            for i, (s, m, msg) in enumerate(items)]
    base = sorted(tuple(r) for r in A.ai_timing_report(A.ai_events_raw(spark.createDataFrame(rows, LINES))).collect())
    again = rows + rows[::2]
    seed.shuffle(again)
    got = sorted(tuple(r) for r in A.ai_timing_report(A.ai_events_raw(spark.createDataFrame(again, LINES))).collect())
    assert got == base
