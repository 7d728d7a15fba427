"""The transfer anomaly model flags a planted slow series and scores every series of a group."""

from __future__ import annotations

import datetime as dt

from radlog.operators.anomaly import series_features, transfer_anomalies
from radlog.plans import linked


def test_planted_slow_and_sparse_series(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = []
    # Made-up series for the test: twelve normal ones, one very slow, one with few instances.
    for k in range(14):
        n = 3 if k == 13 else 40
        step = 600 if k == 12 else 2 + (k % 3)
        for i in range(n):
            rows.append((f"dicom_server_log_2026-03-02_rx00a.log", k * 1000 + i,
                         t0 + dt.timedelta(seconds=i * step), f"1.{k}", f"1.{k}.1", f"1.{k}.1.{i}"))
    rows.append((f"dicom_server_log_2026-03-02_rx00a.log", 99999, t0, "1.0", "1.0.1", "1.0.1.0"))
    events = spark.createDataFrame(
        rows, "log_file string, line_no bigint, time timestamp_ntz, study_uid string, series_uid string, "
              "instance_uid string")
    facts = spark.createDataFrame([(f"1.{k}", "North" if k != 99 else None) for k in range(14)],
                                  "study_uid string, institution string")
    out = {r["series_uid"]: r for r in transfer_anomalies(events, facts).collect()}
    assert len(out) == 14
    assert out["1.12.1"]["flag"] == "slow"
    assert out["1.13.1"]["flag"] == "sparse"
    assert all(out[f"1.{k}.1"]["flag"] == "normal" for k in range(12))
    assert {r["node"] for r in out.values()} == {"rx00a"}


def test_runs_on_tables(spark, small):
    df = linked.transfer_anomaly_model(spark, small)
    rows = df.collect()
    assert all(r["flag"] in ("slow", "sparse", "normal", "unscored") for r in rows)
    facts, events = linked._facts(spark, small), linked._events(spark, small)
    assert len(rows) == series_features(events, facts).count()
