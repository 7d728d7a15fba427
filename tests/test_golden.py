"""Small golden cases built in the test, and plan checks for the main jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from radlog.operators import ai as A
from radlog.operators import store as S
from radlog.operators import transfer as T
from radlog.operators import trees as TR
from radlog.plans import linked, receiver

LINES = "log_file string, line_no bigint, line string"
D = dt.datetime


def _lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_receiver_golden(spark):
    # Made-up receiver lines for the test.
    texts = [
        "2024-01-01 10:00:00 server INFO C-STORE: 0071,1.1,1.1.1,i1",
        "2024-01-01 10:00:30 server INFO C-STORE: 0071,1.1,1.1.1,i2",
        "2024-01-01 10:01:30 server INFO C-STORE: 0071,1.1,1.1.1,i2",
        "2024-01-01 10:03:00 server INFO C-STORE: 0071,1.1,1.1.2,i3",
        "2024-01-01 10:04:00 server INFO C-STORE: 1.1,1.1.2,i1",
        "2024-01-01 10:05:00 server INFO Received C-STORE: 1.2,1.2.1,i9",
        "2024-01-01 10:06:00 server INFO C-STORE: only,two",
        "2024-01-01 10:07:00 server ERROR C-STORE failed",
        "2024-01-01 10:08:00 server INFO Association released",
        "C-STORE",
        "2024-01-01 25:61:00 server INFO C-STORE: 0071,1.1,1.1.1,i7",
        "  2024-01-01 10:09:00,5 server INFO C-STORE: 0071,1.1,1.1.1,i1 \r",
    ]
    lines = _lines(spark, "dicom_server_log_2024-01-01_rx00a.log", texts)
    lines = lines.unionByName(lines)  # shipper copies
    ev = S.store_events(lines)
    assert ev.count() == 8
    null_ids = ev.filter(F.col("line_no") == 7).first()
    assert null_ids["study_uid"] is None and null_ids["accession"] is None
    assert ev.filter(F.col("line_no") == 12).first()["time"] == D(2024, 1, 1, 10, 9, 0, 500000)
    rej = {r["line_no"]: r["reason"] for r in S.store_rejects(lines).collect()}
    assert rej == {8: "no_payload", 11: "bad_time"}
    rep = {(r["accession"], r["study_uid"], r["series_uid"]): r for r in T.transfer_report(S.store_events_raw(lines)).collect()}
    assert set(rep) == {("0071", "1.1", "1.1.1"), ("0071", "1.1", "1.1.2"), (None, "1.1", "1.1.2"), (None, "1.2", "1.2.1")}
    r = rep[("0071", "1.1", "1.1.1")]
    assert (r["instances_per_study"], r["instances_per_series"]) == (3, 2)
    assert abs(r["study_transfer_time"] - 9.0083333333) < 1e-6
    assert abs(r["series_transfer_time"] - 9.0083333333) < 1e-6
    assert rep[(None, "1.1", "1.1.2")]["series_transfer_time"] == 1.0
    assert rep[(None, "1.2", "1.2.1")]["study_transfer_time"] == 0.0
    other = _lines(spark, "copy_of_2024-01-01_rx00a.log", texts)
    assert S.store_events(other).count() == 0


def test_ai_golden(spark):
    # Made-up worker lines for the test.
    texts = [
        "2024-01-01 11:00:00 0071_2 INFO Start pipeline",
        "2024-01-01 11:04:30 0071_2 INFO AIPipeline run time 270",
        "2024-01-01 11:05:00 0071_2 INFO Pushing dicom to PACS",
        "2024-01-01 11:05:30 0071_2 INFO Releasing connection",
        "2024-01-01 11:06:00 0071_2 INFO Releasing connection",
        "2024-01-01 12:00:00 0072_10 INFO Start pipeline",
        "2024-01-01 12:02:00 0072_10 INFO AIPipeline run time 120",
        "2024-01-01 12:10:00 0072_10 INFO Releasing connection before Start pipeline",
        "2024-01-01 12:11:00 main INFO Start pipeline",
        "2024-01-01 12:12:00 0073_1 INFO Loading model",
        "2024-01-01 12:13:00 0073_1_x ERROR Start pipeline",
        "Traceback (most recent call last):",
        "2024-01-01 12:14:00 0073_1 ERROR Step failed",
        "Traceback (most recent call last):",
        "ValueError: bad   ",
    ]
    lines = _lines(spark, "w_ai_log_2024-01-01.log", texts)
    rep = {(r["accession"], r["series_no"]): r for r in A.ai_timing_report(A.ai_events_raw(lines)).collect()}
    assert set(rep) == {("0071", "2"), ("0072", "10")}
    assert (rep[("0071", "2")]["pipeline_time"], rep[("0071", "2")]["push_time"],
            rep[("0071", "2")]["AI_plus_push"]) == (4.5, 1.0, 6.0)
    assert rep[("0072", "10")]["pipeline_time"] == -8.0
    assert rep[("0072", "10")]["push_time"] is None
    rej = {r["line_no"]: r["reason"] for r in A.ai_log_rejects(lines).collect()}
    assert rej == {11: "bad_module", 12: "bad_time", 14: "bad_time", 15: "short"}
    fail = A.ai_failure_details(lines).collect()
    assert len(fail) == 1 and fail[0]["line_no"] == 13
    assert fail[0]["traceback"] == "Traceback (most recent call last):\nValueError: bad"


TREE = """{"StudyList": [
  {"StudyInstanceUID": {"Value": ["1.1"]}, "AccessionNumber": {"Value": ["0071"]},
   "StudyDescription": {"Value": ["CT ABDOMEN"]},
   "ProcedureCodeSequence": {"Value": [{"00080100": {"Value": ["P100"]}}]},
   "SeriesList": [
     {"SeriesInstanceUID": {"Value": ["1.1.1"]}, "SeriesDescription": {"Value": ["AXIAL"]},
      "InstitutionName": {"Value": ["North"]}, "InstanceList": [{"n": 1}, {"n": 2}]},
     {"SeriesInstanceUID": {"Value": ["1.1.2"]},
      "InstitutionName": {"Value": ["South"]}, "InstanceList": [{"n": 3}]}]},
  {"StudyInstanceUID": {"Value": ["1.2"]}, "AccessionNumber": {"Value": ["0071"]},
   "StudyDescription": {"Value": ["CT CHEST"]},
   "SeriesList": [
     {"SeriesInstanceUID": {"Value": ["1.2.1"]}, "SeriesDescription": {"Value": []},
      "InstitutionName": {"Value": ["North"]}, "InstanceList": [{"n": 9}]}]}]}"""


def test_tree_golden(spark):
    # Made-up study trees for the test, one of them truncated and one without a study list.
    trees = spark.createDataFrame([("0071.json", TREE), ("1.1.json", TREE), ("bad.json", TREE[:50]),
                                   ("other.json", '{"Studies": []}')], "file_name string, doc string")
    rej = {r["file_name"]: r["reason"] for r in TR.tree_rejects(trees).collect()}
    assert rej == {"bad.json": "bad_json", "other.json": "no_study_list"}
    studies = {(r["file_name"], r["study_uid"]): (r["cpt"], r["study_description"], r["institution"])
               for r in TR.tree_studies(trees).collect()}
    assert studies[("0071.json", "1.1")] == ("P100", "CT ABDOMEN", "North")
    assert studies[("0071.json", "1.2")] == (None, "CT CHEST", "North")
    series = {(r["file_name"], r["series_uid"]): (r["series_description"], r["instance_count"])
              for r in TR.tree_series(trees).collect()}
    assert series[("0071.json", "1.1.2")] == (None, 1)
    assert series[("0071.json", "1.2.1")] == (None, 1)
    facts = [tuple(r) for r in TR.tree_study_facts(trees).collect()]
    assert facts == [("1.1", "P100", "0071", "South", 3)]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [receiver.transfer_report, linked.described_transfer_summary,
                                 linked.enriched_store_events, linked.resolve_study_dirs, receiver.transfer_sessions])
def test_plans_have_no_python_and_no_pair_joins(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIR_NODES), plan


@pytest.mark.parametrize("job", [receiver.transfer_report, receiver.transfer_sessions, receiver.transfer_gaps,
                                 receiver.study_transfer_summary])
def test_receiver_reports_scan_the_log_once(spark, small, job):
    df = job(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert final.count("FileScan parquet") == 1, final
