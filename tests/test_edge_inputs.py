"""Inputs at the edge of what the readers accept.  All documents, lines and keys are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from radlog.functions import logline as L
from radlog.operators import transfer as T
from radlog.operators import trees as TR
from radlog.plans import incremental as I

LINE_SCHEMA = "log_file string, line_no bigint, line string, collected_at timestamp_ntz"


def test_tree_validity_follows_the_json_itself(spark):
    docs = {
        "array": ("[1]", "no_study_list"), "null": ("null", "no_study_list"),
        "object": ('{"StudyList": {}}', "no_study_list"), "text": ('{"StudyList": "x"}', "no_study_list"),
        "odd_tag": ('{"StudyList": [{"StudyInstanceUID": {"Value": ["1.2"]}, "StudyDescription": "plain"}]}', None),
        "trailing": ('{"StudyList": []} xyz', "bad_json"), "truncated": ('{"StudyList": [', "bad_json"),
        "closed": ('{"StudyList": []}] x', "bad_json"), "two": ('{"StudyList": []}, {}', "bad_json"),
        "listed": ('[{"StudyList": []}]', "no_study_list"), "not_a_number": ('{"StudyList": [], "a": NaN}', "bad_json"),
        "repeated": ('{"StudyList": [{"StudyInstanceUID": {"vr": "UI", "vr": "UI", "Value": ["1.3"]}}]}', None),
        "empty": ('{"StudyList": []}', None), "blank": ("", "bad_json"), "none": (None, "bad_json"),
    }
    trees = spark.createDataFrame([(k, v[0]) for k, v in docs.items()], "file_name string, doc string")
    found = {r.file_name: r.reason for r in TR.tree_rejects(trees).collect()}
    assert found == {k: v[1] for k, v in docs.items() if v[1]}
    assert [(r.file_name, r.study_uid) for r in TR.tree_studies(trees).orderBy("study_uid").collect()] == [
        ("odd_tag", "1.2"), ("repeated", "1.3")]


def test_message_of_short_lines(spark):
    lines = spark.createDataFrame([("2026-03-02 08:00:00 m INFO",), ("2026-03-02 08:00:00 m",),
                                   ("2026-03-02 08:00:00 m INFO a b",)], "line string")
    found = [r.m for r in L.with_tokens(lines).select(L.message(F.col("tokens")).alias("m")).collect()]
    assert found == ["", None, "a b"]


def test_clock_hour_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # This wall-clock time does not exist in Berlin.
        df = spark.sql("select timestamp_ntz '2026-03-29 02:30:15.25' as t")
        assert df.select(T.clock_hour(F.col("t")).cast("string").alias("h")).first().h == "2026-03-29 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merge_survives_batches_without_events(spark, tmp_path):
    t = dt.datetime(2026, 3, 2, 8)
    name = "dicom_server_log_2026-03-02_a.log"
    plain = spark.createDataFrame([(name, 1, "2026-03-02 08:00:00 m INFO nothing", t)], LINE_SCHEMA)
    store = spark.createDataFrame([(name, 2, "2026-03-02 08:00:01 m INFO C-STORE: 1.2,1.2.3,1.2.3.4", t)], LINE_SCHEMA)
    for batch, lines in enumerate([plain, store, plain, store]):
        assert I.merge_store_events(spark, lines, str(tmp_path), str(batch))
    found = I.read_parts(spark, str(tmp_path), I._EVENT_SCHEMA).select("log_file", "line_no").collect()
    assert [tuple(r) for r in found] == [(name, 2)]


def test_key_exports_apply_once(spark, tmp_path):
    schema = "key_file string, row_no bigint, study_uid string, accession_number string"
    first = spark.createDataFrame([("k1", 1, "1.2", "A")], schema)
    both = first.union(spark.createDataFrame([("k2", 1, "1.2", "B"), ("k2", 2, "1.3", None)], schema))
    assert I.apply_key_exports(spark, first, str(tmp_path))
    assert I.apply_key_exports(spark, both, str(tmp_path))
    assert not I.apply_key_exports(spark, both, str(tmp_path))
    assert {tuple(r) for r in I.read_dimension(spark, str(tmp_path)).collect()} == {("1.2", "B"), ("1.3", None)}
