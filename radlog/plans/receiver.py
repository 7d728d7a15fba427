"""Receiver-log jobs: read the line table from a folder and return a report.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.  ``run_transfer_report`` is the
command-line style job that writes the flagship report as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlog.operators import store as S
from radlog.operators import transfer as T
from radlog.sources import sinks
from radlog.sources.tables import server_lines

_LINE_COLS = ("log_file", "line_no", "line")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return S.store_events(server_lines(spark, folder, *_LINE_COLS))


def _raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return S.store_events_raw(server_lines(spark, folder, *_LINE_COLS))


def store_events(spark: SparkSession, folder: str) -> DataFrame:
    """C-STORE events parsed from receiver logs, one per log line."""
    return _events(spark, folder).select(*S.EVENT_COLUMNS)


def store_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver store lines that cannot be parsed, with the reason."""
    return S.store_rejects(server_lines(spark, folder, *_LINE_COLS))


def transfer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: transfer minutes, instance counts and bounds per accession, study and series."""
    return T.transfer_report(_raw_events(spark, folder))


def study_transfer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.study_transfer_summary(_events(spark, folder))


def series_transfer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.series_transfer_summary(_events(spark, folder))


def distinct_series_keys(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_series_keys(_raw_events(spark, folder))


def distinct_accessions(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_accessions(_raw_events(spark, folder))


def resent_instances(spark: SparkSession, folder: str) -> DataFrame:
    return T.resent_instances(_events(spark, folder))


def split_instances(spark: SparkSession, folder: str) -> DataFrame:
    return T.split_instances(_raw_events(spark, folder))


def hourly_store_volume(spark: SparkSession, folder: str) -> DataFrame:
    return T.hourly_store_volume(_events(spark, folder))


def transfer_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return T.transfer_gaps(_raw_events(spark, folder))


def transfer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return T.transfer_sessions(_events(spark, folder))


def heavy_studies_topk(spark: SparkSession, folder: str) -> DataFrame:
    return T.heavy_studies_topk(_events(spark, folder))


def approx_instances_per_study(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_instances_per_study(_events(spark, folder))


def log_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.log_file_summary(server_lines(spark, folder, "log_file", "line_no", "line", "collected_at"))


def run_transfer_report(spark: SparkSession, folder: str, output: str,
                        rejects_output: str | None = None) -> DataFrame:
    """Compute the transfer report and write it as CSV with a header, overwriting.

    Optionally writes the rejected store lines next to it for review.
    """
    report = transfer_report(spark, folder)
    sinks.write_csv(report.orderBy("accession", "study_uid", "series_uid"), output)
    if rejects_output:
        sinks.write_csv(store_rejects(spark, folder), rejects_output)
    return report
