"""Jobs over study trees, the key export, archive listings and their links to the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.operators import ai as AI
from radlog.operators import anomaly as AN
from radlog.operators import archive as AR
from radlog.operators import graph as G
from radlog.operators import keys as K
from radlog.operators import linked as LK
from radlog.operators import results as RS
from radlog.operators import store as S
from radlog.operators import transfer as T
from radlog.operators import trees as TR
from radlog.plans import series_logs
from radlog.plans.ai import parsed_jobs
from radlog.session import checkpoint_root
from radlog.sources import sinks
from radlog.sources.tables import (
    ai_lines, archive_files, current_trees, processed_files, server_lines, study_keys, study_trees,
)

_LINE_COLS = ("log_file", "line_no", "line")


def _events(spark, folder):
    return S.store_events(server_lines(spark, folder, *_LINE_COLS))


def _raw_events(spark, folder):
    return S.store_events_raw(server_lines(spark, folder, *_LINE_COLS))


def _trees(spark, folder):
    return study_trees(spark, folder, "file_name", "doc")


def _facts(spark, folder):
    return TR.tree_study_facts(_trees(spark, folder))


def _keys(spark, folder):
    return study_keys(spark, folder, "key_file", "row_no", "study_uid", "accession_number")


def _archive(spark, folder):
    return archive_files(spark, folder, "path", "is_dir", "length")


# Trees -------------------------------------------------------------------

def tree_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return TR.tree_rejects(_trees(spark, folder))


def tree_studies(spark: SparkSession, folder: str) -> DataFrame:
    return TR.tree_studies(_trees(spark, folder))


def tree_series(spark: SparkSession, folder: str) -> DataFrame:
    return TR.tree_series(_trees(spark, folder))


def tree_study_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts(spark, folder)


def _report(spark, folder):
    """The transfer report, written once to the checkpoint folder for jobs that read it twice.

    The report has one row per series key, far smaller than the logs; reading
    it twice from the checkpoint avoids parsing the logs twice.
    """
    checkpoint_root(spark)
    return T.transfer_report(_raw_events(spark, folder)).checkpoint()


def trees_for_accessions(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trees_for_accessions(_trees(spark, folder), _report(spark, folder).select("accession"))


def described_transfer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LK.described_transfer_summary(_report(spark, folder), _trees(spark, folder), reuse_entries=True)


def run_described_transfer_summary(spark: SparkSession, folder: str, output: str,
                                   rejects_output: str | None = None) -> DataFrame:
    """Write the described summary as CSV, and optionally the unusable tree files."""
    out = described_transfer_summary(spark, folder)
    sinks.write_csv(out, output)
    if rejects_output:
        sinks.write_csv(tree_rejects(spark, folder), rejects_output)
    return out


def incomplete_studies(spark: SparkSession, folder: str) -> DataFrame:
    return LK.incomplete_studies(_raw_events(spark, folder), _facts(spark, folder))


def cpt_transfer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return LK.cpt_transfer_stats(T.study_transfer_summary(_events(spark, folder)), _facts(spark, folder))


def running_instance_total(spark: SparkSession, folder: str) -> DataFrame:
    return LK.running_instance_total(_raw_events(spark, folder), _facts(spark, folder))


def enriched_store_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store events with tree facts, running instance total and archive size.

    The parsed, de-duplicated events feed both the running totals and the
    join, so they are written once to the checkpoint folder (cutting lineage)
    and read twice, instead of parsing the logs twice.
    """
    checkpoint_root(spark)
    events = _events(spark, folder).checkpoint()
    facts = _facts(spark, folder)
    running = LK.running_instance_total(events, facts)
    sizes = LK.study_archive_size(_archive(spark, folder))
    return LK.enriched_store_events(events, facts, running, sizes)


def missing_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    return LK.missing_artifacts(_raw_events(spark, folder), _archive(spark, folder), _trees(spark, folder))


# Key export -----------------------------------------------------------------

def latest_accession_per_study(spark: SparkSession, folder: str) -> DataFrame:
    return K.latest_accession_per_study(_keys(spark, folder))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return K.key_conflicts(_keys(spark, folder))


def accession_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return LK.accession_mismatches(_raw_events(spark, folder), _facts(spark, folder),
                                   K.latest_accession_per_study(_keys(spark, folder)))


def accession_study_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of accessions and studies linked by logs, trees or the key export."""
    ev = _raw_events(spark, folder).select("accession", "study_uid")
    tr = _facts(spark, folder).select("accession", "study_uid")
    ky = K.latest_accession_per_study(_keys(spark, folder)).select(
        F.col("accession_number").alias("accession"), "study_uid")
    return G.accession_study_components(ev.unionByName(tr).unionByName(ky))


def _study_accessions(spark, folder, events):
    return LK.accession_per_study(events, _facts(spark, folder), K.latest_accession_per_study(_keys(spark, folder)))


def accession_per_study(spark: SparkSession, folder: str) -> DataFrame:
    """One accession for every received study, from its tree, the receiver log or the key export."""
    return _study_accessions(spark, folder, _raw_events(spark, folder))


# Archive listing ---------------------------------------------------------------

def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return AR.folder_inventory(_archive(spark, folder),
                               processed_files(spark, folder, "path", "is_dir", "length"))


def study_folder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return AR.study_folder_sizes(_archive(spark, folder))


def series_folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    return AR.series_folder_summary(_archive(spark, folder))


def resolve_study_dirs(spark: SparkSession, folder: str) -> DataFrame:
    studies = _raw_events(spark, folder).filter(F.col("study_uid").isNotNull()).select("study_uid")
    return AR.resolve_study_dirs(studies, _archive(spark, folder))


# Receiver and AI together -----------------------------------------------------------

def _ai_report(spark, folder):
    return AI.ai_timing_report(AI.ai_events_raw(ai_lines(spark, folder, *_LINE_COLS)))


def end_to_end_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return LK.end_to_end_turnaround(_raw_events(spark, folder), _ai_report(spark, folder))


def unprocessed_accessions(spark: SparkSession, folder: str) -> DataFrame:
    return LK.unprocessed_accessions(_events(spark, folder), _ai_report(spark, folder))


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, how far it got from the first received image to collected AI results."""
    checkpoint_root(spark)
    events = _raw_events(spark, folder).filter("study_uid is not null").select("study_uid", "accession", "time").checkpoint()
    rows, _ = RS.parse_stats(RS.stats_files(processed_files(spark, folder, "path", "is_dir", "modified_at", "content")))
    return LK.order_status(events, _study_accessions(spark, folder, events),
                           AR.resolve_study_dirs(events, _archive(spark, folder)), _ai_report(spark, folder), rows)


def described_results(spark: SparkSession, folder: str) -> DataFrame:
    """All AI measurements with their study, series, procedure code, institution and time of receipt."""
    rows, _ = RS.parse_stats(RS.stats_files(processed_files(spark, folder, "path", "is_dir", "modified_at", "content")))
    trees = _trees(spark, folder)
    return LK.described_results(RS.wide_rows(rows, ["label", "volume_ml", "mean_hu"]),
                                series_logs.study_accession_pairs(spark, folder), TR.tree_study_facts(trees),
                                TR.numbered_series(trees), _raw_events(spark, folder))


def transfer_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose transfer is unusually slow or sparse for their institution and receiver node."""
    return AN.transfer_anomalies(_events(spark, folder), _facts(spark, folder))


def run_enrichment(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write enriched store events, missing artifacts, series log locations and the key table.

    The study key table is loaded and written next to the others for reference;
    the enrichment takes accessions from the trees and the logs, not from it.
    """
    events = enriched_store_events(spark, folder)
    sinks.write_parquet(events, f"{output}/enriched_store_events")
    sinks.write_csv(missing_artifacts(spark, folder), f"{output}/missing_artifacts")
    sinks.write_csv(series_logs.series_log_locations(spark, folder), f"{output}/series_log_locations")
    sinks.write_parquet(latest_accession_per_study(spark, folder), f"{output}/study_keys")
    return events


def receiver_tree_series_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Series on one side only of the receiver logs and the latest study trees."""
    return LK.receiver_tree_series_diff(_raw_events(spark, folder), TR.study_series(current_trees(spark, folder)))


def receiver_node_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly store events, studies and instances per receiver node."""
    return LK.receiver_node_load(_events(spark, folder))


def turnaround_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of end-to-end turnaround minutes per AI model."""
    jobs = parsed_jobs(spark, folder)
    report = AI.ai_timing_report(AI.events_of_jobs(jobs))
    turnaround = LK.end_to_end_turnaround(_raw_events(spark, folder), report)
    return LK.turnaround_by_model(turnaround, AI.job_models(jobs))
