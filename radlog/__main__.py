"""Command line: run one job and write its report.

    python -m radlog transfer-report   INPUT --output OUT [--rejects OUT2]
    python -m radlog ai-timing-report  INPUT --output OUT [--rejects OUT2]
    python -m radlog described-summary INPUT --output OUT [--rejects OUT2]
    python -m radlog series-catalog    INPUT --output OUT [--rejects OUT2]
    python -m radlog enrich            INPUT --output OUT
    python -m radlog series-log-table  INPUT --output OUT
    python -m radlog store-events      INPUT --output OUT [--rejects OUT2]
    python -m radlog collect-results   INPUT --output OUT [--rejects OUT2]
    python -m radlog publish-reports   RAW   --output OUT

INPUT is ``--tables DIR``, a folder of Parquet tables, or RAW: folders of raw
files given by ``--logs``, ``--trees``, ``--archive``, ``--results`` and
``--keys``, of which a job needs those that it reads.  ``--master`` picks the
Spark master when the job is not started by ``spark-submit``.  Reports are
written as folders of CSV or Parquet part files.
"""

from __future__ import annotations

import argparse

from radlog.plans import ai, archive, linked, receiver, results, series_logs
from radlog.plans.publish import publish_reports
from radlog.session import build_session, new_work_dir
from radlog.sources import sinks
from radlog.sources.raw import RawFolders, import_folders
from radlog.sources.tables import processed_files


def _collect(spark, tables, output, rejects=None):
    """The next collection run into the table folder OUTPUT, all files visible.

    The grown table is exported beside the runs as CSV; REJECTS gets the paths
    of the files that could not be loaded, one per line.
    """
    processed = processed_files(spark, tables, "path", "is_dir", "length", "modified_at", "content")
    results.collect_run(spark, processed, f"{output}/runs", results.next_run(spark, f"{output}/runs"))
    results.compact_runs(spark, f"{output}/runs")
    sinks.write_csv(results.collected_table(spark, f"{output}/runs"), f"{output}/csv")
    if rejects:
        sinks.write_lines(results.collection_errors(spark, f"{output}/runs").distinct(), "path", rejects)


def _store_events(spark, tables, output, rejects=None):
    """The parsed store events as a Parquet table."""
    sinks.write_parquet(receiver.store_events(spark, tables), output)
    if rejects:
        sinks.write_csv(receiver.store_rejects(spark, tables), rejects)


COMMANDS = {
    "transfer-report": receiver.run_transfer_report,
    "ai-timing-report": ai.run_ai_timing_report,
    "described-summary": linked.run_described_transfer_summary,
    "series-catalog": archive.run_series_catalog,
    "enrich": lambda spark, tables, output, rejects=None: linked.run_enrichment(spark, tables, output),
    "series-log-table": lambda spark, tables, output, rejects=None: series_logs.run_series_log_table(
        spark, tables, output),
    "store-events": _store_events,
    "collect-results": _collect,
}


PUBLISH = "publish-reports"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="radlog", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=sorted([*COMMANDS, PUBLISH]))
    parser.add_argument("--tables", help="folder holding the <table>.parquet inputs")
    for kind in RawFolders._fields:
        parser.add_argument(f"--{kind}", help=f"folder of raw {kind} files")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--rejects", help="optional folder for rejected inputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    raw = RawFolders(*[getattr(args, kind) for kind in RawFolders._fields])
    if any(raw) == bool(args.tables) or (args.command == PUBLISH and args.tables):
        parser.error("give either --tables or folders of raw files; publish-reports takes raw files only")
    spark = build_session(args.master, f"radlog-{args.command}")
    if args.command == PUBLISH:
        publish_reports(spark, raw, args.output).show()
        return
    tables = args.tables or import_folders(spark, raw, new_work_dir(spark, "raw-tables"))
    COMMANDS[args.command](spark, tables, args.output, args.rejects)


if __name__ == "__main__":
    main()
