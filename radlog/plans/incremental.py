"""Incremental maintenance of derived tables: merges, upserts and applied-batch records.

Every table lives in a folder on the cluster file system and changes only by
publishing a new, complete subfolder (see :mod:`radlog.sources.publish`):

* store events are append-only: each batch publishes ``batch=<batch>`` holding
  only lines whose (log_file, line_no) the table does not hold yet, so a merge
  reads the existing keys (two columns) and writes only new rows;
* the AI timing table and the study key dimension are small (one row per
  series or study) and are rewritten as a new version ``v=<seq>`` per batch,
  merged with a full outer join, never recomputed from the logs.

A batch that was already applied is a no-op, and a stopped run is rerun from
the last published version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.functions.logline import wall_clock
from radlog.operators import ai as A
from radlog.operators import keys as K
from radlog.operators import store as S
from radlog.session import new_work_dir
from radlog.sources import publish as P
from radlog.sources.tables import ai_lines, server_lines, study_keys

# The collection instant that separates the first batch from the second in the bundled jobs.
SECOND_BATCH_FROM = dt.datetime(2026, 4, 16, 0, 0, 0)
# Lines of one log file that a single task writes at most.
BLOCK_LINES = 1 << 20


def _before(df: DataFrame, t: dt.datetime) -> DataFrame:
    return df.filter(F.col("collected_at") < wall_clock(t))


def _from(df: DataFrame, t: dt.datetime) -> DataFrame:
    return df.filter(F.col("collected_at") >= wall_clock(t))


# Store events: append-only parts ----------------------------------------------

def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The published batches of an append-only table at ``root`` (``batch=<id>/log_file=<name>``).

    The table is read from its root, so ``log_file`` is a partition column and
    filters on it prune whole folders.
    """
    if not any(n.startswith("batch=") for n in P.published_children(spark, root)):
        return spark.createDataFrame([], schema)
    columns = [f.split()[0] for f in schema.split(", ")]
    # The declared schema holds where no batch has stored an event yet.
    return spark.read.schema(schema).parquet(root).select(*columns)


_EVENT_SCHEMA = ("log_file string, line_no bigint, time timestamp_ntz, type string, module string, level string, "
                 "study_uid string, series_uid string, instance_uid string, accession string")


def merge_store_events(spark: SparkSession, lines: DataFrame, root: str, batch: str) -> bool:
    """Merge the store events of a batch of lines into the table at ``root``.

    Keys already in the table are left unchanged; new keys are appended as part
    ``batch=<batch>``.  Returns False when the batch was already merged.

    Each part is partitioned by log file (one folder per file, rows sorted by
    line), and the existing keys are read only for the log files the batch
    touches; their names come from the name column alone, so the batch is parsed once.
    """
    target = f"{root}/batch={batch}"
    if P.is_published(spark, target):
        return False
    events = S.store_events(lines).select(*S.EVENT_COLUMNS)
    files = lines.select("log_file").distinct()
    existing = read_parts(spark, root, _EVENT_SCHEMA).select("log_file", "line_no").join(files, "log_file", "left_semi")
    # Blocks of a file's lines: a large file is written by several tasks, and each
    # task writes into few file folders.  Ranges would need all events twice, as
    # their bounds are found by a run of their own.
    new = (events.join(existing, ["log_file", "line_no"], "left_anti")
           .repartition("log_file", F.floor(F.col("line_no") / F.lit(BLOCK_LINES))).sortWithinPartitions("log_file", "line_no"))
    return P.publish(spark, new, target, partition_by=["log_file"])


def store_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the events table from lines collected before the boundary, merge the rest twice."""
    lines = server_lines(spark, folder, "log_file", "line_no", "line", "collected_at")
    root = new_work_dir(spark, "store_events")
    merge_store_events(spark, _before(lines, SECOND_BATCH_FROM), root, "1")
    merge_store_events(spark, _from(lines, SECOND_BATCH_FROM), root, "2")
    merge_store_events(spark, _from(lines, SECOND_BATCH_FROM), root, "2")
    return read_parts(spark, root, _EVENT_SCHEMA)


# Versioned small tables ------------------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[str]:
    return [n for n in P.published_children(spark, root) if n.startswith("v=")]


def _next_version(versions: list[str]) -> str:
    last = int(versions[-1].split("=")[1].split("_")[0]) if versions else 0
    return f"v={last + 1:06d}"


_TIMING_SCHEMA = ("accession string, series_no string, pipeline_start timestamp_ntz, pipeline_end timestamp_ntz, "
                  "push_start timestamp_ntz, push_stop timestamp_ntz, pipeline_time double, push_time double, "
                  "AI_plus_push double")


def upsert_ai_timing(spark: SparkSession, lines: DataFrame, root: str, batch: str) -> bool:
    """Upsert the stage times of a batch of worker lines into the timing table at ``root``.

    A new key is inserted; for an existing key every stage time becomes the
    later of old and new, and the durations are recomputed.  The batch name is
    part of the version name, so a batch is applied once.
    """
    versions = _versions(spark, root)
    if any(v.endswith(f"_{batch}") for v in versions):
        return False
    new = A.stage_times(A.ai_events_raw(lines))
    if versions:
        old = spark.read.parquet(f"{root}/{versions[-1]}")
        j = old.alias("o").join(new.alias("n"), ["accession", "series_no"], "full")
        merged = j.select("accession", "series_no",
                          *[F.greatest(F.col(f"o.{e}"), F.col(f"n.{e}")).alias(e) for e in A.EVENTS])
    else:
        merged = new
    return P.publish(spark, A.with_durations(merged), f"{root}/{_next_version(versions)}_{batch}")


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{versions[-1]}")


def ai_timing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the AI timing table from early lines, then upsert later lines (twice, idempotently)."""
    lines = ai_lines(spark, folder, "log_file", "line_no", "line", "collected_at")
    root = new_work_dir(spark, "ai_timing")
    upsert_ai_timing(spark, _before(lines, SECOND_BATCH_FROM), root, "1")
    upsert_ai_timing(spark, _from(lines, SECOND_BATCH_FROM), root, "2")
    upsert_ai_timing(spark, _from(lines, SECOND_BATCH_FROM), root, "2")
    return read_latest(spark, root, _TIMING_SCHEMA)


_STATE_SCHEMA = "study_uid string, accession_number string, key_file string, kind string"


def apply_key_exports(spark: SparkSession, keys: DataFrame, root: str) -> bool:
    """Apply the key export files not yet applied, in ``key_file`` order, as upserts.

    The last row per study over the pending files (by file, then row) replaces
    the dimension's value, NULL included, which equals applying the files one
    at a time.  A version holds the dimension and the names of the files applied
    to it, so one rename publishes both and a stopped run can be rerun.
    """
    versions = _versions(spark, root)
    latest_state = read_latest(spark, root, _STATE_SCHEMA)
    applied = latest_state.where("kind = 'file'").select("key_file")
    pending = keys.select("key_file").distinct().join(applied, "key_file", "left_anti")
    if pending.limit(1).count() == 0:
        return False
    version = _next_version(versions)
    batch = keys.join(pending, "key_file", "left_semi")
    latest = K.latest_accession_per_study(batch).select("study_uid", "accession_number")
    dim = read_dimension(spark, root).join(latest, "study_uid", "left_anti").unionByName(latest)
    files = applied.unionByName(pending)
    state = (dim.withColumn("kind", F.lit("study"))
             .unionByName(files.withColumn("kind", F.lit("file")), allowMissingColumns=True))
    return P.publish(spark, state, f"{root}/{version}", partition_by=["kind"])


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The latest study-to-accession dimension at ``root``."""
    return read_latest(spark, root, _STATE_SCHEMA).where("kind = 'study'").select("study_uid", "accession_number")


def study_key_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the key export files to a study-to-accession dimension (twice, idempotently)."""
    keys = study_keys(spark, folder, "key_file", "row_no", "study_uid", "accession_number")
    root = new_work_dir(spark, "study_keys")
    apply_key_exports(spark, keys, root)
    apply_key_exports(spark, keys, root)
    return read_dimension(spark, root)
