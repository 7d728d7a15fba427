"""Receiver (DICOM C-STORE) log lines to store events and rejects.

A receiver line is a row of the line table whose file name starts with the
receiver prefix.  A store event is a line that contains ``C-STORE``, has at
least four tokens, a valid time and ``C-STORE: `` in its message.  The payload
after the marker is split on commas without trimming: three fields are study,
series and instance UIDs; four put the accession first; any other count leaves
all four identifiers NULL.

All parsing is built-in column expressions, so it runs inside whole-stage
codegen on the executors in the same stage as the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlog.functions import logline as L

RECEIVER_PREFIX = "dicom_server_log_"
STORE = "C-STORE"
STORE_MARKER = "C-STORE: "

EVENT_COLUMNS = ["log_file", "line_no", "time", "type", "module", "level",
                 "study_uid", "series_uid", "instance_uid", "accession"]


def receiver_lines(lines: DataFrame, prefix: str = RECEIVER_PREFIX) -> DataFrame:
    """Keep lines of receiver log files, picked by file name prefix.

    ``startswith`` is pushed into the Parquet scan as a filter.
    """
    return lines.filter(F.col("log_file").startswith(prefix))


def store_candidates(lines: DataFrame) -> DataFrame:
    """Lines mentioning ``C-STORE`` with at least four tokens, tokenized.

    Adds ``tokens``, ``time``, ``module``, ``level`` and ``message``.  The cheap
    ``contains`` test runs before any regular expression.
    """
    cand = lines.filter(F.col("line").contains(STORE))
    cand = L.with_tokens(cand).filter(F.col("ntokens") >= 4)
    return L.evaluate_once(cand, module=L.module(F.col("tokens")), level=L.level(F.col("tokens")),
                           message=L.strip(L.message(F.col("tokens"))))


def _payload_fields(message):
    payload = F.split_part(message, F.lit(STORE_MARKER), F.lit(2))
    return F.split(payload, ",", -1)


def parse_store_events(candidates: DataFrame) -> DataFrame:
    """Store events from tokenized candidates (no de-duplication)."""
    ev = candidates.filter(F.col("time").isNotNull() & F.col("message").contains(STORE_MARKER))
    ev = ev.withColumn("_f", _payload_fields(F.col("message"))).withColumn("_n", F.size("_f"))
    n, f = F.col("_n"), F.col("_f")

    def field(pos3, pos4):
        out = F.when(n == 4, F.get(f, pos4))
        return out.when(n == 3, F.get(f, pos3)) if pos3 is not None else out

    return ev.select(
        "log_file", "line_no", "time",
        F.lit("C-STORE").alias("type"),
        "module", "level",
        field(0, 1).alias("study_uid"),
        field(1, 2).alias("series_uid"),
        field(2, 3).alias("instance_uid"),
        field(None, 0).alias("accession"),
    )


def store_events_raw(lines: DataFrame, prefix: str = RECEIVER_PREFIX) -> DataFrame:
    """Store events of receiver lines, one per stored row (shipper copies kept).

    Use this when the consumer is insensitive to exact copies (min, max,
    distinct counts); it saves the shuffle that de-duplication needs.
    """
    return parse_store_events(store_candidates(receiver_lines(lines, prefix)))


def store_events(lines: DataFrame, prefix: str = RECEIVER_PREFIX) -> DataFrame:
    """One store event per distinct ``(log_file, line_no)``.

    Rows that share ``(log_file, line_no)`` are copies made by the log shipper,
    so their parsed events are equal and ``distinct`` keeps exactly one.  It
    runs after parsing and filtering, on compact parsed rows.  Copies are rare,
    so removing them before the shuffle would only hold all events of an input
    split in memory; the events are dealt out by their key first, and later
    joins on the key find them in place.
    """
    return store_events_raw(lines, prefix).repartition("log_file", "line_no").distinct()


def store_rejects(lines: DataFrame, prefix: str = RECEIVER_PREFIX) -> DataFrame:
    """Receiver lines that look like store requests but cannot be parsed.

    reason is ``bad_time`` when tokens one and two are not a valid time, else
    ``no_payload`` when the message lacks ``C-STORE: ``.
    """
    cand = store_candidates(receiver_lines(lines, prefix))
    reason = (F.when(F.col("time").isNull(), F.lit("bad_time"))
               .when(~F.coalesce(F.col("message").contains(STORE_MARKER), F.lit(False)),
                     F.lit("no_payload")))
    return (cand.select("log_file", "line_no", "line", reason.alias("reason"))
                .filter(F.col("reason").isNotNull())
                .distinct())


def log_file_summary(lines: DataFrame, prefix: str = RECEIVER_PREFIX) -> DataFrame:
    """Per log file of the line table: selection, line, event and reject counts, times.

    Every file is summarised, selected or not, and the store-event and reject
    rules are applied to each file regardless of its name.  Lines are first
    reduced to one row per (log_file, line_no) carrying only flags and the
    time, so the per-file aggregate never sees the line text, and a very large
    file is spread over many tasks by the first shuffle.
    """
    toks = L.with_tokens(lines)
    msg = L.strip(L.message(F.col("tokens")))
    has_store = F.col("line").contains(STORE) & (F.col("ntokens") >= 4)
    has_marker = F.coalesce(msg.contains(STORE_MARKER), F.lit(False))
    is_event = has_store & F.col("time").isNotNull() & has_marker
    is_reject = has_store & (F.col("time").isNull() | ~has_marker)
    per_line = (toks.select("log_file", "line_no", "time", "collected_at",
                            is_event.cast("int").alias("ev"), is_reject.cast("int").alias("rej"))
                .groupBy("log_file", "line_no")
                .agg(F.max("time").alias("time"), F.max("collected_at").alias("collected_at"),
                     F.max("ev").alias("ev"), F.max("rej").alias("rej")))
    per_file = (per_line.groupBy("log_file")
                .agg(F.count("*").alias("lines"),
                     F.sum("ev").cast("bigint").alias("store_events"),
                     F.sum("rej").cast("bigint").alias("rejects"),
                     F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                     F.max("collected_at").alias("last_collected_at")))
    return per_file.select(
        "log_file", F.col("log_file").startswith(prefix).alias("selected"),
        "lines", "store_events", "rejects", "first_time", "last_time", "last_collected_at",
        L.minutes_between(F.col("last_time"), F.col("last_collected_at")).alias("collect_delay_minutes"))
