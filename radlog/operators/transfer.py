"""Transfer metrics over store events: times, instance counts and load.

Scale notes
-----------
* Metrics that do not change when a line is repeated (min, max, distinct
  counts, key sets) read the raw parsed events and skip the de-duplication
  shuffle; metrics that count events read the de-duplicated events.
* The flagship report reduces events once to distinct instance receipts and
  derives keys, series and study metrics from that one shuffle, which Spark
  reuses (``ReusedExchange``) instead of scanning and parsing the text three
  times.
* A QA phantom study can hold a large share of all lines.  Grouped
  aggregates are partial (map-side) and distinct counts are planned by Spark
  as a two-level aggregate keyed by the distinct column, so that study is
  spread over many tasks.  Order-dependent metrics (gaps, sessions) never put
  all events of a study or series in one window partition; they first reduce
  events to fixed time buckets, whose number grows with the time span, not
  with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radlog.functions.logline import minutes_between

REPORT_COLUMNS = [
    "accession", "study_uid", "series_uid",
    "study_transfer_time", "series_transfer_time",
    "instances_per_study", "instances_per_series",
    "study_start_time", "study_stop_time", "series_start_time", "series_stop_time",
]


def _keyed(events: DataFrame) -> DataFrame:
    return events.filter(F.col("study_uid").isNotNull() & F.col("series_uid").isNotNull())


def instance_receipts(events: DataFrame) -> DataFrame:
    """Events reduced to distinct (study, series, instance, accession) with first and last time.

    This is the state the transfer report needs: the report of any set of
    receipts equals the report of the events they came from, and receipts of
    different batches can simply be unioned.
    """
    return (_keyed(events)
            .groupBy("study_uid", "series_uid", "instance_uid", "accession")
            .agg(F.min("time").alias("lo"), F.max("time").alias("hi")))


def transfer_report_from_receipts(receipts: DataFrame) -> DataFrame:
    """The transfer report from instance receipts (duplicates across batches allowed).

    Three aggregates of the receipts give the key set with per-key bounds, the
    series metrics and the study metrics.  Each of them uses the receipts'
    ``lo``/``hi`` bounds: the series bounds are combined with the per-key
    bounds (which they contain, so the result is unchanged).  Were a branch to
    ignore the bounds, Catalyst would drop the receipts aggregate from it as
    redundant and scan and parse the logs again for that branch; with the
    bounds referenced, all branches read one shuffle of receipts.
    """
    keyed = (receipts.groupBy("accession", "study_uid", "series_uid")
             .agg(F.min("lo").alias("key_lo"), F.max("hi").alias("key_hi")))
    series = (receipts.groupBy("study_uid", "series_uid")
              .agg(F.min("lo").alias("s_lo"), F.max("hi").alias("s_hi"),
                   F.count_distinct("instance_uid").alias("instances_per_series")))
    study = (receipts.groupBy("study_uid")
             .agg(F.min("lo").alias("study_start_time"),
                  F.max("hi").alias("study_stop_time"),
                  F.count_distinct("instance_uid").alias("instances_per_study")))
    out = (keyed.join(series, ["study_uid", "series_uid"]).join(study, "study_uid")
           .withColumn("series_start_time", F.least("s_lo", "key_lo"))
           .withColumn("series_stop_time", F.greatest("s_hi", "key_hi")))
    return out.select(
        "accession", "study_uid", "series_uid",
        minutes_between(F.col("study_start_time"), F.col("study_stop_time")).alias("study_transfer_time"),
        minutes_between(F.col("series_start_time"), F.col("series_stop_time")).alias("series_transfer_time"),
        "instances_per_study", "instances_per_series",
        "study_start_time", "study_stop_time", "series_start_time", "series_stop_time",
    )


def transfer_report(events: DataFrame) -> DataFrame:
    """Per (accession, study, series): transfer minutes, instance counts and bounds.

    ``events`` may contain repeated lines; the report does not change.  A NULL
    accession is a key value of its own, so a series logged with and without an
    accession yields two rows with the same metrics.  The inner joins drop
    nothing, since every key comes from the same receipts as the metrics.
    """
    return transfer_report_from_receipts(instance_receipts(events))


def study_transfer_summary(events: DataFrame) -> DataFrame:
    """One row per study: bounds, minutes, distinct instances, events, series, accessions.

    ``events`` must be de-duplicated (one per line), since events are counted.
    """
    return (events.filter(F.col("study_uid").isNotNull())
            .groupBy("study_uid")
            .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.count_distinct("instance_uid").alias("instances"),
                 F.count("*").alias("store_events"),
                 F.count_distinct("series_uid").alias("series"),
                 F.count_distinct("accession").alias("accessions"))
            .select("study_uid", "first_time", "last_time",
                    minutes_between(F.col("first_time"), F.col("last_time")).alias("transfer_minutes"),
                    "instances", "store_events", "series", "accessions"))


def series_transfer_summary(events: DataFrame) -> DataFrame:
    """One row per (study, series): bounds, minutes, distinct instances, events.

    ``events`` must be de-duplicated.
    """
    return (_keyed(events)
            .groupBy("study_uid", "series_uid")
            .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.count_distinct("instance_uid").alias("instances"),
                 F.count("*").alias("store_events"))
            .select("study_uid", "series_uid", "first_time", "last_time",
                    minutes_between(F.col("first_time"), F.col("last_time")).alias("transfer_minutes"),
                    "instances", "store_events"))


def distinct_series_keys(events: DataFrame) -> DataFrame:
    """Distinct (accession, study, series), NULL counting as a value."""
    return events.select("accession", "study_uid", "series_uid").distinct()


def distinct_accessions(events: DataFrame) -> DataFrame:
    """Per non-NULL accession: distinct studies and the first event time."""
    return (events.filter(F.col("accession").isNotNull())
            .groupBy("accession")
            .agg(F.count_distinct("study_uid").alias("studies"),
                 F.min("time").alias("first_time")))


def resent_instances(events: DataFrame) -> DataFrame:
    """Instances received at least twice in the same series (de-duplicated events)."""
    return (events.filter(F.col("study_uid").isNotNull() & F.col("series_uid").isNotNull()
                          & F.col("instance_uid").isNotNull())
            .groupBy("study_uid", "series_uid", "instance_uid")
            .agg(F.count("*").alias("receipts"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .filter(F.col("receipts") >= 2))


def split_instances(events: DataFrame) -> DataFrame:
    """Instances logged under two or more series of one study.

    The series set per instance is bounded by the number of series of the
    study, so ``collect_set`` stays small.
    """
    return (events.filter(F.col("study_uid").isNotNull() & F.col("instance_uid").isNotNull()
                          & F.col("series_uid").isNotNull())
            .groupBy("study_uid", "instance_uid")
            .agg(F.sort_array(F.collect_set("series_uid")).alias("series_uids"))
            .withColumn("series_count", F.size("series_uids").cast("bigint"))
            .filter(F.col("series_count") >= 2)
            .select("study_uid", "instance_uid", "series_count", "series_uids"))


def clock_hour(time_col):
    """Start of the wall-clock hour of a time, whatever the session's time zone."""
    return time_col - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time_col), F.date_part(F.lit("SECOND"), time_col))


def hourly_store_volume(events: DataFrame) -> DataFrame:
    """Per clock hour: events, distinct studies and distinct instance triples.

    ``events`` must be de-duplicated.
    """
    return (events.withColumn("hour", clock_hour(F.col("time")))
            .groupBy("hour")
            .agg(F.count("*").alias("store_events"),
                 F.count_distinct("study_uid").alias("studies"),
                 F.count_distinct("study_uid", "series_uid", "instance_uid").alias("instances")))


def _bucket(time_col, seconds: int):
    """Index of the ``seconds``-wide wall-clock bucket holding a time (zone independent).

    Store events always have a time; the bucket is declared non-NULL so that
    joins on it infer no NULL filters, which would make otherwise identical
    branches of a plan differ and lose their shared shuffle.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, time_col)
    return F.coalesce(F.floor(micros / F.lit(seconds * 1_000_000)).cast("bigint"), F.lit(0).cast("bigint"))


def transfer_gaps(events: DataFrame, minutes: float = 10.0) -> DataFrame:
    """Stalls inside a series: consecutive distinct event times more than ``minutes`` apart.

    Times in one bucket of width ``minutes`` are less than ``minutes`` apart,
    so every gap lies between the last time of one non-empty bucket and the
    first time of the next.  Events are reduced to (series, bucket) bounds by a
    partial aggregate, and only those bounds are ordered in a window.
    """
    width = int(minutes * 60)
    b = (_keyed(events).withColumn("bucket", _bucket(F.col("time"), width))
         .groupBy("study_uid", "series_uid", "bucket")
         .agg(F.min("time").alias("lo"), F.max("time").alias("hi")))
    w = Window.partitionBy("study_uid", "series_uid").orderBy("bucket")
    b = b.withColumn("gap_start", F.lag("hi").over(w))
    return (b.withColumn("gap_minutes", minutes_between(F.col("gap_start"), F.col("lo")))
            .filter(F.col("gap_minutes") > minutes)
            .select("study_uid", "series_uid", "gap_start", F.col("lo").alias("gap_end"), "gap_minutes"))


def transfer_sessions(events: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Split each study's events into sessions separated by more than ``minutes`` of silence.

    ``events`` must be de-duplicated.  Events are first reduced to
    (study, bucket, instance) rows with their bounds and event counts.  Session
    boundaries are found on (study, bucket) bounds as in :func:`transfer_gaps`;
    each reduced row then joins to its bucket's session number on
    (study, bucket), which spreads a busy study over many tasks, and the
    session's bounds, events and distinct instances are aggregated from that.
    The bucket side carries its event count into the result (no bucket holds
    more events than its session, so the count is unchanged); with every
    column of the reduced rows used on both sides, they share one shuffle
    instead of parsing the logs twice.
    """
    width = int(minutes * 60)
    ev = events.filter(F.col("study_uid").isNotNull()).withColumn("bucket", _bucket(F.col("time"), width))
    per = (ev.groupBy("study_uid", "bucket", "instance_uid")
           .agg(F.min("time").alias("lo"), F.max("time").alias("hi"), F.count("*").alias("n")))
    b = per.groupBy("study_uid", "bucket").agg(F.min("lo").alias("b_lo"), F.max("hi").alias("b_hi"),
                                               F.sum("n").alias("bn"))
    w = Window.partitionBy("study_uid").orderBy("bucket")
    b = (b.withColumn("prev_hi", F.lag("b_hi").over(w))
          .withColumn("starts", F.when(F.col("prev_hi").isNull()
                                       | (minutes_between(F.col("prev_hi"), F.col("b_lo")) > minutes), 1)
                                 .otherwise(0))
          .withColumn("session_no",
                      F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    return (per.join(b.select("study_uid", "bucket", "session_no", "bn"), ["study_uid", "bucket"])
            .groupBy("study_uid", "session_no")
            .agg(F.min("lo").alias("session_start"), F.max("hi").alias("session_end"),
                 F.greatest(F.sum("n"), F.max("bn")).cast("bigint").alias("store_events"),
                 F.count_distinct("instance_uid").alias("instances")))


def heavy_studies_topk(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` studies with the most events (ties by study UID), de-duplicated events.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of
    ``k`` rows per partition, never a global sort of all studies.
    """
    counts = (events.filter(F.col("study_uid").isNotNull())
              .groupBy("study_uid")
              .agg(F.count("*").alias("store_events"),
                   F.count_distinct("instance_uid").alias("instances")))
    top = counts.orderBy(F.col("store_events").desc(), F.col("study_uid").asc()).limit(k)
    w = Window.orderBy(F.col("store_events").desc(), F.col("study_uid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "study_uid", "store_events", "instances")


def approx_instances_per_study(events: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per study: HyperLogLog estimate of distinct instances and the exact event count.

    The sketch counts small sets almost exactly in a small buffer and keeps
    large ones well within 5% (one standard error is 0.6% at 2^14 buckets), so
    a study of any size costs bounded memory.
    """
    return (events.filter(F.col("study_uid").isNotNull())
            .groupBy("study_uid")
            .agg(F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg("instance_uid", log_buckets)), F.lit(0)).cast("double").alias("instances_estimate"),
                 F.count("*").alias("store_events")))
