"""AI worker log lines to stage events, timing reports and failure details.

A worker line belongs to a file whose name contains ``_ai_log_``.  A line is
parsable when it has at least four tokens and a valid time.  A job line has a
module of the form ``<accession>_<series_number>`` (digits, ``_``, a digit,
and exactly one ``_``).  Its event is the first marker its message contains,
in this order of stage rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radlog.functions import logline as L
from radlog.operators.sequence import with_last_marker

WORKER_FILE_MARK = "_ai_log_"

# Stage rules, first match wins: (message marker, event name).
STAGE_RULES = [
    ("Start pipeline", "pipeline_start"),
    ("AIPipeline run time", "pipeline_end"),
    ("Pushing dicom to PACS", "push_start"),
    ("Releasing connection", "push_stop"),
]
EVENTS = [name for _, name in STAGE_RULES]

JOB_PREFIX = r"^[0-9]+_[0-9]"
JOB_MODULE = r"^[0-9]+_[0-9][^_]*$"

TIMING_COLUMNS = ["accession", "series_no", "pipeline_start", "pipeline_end", "push_start",
                  "push_stop", "pipeline_time", "push_time", "AI_plus_push"]


def worker_lines(lines: DataFrame, mark: str = WORKER_FILE_MARK) -> DataFrame:
    """Lines of AI worker log files, picked by a name fragment."""
    return lines.filter(F.col("log_file").contains(mark))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Tokenized worker lines with ``parsable``, ``module``, ``level``, ``message`` and job keys."""
    t = L.with_tokens(lines)
    tok = F.col("tokens")
    module = L.module(tok)
    is_job = module.rlike(JOB_MODULE)
    return t.select(
        "*",
        ((F.col("ntokens") >= 4) & F.col("time").isNotNull()).alias("parsable"),
        module.alias("module"), L.level(tok).alias("level"),
        L.message(tok).alias("message"),
        F.when(is_job, F.split_part(module, F.lit("_"), F.lit(1))).alias("accession"),
        F.when(is_job, F.split_part(module, F.lit("_"), F.lit(2))).alias("series_no"),
    )


def job_lines(lines: DataFrame) -> DataFrame:
    """Parsable job lines of worker files (repeats of a line kept)."""
    return parsed_lines(worker_lines(lines)).filter(F.col("parsable") & F.col("accession").isNotNull())


def classify_event(message) -> F.Column:
    """The event of a message: the first stage rule whose marker it contains."""
    expr = None
    for marker, name in STAGE_RULES:
        cond = message.contains(marker)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def events_of_jobs(jobs: DataFrame) -> DataFrame:
    """Stage events of parsed job lines (see :func:`job_lines`)."""
    return (jobs.select("log_file", "line_no", "time", "accession", "series_no",
                        classify_event(F.coalesce(F.col("message"), F.lit(""))).alias("event"))
            .filter(F.col("event").isNotNull()))


def ai_events_raw(lines: DataFrame) -> DataFrame:
    """Stage events of job lines, one per stored row (repeats kept)."""
    return events_of_jobs(job_lines(lines))


def ai_events(lines: DataFrame) -> DataFrame:
    """Stage events, one per distinct (log_file, line_no) (copies of a line parse equal)."""
    return ai_events_raw(lines).distinct()


def ai_log_rejects(lines: DataFrame) -> DataFrame:
    """Worker lines that cannot be parsed: ``short``, ``bad_time`` or ``bad_module``."""
    p = parsed_lines(worker_lines(lines))
    reason = (F.when(F.col("ntokens") < 4, F.lit("short"))
               .when(F.col("time").isNull(), F.lit("bad_time"))
               .when(F.col("module").rlike(JOB_PREFIX) & ~F.col("module").rlike(JOB_MODULE),
                     F.lit("bad_module")))
    return (p.select("log_file", "line_no", "line", reason.alias("reason"))
             .filter(F.col("reason").isNotNull())
             .distinct())


def with_durations(df: DataFrame) -> DataFrame:
    """Add processing, push and total minutes, signed and unclamped."""
    return df.select(
        "accession", "series_no", "pipeline_start", "pipeline_end", "push_start", "push_stop",
        L.minutes_between(F.col("pipeline_start"), F.col("pipeline_end")).alias("pipeline_time"),
        L.minutes_between(F.col("push_start"), F.col("push_stop")).alias("push_time"),
        L.minutes_between(F.col("pipeline_start"), F.col("push_stop")).alias("AI_plus_push"),
    )


def stage_times(events: DataFrame) -> DataFrame:
    """Latest time of every stage event per (accession, series_no).

    Conditional ``max`` aggregates compute the pivot in one partial/final
    aggregation; every stage column exists even when no log holds that event.
    """
    aggs = [F.max(F.when(F.col("event") == e, F.col("time"))).alias(e) for e in EVENTS]
    return events.groupBy("accession", "series_no").agg(*aggs)


def ai_timing_report(events: DataFrame) -> DataFrame:
    """Latest stage times and durations per (accession, series_no).

    Repeated lines change nothing, so ``events`` need not be de-duplicated.
    """
    return with_durations(stage_times(events))


def ai_restarts(events: DataFrame) -> DataFrame:
    """Series started more than once (``events`` de-duplicated)."""
    return (events.filter(F.col("event") == "pipeline_start")
            .groupBy("accession", "series_no")
            .agg(F.count("*").alias("starts"), F.min("time").alias("first_start"),
                 F.max("time").alias("last_start"))
            .filter(F.col("starts") >= 2))


def ai_incomplete_runs(report: DataFrame) -> DataFrame:
    """Series lacking a start, an end, a push or a push stop (first that applies)."""
    status = (F.when(F.col("pipeline_start").isNull(), "no_start")
               .when(F.col("pipeline_end").isNull(), "no_end")
               .when(F.col("push_start").isNull(), "no_push")
               .when(F.col("push_stop").isNull(), "no_push_stop"))
    return (report.select("accession", "series_no", status.alias("status"), "pipeline_start",
                          "pipeline_end", "push_start", "push_stop")
            .filter(F.col("status").isNotNull()))


def ai_daily_throughput(report: DataFrame) -> DataFrame:
    """Per day of the pipeline start: series started and finished, mean and max minutes."""
    return (report.filter(F.col("pipeline_start").isNotNull())
            .groupBy(F.to_date("pipeline_start").alias("day"))
            .agg(F.count("*").alias("series_started"),
                 F.count("pipeline_end").alias("series_finished"),
                 F.avg("pipeline_time").alias("avg_pipeline_minutes"),
                 F.max("pipeline_time").alias("max_pipeline_minutes")))


def ai_stage_percentiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the three durations.

    ``percentile_approx`` keeps a bounded sketch per group and returns one of
    the input values with rank error at most n / ``accuracy``.
    """
    long = report.select(F.expr(
        "stack(3, 'pipeline_time', pipeline_time, 'push_time', push_time, "
        "'AI_plus_push', AI_plus_push) AS (stage, value)"))
    stages = report.sparkSession.createDataFrame([(s,) for s in ("pipeline_time", "push_time", "AI_plus_push")],
                                                 "stage string")
    agg = (long.groupBy("stage")
           .agg(F.count("value").alias("n"),
                F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("p")))
    out = stages.join(agg, "stage", "left")
    return out.select("stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.get("p", 0).alias("p50"), F.get("p", 1).alias("p90"), F.get("p", 2).alias("p99"))


def ai_failure_details(lines: DataFrame) -> DataFrame:
    """Each ERROR job line with the unparsable lines that follow it, as its traceback.

    Lines are de-duplicated per (log_file, line_no); each unparsable line is
    attributed to the nearest earlier parsable line of its file by the bounded
    two-level scan of :mod:`radlog.operators.sequence`.
    """
    return failure_details(distinct_worker_lines(lines))


def distinct_worker_lines(lines: DataFrame) -> DataFrame:
    """Parsed worker lines, one per (log_file, line_no), with what failure details need."""
    return (parsed_lines(worker_lines(lines))
            .select("log_file", "line_no", "line", "time", "parsable", "level", "message",
                    "accession", "series_no")
            .distinct())


def failure_details(parsed: DataFrame) -> DataFrame:
    """ERROR job lines with their tracebacks, from :func:`distinct_worker_lines` output.

    Only lines that follow an ERROR job line are gathered, not dumps after others.
    """
    p = with_last_marker(parsed, "log_file", "line_no", F.col("parsable"), "owner")
    errors = p.filter(F.col("parsable") & F.col("accession").isNotNull() & (F.col("level") == "ERROR"))
    tails = (p.filter(~F.col("parsable") & F.col("owner").isNotNull())
             .select("log_file", F.col("owner").alias("line_no"),
                     F.struct("line_no", L.rstrip(F.col("line")).alias("t")).alias("_line"))
             .join(errors.select("log_file", "line_no"), ["log_file", "line_no"], "left_semi")
             .groupBy("log_file", "line_no").agg(F.sort_array(F.collect_list("_line")).alias("_tb")))
    tails = tails.select("log_file", "line_no",
                         F.array_join(F.transform("_tb", lambda x: x["t"]), "\n").alias("traceback"))
    return (errors.join(tails, ["log_file", "line_no"], "left")
            .select("log_file", "line_no", "time", "accession", "series_no", "message", "traceback"))


def failure_causes(failures: DataFrame, models: DataFrame, events: DataFrame) -> DataFrame:
    """Per AI model and cause, how often it stopped a series, and how many of those series ended later.

    The cause is the last traceback line that is not blank, or else the error
    message.  ``failures`` has one row per error, from :func:`failure_details`.
    """
    job = ["accession", "series_no"]
    last_line = F.element_at(F.filter(F.split(F.coalesce("traceback", F.lit("")), "\n"), lambda t: L.strip(t) != ""), -1)
    cause = L.strip(F.coalesce(last_line, "message", F.lit("")))
    per_job = (failures.groupBy(*job, cause.alias("cause"))
               .agg(F.count("*").alias("errors"), F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    ends = events.where("event = 'pipeline_end'").groupBy(*job).agg(F.max("time").alias("end"))
    return (per_job.join(models, job, "left").join(ends, job, "left").groupBy("model", "cause")
            .agg(F.sum("errors").alias("errors"), F.count("*").alias("series"), F.count_if(F.col("end") > F.col("last_time")).alias("recovered"),
                 F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")))


def _latest_job_value(jobs: DataFrame, value) -> DataFrame:
    """Per job, ``value`` of its latest line where it is not NULL (time, file, line order)."""
    return (jobs.withColumn("_v", value).filter(F.col("_v").isNotNull())
            .groupBy("accession", "series_no")
            .agg(F.max_by("_v", F.struct("time", "log_file", "line_no")).alias("_v")))


def job_models(jobs: DataFrame) -> DataFrame:
    """The AI model of each job: text after ``Loading model `` on its latest such line.

    ``jobs`` are parsed job lines (:func:`job_lines`).
    """
    model = F.when(F.col("message").contains("Loading model "),
                   F.expr("substr(message, instr(message, 'Loading model ') + 14)"))
    return _latest_job_value(jobs, model).withColumnRenamed("_v", "model")


def job_instances(jobs: DataFrame) -> DataFrame:
    """Instance count of each job from its latest ``Found N instances`` line (parsed job lines)."""
    n = F.when(F.col("message").rlike(r"^Found [0-9]+ instances$"),
               F.regexp_extract(F.col("message"), r"^Found ([0-9]+) instances$", 1))
    return _latest_job_value(jobs, n).select("accession", "series_no",
                                             F.col("_v").cast("double").alias("instances"))


def ai_model_summary(report: DataFrame, models: DataFrame) -> DataFrame:
    """Per model (NULL a group of its own): jobs, ended runs and mean processing minutes."""
    return (report.join(models, ["accession", "series_no"], "left")
            .groupBy("model")
            .agg(F.count("*").alias("jobs"), F.count("pipeline_end").alias("ended"),
                 F.avg("pipeline_time").alias("avg_pipeline_minutes")))


def ai_time_model(report: DataFrame, models: DataFrame, instances: DataFrame) -> DataFrame:
    """Per model, least-squares line of processing minutes against instance count.

    Uses population (co)variances aggregated per model, so the fit is one
    partial/final aggregation whatever the number of jobs.
    """
    jobs = (report.filter(F.col("pipeline_time") > 0)
            .join(instances, ["accession", "series_no"])
            .join(models, ["accession", "series_no"], "left"))
    g = (jobs.groupBy("model")
         .agg(F.count("*").alias("jobs"),
              F.count_distinct("instances").alias("_xs"),
              F.avg("instances").alias("_mx"), F.avg("pipeline_time").alias("_my"),
              F.var_pop("instances").alias("_vx"), F.var_pop("pipeline_time").alias("_vy"),
              F.covar_pop("instances", "pipeline_time").alias("_cxy"))
         .filter((F.col("jobs") >= 2) & (F.col("_xs") >= 2)))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select("model", "jobs", (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                    slope.alias("slope"), r2.alias("r2"))


def pipeline_runs(events: DataFrame) -> DataFrame:
    """``worker, accession, series_no, start, end`` of each run that ended (``events`` de-duplicated).

    A start counts if the series' next start or end on the same worker is an
    end.  Runs without a length are left out.
    """
    keys = ["worker", "accession", "series_no"]
    in_order = Window.partitionBy(*keys).orderBy("time", "log_file", "line_no")
    return (events.where(F.col("event").isin("pipeline_start", "pipeline_end"))
            .withColumn("worker", F.substring_index("log_file", WORKER_FILE_MARK, 1))
            .withColumn("next", F.lead(F.struct("event", "time")).over(in_order))
            .where((F.col("event") == "pipeline_start") & (F.col("next.event") == "pipeline_end")
                   & (F.col("next.time") > F.col("time")))
            .select(*keys, F.col("time").alias("start"), F.col("next.time").alias("end")))


def worker_load(runs: DataFrame) -> DataFrame:
    """Per worker and clock hour, the runs, their minutes and the most runs at one instant.

    A run is cut at full hours.  Within an hour, each start adds one and each
    end takes one away; summed per instant first, their running total is the
    number of runs under way, and a run is no longer under way when it ends.
    """
    last = F.col("end") - F.expr("interval 1 microsecond")
    cut = (runs.withColumn("hour", F.explode(F.sequence(F.date_trunc("hour", "start").cast("timestamp_ntz"),
                                                        F.date_trunc("hour", last).cast("timestamp_ntz"), F.expr("interval 1 hour"))))
           .select("worker", "hour", F.greatest("start", "hour").alias("start"),
                   F.least("end", F.col("hour") + F.expr("interval 1 hour")).alias("end")))
    steps = F.explode(F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("step"), F.expr("timestampdiff(MICROSECOND, start, end)").alias("length")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("length"))))
    instants = (cut.select("worker", "hour", steps.alias("s")).groupBy("worker", "hour", "s.time")
                .agg(F.sum("s.step").alias("change"), F.sum("s.length").alias("length"), F.count_if(F.col("s.step") == 1).alias("starts")))
    so_far = Window.partitionBy("worker", "hour").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("under_way", F.sum("change").over(so_far)).groupBy("worker", "hour")
            .agg(F.sum("starts").alias("runs"), (F.sum("length") / F.lit(6e7)).alias("busy_minutes"),
                 F.max("under_way").alias("peak_runs")))
