"""Reports that link receiver events with study trees, the key export, the archive and AI logs.

Study-level facts (tree facts, folder sizes, running totals) have one row per
study.  Most reports aggregate events per study before joining; where every
event is joined to its study's facts, the events of very busy studies are
salted over many tasks, and adaptive execution decides from measured sizes
whether to broadcast the study-level side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radlog.functions.logline import minutes_between, strip
from radlog.operators.sequence import with_sum_before
from radlog.operators.transfer import clock_hour
from radlog.session import checkpoint_root
from radlog.operators import trees as TR


def described_transfer_summary(report: DataFrame, trees: DataFrame, reuse_entries: bool = False) -> DataFrame:
    """The transfer report (without bounds) with code, descriptions and institution
    from the valid accession-named trees of reported accessions.

    Every tree match yields a row, so a study or series listed more than once
    repeats base rows.  With ``reuse_entries`` the parsed study entries are
    written once to the checkpoint folder and read by both the study and the
    series side, instead of parsing the documents twice.
    """
    base = report.select("accession", "study_uid", "series_uid", "study_transfer_time",
                         "series_transfer_time", "instances_per_study", "instances_per_series")
    files = TR.trees_for_accessions(trees, report.select("accession")).select("file_name")
    usable = trees.join(files, "file_name", "left_semi")
    entries = TR.study_entries(usable)
    if reuse_entries:
        checkpoint_root(trees.sparkSession)
        entries = entries.checkpoint()
    studies = TR.study_rows(entries).select("study_uid", "cpt", "study_description", "institution")
    series = TR.series_rows(entries).select("study_uid", "series_uid", "series_description")
    return (base.join(studies, "study_uid", "left")
            .join(series, ["study_uid", "series_uid"], "left")
            .select("accession", "study_uid", "series_uid", "study_transfer_time",
                    "series_transfer_time", "instances_per_study", "instances_per_series",
                    "cpt", "study_description", "institution", "series_description"))


def received_instances(events: DataFrame) -> DataFrame:
    """Distinct non-NULL instances and events per study (``events`` de-duplicated)."""
    return (events.filter(F.col("study_uid").isNotNull())
            .groupBy("study_uid")
            .agg(F.count_distinct("instance_uid").alias("received")))


def incomplete_studies(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Studies with fewer distinct received instances than their tree lists."""
    return (received_instances(events).join(facts.select("study_uid", F.col("ninstances").alias("expected")),
                                            "study_uid")
            .filter(F.col("received") < F.col("expected"))
            .select("study_uid", "expected", "received",
                    (F.col("expected") - F.col("received")).alias("missing")))


def accession_mismatches(events: DataFrame, facts: DataFrame, latest_keys: DataFrame) -> DataFrame:
    """Studies whose log, tree and key-export accessions hold two or more distinct values."""
    logs = (events.filter(F.col("study_uid").isNotNull())
            .groupBy("study_uid")
            .agg(F.sort_array(F.collect_set("accession")).alias("log_accessions")))
    j = (logs.join(facts.select("study_uid", F.col("accession").alias("tree_accession")), "study_uid", "left")
             .join(latest_keys.select("study_uid", F.col("accession_number").alias("key_accession")),
                   "study_uid", "left"))
    values = F.array_compact(F.array_union(F.col("log_accessions"),
                                           F.array(F.col("tree_accession"), F.col("key_accession"))))
    return (j.filter(F.size(F.array_distinct(values)) >= 2)
            .select("study_uid", "log_accessions", "tree_accession", "key_accession"))


def cpt_transfer_stats(study_summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Transfer minutes and received instances by tree procedure code and institution."""
    return (study_summary.join(facts.select("study_uid", "cpt", "institution"), "study_uid")
            .groupBy("cpt", "institution")
            .agg(F.count("*").alias("studies"),
                 F.avg("transfer_minutes").alias("avg_transfer_minutes"),
                 F.avg("instances").alias("avg_instances"),
                 F.max("transfer_minutes").alias("max_transfer_minutes")))


def first_lines(events: DataFrame) -> DataFrame:
    """Each study's first (log_file, line_no) in the receiver logs.

    Reduced per log file first: the least number needs no sort, the least pair does.
    """
    return (events.filter(F.col("study_uid").isNotNull())
            .groupBy("study_uid", "log_file").agg(F.min("line_no").alias("line_no"))
            .groupBy("study_uid")
            .agg(F.min(F.struct("log_file", "line_no")).alias("_first"))
            .select("study_uid", F.col("_first.log_file").alias("first_log_file"),
                    F.col("_first.line_no").alias("first_line_no")))


def running_instance_total(events: DataFrame, facts: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Running total of tree-listed instances over studies in order of first appearance.

    A distributed prefix sum in three levels, none of which orders all studies
    in one partition: a window inside each (file, line block) gives the running
    sum there; a window over a file's block totals gives each block's offset
    within its file; and the sums before each range of files give each file's
    offset.  The studies, one row each, are written once and read by all levels.
    """
    checkpoint_root(events.sparkSession)
    s = (first_lines(events).join(facts.select("study_uid", "ninstances"), "study_uid")
         .withColumn("_blk", F.floor(F.col("first_line_no") / F.lit(block_size)).cast("bigint")).checkpoint())
    w_in = (Window.partitionBy("first_log_file", "_blk").orderBy("first_line_no")
            .rowsBetween(Window.unboundedPreceding, 0))
    s = s.withColumn("_local", F.sum("ninstances").over(w_in))
    blocks = s.groupBy("first_log_file", "_blk").agg(F.sum("ninstances").alias("_tot"))
    w_blk = Window.partitionBy("first_log_file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_blk_offset", F.coalesce(F.sum("_tot").over(w_blk), F.lit(0)))
    files = blocks.groupBy("first_log_file").agg(F.sum("_tot").alias("_ftot"))
    files = with_sum_before(files, "first_log_file", "_ftot", "_file_offset").drop("_ftot")
    offsets = blocks.join(files, "first_log_file").select(
        "first_log_file", "_blk", (F.col("_blk_offset") + F.col("_file_offset")).alias("_offset"))
    return (s.join(offsets, ["first_log_file", "_blk"])
            .select("study_uid", "first_log_file", "first_line_no", "ninstances",
                    (F.col("_local") + F.col("_offset")).cast("bigint").alias("ninstances_running")))


def study_archive_size(archive: DataFrame) -> DataFrame:
    """File bytes of archive entries whose first path part is the study UID, keyed as ``study_uid``."""
    return (archive.filter(~F.col("is_dir"))
            .groupBy(F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("study_uid"))
            .agg(F.sum("length").alias("size")))


def enriched_store_events(events: DataFrame, facts: DataFrame, running: DataFrame,
                          sizes: DataFrame) -> DataFrame:
    """Store events with tree facts, the running instance total and the study's archive size.

    The three study-level tables are combined first (one row per study), so
    events take part in a single join, in which adaptive execution splits the
    events of very busy studies.
    The tree's accession replaces the event's when the study has a tree row.
    """
    study = (facts.select("study_uid", F.col("accession").alias("tree_accession"), "cpt", "institution",
                          "ninstances", F.lit(True).alias("has_tree"))
             .join(running.select("study_uid", "ninstances_running"), "study_uid", "left")
             .join(sizes, "study_uid", "full"))
    return (events.join(study, "study_uid", "left")
            .select("log_file", "line_no", "time", "module", "level", "study_uid", "series_uid",
                    "instance_uid",
                    F.when(F.col("has_tree"), F.col("tree_accession")).otherwise(F.col("accession"))
                    .alias("accession"),
                    "cpt", "institution", "ninstances", "ninstances_running",
                    F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def study_accessions(events: DataFrame) -> DataFrame:
    """``study_uid, accession``: the smallest accession logged for each received study, NULL if none."""
    pairs = events.filter(F.col("study_uid").isNotNull()).groupBy("study_uid", "accession").agg(F.count("*").alias("_n"))
    # Using the count keeps the reduction to pairs in the plan; without it all events are sorted for the least text.
    return pairs.groupBy("study_uid").agg(F.min(F.when(F.col("_n") > 0, F.col("accession"))).alias("accession"))


def accession_per_study(events: DataFrame, facts: DataFrame, latest_keys: DataFrame) -> DataFrame:
    """One accession for every received study and where it comes from.

    The study tree's accession goes before the logged one, and the key export
    only fills gaps.  Accessions lose white space at both ends; empty ones
    count as missing.
    """
    def present(column: str):
        text = strip(F.col(column))
        return F.when(text != "", text)

    logged = study_accessions(events.select("study_uid", present("accession").alias("accession")))
    found = (logged.withColumnRenamed("accession", "log")
             .join(facts.select("study_uid", present("accession").alias("tree")), "study_uid", "left")
             .join(latest_keys.select("study_uid", present("accession_number").alias("key")), "study_uid", "left"))
    source = F.when(F.col("tree").isNotNull(), "tree").when(F.col("log").isNotNull(), "log").when(F.col("key").isNotNull(), "key")
    return found.select("study_uid", F.coalesce("tree", "log", "key").alias("accession"), source.alias("source"))


def order_status(events: DataFrame, accessions: DataFrame, study_dirs: DataFrame, report: DataFrame,
                 result_rows: DataFrame) -> DataFrame:
    """How far each order got, from its first received image to collected AI results.

    ``accessions`` is the output of :func:`accession_per_study`, ``report`` the
    AI timing report, and ``result_rows`` holds the parsed statistics rows with
    their results ``folder``.  Every input is reduced to one row per study or
    order before it is joined.
    """
    times = (events.filter(F.col("study_uid").isNotNull()).groupBy("study_uid")
             .agg(F.min("time").alias("first"), F.max("time").alias("last")))
    orders = (accessions.filter(F.col("accession").isNotNull()).join(times, "study_uid").join(study_dirs, "study_uid", "left")
              .groupBy("accession")
              .agg(F.count("*").alias("studies"), F.min("first").alias("first_store_time"), F.max("last").alias("last_store_time"),
                   F.count("study_dir").alias("archived_studies")))
    runs = report.groupBy("accession").agg(F.count("*").alias("ai_series"), F.count("pipeline_end").alias("ai_ended"),
                                           F.count("push_stop").alias("ai_pushed"))
    rows = result_rows.groupBy(F.col("folder").alias("accession")).agg(F.count("*").alias("result_rows"))
    counts = ["ai_series", "ai_ended", "ai_pushed", "result_rows"]
    status = (F.when(F.col("ai_series") == 0, "not_processed").when(F.col("ai_ended") < F.col("ai_series"), "not_ended")
              .when(F.col("ai_pushed") < F.col("ai_series"), "not_pushed").when(F.col("result_rows") == 0, "no_results")
              .otherwise("complete"))
    return (orders.join(runs, "accession", "left").join(rows, "accession", "left").fillna(0, counts)
            .withColumn("status", status))


def described_results(rows: DataFrame, pairs: DataFrame, facts: DataFrame, series: DataFrame, events: DataFrame) -> DataFrame:
    """AI measurements with the study and series that they were made on.

    ``rows`` holds ``source_path, row_no, accession, label, volume_ml,
    mean_hu``.  The log in the results folder of a series names its study in
    ``pairs``, first line first.  Each joined table has one row per key, so
    every measurement appears once, also where nothing matches.
    """
    folder = F.substring_index("source_path", "/", 2)
    named = (pairs.where(F.size(F.split("path", "/")) == 3)
             .groupBy(F.substring_index("path", "/", 2).alias("_folder")).agg(F.min_by("study_uid", "line_no").alias("study_uid")))
    first = events.filter(F.col("study_uid").isNotNull()).groupBy("study_uid").agg(F.min("time").alias("first_store_time"))
    # Facts are joined to the few studies that logs name, not to the rows.
    studies = (named.join(facts.select("study_uid", "cpt", "institution"), "study_uid", "left").join(first, "study_uid", "left")
               .withColumn("series_number", F.split_part("_folder", F.lit("/"), F.lit(2)))
               .join(series, ["study_uid", "series_number"], "left"))
    return (rows.withColumn("_folder", folder).join(studies, "_folder", "left")
            .select("source_path", "row_no", "accession", "label", "volume_ml", "mean_hu", "study_uid", "series_uid",
                    "series_description", "cpt", "institution", "first_store_time"))


def missing_artifacts(events: DataFrame, archive: DataFrame, trees: DataFrame) -> DataFrame:
    """Received studies without an archive folder or without a tree file.

    One pass: each received study is flagged by two left joins (folder paths
    and tree file names are unique in their listings) and the missing kinds
    are exploded into rows.
    """
    studies = study_accessions(events)
    dirs = archive.filter(F.col("is_dir")).select(F.col("path").alias("study_uid"), F.lit(True).alias("_dir"))
    files = trees.select(F.col("file_name"), F.lit(True).alias("_tree"))
    flagged = (studies.join(dirs, "study_uid", "left")
               .withColumn("file_name", F.concat("study_uid", F.lit(".json")))
               .join(files, "file_name", "left"))
    kinds = F.array_compact(F.array(F.when(F.col("_dir").isNull(), F.lit("dicom_folder")),
                                    F.when(F.col("_tree").isNull(), F.lit("tree_file"))))
    return flagged.select("study_uid", F.explode(kinds).alias("missing"), "accession")


def end_to_end_turnaround(events: DataFrame, report: DataFrame) -> DataFrame:
    """Minutes from an accession's first received image to the end of each series' result push."""
    first = (events.filter(F.col("accession").isNotNull())
             .groupBy("accession").agg(F.min("time").alias("first_store_time")))
    return (report.select("accession", "series_no", "push_stop").join(first, "accession", "left")
            .select("accession", "series_no", "first_store_time", "push_stop",
                    minutes_between(F.col("first_store_time"), F.col("push_stop")).alias("turnaround_minutes")))


def unprocessed_accessions(events: DataFrame, report: DataFrame) -> DataFrame:
    """Received accessions with no AI stage event (``events`` de-duplicated)."""
    acc = (events.filter(F.col("accession").isNotNull())
           .groupBy("accession")
           .agg(F.count_distinct("study_uid").alias("studies"), F.count("*").alias("store_events"),
                F.max("time").alias("last_store_time")))
    return acc.join(report.select("accession").distinct(), "accession", "left_anti")


def receiver_tree_series_diff(events: DataFrame, study_series: DataFrame) -> DataFrame:
    """Series of received studies that only the receiver logged or only the study tree lists.

    Studies without a tree, or never received, are left out.  UIDs are compared
    as exact text; missing ones are ignored.
    """
    logged = events.select("study_uid", "series_uid").distinct()
    listed = (study_series.join(logged.select("study_uid"), "study_uid", "left_semi")
              .select("study_uid", F.explode(F.array_distinct("series_uids")).alias("series_uid")))
    logged = logged.join(study_series.select("study_uid"), "study_uid", "left_semi")
    sides = logged.withColumn("_logged", F.lit(1)).unionByName(listed.withColumn("_logged", F.lit(0)))
    return (sides.filter(F.col("series_uid").isNotNull())
            .groupBy("study_uid", "series_uid").agg(F.count("*").alias("_sides"), F.max("_logged").alias("_logged"))
            .filter(F.col("_sides") == 1)
            .select("study_uid", "series_uid",
                    F.when(F.col("_logged") == 1, F.lit("logs_only")).otherwise(F.lit("tree_only")).alias("side")))


def receiver_node_load(events: DataFrame) -> DataFrame:
    """Per receiver node (from the log file name) and clock hour: events, studies, instances.

    ``events`` must be de-duplicated.  Instances are distinct non-NULL
    (study, series, instance) triples.
    """
    node = F.regexp_extract(F.col("log_file"), r"_([^_]+?)(\.log)?$", 1)
    return (events.select(node.alias("node"), clock_hour(F.col("time")).alias("hour"),
                          "study_uid", "series_uid", "instance_uid")
            .groupBy("node", "hour")
            .agg(F.count("*").alias("store_events"),
                 F.count_distinct("study_uid").alias("studies"),
                 F.count_distinct("study_uid", "series_uid", "instance_uid").alias("instances")))


def turnaround_by_model(turnaround: DataFrame, models: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per AI model (NULL its own group): processed series, those with a turnaround,
    approximate median and 90th percentile, and the longest turnaround in minutes."""
    return (turnaround.join(models, ["accession", "series_no"], "left")
            .groupBy("model")
            .agg(F.count("*").alias("series"), F.count("turnaround_minutes").alias("with_turnaround"),
                 F.percentile_approx("turnaround_minutes", [0.5, 0.9], accuracy).alias("_p"),
                 F.max("turnaround_minutes").alias("max_minutes"))
            .select("model", "series", "with_turnaround", F.get("_p", 0).alias("p50_minutes"),
                    F.get("_p", 1).alias("p90_minutes"), "max_minutes"))


def catalog_tree_series_diff(catalog: DataFrame, folder_summary: DataFrame, tree_series: DataFrame) -> DataFrame:
    """Series of studies in both the archive catalog and the study trees that disagree.

    Catalog side: (study_uid, series_uid) of catalog rows with the file count
    of their series folders.  Tree side: (study_uid, series_uid) of tree series
    entries with the largest listed instance count (a study listed twice is not
    double counted).  For studies on both sides, one row per series found on
    one side only (``catalog_only``, ``tree_only``) or whose counts differ
    (``count_differs``).
    """
    cat = (catalog.join(folder_summary.select("study_dir", "series_dir", "files"), ["study_dir", "series_dir"])
           .groupBy("study_uid", "series_uid").agg(F.sum("files").alias("catalog_files")))
    tree = (tree_series.filter(F.col("study_uid").isNotNull() & F.col("series_uid").isNotNull())
            .groupBy("study_uid", "series_uid").agg(F.max("instance_count").alias("tree_instances")))
    both = cat.select("study_uid").distinct().join(tree.select("study_uid").distinct(), "study_uid")
    j = (cat.join(both, "study_uid", "left_semi")
         .join(tree.join(both, "study_uid", "left_semi"), ["study_uid", "series_uid"], "full"))
    status = (F.when(F.col("tree_instances").isNull(), F.lit("catalog_only"))
               .when(F.col("catalog_files").isNull(), F.lit("tree_only"))
               .when(F.col("catalog_files") != F.col("tree_instances"), F.lit("count_differs")))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("study_uid", "series_uid", F.col("catalog_files").cast("bigint"),
                    F.col("tree_instances").cast("bigint"), "status"))
