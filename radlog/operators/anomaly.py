"""Learn normal transfer behaviour and flag unusual series transfers.

For every received series: its institution (from the study tree facts), the
receiver node that logged its first event (the last ``_`` part of the log file
name), its distinct instances, transfer minutes and seconds per instance.
Per (institution, node) group the model learns robust location and spread --
median and median absolute deviation (MAD) -- of ``log1p(seconds per
instance)`` and of ``log1p(instances)``.  A series is ``slow`` when its
robust z-score for time per instance exceeds the threshold, and ``sparse``
when its instance count lies that far below the group's usual count.

Medians are approximate (``percentile_approx``, bounded sketches per group),
so the model costs two grouped aggregations and two joins against a
group-sized table, whatever the data volume.  Groups with fewer than
``min_series`` series are not scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAD_SCALE = 1.4826  # makes the MAD a consistent estimate of a normal standard deviation


def node_of(log_file) -> F.Column:
    """Receiver node from a file name like ``dicom_server_log_<day>_<node>.log``."""
    return F.regexp_extract(log_file, r"_([^_]+?)(\.log)?$", 1)


def series_features(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Per series: institution, first node, instances, transfer minutes, seconds per instance."""
    keyed = events.filter(F.col("study_uid").isNotNull() & F.col("series_uid").isNotNull())
    s = (keyed.groupBy("study_uid", "series_uid")
         .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
              F.count_distinct("instance_uid").alias("instances"),
              F.min_by(F.col("log_file"), F.struct("time", "log_file", "line_no")).alias("first_file")))
    s = (s.join(facts.select("study_uid", "institution"), "study_uid", "left")
         .withColumn("node", node_of(F.col("first_file")))
         .withColumn("transfer_minutes",
                     F.timestamp_diff("MICROSECOND", F.col("first_time"), F.col("last_time")) / F.lit(6e7)))
    return s.withColumn("seconds_per_instance",
                        F.col("transfer_minutes") * 60 / F.greatest(F.col("instances"), F.lit(1)))


def _join_groups(left: DataFrame, groups: DataFrame) -> DataFrame:
    """Join per-series rows to their (institution, node) group; a NULL institution is a group."""
    g = groups.withColumnRenamed("institution", "_gi").withColumnRenamed("node", "_gn")
    cond = left["institution"].eqNullSafe(g["_gi"]) & left["node"].eqNullSafe(g["_gn"])
    return left.join(g, cond).drop("_gi", "_gn")


def fit(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (institution, node): series count, medians and MADs of the two log features."""
    f = features.select("institution", "node",
                        F.log1p("seconds_per_instance").alias("x_time"),
                        F.log1p("instances").alias("x_count"))
    med = (f.groupBy("institution", "node")
           .agg(F.count("*").alias("series"),
                F.percentile_approx("x_time", 0.5, accuracy).alias("med_time"),
                F.percentile_approx("x_count", 0.5, accuracy).alias("med_count")))
    dev = _join_groups(f, med).select(
        "institution", "node",
        F.abs(F.col("x_time") - F.col("med_time")).alias("d_time"),
        F.abs(F.col("x_count") - F.col("med_count")).alias("d_count"))
    mad = (dev.groupBy("institution", "node")
           .agg(F.percentile_approx("d_time", 0.5, accuracy).alias("mad_time"),
                F.percentile_approx("d_count", 0.5, accuracy).alias("mad_count")))
    return _join_groups(med, mad).select("institution", "node", "series", "med_time", "mad_time",
                                         "med_count", "mad_count")


def score(features: DataFrame, model: DataFrame, min_series: int = 5, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of each series against its group, and the resulting flag.

    Series of a group with fewer than ``min_series`` series are ``unscored``.
    """
    enough = F.col("series") >= min_series
    j = _join_groups(features, model)
    eps = F.lit(1e-9)
    slow = (F.log1p("seconds_per_instance") - F.col("med_time")) / (F.lit(MAD_SCALE) * F.greatest("mad_time", eps))
    sparse = (F.col("med_count") - F.log1p("instances")) / (F.lit(MAD_SCALE) * F.greatest("mad_count", eps))
    out = j.select("study_uid", "series_uid", "institution", "node", "instances",
                   "transfer_minutes", "seconds_per_instance", F.when(enough, slow).alias("slow_score"),
                   F.when(enough, sparse).alias("sparse_score"))
    flag = (F.when(F.col("slow_score").isNull(), F.lit("unscored"))
             .when(F.col("slow_score") > threshold, F.lit("slow"))
             .when(F.col("sparse_score") > threshold, F.lit("sparse"))
             .otherwise(F.lit("normal")))
    return out.withColumn("flag", flag)


def transfer_anomalies(events: DataFrame, facts: DataFrame, min_series: int = 5,
                       threshold: float = 3.5) -> DataFrame:
    """Score every series; ``flag`` is slow, sparse, normal, or unscored in a small group."""
    feats = series_features(events, facts)
    return score(feats, fit(feats), min_series, threshold)
