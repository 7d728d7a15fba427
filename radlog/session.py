"""Spark session settings and the shared working folder of the jobs.

Jobs that publish tables (incremental merges, upserts, result collection,
streaming checkpoints) write below the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared file system every executor can reach.  Only when
that setting is absent, as in a local test session, is a fresh local folder
created and set.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "radlog",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC wall clock and the UI off.

    The master and the number of shuffle partitions are those given at submit
    unless they are passed here.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = (b
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in conf.items():
        b = b.config(k.replace("_", "."), v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; when unset in a local session, a new
    local folder is created and registered as the checkpoint folder.  On a
    cluster executors could not share such a folder, so there it must be set.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="radlog-checkpoints-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, root)
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path
