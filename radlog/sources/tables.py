"""Readers for the raw tables of the imaging service.

Each table is one Parquet dataset in a folder, named after the table.  The
readers select only the columns a job needs so that the Parquet scan prunes the
rest (``ReadSchema`` in the plan), and filters written on the returned frames
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SERVER_LOG_LINES = "server_log_lines"
AI_LOG_LINES = "ai_log_lines"
STUDY_TREES = "study_trees"
STUDY_KEYS = "study_keys"
ARCHIVE_FILES = "archive_files"
PROCESSED_FILES = "processed_files"
TREE_UPDATES = "tree_updates"

# Declared schemas, so an empty or missing column never changes a job's output.
SCHEMAS = {
    SERVER_LOG_LINES: "log_file string, line_no bigint, line string, collected_at timestamp_ntz",
    AI_LOG_LINES: "log_file string, line_no bigint, line string, collected_at timestamp_ntz",
    STUDY_TREES: "file_name string, doc string",
    TREE_UPDATES: "file_name string, doc string",
    STUDY_KEYS: "key_file string, row_no bigint, study_uid string, accession_number string",
    ARCHIVE_FILES: "path string, is_dir boolean, length bigint, header binary",
    PROCESSED_FILES: "path string, is_dir boolean, length bigint, modified_at timestamp_ntz, content string",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` if given.

    Timestamps are read as wall-clock ``timestamp_ntz`` values, as the logs
    carry no zone.  Only the selected columns are read.
    """
    df = spark.read.parquet(table_path(folder, name))
    wanted = columns or tuple(f.split()[0] for f in SCHEMAS[name].split(", "))
    types = dict(f.split(" ", 1) for f in SCHEMAS[name].split(", "))
    return df.select(*[df[c].cast(types[c]).alias(c) if types[c] == "timestamp_ntz" else df[c] for c in wanted])


def server_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, SERVER_LOG_LINES, *columns)


def ai_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, AI_LOG_LINES, *columns)


def study_trees(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, STUDY_TREES, *columns)


def current_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Study trees with the files exported again later in place of those of the same name."""
    updates = read_table(spark, folder, TREE_UPDATES)
    return read_table(spark, folder, STUDY_TREES).join(updates, "file_name", "left_anti").unionByName(updates)


def study_keys(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, STUDY_KEYS, *columns)


def archive_files(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE_FILES, *columns)


def processed_files(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, PROCESSED_FILES, *columns)
