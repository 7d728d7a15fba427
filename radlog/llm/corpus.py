"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.session import checkpoint_root


def read_corpus_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` of ``folder``, keeping only ``columns`` if given."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and whole texts of the ``documents`` table."""
    return read_corpus_table(spark, folder, "documents", "doc_id", "text")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Cuts the lineage, so a lost executor costs only the tasks after this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def computed_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with its ``columns`` behind a generator of one row.

    A filter on such a column is not moved below the expressions that make it,
    where each of them would be repeated for every use.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns))))
