"""Pipeline that turns a corpus of documents into packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and is written as Parquet before the next one starts, so
a lost executor never sets the pipeline back by more than one stage.
``folder`` holds the ``labels`` and ``documents`` tables that the toxicity
lexicon is learned from.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm import packing, quality_lines, simhash, substring_dedup, toxicity
from radlog.llm.corpus import materialize, read_corpus_table
from radlog.session import new_work_dir


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name can clash with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("doc_id"), *others).alias("others"))


def _unwrapped(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The ``columns`` of the wrapped documents with a new ``text`` and its length."""
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"others.`{c}`")).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    scored = toxicity.score_documents(_wrapped(docs), toxicity.learned_lexicon(spark, folder),
                                      ("doc_id", "text", "others"))
    return _unwrapped(scored.where(F.col("toxicity") < toxicity.TOXIC_FROM), docs.columns, F.col("text"))


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail them."""
    judged = quality_lines.judge_documents(_wrapped(docs)).where("kept")
    return _unwrapped(judged, docs.columns, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates.

    That with the smallest id stays, and of several with this id, or without
    any id, that with the smallest digest of its text.
    """
    rows = _wrapped(docs).withColumn("digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    marked = materialize(simhash.fingerprints(rows, keep=("digest",)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")).alias("first")
    kept = materialize(marked.join(simhash.fingerprint_classes(marked), "fingerprint").groupBy("component").agg(first)
                       .select("component", F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest")))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")))
    # Rows repeated with id and text are all found; one of them stays.
    return _unwrapped(rows.dropDuplicates(["component"]), docs.columns, F.col("text"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the strings of 200 bytes or more that occur more than once.

    Passages of over 50 words are hardly ever shorter than that.
    """
    cut = substring_dedup.cut_repeats(_wrapped(docs), whole_characters=True, cover=substring_dedup.BYTES_200)
    return _unwrapped(cut, docs.columns, F.col("kept").cast("string"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenized documents with their places in training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    out = new_work_dir(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
