"""License labels from a positional index of rare license words.

Each license template is a phrase.  A first pass over the corpus counts in how
many documents each license word occurs, which gives its inverse document
frequency.  A document's postings are the positions of its rarest license
words; a template is looked up by its rarest word, its other words are
intersected at their relative positions, and a label is given only if the
whole key phrase stands there.  Everything is built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import computed_once, documents

# Phrases that every scan looks for, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further key phrases, which name a version or another license.
MORE_PHRASES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "eclipse public license": "epl",
    "isc license": "isc",
}
PHRASES = BASE_PHRASES | MORE_PHRASES

# Words too common in any text to look a license up by.
COMMON_WORDS = "0 2 3 and by forms free in is of use".split()

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
FINDINGS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _any_word(words: list[str]) -> str:
    """Pattern that finds any of ``words`` as a whole word, ASCII letters in either case."""
    return rf"(?i)(?<!{IN_WORD})(?:{'|'.join(words)})(?!{IN_WORD})"


def license_word_idf(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each word of the templates over all of ``docs``.

    Common words are not counted; their frequency is taken as zero.
    """
    words = sorted({w for phrase in PHRASES for w in phrase.split()} - set(COMMON_WORDS))
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_any_word(words)), F.lit(0)), F.lower))
    # One row for each word of the templates at most comes back.
    counts = {r.word: r["count"] for r in
              docs.select(F.explode(F.array_append(F.coalesce(found, F.array().cast("array<string>")), F.lit("")))
                          .alias("word")).groupBy("word").count().collect()}
    total = counts.get("", 0)
    return dict.fromkeys(COMMON_WORDS, 0.0) | {
        w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 0.1 for w in words}


def _places(words: Column, postings: Column, phrase: list[str], anchor: int) -> Column:
    """Start positions of ``phrase``, found by the postings of its word number ``anchor``."""
    def stands(p: Column) -> Column:
        there = p.word == phrase[anchor]
        for k, word in enumerate(phrase):
            if k != anchor:
                there = there & F.coalesce(F.get(words, p.position + (k - anchor)) == word, F.lit(False))
        return there

    return F.transform(F.filter(postings, stands), lambda p: p.position - anchor)


def scan_licenses(docs: DataFrame, idf: dict[str, float]) -> DataFrame:
    """``docs`` with the license phrases found in each text.

    Adds ``n_words, n_base, first_word, last_word, base_labels, labels,
    score``; columns of these names are replaced.  ``score`` grows from 0 with
    the rarity of the words in the rarest phrase found.  Null and empty texts
    have no words and no labels.  Rows are scanned alone, so repeated rows get
    equal results, and an empty table gives an empty result.
    """
    phrases = {p: p.split() for p in PHRASES}
    anchors = {p: max(range(len(ws)), key=lambda k: idf[ws[k]]) for p, ws in phrases.items()}
    rare = sorted({phrases[p][k] for p, k in anchors.items()})
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    # Only texts that hold a rare license word get their words compared.
    pieces = F.size(F.split(text, BETWEEN))
    split = docs.withColumns({
        "n_words": (pieces - F.when(text.rlike("^" + BETWEEN), 1).otherwise(0)
                    - F.when(text.rlike(BETWEEN[:-1] + r"\z") | (text == ""), 1).otherwise(0)).cast("long"),
        "_words": F.when(text.rlike(_any_word(rare)), F.filter(
            F.split(F.translate(text, UPPER, LOWER), BETWEEN), lambda w: w != "")).otherwise(none)})
    posted = split.withColumn("_postings", F.filter(
        F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("position"))),
        lambda p: p.word.isin(rare)))
    placed = posted.withColumn("_places", F.when(F.size("_postings") > 0, F.struct(*[
        _places(F.col("_words"), F.col("_postings"), ws, anchors[p]).alias(f"p{n}")
        for n, (p, ws) in enumerate(phrases.items())])))

    def found(n: int) -> Column:
        return F.coalesce(F.size(F.col(f"_places.p{n}")) > 0, F.lit(False))

    def joined(labels: list[str]) -> Column:
        present = F.array(*[F.when(found(n), F.lit(label)) for n, label in enumerate(labels)])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(present))), ",")

    base = F.flatten(F.array(*[F.col(f"_places.p{n}") for n in range(len(BASE_PHRASES))]))
    rarity = F.greatest(F.lit(0.0), *[F.when(found(n), F.lit(sum(idf[w] for w in ws)))
                                      for n, ws in enumerate(phrases.values())])
    scanned = placed.withColumn("_base", base).withColumns({
        "n_base": F.coalesce(F.array_size("_base"), F.lit(0)).cast("long"),
        "first_word": F.array_min("_base").cast("long"),
        "last_word": F.array_max("_base").cast("long"),
        "base_labels": joined(list(BASE_PHRASES.values())),
        "labels": joined(list(PHRASES.values())),
        "score": rarity / (rarity + 1)}).drop("_words", "_postings", "_places", "_base")
    return computed_once(scanned, FINDINGS)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and phrase positions for every row of the ``documents`` table."""
    docs = documents(spark, folder)
    return scan_licenses(docs, license_word_idf(docs)).drop("text")
