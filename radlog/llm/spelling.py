"""Groups of spelling variants: words that one changed letter tells apart.

A word's letters, counted, are a binary vector: one bit for the first ``e``,
one for the second, and so on.  One inserted, deleted or replaced letter
changes at most two bits.  The letters are dealt into ``PARTS`` parts, so at
most two parts differ between near words; each choice of the other parts is a
signature, and near words share one.  As the change lies either behind or
before the middle, one half of the word is unchanged too and is part of the
signature, together with the shorter word's length.  Words that share a
signature are joined and compared letter by letter, so the result is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlog.llm.corpus import materialize

# Shorter words have too many neighbours that are words of their own.
LEAST_LETTERS = 7
LEAST_COUNT = 2
# The commoner of two near words is the other's form if it is this many times as common.
FORM_RATIO = 10
PARTS, CHANGED_PARTS = 4, 2
LONG_WORD = 200

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LETTERS = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}")

# Characters of counted words that a task holds before it sends them on.
HELD_CHARS = 8_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: words in the texts of ``docs`` with at least ``LEAST_LETTERS`` letters that occur twice or more.

    Words are runs of Latin letters, lower-cased from A to Z only.  Null and
    empty texts hold no words; every row counts, repeated ones too; very long
    words are words like all others.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        seen = 0

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                   ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found = LETTERS.findall((text.as_py() or "").translate(LOWER))
                before = len(counts)
                counts.update(found)
                # New words are about as long as the words of their text are on average.
                seen += (len(counts) - before) * sum(map(len, found)) // max(1, len(found))
                if seen > HELD_CHARS:
                    yield rows()
                    counts.clear()
                    seen = 0
        yield rows()

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _signatures(words: DataFrame, longer: bool) -> DataFrame:
    """One row for each signature of a word, taken as the shorter (or equal) or as the longer of two near words."""
    short = F.length("word") - int(longer)
    middle = F.floor(short / 2).cast("int")
    halves = F.array(F.struct(F.lit(0).alias("side"), F.left("word", middle).alias("half")),
                     F.struct(F.lit(1).alias("side"), F.right("word", short - middle).alias("half")))
    letters = F.array_sort(F.split("word", ""))

    def part(number: int) -> Column:
        return F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == number), "")

    parts = words.withColumns({"_parts": F.array(*[part(k) for k in range(PARTS)]), "_half": F.explode(halves)})
    kept = [F.xxhash64(short, "_half", F.lit(n), *[F.get("_parts", F.lit(k)) for k in chosen])
            for n, chosen in enumerate(combinations(range(PARTS), PARTS - CHANGED_PARTS))]
    return parts.select("word", "n", F.explode(F.array(*kept)).alias("signature"))


def _one_change(word: Column, near: Column) -> Column:
    """Whether one letter tells ``word`` from ``near``, which is as long or longer.

    The edit distance takes time with the square of the length, so very long
    words are compared from the first difference on instead.
    """
    same = F.zip_with(F.split(word, ""), F.split(near, ""), lambda a, b: a.eqNullSafe(b))
    at = F.array_position(same, False).cast("int")
    rest = F.substr(word, F.when(F.length(word) == F.length(near), at + 1).otherwise(at))
    return F.when(F.length(near) <= LONG_WORD, F.levenshtein(word, near, 1) == 1).otherwise(
        (F.length(near) - F.length(word) <= 1) & (rest == F.substr(near, at + 1)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: each pair of ``words`` one changed letter apart, in both orders."""
    words = words.select("word", "n")
    first = _signatures(words, longer=False)
    second = (_signatures(words, longer=False).unionByName(_signatures(words, longer=True))
              .select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature"))
    # Words of equal length meet twice, and once is enough.
    ordered = (F.length("word") < F.length("near")) | ((F.length("word") == F.length("near")) & (F.col("word") < F.col("near")))
    pairs = (first.join(second, "signature").where(ordered & _one_change(F.col("word"), F.col("near")))
             .select("word", "n", "near", "near_n").distinct())
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the rows of ``forms`` (``word, form``): where following the forms ends.

    A form is ten times as common as its word, so no path is longer than 18
    steps, and each round doubles the steps already taken.
    """
    paths = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(paths.join(onward, "root", "left").select("word", "root", "next"))
        paths = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return paths


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``).

    ``n_near`` counts the words one changed letter away.  The commonest of
    them (of equal ones the first in code-point order) is the word's ``form``
    if it is ``FORM_RATIO`` times as common as the word, else ``form`` and
    ``form_n`` are null; ``root`` is the last word that forms lead to, or the
    word itself.  ``words`` holds each word once; an empty table gives an
    empty result.
    """
    words = materialize(words.select("word", "n"))
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    linked = materialize(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
