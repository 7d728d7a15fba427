"""Line-first quality rules for text documents.

Every line is judged alone by punctuation, navigation and boilerplate rules.
Lines that fail are removed, and a document that loses too much of its text is
rejected, as is one that breaks the basic length and repetition limits.  All
rules are built-in column expressions that run next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import computed_once, documents

BLANKS = r"\x20\x09-\x0D"
BLANK_CHARS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 10
# Largest percentage of words in repeated windows of WINDOW words.
MAX_REPEATED = 20
WINDOW = 5
# A document is rejected if it loses more than this share of its characters.
MAX_LOST = 0.5

# A line fails if more than this percentage of it is symbols or repeated emphatic marks.
MAX_SYMBOLS = 4
PUNCTUATION = r"[#*$%&|<>{}\\^~=]|[!?]{2,}"
# Short links of a menu: at least three parts of up to LINK_CHARS characters between separators.
SEPARATORS = r"[|»›·]"
LINK_CHARS = 40
BOILERPLATE = (r"(?i)\b(all rights reserved|terms (of use|and conditions)|privacy policy|cookie (policy|settings)|"
               r"accept (all )?cookies|subscribe to our|sign up|log ?in to|click here|read more|share this|"
               r"skip to (main )?content|enable javascript)\b")
# Longer lines are text in which a boilerplate phrase may be mentioned.
BOILERPLATE_CHARS = 200

VERDICT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "base_failed", "lost_chars", "kept", "clean_text"]


def _matched_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rules."""
    length = F.length(line)
    return ((_matched_chars(line, PUNCTUATION) * 100 > length * MAX_SYMBOLS)
            | (line.rlike(f"(?s){SEPARATORS}.*{SEPARATORS}") & ~line.rlike(f"[^|»›·]{{{LINK_CHARS + 1}}}"))
            | ((length <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given by hash, in order) that occur twice or more."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(rows: Column) -> Column:
        twice = F.filter(rows, lambda r, i: F.coalesce(r.h == F.get(rows, i - 1).h, F.lit(False))
                         | F.coalesce(r.h == F.get(rows, i + 1).h, F.lit(False)))
        return F.array_sort(F.transform(twice, lambda r: r.i))

    # A one-element array keeps the sorted rows from being computed again for each neighbour.
    repeated = F.get(F.transform(F.array(ordered), starts), F.lit(0))
    covered = F.aggregate(
        repeated, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda a, i: F.struct(i.alias("last"), (a.words + F.least(F.lit(WINDOW), i - a.last)).alias("words")),
        lambda a: a.words)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with counts, verdicts and the text left after removing failed lines.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_chars, kept, clean_text``; columns of these names are
    replaced.  Null, empty and blank texts have no words and are not kept.
    Rows are judged alone, so repeated rows get equal verdicts, and an empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANK_CHARS))
    split = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+")),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))})
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "_good": F.filter("_lines", lambda line: ~line_fails(line))})
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]))
    counted = hashed.withColumn("_windows", windows).withColumns({
        "n_symbols": _matched_chars(text, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_windows")).cast("long"),
        "lost_chars": (F.length(F.array_join("_lines", "")) - F.length(F.array_join("_good", ""))).cast("long"),
        "clean_text": F.when(F.size("_good") == F.size("_lines"), text).otherwise(F.array_join("_good", "\n"))})
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = (counted.withColumn("base_failed", base_failed)
              .withColumn("kept", ~F.col("base_failed")
                          & (F.col("lost_chars") <= MAX_LOST * F.length(F.array_join("_lines", ""))))
              .drop("_words", "_lines", "_hashes", "_windows", "_good"))
    return computed_once(judged, VERDICT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    return judge_documents(documents(spark, folder)).drop("text", "clean_text")
