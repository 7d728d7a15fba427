"""Column expressions for log lines of the form ``<date> <time> <module> <level> <message>``.

A line is stripped of surrounding white space and split on single spaces, with
empty tokens kept, so a double space shifts the fields.  Splitting with a limit
of five keeps the message (tokens five onward joined by single spaces) as one
piece, so multi-kilobyte hex dumps are never split into thousands of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed at the ends of a line: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# A valid log time: yyyy-MM-dd HH:mm:ss with an optional '.' or ',' fraction of
# one to six digits.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([.,]\d{1,6})?$"


def strip(col: Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def rstrip(col: Column) -> Column:
    """Remove white space at the end of a string."""
    return F.call_function("rtrim", F.lit(WHITE_SPACE), col)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.,f]`` to ``timestamp_ntz``; NULL if invalid.

    The shape is checked first because a plain cast accepts many other forms;
    the cast then rejects impossible clock values such as ``25:61:20``.
    """
    return F.when(
        text.rlike(TIME_SHAPE),
        F.regexp_replace(text, ",", ".").try_cast("timestamp_ntz"),
    )


def tokenize(line: Column) -> Column:
    """Split a stripped line into at most five pieces: four tokens and the rest."""
    return F.split(strip(line), " ", 5)


def token_count_at_least_4(tokens: Column) -> Column:
    return F.size(tokens) >= 4


def line_time(tokens: Column) -> Column:
    """The time of a tokenized line, NULL when tokens 1 and 2 are not a valid time."""
    return parse_time(F.concat_ws(" ", F.get(tokens, 0), F.get(tokens, 1)))


def module(tokens: Column) -> Column:
    return F.get(tokens, 2)


def level(tokens: Column) -> Column:
    return F.get(tokens, 3)


def message(tokens: Column) -> Column:
    """Tokens five onward joined by single spaces: empty for a four-token line, NULL for a shorter one."""
    return F.when(F.size(tokens) >= 4, F.coalesce(F.get(tokens, 4), F.lit("")))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst pushes a filter below a projection by substituting the projected
    expression for every reference, so an expensive expression (a regular
    expression over a long line) that several predicates use would be
    evaluated once per reference.  Producing the columns from a one-element
    generator (``inline``) stops that substitution: predicates on them stay
    above the generator and read the computed values.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_tokens(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``tokens``, ``ntokens`` and ``time`` columns for a line column, each computed once."""
    t = evaluate_once(df, tokens=tokenize(F.col(line_col)))
    return evaluate_once(t, ntokens=F.size("tokens"), time=line_time(F.col("tokens")))


def wall_clock(t) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, independent of any time zone.

    A ``datetime`` passed to ``lit`` becomes a zoned timestamp; comparing it
    with the wall-clock columns of the logs would shift it by the session's
    zone offset.
    """
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Signed fractional minutes from ``start`` to ``end`` (microseconds / 6e7).

    NULL when either side is NULL.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(6e7)
