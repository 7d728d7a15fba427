"""Conversations from messages that quote what they answer.

Quoted lines start with one ``>`` for each level; the text at level one is what
a message answers.  The text of each level is normalised and hashed as a whole,
by paragraph and by line, and joined to the messages that wrote it, so a part
of a message is enough to find it.  The links from messages to what they answer
are trees, one for each conversation; climbing them gives every message its
place.  The quotes are then dropped.  Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlog.llm.corpus import computed_once, materialize

QUOTE = r"^[ \t>]*>"


def _level_lines(lines: Column, level: Column) -> Column:
    """The lines of one quote level without white space and in lower case; other lines are empty."""
    return F.transform(lines, lambda x: F.when(x.level == level, F.lower(F.regexp_replace(x.text, r"\s+", ""))).otherwise(""))


def _passages(level_lines: str) -> Column:
    """``whole, hash`` of the whole text of a level, and of each of its paragraphs and lines."""
    lines = F.col(level_lines)
    paragraphs = F.split(F.array_join(F.transform(lines, lambda t: F.when(t == "", "\n").otherwise(t)), ""), "\n")
    found = F.concat(
        F.transform(F.array(F.array_join(lines, "")), lambda t: F.struct(F.lit(True).alias("whole"), t.alias("text"))),
        F.transform(F.array_union(lines, paragraphs), lambda t: F.struct(F.lit(False).alias("whole"), t.alias("text"))))
    return F.transform(F.filter(found, lambda x: x.text != ""), lambda x: F.struct(
        x.whole.alias("whole"), F.xxhash64(x.text, x.whole).alias("hash")))


def _levelled(messages: DataFrame) -> DataFrame:
    """``source``, which equal rows share, the columns of ``messages`` but its text, and the ``lines`` with their levels."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, QUOTE + " ?", "").alias("text")))
    source = F.xxhash64("thread", F.isnull("thread"), "message_id", "text")
    return computed_once(messages.select("message_id", "thread", "role", source.alias("source"), lines.alias("lines")), ["lines"])


def _quoted_levels(lines: str) -> Column:
    """Levels of the quoted lines that are not blank."""
    quoted = F.filter(lines, lambda x: (x.level > 0) & x.text.rlike(r"\S"))
    return F.array_distinct(F.transform(quoted, lambda x: x.level))


def _authors(quotes: DataFrame, written: DataFrame) -> DataFrame:
    """``source, level, author`` of the nearest level of each source with a known author.

    That is the message whose whole text is quoted, or else the one with most
    of the quoted passages; of several the one with the smallest id.
    """
    passages = quotes.select("source", "message_id", "level", F.col("thread").alias("quoting_thread"),
                             F.inline("passages").alias("whole", "quoted_hash"))
    # A message is no answer to itself.
    author = (F.when(~F.col("least").eqNullSafe(F.col("message_id")), F.col("least"))
              .when(F.col("greatest") != F.col("least"), F.col("greatest")))
    votes = (passages.join(written, F.col("thread").eqNullSafe(F.col("quoting_thread")) & (F.col("hash") == F.col("quoted_hash")))
             .select("source", "level", "whole", author.alias("author")).where("author is not null")
             .groupBy("source", "level", "author").agg(F.max("whole").alias("whole"), F.count("*").alias("passages")))
    best = F.min(F.struct("level", (~F.col("whole")).alias("part"), (-F.col("passages")).alias("fewer"), "author"))
    return votes.groupBy("source").agg(best.alias("best")).select("source", "best.level", "best.author")


def _climb(links: DataFrame) -> tuple[DataFrame, int]:
    """``node, top, depth, least`` and the number of nodes without a top.

    Each step doubles how far every node of ``node, parent, level`` sees, so a
    chain of n messages takes log n steps.  ``least`` is the smallest id above
    a node.  A node below a circle of links never finds a top.  When no node
    has found its top in a step and no ``least`` has changed, only such are left.
    """
    state = links.select("node", F.col("parent").alias("top"), F.col("level").alias("depth"), F.col("parent").alias("least"))
    before, now = None, ()
    while before != now:
        above = state.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"),
                             F.col("least").alias("next_least"))
        state = materialize(state.join(above, "top", "left").select(
            "node", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.least("least", "next_least").alias("least"), F.col("next").isNotNull().alias("open")))
        before, now = now, tuple(state.agg(F.count_if("open"), F.expr("bit_xor(if(open, xxhash64(node, least), 0))")).first())
        if not now[0]:
            break
    return state, now[0]


def _reply_trees(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, conversation, place`` of all linked messages, and the ``node`` of each link that closes a circle.

    ``links`` holds ``node, parent, level`` with one row for each node.
    Messages can quote each other in a circle; there the smallest id answers nothing.
    """
    state, circling = _climb(links)
    closing = materialize(state.where("open and node = least").select("node")) if circling else state.select("node").limit(0)
    if circling:
        state, _ = _climb(links.join(closing, "node", "leftanti"))
    names = materialize(state.groupBy("top").agg(F.min("node").alias("first")).select("top", F.least("top", "first").alias("conversation")))
    below = state.join(names, "top").select("node", "conversation", F.col("depth").alias("place"))
    return below.union(names.select("top", "conversation", F.lit(0).cast("long"))), closing


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message: its conversation, parent and depth, and its text without quotes.

    ``messages`` holds ``message_id, thread, role, text``; quotes are looked up
    within a ``thread`` (a mailing list or subject).  Returns ``message_id,
    thread, role, conversation_id, parent_id, depth, reply``: a conversation is
    named by its smallest id, and in reply order when sorted by ``depth,
    message_id``.  ``depth`` counts the messages before this one up to the start
    of the conversation, also where messages quote only the last one.  The parent is the message with most of the quoted passages,
    of several that with the smallest id.  If the text at level one is blank or
    no message has it, the next level with a known author still gives the
    conversation.  A message that quotes nothing, or only text that no message
    has, begins a conversation.  Of messages that quote each other in a circle,
    the one with the smallest id begins it.  Rows that share an id are one message
    to those that quote it, with the nearest of their parents.  Null and empty texts give an empty reply;
    repeated rows are returned as often as they come; an empty table gives an
    empty result; other columns are not used.
    """
    levelled = _levelled(messages)
    reply = F.array_join(F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.text), "\n")
    parsed = computed_once(levelled.select(
        "*", F.array_max(F.transform("lines", lambda x: x.level)).alias("deepest"), F.btrim(reply, F.lit(" \t\r\n")).alias("reply"),
        F.array_min(_quoted_levels("lines")).alias("level"), _level_lines(F.col("lines"), F.lit(0)).alias("own")),
        ["deepest", "reply", "level", "own"])
    parsed = computed_once(parsed.withColumn("answered", F.when(
        F.col("level").isNotNull(), _level_lines(F.col("lines"), F.col("level")))), ["answered"])
    parsed = materialize(parsed.select("source", "message_id", "thread", "role", "deepest", "reply", "level",
                                       _passages("own").alias("own"), _passages("answered").alias("passages")))
    # One row for each distinct passage of a thread, so that a common text multiplies nothing.
    written = materialize(parsed.where("message_id is not null").select("thread", "message_id", F.inline("own").alias("whole", "hash"))
                          .groupBy("thread", "hash").agg(F.min("message_id").alias("least"), F.max("message_id").alias("greatest")))
    links = materialize(_authors(parsed.where("level is not null"), written))
    lost = materialize(parsed.where("level < deepest").join(links, "source", "leftanti").select("source").distinct())
    if not lost.isEmpty():
        deeper = (_levelled(messages).join(lost, "source", "leftsemi")
                  .select("source", "message_id", "thread", "lines", F.explode(_quoted_levels("lines")).alias("level")))
        deeper = computed_once(deeper.withColumn("answered", _level_lines(F.col("lines"), F.col("level"))), ["answered"])
        links = materialize(links.union(_authors(deeper.withColumn("passages", _passages("answered")), written)))

    linked = materialize(parsed.drop("own", "passages", "level").join(links, "source", "left"))
    nearest = (linked.where("message_id is not null and author is not null").groupBy(F.col("message_id").alias("node"))
               .agg(F.min(F.struct("level", "author")).alias("link")))
    trees, closing = _reply_trees(materialize(nearest.select(
        "node", F.col("link.author").alias("parent"), F.col("link.level").cast("long").alias("level"))))
    closing = closing.select(F.col("node").alias("message_id"), F.lit(True).alias("closes"))
    author = F.when(F.col("closes").isNull(), F.col("author"))
    return (linked.join(closing, "message_id", "left").withColumn("author", author)
            .withColumn("node", F.coalesce("author", "message_id")).join(trees, "node", "left").select(
                "message_id", "thread", "role", F.coalesce("conversation", "node").alias("conversation_id"),
                F.when(F.col("level") == 1, F.col("author")).alias("parent_id"),
                F.when(F.col("author").isNull(), 0).otherwise(F.coalesce("place", F.lit(0)) + F.col("level")).alias("depth"), "reply"))
