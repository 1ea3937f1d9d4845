"""Conversations rebuilt from the passages that messages quote.

Mail and forum replies repeat what they answer, marked with ``>``. The quoted
lines tell which message a reply belongs to; the quotes themselves would only
repeat text in training data and are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.tables import stored

MARKS = r"^[ \t]*(>[ \t]*)+"     # one or more levels of quotation
BREAK = "\x02"                   # stands where a passage ends
SENTENCE_END = rf"{BREAK}|(?<=[.!?]) "


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def passages(messages: DataFrame) -> DataFrame:
    """Sentences of ``messages`` (conv_id, turn, text) by level of quotation: conv_id, turn, level, key.

    Neighbouring lines of one level are a passage, up to an empty line. Its
    sentences are hashed without case and repeated white space, so a mail client
    may wrap a quotation anew.
    """
    lines = F.split("text", "\n")
    levels = messages.select("conv_id", "turn", lines.alias("lines"), F.explode(F.array_distinct(F.transform(lines, quote_level))).alias("level"))
    plain = lambda line: F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " "))
    same = F.transform("lines", lambda line: F.when((quote_level(line) == F.col("level")) & (plain(line) != ""), plain(line)).otherwise(F.lit(BREAK)))
    sentences = F.split(F.array_join(same, " "), SENTENCE_END)
    return (levels.select("conv_id", "turn", "level", F.explode(F.array_distinct(sentences)).alias("sentence"))
            .where(F.trim("sentence") != "").select("conv_id", "turn", "level", F.xxhash64(F.lower(F.trim("sentence"))).alias("key")))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Link ``messages`` (conv_id, turn, role, text) by their quotations.

    Adds ``reply_to``, the turn whose own words the message quotes: its
    outermost quotation that is found counts, and of several quoted turns the
    latest. A quoted sentence belongs to the first message that wrote it. ``text``
    loses its quoted lines and the empty lines around it; null stays null.
    Quotations of later turns or other conversations link nothing.
    """
    lines = passages(messages)
    written = lines.where("level = 0").groupBy("conv_id", "key").agg(F.min("turn").alias("source"))
    quoted = lines.where("level > 0").groupBy("conv_id", "turn", "key").agg(F.min("level").alias("level"))
    replies = (quoted.join(written, ["conv_id", "key"]).where("source < turn").groupBy("conv_id", "turn")
               .agg(F.max(F.struct(-F.col("level"), "source")).alias("best"))
               .select("conv_id", "turn", F.col("best.source").alias("reply_to")))
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~x.rlike(MARKS)), "\n")
    own = F.when(F.col("text").isNotNull(), F.regexp_replace(own, r"^\s+|\s+$", ""))
    return messages.drop("reply_to").withColumn("text", own).join(replies, ["conv_id", "turn"], "left")


def thread_messages(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (conv_id, turn, role, text) by reply, without quotes.

    Adds ``reply_to``, ``thread`` (the turn that started the chain of replies)
    and ``depth`` (replies in between). Sorted by conv_id, thread and turn,
    every message follows the one it answers. Messages that quote nothing known
    start a thread; rows without a conv_id or turn are threads of their own.
    Repeated rows stay. Chains are followed by doubling, so their length adds
    few rounds, and no conversation has to fit into one task.
    """
    linked = stored(link_quotes(messages.drop("thread", "depth")), "linked_messages")
    # Where each reply's chain leads so far, and over how many steps.
    chains = stored(linked.where("reply_to is not null").select(
        "conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
        .distinct(), "reply_chains")
    while not chains.where("open").isEmpty():
        further = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_thread"),
                                F.col("depth").alias("_depth"), F.col("open").alias("_open"))
        longer = chains.where("open").drop("open").join(further, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("_thread", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_open", F.lit(False)).alias("open"))
        chains = stored(chains.where("not open").unionByName(longer), "reply_chains")
    return (linked.join(chains.drop("open"), ["conv_id", "turn"], "left")
            .withColumn("thread", F.coalesce("thread", "turn")).withColumn("depth", F.coalesce("depth", F.lit(0))))
