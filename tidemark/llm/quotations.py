"""Conversations from mail-like messages, linked by what they quote.

Lines that start with ``>`` quote someone; more of them quote someone who quotes. Neighbouring lines of one
level form a passage. Passages, passages with the quotation beside them, and single lines are normalised
and hashed. What is quoted is joined to the messages that wrote it, which makes them candidates for what is
being answered. Following the answers up gives the conversation. The messages come back in reply order
without their quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import names_besides, stored

QUOTED = r"^[ \t]*>[> \t]*"
#: The line that mail programs put above a quotation.
ATTRIBUTION = r"^[ \t]*On\b.{0,200}\bwrote:[ \t\r]*$"
MARKS, WROTE = re.compile(QUOTED), re.compile(ATTRIBUTION, re.IGNORECASE)


def pieces(text: str) -> dict[tuple[int, int], tuple[int, bool]]:
    """Length of each piece of ``text``, and whether it is a whole passage, by level and hash.

    Blank lines and attribution lines are no part of a passage and do not end it.
    """
    found, passages = {}, []

    def add(level: int, piece: str, whole: bool) -> None:
        found[level, xxhash.xxh64_intdigest(piece)] = len(piece), whole

    for line in text.split("\n"):
        marks = MARKS.match(line)
        level, plain = (marks[0].count(">"), line[marks.end():]) if marks else (0, line)
        plain = " ".join(plain.split()).lower()
        if plain:
            add(level, plain, False)
            if not WROTE.match(plain):
                if not passages or passages[-1][0] != level:
                    passages.append((level, []))
                passages[-1][1].append(plain)
    passages = [(level, "\n" + "\n".join(lines)) for level, lines in passages]
    for level, passage in passages:
        add(level, passage, True)
    for (level, passage), (other, beside) in zip(passages, passages[1:]):
        add(min(level, other), f"{passage}\n>{beside}" if level < other else f">{passage}\n{beside}", True)
    return found


def pieces_of(messages: DataFrame, quoted: bool) -> DataFrame:
    """What each message quotes, or what it wrote itself: by (sent and message_id), level, hash, n and whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *key, *value) for i, text in enumerate(batch["text"].to_pylist()) if text
                    for key, value in pieces(text).items() if (key[0] > 0) == quoted]
            at, level, digest, n, whole = zip(*rows) if rows else [()] * 5
            by = batch.select(["sent", "message_id"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([
                *by.columns, pa.array(level, pa.int32()), pa.array(np.array(digest, np.uint64).view(np.int64)),
                pa.array(n, pa.int64()), pa.array(whole, pa.bool_())], ["sent", "message_id", "level", "hash", "n", "whole"])

    schema = messages.select("sent", "message_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("level", "int"), ("hash", "long"), ("n", "long"), ("whole", "boolean")))).schema
    return messages.select("sent", "message_id", "text").mapInArrow(cut, schema).select(
        F.struct("sent", "message_id").alias("by"), "level", "hash", "n", "whole")


def answered(messages: DataFrame) -> DataFrame:
    """The message that each message answers: message_id and reply_to.

    A piece that only one earlier message wrote points to that message. The one that is quoted at the lowest
    level, then at the greatest length, then the earliest is answered. Lines that several earlier messages
    wrote, such as footers, point to none. If nothing points to one message, a whole passage that several
    wrote is taken to be from the first of them.
    """
    first = Window.partitionBy("hash").orderBy("by")
    written = (
        pieces_of(messages, quoted=False).select("hash", "by").withColumn("place", F.row_number().over(first)).where("place <= 2")
        .groupBy("hash").agg(F.min("by").alias("source"), F.max(F.when(F.col("place") == 2, F.col("by"))).alias("second"))
    )
    votes = (
        pieces_of(messages, quoted=True).join(written, "hash").where("source < by")
        .withColumn("shared", F.coalesce(F.expr("second < by"), F.lit(False))).where("whole or not shared")
        .groupBy("by", "shared", "level", "source").agg(F.sum("n").alias("n"))
        .groupBy("by").agg(F.min(F.struct("shared", "level", -F.col("n"), "source")).alias("best"))
    )
    return votes.select("by.message_id", F.col("best.source.message_id").alias("reply_to"))


def top_messages(replies: DataFrame) -> DataFrame:
    """First message above each reply and the number of steps to it: message_id, conversation_id, depth.

    Every round doubles the steps taken, so long conversations need few rounds. Replies that have reached
    their first message are set aside; only the others take part in the next round.
    """
    climbing = stored(replies.select("message_id", F.col("reply_to").alias("conversation_id"), F.lit(1).alias("depth")), "replies")
    arrived = climbing.where("false")
    while True:
        above = arrived.unionByName(climbing).select(
            F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("next"), F.col("depth").alias("more"))
        joined = stored(climbing.join(above, "conversation_id", "left").select(
            "message_id", F.coalesce("next", "conversation_id").alias("conversation_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "replies")
        arrived = arrived.unionByName(joined.where("not moved").drop("moved"))
        climbing = joined.where("moved").drop("moved")
        if climbing.isEmpty():
            return arrived


def link_conversations(messages: DataFrame) -> DataFrame:
    """Conversation of every message: message_id, reply_to, conversation_id, depth, sent, text.

    ``messages`` has message_id (unique), sent (anything that orders messages in time) and text; other
    columns are kept. A conversation is named after its first message; ordered by depth and
    sent, its messages stand in reply order. ``text`` loses quoted lines and the attribution lines
    above them. Messages that quote nothing known start a conversation. Null texts stay null and quote
    nothing; rows without a message_id are returned alone, as conversations without a name; a row that is there
    twice is returned twice.
    """
    replies = answered(messages.dropna(subset=["message_id"]).dropDuplicates(["message_id"]))
    replies = stored(replies, "answers")
    own = rf"""if(text rlike r'(?m){QUOTED}', trim(BOTH '\n' FROM array_join(
        filter(split(text, '\n'), line -> not line rlike r'{QUOTED}' and not line rlike r'{ATTRIBUTION}'), '\n')), text)"""
    rest = names_besides(messages, "reply_to", "conversation_id", "depth")
    return (
        messages.select(*rest).withColumn("text", F.expr(own))
        .join(replies.select("message_id", "reply_to"), "message_id", "left")
        .join(top_messages(replies), "message_id", "left")
        .withColumns({"conversation_id": F.coalesce("conversation_id", "message_id"), "depth": F.coalesce("depth", F.lit(0))})
    )
