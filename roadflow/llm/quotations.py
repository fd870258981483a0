"""Rebuilding conversations from messages that quote each other.

Quoted lines (``> ``, ``> > ``) are parsed by level and taken out of the text. Their
paragraphs, normalised and hashed, are joined to the latest earlier messages that wrote them;
the one quoted at the shallowest level is the one replied to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.S)
#: The line that mail programs put before a quote.
ATTRIBUTION = re.compile(r"(?m)^On .{1,200} wrote:[ \t]*$\n?")
PARTS = T.StructType().add("body", T.StringType()).add("passages", T.ArrayType(T.StructType().add("level", T.IntegerType()).add("hash", T.StringType())))


def quoted_lines(text: str) -> list[tuple[int, str]]:
    """Each line with its quote level (0: the author's own)."""
    lines = []
    for line in text.split("\n"):
        m = QUOTE.fullmatch(line)
        lines.append((m[1].count(">"), m[2]) if m else (0, line))
    return lines


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The author's own text, and every paragraph with its level, white space made single and case folded.

    Lines of a paragraph are joined, since programs wrap quotes anew.
    """
    own: list[str] = []
    passages: list[tuple[int, str]] = []
    level, words = 0, []
    for at, line in [*quoted_lines(ATTRIBUTION.sub("", text or "")), (-1, "")]:
        if at == 0:
            own.append(line)
        if at != level or not line.strip():
            if words:
                passages.append((level, " ".join(words).casefold()))
            level, words = at, []
        words += line.split()
    return "\n".join(own).strip(), passages


@F.pandas_udf(PARTS)
def parse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    from hashlib import sha256

    for series in texts:
        parts = [split_quotes(t) for t in series]
        hashed = [[{"level": n, "hash": sha256(p.encode("utf-8", "replace")).hexdigest()} for n, p in ps] for _, ps in parts]
        yield pd.DataFrame({"body": [b for b, _ in parts], "passages": hashed})


def latest_writers(passages: DataFrame) -> DataFrame:
    """Add to each quoted passage ``here``: sent and id of the latest earlier message of its thread that wrote it, or null.

    Passages are dealt by ranges of time too, so one written very often in a thread is shared among tasks.
    """
    order = ["sent", "writes", "id"]  # at the same time a quote comes first, as it can only quote what is earlier
    dealt = passages.withColumn("writes", F.col("level") == 0).repartitionByRange("t", "hash", *order)
    dealt = dealt.withColumn("range", F.spark_partition_id()).checkpoint()
    latest = F.max(F.when(F.col("writes"), F.struct("sent", "id")))
    within = latest.over(Window.partitionBy("range", "t", "hash").orderBy(*order))
    earlier = Window.partitionBy("t", "hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("t", "hash", "range").agg(latest.alias("last")).select("t", "hash", "range", F.max("last").over(earlier).alias("before"))
    before = F.broadcast(before.where("before is not null"))  # at most one passage runs on into each range
    found = dealt.withColumn("within", within).where("not writes").join(before, ["t", "hash", "range"], "left")
    return found.select("id", "t", "sent", "level", "hash", F.coalesce("within", "before").alias("here"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Add to each message (id, thread, sent, text) the one it replies to, and drop its quotes.

    Returns id, thread, sent, text (without quotes) and parent (null: starts a conversation).
    A quote belongs to the latest earlier message of the thread that wrote the passage; where no quote of any
    level has one, to the first message anywhere that wrote it, if that was sent earlier. The shallowest level found counts. Ids must be unique; a null thread is a thread
    of its own, a null text is empty, and messages with a null sent time neither quote nor are quoted.
    """
    parsed = messages.select("id", F.coalesce(F.col("thread").cast("string"), F.lit("")).alias("t"), "thread", "sent", parse("text").alias("p"))
    parsed = parsed.select("id", "t", "thread", "sent", "p.body", "p.passages").checkpoint()
    passages = parsed.where(F.col("sent").isNotNull()).select("id", "t", "sent", F.explode("passages").alias("p")).select("id", "t", "sent", "p.level", "p.hash")
    # One row for each passage, so that a quote finds at most one message however often a text was written.
    anywhere = passages.where("level = 0").groupBy("hash").agg(F.min(F.struct("sent", "id")).alias("anywhere"))
    found = latest_writers(passages).join(anywhere, "hash", "left")
    elsewhere = F.when(F.col("anywhere.sent") < F.col("sent"), F.col("anywhere"))
    parents = (
        found.select("id", F.struct(F.col("here").isNotNull().alias("inside"), (-F.col("level")).alias("depth"), F.coalesce("here", elsewhere).alias("original")).alias("quoted"))
        .where("quoted.original is not null")
        .groupBy("id")
        .agg(F.max("quoted")["original"]["id"].alias("parent"))
    )
    return parsed.join(parents, "id", "left").select("id", "thread", "sent", F.col("body").alias("text"), "parent")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: ``conversation`` is the id of its first message, ``depth`` the replies up to it.

    Sorted by conversation, depth and sent, each message follows the one it answers. Takes
    what ``link_replies`` takes. Each round doubles the replies followed, so rounds grow with the
    logarithm of the longest chain.
    """
    linked = link_replies(messages).checkpoint()
    # Each message points ``depth`` replies up, to ``up``; it is done when that is a first message.
    first = F.col("parent").isNull()
    chains = linked.select("id", F.coalesce("parent", "id").alias("up"), F.when(first, 0).otherwise(1).alias("depth"), first.alias("done")).checkpoint()
    while not chains.where("not done").isEmpty():
        above = chains.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("done").alias("top"))
        moved = chains.where("not done").join(above, "up")
        moved = moved.select("id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("top").alias("done"))
        chains = chains.where("done").unionByName(moved).checkpoint()
    return linked.join(chains, "id").select(F.col("up").alias("conversation"), "depth", "id", "parent", "thread", "sent", "text")
