"""Conversations from reply trees.

Messages point to the message they answer.  Self-joins that double their reach
each time find every message's distance and total score up to its root, the
best-scoring leaves of a conversation pick its branches, and the same joins walk
back up to collect them.  A tree of depth d takes log2(d) joins, keyed by
message, so that one very long conversation spreads over many tasks.

Format: ``<s>[INST] text [/INST]`` for a user, ``text</s>`` for an assistant and
``<s>role``, a line break and ``text</s>`` for any other role.  Control strings
inside texts get a backslash after their first character, which reading takes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barsignals.llm.common import materialise, text_or_empty

CONTROL = r"(/?s>|/?INST\])"
TURN = r"(?s)<s>\[INST\] (.*?) \[/INST\]|<s>([^\n]*)\n(.*?)</s>|(.*?)</s>"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def turns_as_tree(conversations: DataFrame) -> DataFrame:
    """Turn-numbered rows as messages that each answer the one before.

    Rows with equal turns are ordered by role and text, so repeated rows stay
    and follow each other; null turns come first.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", at.alias("message_id"), (at - 1).alias("parent_id"), "role", "text",
                                F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """``(conv_id, branch, message_id, depth)`` of the messages on each conversation's best branches.

    ``branch`` counts from 1, by total score, then length, then the smallest
    leaf id; ``branches`` says how many are kept, None keeps all.  A
    message whose parent is absent is a root; messages caught in a circle of
    replies reach no root and are left out, as are those without an id.
    """
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    state = materialise(
        nodes.join(parents, ["conv_id", "parent_id"], "left")
        .select("conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
                F.lit(0).cast("long").alias("depth"), F.col("score").alias("total")))
    levels = []
    most = state.count().bit_length() + 1
    while len(levels) < most and not state.where(F.col("up").isNotNull()).isEmpty():
        levels.append(state.where(F.col("up").isNotNull()).select("conv_id", "message_id", "up"))
        above = state.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("further"),
                             F.col("depth").alias("more"), F.col("total").alias("extra"))
        reach = F.lit(1 << (len(levels) - 1))
        state = materialise(
            state.join(above, ["conv_id", "up"], "left")
            .select("conv_id", "message_id", F.col("further").alias("up"),
                    (F.col("depth") + F.when(F.col("up").isNull(), 0).otherwise(reach + F.col("more"))).alias("depth"),
                    (F.col("total") + F.coalesce("extra", F.lit(0.0))).alias("total")))
    rooted = state.where(F.col("up").isNull())
    answered = levels[0].select("conv_id", F.col("up").alias("message_id")).distinct() if levels else None
    leaves = rooted.join(answered, ["conv_id", "message_id"], "left_anti") if levels else rooted
    place = F.row_number().over(W.partitionBy("conv_id").orderBy(F.desc("total"), F.desc("depth"), "message_id"))
    path = leaves.select("conv_id", place.alias("branch"), "message_id")
    if branches is not None:
        path = path.where(F.col("branch") <= branches)
    for level in reversed(levels):
        path = materialise(path)
        path = path.union(path.join(level, ["conv_id", "message_id"]).select("conv_id", "branch", "up"))
    return path.join(rooted.select("conv_id", "message_id", "depth"), ["conv_id", "message_id"])


def format_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """``(conv_id, branch, formatted, loss_spans)``: each conversation's best branches, one text each.

    ``loss_spans`` are the code points (end exclusive) of assistant texts, escaped
    as in ``formatted``.  Null texts and roles count as empty.  ``messages`` has
    conv_id, message_id (unique in its conversation), parent_id, role, text and
    score; rows without conv_id or message_id take no part.
    """
    messages = materialise(messages.where(F.col("conv_id").isNotNull() & F.col("message_id").isNotNull())
                           .select("conv_id", F.col("message_id").cast("long"), F.col("parent_id").cast("long"),
                                   F.coalesce("role", F.lit("")).alias("role"), text_or_empty().alias("text"), "score"))
    body, is_user, is_answer = escape(F.col("text")), F.col("role") == "user", F.col("role") == "assistant"
    opening = (F.when(is_user, "<s>[INST] ").when(is_answer, "")
               .otherwise(F.concat(F.lit("<s>"), F.url_encode("role"), F.lit("\n"))))
    before = W.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    pieces = (best_branches(messages, branches).join(messages, ["conv_id", "message_id"])
              .withColumn("piece", F.concat(opening, body, F.when(is_user, " [/INST]").otherwise("</s>")))
              .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
              .withColumn("span", F.when(is_answer, F.struct(
                  F.col("start"), (F.col("start") + F.length("piece") - len("</s>")).alias("end")))))
    turns = F.array_sort(F.collect_list(F.struct("depth", "piece", "span")))
    return (pieces.groupBy("conv_id", "branch").agg(turns.alias("turns"))
            .select("conv_id", "branch", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    whole, user, role, other, answer = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(g)) for g in range(5))
    parts = F.arrays_zip(whole.alias("whole"), user.alias("user"), role.alias("role"), other.alias("other"),
                         answer.alias("answer"))
    return F.transform(parts, lambda p: F.when(
        p["whole"].startswith("<s>[INST] "), F.struct(F.lit("user").alias("role"), unescape(p["user"]).alias("text")))
        .when(p["whole"].startswith("<s>"), F.struct(F.url_decode(p["role"]).alias("role"),
                                                    unescape(p["other"]).alias("text")))
        .otherwise(F.struct(F.lit("assistant").alias("role"), unescape(p["answer"]).alias("text"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of turns and loss text, read back from the formatted conversations."""
    formatted = format_branches(turns_as_tree(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1,
                                                                    (s["end"] - s["start"]).cast("int"))))
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", F.array_join(loss, ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
