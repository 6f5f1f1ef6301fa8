"""Format reply trees as training conversations.

Messages name the message they reply to.  Every path from a first message to
one without replies is a conversation.  The paths of a tree are ranked by the
sum of their messages' scores, and each chosen one becomes one text with a mask
of the parts to learn from.

Paths are found by self-joins that double the distance to an ancestor each
time, so a thread of a thousand messages takes ten rounds.  Texts are joined
only to the paths that are chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.llm.common import cut_lineage

OPEN, CLOSE = "### ", "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without any turn marker; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("###"), F.lit("\\#\\#\\#"))
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def paths(messages: DataFrame, tree: str, message: str, parent: str, score: str,
          best: int | None = None) -> DataFrame:
    """The messages of every path, as ``tree``, ``leaf``, ``back`` (0 at the
    leaf) and ``message``, with the path's ``place`` in its tree (1 has the
    highest sum of scores; ties go to the smaller leaf).

    ``best`` keeps that many paths of each tree.  Message ids are unique within
    a tree.  A message whose parent isn't in the tree starts paths of its own; a
    null score counts as 0; replies that go round in a circle have no path.
    """
    nodes = messages.select(F.col(tree).alias("tree"), F.col(message).alias("message"),
                            F.col(parent).alias("up"), F.coalesce(F.col(score), F.lit(0)).cast("double").alias("sum"))
    known = nodes.select("tree", F.col("message").alias("up"), F.lit(True).alias("known"))
    nodes = (nodes.join(known, ["tree", "up"], "left")
             .select("tree", "message", F.when(F.col("known"), F.col("up")).alias("up"), "sum"))
    nodes = cut_lineage(nodes)
    leaves = nodes.join(nodes.where("up IS NOT NULL").select("tree", F.col("up").alias("message")).distinct(),
                        ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"))
    # jumps[i] leads 2**i messages up; `sum` covers the messages passed over.
    jumps = [nodes.where("up IS NOT NULL")]
    reach = nodes
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(jumps) - 1) < most:
        onward = reach.select("tree", F.col("message").alias("up"), F.col("up").alias("next"),
                              F.col("sum").alias("more"))
        # What has reached its first message goes no further.
        moved = reach.where("up IS NOT NULL").join(onward, ["tree", "up"]).select(
            "tree", "message", F.col("next").alias("up"), (F.col("sum") + F.col("more")).alias("sum"))
        reach = cut_lineage(reach.where("up IS NULL").unionByName(moved))
        jumps.append(reach.where("up IS NOT NULL"))
        if not jumps[-1].take(1):
            break
    ranked = reach.where("up IS NULL").join(leaves, (reach["message"] == leaves["leaf"]) & (
        reach["tree"] == leaves["tree"])).select(reach["tree"], "leaf", "sum")
    ranked = ranked.withColumn("place", F.row_number().over(
        Window.partitionBy("tree").orderBy(F.desc("sum"), "leaf")))
    if best is not None:
        ranked = ranked.where(F.col("place") <= best)
    path = ranked.select("tree", "leaf", "place", F.col("leaf").alias("message"), F.lit(0).cast("long").alias("back"))
    for i, jump in reversed(list(enumerate(jumps))):
        up = path.join(jump.select("tree", "message", "up"), ["tree", "message"]).select(
            "tree", "leaf", "place", F.col("up").alias("message"), (F.col("back") + 2 ** i).alias("back"))
        # Used twice in the next turn, whose plan would otherwise double.
        path = cut_lineage(path.unionByName(up))
    return path


def formatted(turns: Column, learn_from: str = "assistant") -> Column:
    """Struct of ``text``, the formatted conversation, and ``loss``, the spans
    (first character from 0, length) to learn from.

    ``turns`` is an array of structs with ``role`` and ``text``, null or not.
    """
    def turn(t):
        head = F.concat(F.lit(OPEN), F.replace(escaped(t["role"]), F.lit(":"), F.lit("\\:")), F.lit(": "))
        return F.struct(head.alias("head"), escaped(t["text"]).alias("body"),
                        F.coalesce(t["role"] == learn_from, F.lit(False)).alias("learn"))

    def add(state, t):
        start = state["size"] + F.char_length(t["head"])
        size = F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(CLOSE)).alias("size"),
                        F.when(t["learn"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))
    start = F.struct(F.lit(0).alias("size"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    marked = F.transform(turns, turn)
    return F.struct(
        F.array_join(F.transform(marked, lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate(marked, start, add, lambda s: s["loss"]).alias("loss"))


def format_trees(messages: DataFrame, tree: str, message: str, parent: str, role: str, text: str,
                 score: str, best: int | None = None) -> DataFrame:
    """One conversation for each chosen path: ``tree``, ``leaf``, ``place``,
    ``text`` and ``loss`` (see :func:`paths` and :func:`formatted`)."""
    said = messages.select(F.col(tree).alias("tree"), F.col(message).alias("message"),
                           F.struct(F.col(role).alias("role"), F.col(text).alias("text")).alias("said"))
    turns = (paths(messages, tree, message, parent, score, best).join(said, ["tree", "message"])
             .groupBy("tree", "leaf", "place")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "said"))).alias("turns")))
    done = turns.select("tree", "leaf", "place", formatted(F.transform("turns", lambda t: t["said"])).alias("out"))
    return done.select("tree", "leaf", "place", "out.text", "out.loss")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: array of ``role`` and ``text``."""
    head = r"(?s)^### ((?:[^:\\]|\\.)*): (.*)$"
    parts = F.filter(F.split(text, CLOSE), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.regexp_extract(p, head, 1)).alias("role"),
        unescaped(F.regexp_extract(p, head, 2)).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")
