"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.common import cut_lineage

#: Turns in which the smallest id comes first.
ORDERED = 4


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the
    columns ``a`` and ``b`` of ``links``.

    Every id moves to the first of itself and its neighbours, and links between
    ids that moved to one place vanish; that repeats on what is left.  In the
    first turns the smallest id comes first, which settles groups around a small
    id at once.  Then the order is a new random one each time, so that a constant
    share of the ids is expected to vanish and long chains take few turns too.
    Links with a null end are left out.
    """
    links = cut_lineage(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct())
    found, turn = None, 0
    while found is None or links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def place(end, turn=turn):
            return F.col(end) if turn < ORDERED else F.struct(F.xxhash64(F.lit(turn), end), F.col(end).alias("to"))
        first = F.least("first", place("a"))
        moves = cut_lineage(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                            .select(F.col("a").alias("id"), (first if turn < ORDERED else first["to"]).alias("to")))
        if found is None:
            found = moves.select("id", F.col("to").alias("component"))
        else:
            found = (found.join(moves.select(F.col("id").alias("component"), "to"), "component", "left")
                     .select("id", F.coalesce("to", "component").alias("component")))
        links = links.join(moves.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
        links = links.join(moves.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
        links = cut_lineage(links.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        turn += 1
    if turn <= ORDERED:
        return found
    found = cut_lineage(found)
    least = found.groupBy("component").agg(F.min("id").alias("least"))
    return found.join(least, "component").select("id", F.col("least").alias("component"))
