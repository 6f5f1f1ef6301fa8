"""Place documents on shards by a weighted hash tree.

A cluster is a tree of regions, racks and shards.  A document goes down it and
at each level draws a number for every child from a hash of its key and the
child's name, scaled so that a child wins in proportion to its weight, which is
the sum of its shards' weights.  A draw depends on nothing but the key, the
child and its weight.  So where weights change, documents move only within or
into the subtrees whose weights changed, and a shard that joins as a region of
its own takes documents only into itself.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A tree: (region, rack, shard number) -> weight.
Tree = dict[tuple[str, str, int], float]

#: Shards to a rack, and racks to a region, of the trees that grown_tree() makes.
RACK, REGION = 2, 2


def grown_tree(shards: int, built: int | None = None) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1.

    The first ``built`` (all, unless given) fill racks and regions in turn;
    every later one has joined as a region of its own.
    """
    built = shards if built is None else built
    tree = {}
    for n in range(shards):
        rack = n // RACK
        tree[(f"region{rack // REGION}", f"rack{rack}", n) if n < built
             else (f"joined{n}", f"joined{n}", n)] = 1.0
    return tree


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number that ``key`` goes to.  All null keys go to one shard.

    Shards of no weight take nothing; a tree without weight gives null.
    """
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for (region, rack, shard), weight in tree.items():
        if weight > 0:
            for parent, child in (("", region), (region, f"{region}/{rack}"),
                                  (f"{region}/{rack}", str(shard))):
                children[parent][child] += float(weight)
    if not children:
        return F.lit(None).cast("int")
    table = F.create_map(*[x for parent, kids in children.items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(k).alias("name"), F.lit(w).alias("weight"))
                                 for k, w in kids.items()]))])

    def draw(child):
        # Uniform in (0, 1); the smallest -ln(u) / weight wins by weight.
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5) / float(1 << 52)
        return F.struct((F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))
    node = F.lit("")
    for _ in range(3):
        node = F.array_max(F.transform(F.element_at(table, node), draw))["name"]
    return node.cast("int")


def numbered(df: DataFrame, shard_col: str, order: list[str], slot_col: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard may hold more rows than a task can, so each is numbered in
    hash-dealt pieces, and the pieces' sizes give where each one starts.
    Rows alike in ``order`` are interchangeable.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = df.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    starts = (pieces.groupBy(shard_col, "_piece").count()
              .select(shard_col, "_piece", (F.sum("count").over(
                  Window.partitionBy(shard_col).orderBy("_piece")) - F.col("count")).alias("_start")))
    here = F.row_number().over(Window.partitionBy(shard_col, "_piece").orderBy(*order))
    return (pieces.withColumn("_here", here).join(starts, [shard_col, "_piece"])
            .withColumn(slot_col, F.col("_start") + F.col("_here") - 1)
            .drop("_piece", "_here", "_start"))


def write_shards(df: DataFrame, key_col: str, tree: Tree, path: str) -> None:
    """Write every row of ``df`` under ``path/shard=<number>``."""
    placed = df.withColumn("shard", shard_of(F.col(key_col), tree))
    placed.write.partitionBy("shard").parquet(path)
