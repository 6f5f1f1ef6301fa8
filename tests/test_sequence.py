"""The chunked keyed sequence equals a plain ordered pass, however the rows
are cut into chunks, with one key holding most rows."""

import random

import pytest
from pyspark.sql import functions as F

from roadsense.operators.sequence import keyed_history, previous, running


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for seq in range(600):
        key = 0 if rnd.random() < 0.6 else rnd.randrange(1, 12)
        rows.append((key, rnd.randrange(0, 50), seq, rnd.randrange(0, 3)))
    # Exact copies share every value, arrival number included.
    rows += rows[:20]
    return rows


@pytest.mark.parametrize("parts", [1, 3, 17, 64])
def test_history_and_running_match_brute_force(spark, parts):
    rows = _rows(parts)
    df = spark.createDataFrame(rows, "k int, t int, seq long, v int")
    h = keyed_history(df, ["k"], ["t", "seq"], ["t", "v"], depth=3, parts=parts)
    h = running(h, ["k"], "rank", F.col("v"), "run_v")
    got = {}
    for r in h.collect():
        got.setdefault(r.k, []).append(r)
    for k in got:
        ordered = sorted((x for x in rows if x[0] == k), key=lambda x: (x[1], x[2]))
        mine = sorted(got[k], key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(ordered) + 1))
        total = 0
        for i, (r, x) in enumerate(zip(mine, ordered)):
            assert (r.t, r.seq, r.v) == (x[1], x[2], x[3])
            total += x[3]
            assert r.run_v == total
            for back in (1, 2, 3):
                want = ordered[i - back] if i - back >= 0 else None
                assert r[f"_p{back}_v"] == (want[3] if want else None)
                assert r[f"_p{back}_t"] == (want[1] if want else None)


def test_previous_reads_history(spark):
    df = spark.createDataFrame([(1, 0, 0, 5), (1, 1, 1, 6)], "k int, t int, seq long, v int")
    h = keyed_history(df, ["k"], ["t", "seq"], ["v"], depth=1)
    got = sorted((r.rank, r.p) for r in h.select("rank", previous("v").alias("p")).collect())
    assert got == [(1, None), (2, 5)]


def test_hot_key_is_split_into_balanced_chunks(spark):
    """A key holding nine rows in ten is cut across the chunks; no chunk
    holds much more than an even share of all rows."""
    from roadsense.operators.sequence import CHUNK, range_chunks
    n, parts = 20_000, 16
    df = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, (F.col("id") % 97) + 1).otherwise(0).cast("int").alias("k"),
        (F.col("id") % 3600).cast("int").alias("t"), F.col("id").alias("seq"))
    sizes = {r[CHUNK]: r["count"] for r in
             range_chunks(df, ["k"], ["t", "seq"], parts).groupBy(CHUNK).count().collect()}
    hot = {r[CHUNK] for r in range_chunks(df, ["k"], ["t", "seq"], parts)
           .where(F.col("k") == 0).select(CHUNK).distinct().collect()}
    assert len(hot) >= parts // 2
    assert max(sizes.values()) <= 2 * n / parts


@pytest.mark.parametrize("parts", [1, 9, 40])
def test_running_over_sub_keys_matches_brute_force(spark, parts):
    """Running sums per (key, sub-key) on rows chunked by key alone."""
    rows = _rows(100 + parts)
    df = spark.createDataFrame(rows, "k int, t int, seq long, v int")
    h = keyed_history(df, ["k"], ["t", "seq"], ["v"], depth=1, parts=parts)
    got = running(h.withColumn("z", F.col("v") % 2), ["k", "z"], "rank", F.lit(1), "n_z",
                  part_keys=["k"]).collect()
    for k in {r.k for r in got}:
        mine = sorted((r for r in got if r.k == k), key=lambda r: r.rank)
        seen = {}
        for r in mine:
            seen[r.z] = seen.get(r.z, 0) + 1
            assert r.n_z == seen[r.z]
