"""Fingerprint estimates against exact shingle sets of made-up texts."""

import random

from pyspark.sql import functions as F

from roadsense.llm.fingerprints import comparison, fingerprint, merged


def exact(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_close_to_exact_ones(spark):
    draw = random.Random(1)
    long = [f"w{draw.randrange(5000)}" for _ in range(20_000)]
    other = [f"v{draw.randrange(5000)}" for _ in range(3000)]
    texts = [" ".join(long), " ".join(long[2000:9000]), " ".join(long[300:420]), " ".join(long[:1500] + other[:1500]),
             " ".join(other), " ".join(long[:1500]).upper() + "\n", "one two", "One  Two ", "one three", "", None, " \t "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("f", fingerprint(F.col("text")))
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.id") <= F.col("b.id"))
    got = pairs.select("a.id", F.col("b.id").alias("other"), comparison(F.col("a.f"), F.col("b.f")).alias("c"), "a.f").collect()
    for r in got:
        x, y = exact(texts[r.id]), exact(texts[r.other])
        want = (len(x & y) / len(x | y) if x | y else 1, len(x & y) / len(x) if x else 1, len(x & y) / len(y) if y else 1)
        short = min(len(x), len(y)) < 1000
        for value, true in zip(r.c, want):
            if value is None:  # too few words to tell
                assert min(len(x), len(y)) < 50 and max(len(x), len(y)) > 128
                continue
            assert abs(value - true) < (0.35 if short and max(len(x), len(y)) > 128 else 0.1), (r, want)
        if x == y:
            assert r.c.likeness == 1
    prints = {r.id: r.f for r in got}
    assert prints[6] == prints[7] != prints[8] and prints[9] == prints[10] == prints[11] == ""


def test_merged_parts_are_the_whole(spark):
    draw = random.Random(3)
    words = [f"w{draw.randrange(900)}" for _ in range(8000)]
    parts = [" ".join(words[at:at + 1004]) for at in range(0, 7000, 1000)]  # shingles across the cuts are in both
    rows = spark.createDataFrame([(" ".join(words[:7004]), parts)], "text string, parts array<string>")
    each = rows.select("text", F.explode("parts").alias("part")).withColumn("f", fingerprint(F.col("part")))
    got = each.groupBy("text").agg(F.collect_list("f").alias("all")).select(
        fingerprint(F.col("text")).alias("whole"), merged(F.col("all")).alias("merged")).first()
    assert got.whole == got.merged
    assert spark.createDataFrame([([],), (None,)], "f array<string>").select(merged(F.col("f")).alias("m")).distinct().count() == 1
