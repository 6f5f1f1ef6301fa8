"""Dropped lines against a plain pass over made-up documents."""

import random

import pytest

from roadsense.llm.line_dedup import drop_repeated_lines


@pytest.fixture
def many_chunks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lines_stay_in_their_first_document(spark, many_chunks):
    draw = random.Random(8)
    # One line is in nearly every document, often twice; its stretch covers many partitions.
    common = "All rights reserved."
    pool = [f"line number {i} of the pool" for i in range(40)] + ["short", "", "  ALL rights RESERVED.\t"]
    texts = {i: "\n".join(draw.choice([common, common, draw.choice(pool), f"only here {i} {k}"])
                          for k in range(draw.randrange(1, 90))) for i in range(300)}
    texts[300] = None

    def key(line):
        return line.strip(" \t\n\v\f\r").lower()
    first = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {i: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i)
            for i, text in texts.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in drop_repeated_lines(documents).select("row.doc_id", "kept").collect()}
    assert got == want


def test_documents_without_an_id_are_one_and_come_first(spark):
    rows = [(None, "a line that repeats", 1), (None, "a line that repeats\nmore", 2), (-5, "x\nA line that repeats", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, first int")
    got = {r.first: r.kept for r in drop_repeated_lines(documents).select("row.first", "kept").collect()}
    assert got == {1: "a line that repeats", 2: "a line that repeats\nmore", 3: "x"}
