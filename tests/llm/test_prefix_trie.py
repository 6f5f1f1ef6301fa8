"""The prefix trie against a plain one of made-up chat turns."""

import random

from roadsense.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, first string, node string"  # with clashing names


def plain(rows):
    nodes = {}
    for conv, turns, *_ in rows:
        path = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append((conv, len(path) == depth))
    out = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        first = min((c for c, _ in members if c is not None), default=None)
        up = min((c for c, _ in nodes[path[:-1]] if c is not None), default=None) if path else None
        ends = tuple(sorted(c for c, end in members if end and c is not None))
        out[path] = (len(path), first, up, len(members), children, leaves, saved, ends)
    return sorted(out.values(), key=repr)


def found(spark, rows):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    ended = {}
    for r in sorted(ends.collect(), key=lambda r: (r.ends[0] is None, r.ends[0])):
        ended.setdefault(bytes(r.node), []).extend(c for c in r.ends if c is not None)
    return sorted(((r.depth, r["first"], r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved,
                    tuple(ended.get(bytes(r.node), ()))) for r in nodes.collect()), key=repr)


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 7)  # many shards
    draw = random.Random(2)
    said = [("user", "hi"), ("user", "é"), ("assistant", "hi"), (None, None), ("", ""), ("user", "a longer turn")]
    rows = [(i, [draw.choice(said[:2 + i % 5]) for _ in range(draw.randrange(7))], "x", None) for i in range(150)]
    rows += [(200, None, "x", None), (201, [], "x", None), (None, [said[0]], "x", None), rows[9], rows[9],
             (202, [said[0]] * 40, "x", None), (203, [said[0]] * 37 + [said[1]], "x", None)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []
