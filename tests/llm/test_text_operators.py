"""Text operators on small made-up rows, odd ones included."""

import re

from pyspark.sql import functions as F
from roadsense.llm import (archives, chats, decontamination, line_dedup, pseudonyms, quality,
                           sharding, vectors)

DOCS = "doc_id long, text string, hit string, id string, copy string"  # with clashing names


def docs(spark, texts):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], DOCS)


def test_lines_stay_in_the_first_document_only(spark):
    menu = "  Home | About | Contact\r"
    rows = [(1, f"one\n{menu}\n{menu}"), (2, "HOME | about | contact\ntwo\n"), (3, None), (4, ""),
            (5, "short\nown line that is long"), (6, "short"), (2, "HOME | about | contact\ntwo\n")]
    got = line_dedup.drop_repeated_lines(docs(spark, rows)).select("row.doc_id", "n_lines", "n_dropped", "kept")
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 0, f"one\n{menu}\n{menu}"), (2, 3, 1, "two\n"), (2, 3, 1, "two\n"), (3, 1, 0, ""), (4, 1, 0, ""),
        (5, 2, 0, "short\nown line that is long"), (6, 1, 0, "short")]
    assert line_dedup.drop_repeated_lines(docs(spark, {})).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(4000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    got = ids.select("id", sharding.shard_of(F.col("id"), sharding.grown_tree(8)).alias("old"),
                     sharding.shard_of(F.col("id"), sharding.grown_tree(9, 8)).alias("new"))
    rows = sharding.numbered(got, "old", ["id"]).collect()
    assert all(r.new in (r.old, 8) for r in rows)
    assert 300 < sum(r.new == 8 for r in rows) < 600
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.old == shard)
        assert slots == list(range(len(slots))) and 380 < len(slots) < 620


def test_weights_move_rows_only_within_their_region(spark):
    tree = sharding.grown_tree(8)
    other = dict(tree) | {("region0", "rack0", 0): 1.5, ("region0", "rack1", 2): 0.5}
    rows = spark.range(3000).select(sharding.shard_of(F.col("id"), tree).alias("a"),
                                    sharding.shard_of(F.col("id"), other).alias("b")).collect()
    assert any(r.a != r.b for r in rows)
    assert all(r.a == r.b or (r.a < 4 and r.b < 4) for r in rows)


def test_benchmark_passages_are_found_whole(spark):
    long = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, long), (2, "Tiny Item"), (3, None), (4, "--")], "item_id long, text string")
    texts = {1: f"before {long.upper()}, after", 2: " ".join(f"w{i}" for i in range(12)), 3: None, 4: "a tiny-item here",
             5: f"x w3 {long} {long}", 6: "w0 w1 w2 w3"}
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in decontamination.contamination(
        docs(spark, texts), items).select("row.doc_id", "n_words", "n_hit", "items", "contaminated").collect()}
    assert got == {1: (22, 20, [1], True), 2: (12, 0, [], False), 3: (0, 0, [], False), 4: (4, 2, [2], True),
                   5: (42, 40, [1], True), 6: (4, 0, [], False)}
    clean = decontamination.contamination(docs(spark, texts), items.where("item_id > 2"))
    assert clean.where("contaminated OR n_hit > 0").count() == 0


def test_near_vectors_match_brute_force(spark):
    import numpy as np
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 16))
    x = np.concatenate([base[i % 30] + draw.normal(size=16) * 0.15 for i in range(300)]).reshape(300, 16)
    x[5] = x[6]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    got = {r.id: (r.n_links, r.component) for r in vectors.near_copies(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert all(got[i] == (0, i) for i in (900, 901, 902, 903))
    found = sum(got[i][0] for i in range(300))
    assert 0.9 * (near.sum() - 300) <= found <= near.sum() - 300
    assert all(got[i][0] <= near[i].sum() - 1 for i in range(300))


def test_a_large_group_does_not_hide_lost_pairs(spark, monkeypatch):
    import numpy as np
    # As with many vectors: over a hundred clusters, fitted on a small part.
    monkeypatch.setattr(vectors, "CLUSTER", 25)
    monkeypatch.setattr(vectors, "SAMPLE", 200)
    draw = np.random.default_rng(5)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)
    one, aside = unit(draw.normal(size=(2500, 64))), draw.normal(size=(200, 64))
    aside = unit(aside - (aside * one[:200]).sum(1, keepdims=True) * one[:200])
    other = 0.91 * one[:200] + (1 - 0.91 ** 2) ** 0.5 * aside  # pairs (i, 2500 + i)
    group = unit(draw.normal(size=64) + draw.normal(size=(90, 64)) * 0.01)
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(np.concatenate([one, other, group]))]
    got = {r.id: (r.n_links, r.component) for r in vectors.near_copies(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = sum(got[i][0] + got[2500 + i][0] for i in range(200))
    assert found >= 0.96 * 400, found
    assert sum(got[2500 + i][1] == i for i in range(200)) >= 0.96 * 200
    assert sum(got[i][0] for i in range(2700, 2790)) >= 0.96 * 90 * 89


def test_pseudonyms_keep_format_and_link(spark):
    # Made-up personal data.
    text = ("mail jo.doe7@example.com or +1 (415) 555-2671, card 4539 1488 0343 6467, born 1984-02-29, "
            "from 10.20.30.40; not 1984-02-31, 4539148803436468 or 300.1.1.1")
    rows = docs(spark, {1: text, 2: "Card 4539148803436467!", 3: None, 4: "", 5: "plain 2.0 text"})
    got = {r.doc_id: r.new for r in rows.select("doc_id", pseudonyms.pseudonyms(F.col("text"), b"k").alias("new")).collect()}
    assert got[1].replaced == 5 and got[1].text.endswith("not 1984-02-31, 4539148803436468 or 300.1.1.1")
    assert not any(v in got[1].text for v in ("jo.doe7", "555-2671", "0343 6467", "1984-02-29", "10.20.30.40"))
    card = re.search(r"card ([\d ]+),", got[1].text)[1]
    assert card.replace(" ", "") == re.search(r"\d+", got[2].text)[0]
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", card)
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "plain 2.0 text")


def test_numbers_in_a_row_are_replaced_one_by_one():
    # Made-up personal data.
    phone, card = "+1 (826) 555-4081", "4539 1488 0343 6467"
    alone = {v: pseudonyms.pseudonymised(v, b"k")[0] for v in (
        phone, card, "190.137.223.204", "10.20.30.40", "1984-02-29", "123-45-6789")}
    assert all(v != new for v, new in alone.items())
    for first in (phone, card):
        for then in alone:
            assert pseudonyms.pseudonymised(f"{first} {then}", b"k") == (f"{alone[first]} {alone[then]}", 2)
    assert pseudonyms.pseudonymised(f"{card} 12", b"k") == (f"{alone[card]} 12", 1)
    assert pseudonyms.pseudonymised(f"12 34 {phone} 5678 90", b"k")[0].startswith(f"12 34 {alone[phone][:3]}")


def test_secret_names_in_any_case_and_with_prefix():
    # Made-up secrets.
    for name in ("token", "TOKEN", "Password", "access_token", "DB_PASSWORD", "x-api_key"):
        new, count = pseudonyms.pseudonymised(f'{name} = "9233A8EC01BD77F0"', b"k")
        assert count == 1 and re.fullmatch(f'{name} = "[0-9A-F]{{16}}"', new) and "9233A8EC" not in new
    assert pseudonyms.pseudonymised("mytoken = 9233A8EC01BD77F0", b"k")[1] == 0


def test_permutation_has_no_collisions():
    seen = {tuple(pseudonyms.permuted([a, b, c], [10, 26, 5], b"k", "x")) for a in range(10) for b in range(26) for c in range(5)}
    assert len(seen) == 1300


def test_ranking_separates_held_out_texts(spark):
    good = {i: f"A calm line {i} about rain and rivers. It ends well, number {i * 7}." for i in range(200)}
    bad = {i: f"BUY!! NOW!! {i}!! " * 5 for i in range(200, 300)}
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)], "doc_id long, quality int")
    rows = docs(spark, good | bad | {900: None, 901: ""})
    ranking = quality.fit(rows, labels)
    got = {r.doc_id: r.s for r in rows.select("doc_id", ranking.score(F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= quality.PASS) != (i < 200) for i in range(1, 300, 2)) <= 2
    assert quality.fit(rows, labels.where("quality = 1")).weights == ()


def test_archives_round_trip_and_report_damage(spark, tmp_path):
    same = "<p>" + "same page " * 20
    pages = [(1, "http://a/1", same), (2, "http://a/ 2", same), (3, None, None), (4, "http://a/4", "tiny"),
             (5, "http://a/5", "tiny"), (6, "u", "long " * 50_000)]
    path = str(tmp_path / "a")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert archives.write_archives(frame, path, "page_id", "url", "html", 3).agg(F.sum("records")).first()[0] == 6
    got = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    assert all(r.problem is None for r in got.values()) and len(got) == 6
    assert got["urn:page:2"].record_type == "revisit" and got["urn:page:2"].refers_to == "urn:page:1"
    assert got["urn:page:2"].payload_digest == got["urn:page:1"].payload_digest
    assert bytes(got["urn:page:6"].payload).decode() == "long " * 50_000 and got["urn:page:3"].payload_bytes == 0
    cut = max((tmp_path / "a").glob("part-*"), key=lambda p: p.stat().st_size)
    cut.write_bytes(cut.read_bytes()[:-9])  # damaged on purpose
    assert archives.read_archives(spark, path).where("problem IS NOT NULL").count() == 1


def test_reply_trees_give_ranked_paths(spark):
    # 1 - 2 - 3 and 1 - 4 in tree 1; an orphan in tree 2; a circle in tree 3. Made-up chat turns.
    rows = [(1, 1, None, "user", "hi </turn>\n ### x", 0.0), (1, 2, 1, "assistant", "a\\b", 1.0), (1, 3, 2, "user", None, 1.0),
            (1, 4, 1, "assistant", "best", 5.0), (2, 7, 99, "role: odd", "alone", None), (3, 1, 2, "user", "o", 1.0), (3, 2, 1, "user", "o", 1.0)]
    messages = spark.createDataFrame(rows, "t long, m long, p long, role string, said string, score double")
    out = chats.format_trees(messages, "t", "m", "p", "role", "said", "score").select(
        "tree", "leaf", "place", chats.read_turns(F.col("text")).alias("turns"), chats.read_loss(F.col("text"), F.col("loss")).alias("loss"))
    got = {(r.tree, r.place): (r.leaf, [tuple(t) for t in r.turns], r.loss) for r in out.collect()}
    first = ("user", "hi </turn>\n ### x")
    assert got == {(1, 1): (4, [first, ("assistant", "best")], "best"),
                   (1, 2): (3, [first, ("assistant", "a\\b"), ("user", "")], "a\\b"),
                   (2, 1): (7, [("role: odd", "alone")], "")}
