"""Source divergences against a plain computation on made-up documents."""

import random
import re
from collections import Counter, defaultdict

from roadsense.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string"  # with clashing names


def plain(rows, top):
    langs, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        langs[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, groups in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}
        own = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in own.items() if other != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


def test_divergences_match_a_plain_computation(spark, monkeypatch):
    # Small blocks, so that there are many cells.
    monkeypatch.setattr(divergence, "GROUPS", 3)
    monkeypatch.setattr(divergence, "TERMS", 16)
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "AbçdÉ漢" for b in "xyzÜwv"] + ["d'or", "x2y", "_"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(30))), draw.choice(["en", "de", None]),
             f"s{min(draw.randrange(12), 7)}", "x", None) for i in range(200)]
    rows += [(900, None, None, None, "x", None), (901, "only once", "fr", "s1", "x", None), (902, "", "fr", "s2", "x", None),
             (903, "...", "it", "s1", "x", None), rows[0]]
    got = divergence.source_divergences(spark.createDataFrame(rows, SCHEMA), top_terms=10)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
