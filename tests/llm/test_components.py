"""Connected components on chains, stars and odd links."""

from roadsense.llm import components


def test_chains_stars_and_odd_links(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(100, 220)]
    star = [(500 + i, 530) for i in range(60) if i != 30]
    odd = [(7, 7), (None, 3), (9, 8), (8, 9), (9, 8)]
    cuts = []
    whole = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: cuts.append(1) or whole(df))
    rows = components.components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == (
        {i: 100 for i in range(100, 221)} | {500 + i: 500 for i in range(60)} | {7: 7, 8: 8, 9: 8})
    assert len(cuts) < 60  # far fewer rounds than the chain has links


def test_no_links(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
