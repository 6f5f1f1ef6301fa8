"""Compare the vocabularies of all sources of a language with each other.

Every (language, source) group has a share of each kept term of its language.
How far two groups are apart is a sum over all terms, so the work is a cube:
groups by groups by terms.  It is cut into cells of a block of groups, another
one and a block of terms.  A cell gets the two slices of shares that it needs,
adds up its part of the divergences, and the parts of a pair are summed along
the terms.  No task holds more than one cell, however many groups or terms there
are.

Shares are whole numbers, in billionths, so results are exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.llm.common import cut_lineage

#: Runs of letters A-Z, a-z and characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Groups and terms to a block.
GROUPS, TERMS = 64, 1024
#: Counted (group, term) pairs that a task holds before it passes them on.
HELD = 500_000
BILLION = 1_000_000_000


def term_counts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs in a group,
    and in how many of its documents.

    A-Z count as a-z.  Nulls count as empty.  Every group also has a row with
    the empty term and 0, as it may have no other.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])

    def passed_on(counts, docs):
        keys = [(lang, source, term) for (lang, source), terms in counts.items() for term in (b"", *terms)]
        columns = [pa.array([k[i] for k in keys], pa.binary()).cast(pa.string()) for i in range(3)]
        for held in (counts, docs):
            columns.append(pa.array([held[k[:2]][k[2]] for k in keys], pa.int64()))
        table = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        for start in range(0, len(keys), 50_000):
            yield table.slice(start, 50_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(c.cast(pa.binary()) for c in batch.columns)):
                group, terms = (lang.as_py(), source.as_py()), TERM.findall(text.as_py().lower())
                counts[group].update(terms)
                docs[group].update(set(terms))
            if sum(map(len, counts.values())) > HELD:
                yield from passed_on(counts, docs)
                counts, docs = defaultdict(Counter), defaultdict(Counter)
        yield from passed_on(counts, docs)
    parts = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (n + 1) / (total + terms))``, exact for any count; a
    language without kept terms counts as one of one term."""
    wide = [F.expr("CAST(1000000000 AS DECIMAL(10, 0))") * (n + 1).cast("decimal(20,0)"),
            F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")]
    return F.call_function("div", *wide) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _cell_sums(cell: pa.Table) -> pa.Table:
    """Divergences of all pairs of groups in a cell, over its terms.

    Rows without ``at`` name the groups, with the share ``p`` of a term that
    they lack and the number of terms, ``width``; the others have the share of
    the term numbered ``at``.  ``side`` tells the block of a group.
    """
    named = np.asarray(cell["at"].is_null())
    p, at = np.asarray(cell["p"]), np.asarray(cell["at"].fill_null(0))
    names = cell["source"].to_pylist()
    heads = np.flatnonzero(named)
    number = {names[i]: k for k, i in enumerate(heads)}
    side = np.asarray(cell["side"])[heads]
    one_block = cell["a"][0] == cell["b"][0]
    shares = np.repeat(p[heads][:, None], cell["width"][int(heads[0])].as_py(), axis=1)
    told = np.flatnonzero(~named)
    shares[[number[names[i]] for i in told], at[told]] = p[told]
    out = []
    for k, i in enumerate(heads):
        others = np.delete(np.arange(len(heads)), k) if one_block else np.flatnonzero(side != side[k])
        gap = shares[k] - shares[others]
        sums = (gap * gap // shares[others]).sum(axis=1)
        out += [(names[i], names[heads[o]], int(s)) for o, s in zip(others, sums)]
    lang = cell["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()),
                     "source": pa.array([r[0] for r in out], pa.string()),
                     "item": pa.array([r[1] for r in out], pa.string()),
                     "value": pa.array([r[2] for r in out], pa.int64())})


def source_divergences(documents: DataFrame, min_docs: int = 3, top_terms: int = 200, text_col: str = "text",
                       lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How far the sources of a language are apart, and by which terms.

    Columns ``lang, source, part, item, value, rank``.  In the part ``pair`` the
    item is another source of the language, and the value the sum of
    ``(p - q)**2 / q``, rounded down, over all terms of the language that at least
    ``min_docs`` of its documents hold, with ``p`` and ``q`` the two sources'
    shares.  In the part ``term`` it is a term that the source uses more than the
    language does, with ``q`` the language's share; the ``top_terms`` highest
    values stay.  Ranks count from 1 for each source and part; ties go to the
    smaller item.  A null text, language or source counts as empty; a language
    of one source has no pairs.
    """
    counts = cut_lineage(term_counts(documents, text_col, lang_col, source_col))
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    langs = counts.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang")), "lang", "left").fillna(0)
    langs = cut_lineage(langs.withColumn("slabs", F.ceil(F.greatest("terms", F.lit(1)) / TERMS).cast("int")))
    # Terms are numbered within their block, a block of one language being small.
    kept = kept.join(langs, "lang").withColumn("slab", F.pmod(F.xxhash64("term"), "slabs").cast("int"))
    kept = cut_lineage(kept.select(
        "lang", "term", "slab", _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"),
        (F.row_number().over(Window.partitionBy("lang", "slab").orderBy("term")) - 1).alias("at")))
    widths = kept.groupBy("lang", "slab").agg(F.count("*").cast("int").alias("width"))

    used = counts.join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
              .fillna(0, "total").join(langs, "lang"))
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / GROUPS).cast("int").alias("blocks"))
    groups = cut_lineage(groups.join(sizes, "lang").select(
        "lang", "source", "total", "terms", "slabs", "blocks",
        F.pmod(F.xxhash64("source"), "blocks").cast("int").alias("block"),
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("unused")))
    shares = cut_lineage(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "slab", "at", "q", "block", "blocks",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p")))

    # Each slice goes to the cells of its block of groups with every block.
    heads = (groups.withColumn("slab", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)))
             .join(widths, ["lang", "slab"], "left").select(
                 "lang", "source", "slab", "block", "blocks", F.col("unused").alias("p"),
                 F.lit(None).cast("int").alias("at"), F.coalesce("width", F.lit(0)).alias("width")))
    rows = heads.unionByName(shares.select("lang", "source", "slab", "block", "blocks", "p", "at",
                                           F.lit(None).cast("int").alias("width")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = rows.select("lang", "slab", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                        "source", F.col("block").alias("side"), "p", "at", "width")
    pairs = (cells.groupBy("lang", "a", "b", "slab").applyInArrow(_cell_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    def ranked(rows, part):
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))
