"""Find benchmark passages inside training documents by winnowing.

Both sides are cut into k-grams of words, and of every run of consecutive
k-grams only the smallest hash is kept as a fingerprint.  Any passage of
``window`` words that two texts share holds one full run, so they share its
fingerprint: none is missed, and a fifth of the hashes suffice.  Items and
documents are joined on fingerprints, and each hit is extended word by word
along its alignment, so hash collisions and shorter overlaps give nothing.

Items shorter than the window have no full run; their whole word sequence is
hashed instead and sought among the documents' grams of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.common import ascii_lower, attach, cut_lineage, keyed, let

#: A word: a run of ASCII letters and digits and of characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a k-gram of a full-length window.
GRAM = 5


def words(text: Column) -> Column:
    """Array of the words of ``text``, A-Z lower-cased; empty for null."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def gram_hashes(word: Column, gram: int) -> Column:
    """Array of the hashes of all runs of ``gram`` words."""
    return F.when(F.size(word) >= gram, F.transform(
        F.sequence(F.lit(1), F.size(word) - gram + 1),
        lambda i: F.xxhash64(F.slice(word, i, gram)))).otherwise(F.array().cast("array<bigint>"))


def fingerprints(word: Column, gram: int, run: int) -> Column:
    """Array of the distinct smallest hashes of all runs of ``run`` k-grams."""
    if run == 1:
        return let(word, lambda w: F.array_distinct(gram_hashes(w, gram)))

    def least(grams):
        return F.when(F.size(grams) >= run, F.transform(
            F.sequence(F.lit(1), F.size(grams) - run + 1),
            lambda i: F.array_min(F.slice(grams, i, run)))).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(let(let(word, lambda w: gram_hashes(w, gram)), least))


def _places(word: Column, gram: int, prints: Column) -> Column:
    """Array of the positions, from 0, of k-grams whose hash is in ``prints``."""
    marked = F.transform(gram_hashes(word, gram), lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    return F.filter(marked, lambda x: F.array_contains(prints, x["h"]))


def hits(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
         window: int = 13) -> DataFrame:
    """``id``, ``copy`` (see :func:`~roadsense.llm.common.keyed`), ``item`` and
    ``hit``: the positions of a document's words inside occurrences of the
    item's windows.  Pairs without any give no row."""
    items = cut_lineage(benchmark.select(
        F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words"))
        .where(F.size("item_words") > 0).distinct())
    lengths = [r[0] for r in items.select(F.least(F.size("item_words"), F.lit(window)))
               .distinct().collect()]
    docs = keyed(documents, id_col, text_col)
    found = None
    for length in sorted(lengths):
        gram, run = (min(GRAM, length), length - min(GRAM, length) + 1) if length == window else (length, 1)
        own = items.where(F.least(F.size("item_words"), F.lit(window)) == length)
        item_prints = own.select("item", "item_words", F.explode(
            fingerprints(F.col("item_words"), gram, run)).alias("print"))
        doc_prints = docs.select("id", "copy", F.explode(
            fingerprints(words(F.col("text")), gram, run)).alias("print"))
        pairs = (doc_prints.join(item_prints, "print").groupBy("id", "copy", "item", "item_words")
                 .agg(F.collect_set("print").alias("prints")))
        pairs = pairs.withColumns({"gram": F.lit(gram), "length": F.lit(length),
                                   "item_at": _places(F.col("item_words"), gram, F.col("prints"))})
        pairs = cut_lineage(pairs)
        texts = docs.join(pairs.withColumnsRenamed({"id": "_id", "copy": "_copy"}),
                          docs["id"].eqNullSafe(F.col("_id")) & (docs["copy"] == F.col("_copy")))
        extended = texts.select("id", "copy", "item", let(
            words(F.col("text")), lambda w: _extended(w, gram, length)).alias("hit"))
        extended = extended.where(F.size("hit") > 0)
        found = extended if found is None else found.unionByName(extended)
    if found is None:
        found = docs.select("id", "copy", F.lit(None).cast(benchmark.schema[item_col].dataType).alias("item"),
                            F.array().cast("array<int>").alias("hit")).where(F.lit(False))
    return found


def _extended(doc: Column, gram: int, length: int) -> Column:
    """Positions of the words of ``doc`` in windows of ``length`` words that
    equal the item's where a shared fingerprint aligns the two."""
    item = F.col("item_words")

    def windows(shift):  # word 0 of the item lies at `shift` in the document
        starts = F.filter(F.sequence(F.lit(0), F.size(item) - length), lambda s: (shift + s >= 0) & (
            F.slice(item, s + 1, length) == F.slice(doc, F.greatest(shift + s, F.lit(0)) + 1, length)))
        return F.flatten(F.transform(starts, lambda s: F.sequence(shift + s, shift + s + length - 1)))
    shifts = F.array_distinct(F.flatten(F.transform(
        _places(doc, gram, F.col("prints")), lambda d: F.transform(
            F.filter("item_at", lambda q: q["h"] == d["h"]), lambda q: d["at"] - q["at"]))))
    return F.array_distinct(F.flatten(F.transform(shifts, windows)))


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 13, share: int = 20) -> DataFrame:
    """What each document shares with the benchmark.

    Returns, for every document, ``row`` (it as a struct), ``n_words``,
    ``n_hit`` (words inside occurrences of windows), ``items`` (array of the
    items with occurring windows) and ``contaminated``: at least one word in
    ``share`` is hit.  A null or wordless text has no words and is clean, and
    so is everything if the benchmark has no words.  Items may repeat.
    """
    found = cut_lineage(hits(documents, benchmark, id_col, text_col, item_col, item_text_col, window))
    counts = (found.select("id", "copy", F.explode("hit").alias("at")).distinct()
              .groupBy("id", "copy").agg(F.count("*").alias("n_hit")))
    items = found.groupBy("id", "copy").agg(F.collect_set("item").alias("items"))
    both = counts.join(items.withColumnsRenamed({"id": "_i", "copy": "_c"}),
                       F.col("id").eqNullSafe(F.col("_i")) & (F.col("copy") == F.col("_c"))).drop("_i", "_c")
    out = attach(documents, id_col, text_col, both)
    n_words = F.coalesce(F.regexp_count(F.col("row")[text_col], F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")),
                         F.lit(0)).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("row", n_words.alias("n_words"), n_hit.alias("n_hit"),
                      F.coalesce("items", F.array().cast(found.select(F.array("item")).schema[0].dataType)).alias("items"),
                      ((n_hit > 0) & (share * n_hit >= n_words)).alias("contaminated"))
