"""Drop lines that other documents hold already.

Boilerplate such as menus, licences and footers repeats across documents.
Every line gets a key; a key that several documents hold stays only in the
document with the smallest id.

Only 128-bit key hashes, document ids and line positions are shuffled, never
text.  They are range-partitioned by hash with document and position as
secondary order, which cuts even a line held by most documents into
partition-sized stretches.  Each stretch is passed through once in that order,
carrying the key's first occurrence along; only the keys at a partition's ends
need what the partitions before it found.  The positions to drop come back to
their document as a compressed bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.common import BLANKS, ascii_lower, attach, keyed
from roadsense.operators.sequence import running, tied_chunks

#: Lines for each word of a keep bitmap.
WORD = 64


def line_keys(text: Column) -> Column:
    """Array of the keys of a text's lines: blanks stripped at both ends, A-Z
    lower-cased.  A null text has one empty line, as an empty one has."""
    lines = F.split(F.coalesce(ascii_lower(text), F.lit("")), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS)))


def keep_bitmaps(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 10) -> DataFrame:
    """Which lines stay, for every text that loses some.

    Returns ``id``, ``copy`` (see :func:`~roadsense.llm.common.keyed`) and
    ``keep``, a map from word number to 64 bits: bit ``i`` of word ``w`` is set
    if line ``64 * w + i`` stays.  Words of which every line stays are left out.

    A key of fewer than ``min_chars`` code points is never dropped.  Rows with
    one id count as one document; a null id counts as the smallest id.
    """
    lines = (keyed(documents, id_col, text_col)
             .select("id", "copy", F.posexplode(line_keys(F.col("text"))).alias("pos", "key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     F.struct("id", "pos").alias("at"), "copy"))
    stretches = tied_chunks(lines, ["h1", "h2"], "at")
    seen = running(stretches, ["h1", "h2"], "at", F.col("at"), "first", how="min")
    dropped = seen.where(~F.col("at.id").eqNullSafe(F.col("first.id"))).select("at.*", "copy")
    words = (dropped.groupBy("id", "copy", F.floor(F.col("pos") / WORD).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD})")).alias("gone")))
    return words.groupBy("id", "copy").agg(F.map_from_entries(F.collect_list(
        F.struct("word", F.bitwise_not("gone").alias("keep")))).alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """Array of the lines of ``text`` that stay by its ``keep`` bitmap; all of
    them if it has none."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def stays(_, pos):
        word = F.try_element_at(keep, F.floor(pos / WORD).cast("int"))
        return F.coalesce(F.getbit(word, pos % WORD) == 1, F.lit(True))
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, stays))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """``row`` (the document as a struct), ``n_lines`` before dropping,
    ``n_dropped`` and ``kept``, the remaining text; a null text becomes empty.

    Every document stays, even one that loses all its lines.
    """
    found = attach(documents, id_col, text_col,
                   keep_bitmaps(documents, id_col, text_col, min_chars))
    text = F.col("row")[text_col]
    kept = found.select("row", F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long")
                        .alias("n_lines"), kept_lines(text, F.col("keep")).alias("lines"))
    return kept.select("row", "n_lines", (F.col("n_lines") - F.size("lines")).alias("n_dropped"),
                       F.array_join("lines", "\n").alias("kept"))
