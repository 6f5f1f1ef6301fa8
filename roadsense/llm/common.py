"""Helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.session import checkpoint_root

#: Blank characters between words and around lines: \\x20 and \\x09 to \\x0D.
BLANKS = " \t\n\x0b\f\r"

#: Rows of a table that may be sent to every task.
SMALL = 500_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for a row.

    The optimizer otherwise copies an expression into every lambda that uses
    it, where it would be computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` as written to the session's shared checkpoint folder, so that a
    lost executor costs a re-read and later uses do not compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """``df``, of narrow rows, marked to be sent to every task if it has at
    most SMALL of them; otherwise a join shuffles both sides."""
    return F.broadcast(df) if df.limit(SMALL + 1).count() <= SMALL else df


def keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id``, ``copy`` and ``text`` of ``df``.

    ``copy`` is a hash of the text.  ``(id, copy)`` names a text even where
    ids repeat or are null; rows alike in both are the same text.
    """
    return df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"),
                     F.col(text_col).alias("text"))


def attach(df: DataFrame, id_col: str, text_col: str, found: DataFrame) -> DataFrame:
    """Every row of ``df`` as the struct ``row``, with the columns of ``found``
    (one row for an ``(id, copy)`` of :func:`keyed`) or nulls."""
    found = small(cut_lineage(found))
    rows = df.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"),
                     F.xxhash64(text_col).alias("_copy"))
    return (rows.join(found, F.col("_id").eqNullSafe(found["id"]) & (F.col("_copy") == found["copy"]),
                      "left").drop("_id", "_copy", "id", "copy"))
