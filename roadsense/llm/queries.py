"""The text operators over a folder of stored tables.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsense.llm import (archives, chats, decontamination, divergence, line_dedup, prefix_trie, pseudonyms, quality,
                           segmentation, sharding, vectors)

#: Shards of the document store.
SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated elsewhere, and a digest
    of what remains."""
    out = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return out.select("row.doc_id", "n_lines", "n_dropped",
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes, and where it would with one more shard."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"))
    placed = docs.withColumns({
        "law": F.lit("key"),
        "shard": sharding.shard_of(F.col("doc_id"), sharding.grown_tree(SHARDS)),
        "grown_shard": sharding.shard_of(F.col("doc_id"), sharding.grown_tree(SHARDS + 1, SHARDS))})
    return sharding.numbered(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages."""
    out = decontamination.contamination(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return out.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(names.cast("binary"), 256).alias("items_sha256"), "contaminated")


def trained_quality(spark: SparkSession, tables_dir: str) -> quality.Ranking:
    """The ranking learnt from four fifths of the labelled documents; ids whose
    checksum is divisible by 5 are held out."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out())
    return quality.fit(_table(spark, tables_dir, "documents"), labels)


def _held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    ranking = trained_quality(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select(
        "doc_id", _held_out().alias("held_out"), ranking.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.PASS).cast("int"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "roadsense") -> DataFrame:
    """Every document with personal data replaced by pseudonyms.

    Pass a secret ``key`` in production; values stay linked under one key.
    """
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonyms(F.col("text"), key.encode()).alias("new")).select(
        "doc_id", "new.text", "new.replaced")


def sampled_segmentations(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as sampled subword pieces, and whether they decode to it.

    ``vocabulary`` is a SentencePiece model file; by default that in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    pieces = segmentation.read_pieces(vocabulary or default_vocabulary())
    docs = _table(spark, tables_dir, "documents")
    out = docs.select("doc_id", segmentation.checked_pieces(F.col("text"), F.xxhash64("doc_id"), pieces).alias("out"))
    return out.select("doc_id", F.size("out.pieces").cast("long").alias("n_pieces"), "out.pieces", "out.lossless")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format linear conversations, each row a reply to the one before it, and
    digest what reads back from the formatted text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("message", F.row_number().over(order)).withColumns(
        {"parent": F.col("message") - 1, "score": F.lit(0)})
    # A null id is a conversation too.
    told = numbered.withColumn("tree", F.struct("conv_id"))
    out = chats.format_trees(told, "tree", "message", "parent", "role", "text", "score")
    turns = chats.read_turns(F.col("text"))
    learnt = chats.read_loss(F.col("text"), F.col("loss"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("tree.conv_id", "text", turns.alias("turns"), learnt.alias("learnt")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"), "text")


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """What archives of pages hold: a row for each page, with its payload's
    length and digest and, for a revisit, the page that it refers to."""
    records = archives.read_archives(spark, folder).drop("payload")
    return records.select(
        F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("long").alias("refers_to"), "problem")


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its near copies, their common component, and whether it is
    the one to keep."""
    found = vectors.near_copies(_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms."""
    return divergence.source_divergences(_table(spark, tables_dir, "documents"))


def trie_digests(conversations: DataFrame) -> DataFrame:
    """Each node of the prefix trie of ``conversations`` (see
    :func:`~roadsense.llm.prefix_trie.prefix_trie`), with a digest of the ids that
    end there."""
    nodes, ends = prefix_trie.prefix_trie(conversations)

    def digests(batches):
        # Pieces of a node follow each other, so none needs to be held.
        node, digest = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
                if key == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if node is not None else []
                    node, digest = key, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()),
                                              pa.array([d for _, d in done], pa.string())], ["node", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "digest"])
    pieces = (ends.select("node", F.col("ends")[0].alias("start"), F.array_join("ends", ",").alias("text"))
              .repartition("node").sortWithinPartitions("node", "start").select("node", "text"))
    told = pieces.mapInArrow(digests, "node binary, digest string")
    return nodes.join(told, "node", "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
