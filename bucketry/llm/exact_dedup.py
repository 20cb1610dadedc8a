"""Exact de-duplication of documents that splits off the heavy hitters.

A Misra-Gries summary names the digests that may be frequent. Their groups are
counted exactly, and the few verified winners are broadcast, so that the copies
of a huge group are settled where they are read. Only the other digests, whose
groups are small against the table, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.tables import read_documents, saved

#: Digests that are settled by broadcast, and counters of the Misra-Gries summary.
HEAVY_DIGESTS = 256
COUNTERS = 4096


def digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def heavy_winners(keys: DataFrame, heavy: int = HEAVY_DIGESTS, counters: int = COUNTERS) -> DataFrame:
    """The largest groups of ``keys`` (doc_id, digest): digest, heavy_id, heavy_size.

    Spark's frequent-items sketch is a mergeable Misra-Gries summary. It works
    on 64-bit hashes of the digests; the counts below are exact and by digest.
    At most ``heavy`` hashes pass, so the result may always be broadcast.
    """
    top = keys.agg(F.expr(f"approx_top_k(xxhash64(digest), {heavy}, {counters})").alias("top"))
    names = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("name"))
    return (
        keys.join(F.broadcast(names), F.xxhash64("digest") == F.col("name"), "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("heavy_id"), F.count("*").alias("heavy_size"))
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept
    and text_sha256. A null text counts as empty. A null doc_id is never the
    largest; a group with no other has a null keep_id. Rows that repeat the
    doc_id that stays all count as kept. Other columns are ignored; an empty
    table gives an empty result.
    """
    keys = saved(docs.select("doc_id", digest(F.col("text")).alias("digest")), "digests")
    winners = saved(heavy_winners(keys), "heavy-digests")
    marked = keys.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    frequent = marked.where("heavy_size is not null").select(
        "doc_id", "digest", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size"))
    others = marked.where("heavy_size is null").select(
        "doc_id", "digest", F.max("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: the one with the largest doc_id.

    All columns come back as they are, whatever their names. Of rows that
    repeat the same doc_id and text one stays. Null texts count as empty, null
    doc_ids come last. Copies in the largest groups go before the shuffle.
    """
    keys = docs.select("doc_id", digest(F.col("text")).alias("digest"))
    winners = saved(heavy_winners(saved(keys, "digests")), "heavy-digests")
    rows = docs.select(F.struct("*").alias("row"), digest(F.col("text")).alias("digest"))
    order = Window.partitionBy("digest").orderBy(F.col("row.doc_id").desc_nulls_last())
    return (
        rows.join(F.broadcast(winners), "digest", "left")
        .where(F.col("heavy_size").isNull() | F.col("row.doc_id").eqNullSafe(F.col("heavy_id")))
        .withColumn("place", F.row_number().over(order))
        .where("place = 1")
        .select("row.*")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, one row for each document."""
    return duplicate_groups(read_documents(spark, folder))
