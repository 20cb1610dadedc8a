"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is a multiple of ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, folds: int | None = None) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, evenly drawn by a hash of their ids.

    Rows without a label and, if ``folds`` is given, held-out rows are left
    out. The drawn labels are few, so they are broadcast.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if folds:
        usable = usable.where(~held_out(F.col("doc_id"), folds))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select(F.col("doc_id").alias("_id"), F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("text", "label")
