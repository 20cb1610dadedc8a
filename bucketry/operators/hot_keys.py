"""Bringing a group's summary back to its rows when one group may hold a large part of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups whose summaries are broadcast.
LARGEST_GROUPS = 256


def join_summaries(rows: DataFrame, summaries: DataFrame, keys: list[str], size: str, scatter: Column,
                   largest: int = LARGEST_GROUPS) -> DataFrame:
    """``rows`` with the other columns of ``summaries``, which has one row per ``keys`` and their row count in ``size``.

    The summaries of the ``largest`` groups are broadcast, a bounded number.
    The rows of these groups are then dealt by ``scatter``, a value of the last
    key's type that differs from row to row, so no task of the shuffle gets a
    huge group. Null keys match nothing, and rows without a summary keep nulls.
    """
    values = [c for c in summaries.columns if c not in (*keys, size)]
    found = F.struct(*values)
    big = F.broadcast(summaries.orderBy(F.desc(size), *keys).limit(largest).select(*keys, found.alias("_big")))
    last = keys[-1]
    dealt = rows.join(big, keys, "left").withColumn("_key", F.when(F.col("_big").isNull(), F.col(last)).otherwise(scatter))
    others = summaries.select(*keys[:-1], F.col(last).alias("_key"), found.alias("_other"))
    joined = dealt.join(others, [*keys[:-1], "_key"], "left").select(*rows.columns, F.coalesce("_big", "_other").alias("_found"))
    return joined.select(*rows.columns, *[F.col("_found")[v].alias(v) for v in values])
