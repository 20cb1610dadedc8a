"""Distinct counts per bucket with mergeable HyperLogLog sketches.

A sketch is Spark's HLL (``hll_sketch_agg``) with ``lg_k`` bits of register
index: 12 bits give 4,096 registers and about 1.6% standard error. Sketches
are plain binary columns, so they are stored in Parquet and merged later with
``hll_union_agg`` without going back to the events.

Building aggregates partially on every task before the shuffle, so a hot
bucket or a hot user costs one small sketch per task, never a group of raw
ids in one place.

Ids are compared exactly as strings. The sketch function skips empty
strings, so every id is prefixed with one fixed character before hashing:
an injective change that keeps ``""`` as a user of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 12

# Prefix that keeps the empty id countable; every stored sketch uses it.
_ID_PREFIX = "#"


def sketch_input(value: Column | str) -> Column:
    """The value fed to the sketch for an id (cast to string, never empty)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(_ID_PREFIX), v.cast("string"))


def build(events: DataFrame, value: str, keys: list[str], lg_k: int = LG_K) -> DataFrame:
    """One sketch per key: ``keys..., sketch``."""
    return events.groupBy(*keys).agg(F.hll_sketch_agg(sketch_input(value), lg_k).alias("sketch"))


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union the sketches of each key: ``keys..., sketch``.

    The union aggregates partially per task as well, so merging many stored
    buckets into one period never gathers them in one place.
    """
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketch: Column | str = "sketch") -> Column:
    """Estimated distinct count of a sketch, as a double."""
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_sketch_estimate(s).cast("double")
