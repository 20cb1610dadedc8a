"""Sets of users as mergeable Theta sketches, which can be intersected.

HyperLogLog sketches only tell how many users there are. A Theta sketch keeps a
sample of the hashed ids, so that two stored sketches also tell how many users
they have in common. It holds up to 2 ** ``lg_k`` hashes: 15 bits give a standard
error of about 0.6 % of the users in either set, in at most 256 KB per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.operators.distinct import sketch_input

LG_K = 15


def build(events: DataFrame, value: str, keys: list[str], lg_k: int = LG_K) -> DataFrame:
    """One sketch per key: ``keys..., users_sketch``."""
    return events.groupBy(*keys).agg(F.theta_sketch_agg(sketch_input(value), lg_k).alias("users_sketch"))


def merge(sketches: DataFrame, keys: list[str], lg_k: int = LG_K) -> DataFrame:
    """Union the sketches of each key: ``keys..., users_sketch``."""
    return sketches.groupBy(*keys).agg(F.theta_union_agg("users_sketch", lg_k).alias("users_sketch"))


def estimate(sketch: Column | str = "users_sketch") -> Column:
    """Estimated number of users in a sketch, 0 for null."""
    return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def estimate_common(a: Column | str, b: Column | str) -> Column:
    """Estimated number of users in both sketches."""
    return estimate(F.theta_intersection(a, b))
