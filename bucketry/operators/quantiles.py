"""Quantiles of a value per key with mergeable KLL sketches.

With ``K`` = 2000 the rank of a quantile is off by about 0.25 % at most (in 99 of
100 cases), however the values were split and merged. A sketch holds all values
of a small bucket and grows to about 50 KB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 2000


def build(events: DataFrame, value: Column | str, keys: list[str], k: int = K) -> DataFrame:
    """One sketch and the exact number of values per key: ``keys..., values, quantiles``."""
    v = F.col(value) if isinstance(value, str) else value
    return events.groupBy(*keys).agg(F.count(v).alias("values"), F.kll_sketch_agg_double(v.cast("double"), k).alias("quantiles"))


def merge(sketches: DataFrame, keys: list[str], k: int = K) -> DataFrame:
    """Merge the sketches of each key: ``keys..., values, quantiles``."""
    return sketches.groupBy(*keys).agg(F.sum("values").alias("values"), F.kll_merge_agg_double("quantiles", k).alias("quantiles"))


def quantile(q: float, sketch: str = "quantiles") -> Column:
    """The value that about a share ``q`` of all values doesn't exceed."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(float(q)))
