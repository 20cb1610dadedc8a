"""What trends right now: leading tags with occurrences that fade instead of dropping out.

An occurrence counts half as much after every half-life. All counts fade alike,
so a stored summary of plain counts can be weighted as a whole at any later
time: late files still merge into the stored buckets as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import HOUR_MS, bucket_start
from bucketry.operators import heavy_hitters
from bucketry.plans import trends
from bucketry.plans.metric import IncrementalRun

#: After so many half-lives even 10**12 occurrences together weigh less than a millionth of one.
FADED = 64
#: Tags with a lower score are left out.
LEAST_SCORE = 0.001


def leading_tags(run: IncrementalRun, half_life_ms: int = HOUR_MS, every_ms: int = HOUR_MS, k: int = 10) -> DataFrame:
    """The ``k`` leading tags at the end of every period with occurrences: ``as_of, rank, tag, score, error``.

    A tag's true score lies between ``score - error`` and ``score``. The
    buckets of a period are merged first, then the periods before each moment.
    """
    stored = run.current()["summary"].where("total > 0")
    weight = lambda age_ms: F.pow(F.lit(0.5), age_ms / F.lit(float(half_life_ms)))
    at = F.unix_millis("time")
    buckets = stored.withColumn("until", at - F.pmod(at, F.lit(every_ms)) + F.lit(every_ms))
    periods = heavy_hitters.merge_weighted(buckets, weight(F.col("until") - at), ["until"])
    moments = stored.select((F.unix_millis(bucket_start("time", every_ms)) + every_ms).alias("as_of")).distinct()
    ages = F.sequence(F.lit(0), F.lit(FADED * half_life_ms // every_ms))
    later = periods.select("*", F.explode(ages).alias("periods")).withColumn("age", F.col("periods").cast("long") * every_ms)
    seen = later.withColumn("as_of", F.col("until") + F.col("age")).join(moments, "as_of", "left_semi")
    top = heavy_hitters.top_k(heavy_hitters.merge_weighted(seen, weight(F.col("age")), ["as_of"]), ["as_of"], k)
    return top.where(F.col("count") >= LEAST_SCORE).select(
        F.timestamp_millis("as_of").alias("as_of"), "rank", "tag", F.col("count").alias("score"), "error")


def trending_now(spark: SparkSession, folder: str, half_life_ms: int = HOUR_MS) -> DataFrame:
    """The 10 leading tags of every hour with occurrences, after storing the state of all landed files."""
    return leading_tags(trends.backfill(spark, folder), half_life_ms)
