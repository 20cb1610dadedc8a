"""How long events take from firing to landing, from stored summaries per feed and bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, bucket_start
from bucketry.operators import quantiles
from bucketry.plans import feeds
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import delivery_delays
from bucketry.session import run_folder

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def backfill(spark: SparkSession, folder: str, feed: str, state_folder: str | None = None) -> IncrementalRun:
    """Store the delays of a feed's events per 5-minute bucket. Events of files that aren't listed are left out."""
    metric = delivery_delays(feed)
    run = IncrementalRun(spark, metric, state_folder or run_folder(spark, f"delays_{feed}"))
    landed = feeds.events(spark, folder, feed, arrival=True).where("modified_at IS NOT NULL")
    run.apply(metric.events(landed), run=0, batch=0)
    return run


def roll_up(run: IncrementalRun, width_ms: int, name: str, percentiles: dict[str, float] | None = None) -> DataFrame:
    """Delays in seconds over longer periods from the stored summaries alone: ``name, events`` and each percentile."""
    periods = run.current()["summary"].select(bucket_start("time", width_ms).alias(name), "values", "quantiles")
    found = [quantiles.quantile(q).alias(p) for p, q in (percentiles or PERCENTILES).items()]
    return quantiles.merge(periods, [name]).select(name, F.col("values").alias("events"), *found)


def delivery_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th and 99th percentile of the delay per feed and UTC day of the events."""
    parts = [roll_up(backfill(spark, folder, feed), DAY_MS, "day").select(F.lit(feed).alias("feed"), "*") for feed in feeds.FEEDS]
    return parts[0].union(parts[1]).union(parts[2])
