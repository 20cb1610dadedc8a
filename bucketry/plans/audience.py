"""How the users of one period overlap with those of others, from stored bucket state alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, bucket_start
from bucketry.operators import audience
from bucketry.plans import feeds
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import user_sets
from bucketry.plans.periods import CAMPAIGN
from bucketry.session import run_folder

Span = tuple[dt.datetime | None, dt.datetime | None]


def backfill(spark: SparkSession, folder: str, state_folder: str | None = None) -> IncrementalRun:
    """Store the users of every 5-minute bucket from all landed activity lines."""
    metric = user_sets()
    run = IncrementalRun(spark, metric, state_folder or run_folder(spark, "user_sets"))
    run.apply(metric.events(feeds.events(spark, folder, "unique")), run=0, batch=0)
    return run


def _within(span: Span):
    start, end = span
    inside = F.lit(True) if start is None else F.col("time") >= F.lit(start)
    return inside if end is None else inside & (F.col("time") < F.lit(end))


def common_users(run: IncrementalRun, chosen: Span, periods: dict[str, Span], each_day: bool = True) -> DataFrame:
    """Users of each period and how many of them were active in the ``chosen`` one: ``period, period_users, common_users``.

    Periods include their start and not their end; None leaves a side open. With
    ``each_day``, every UTC day with events is a period too, named by its date.
    """
    stored = run.current()["summary"]
    names = [F.when(_within(span), F.lit(name)) for name, span in periods.items()]
    if each_day:
        names.append(F.date_format(bucket_start("time", DAY_MS), "yyyy-MM-dd"))
    sets = audience.merge(stored.select(F.explode(F.array_compact(F.array(*names))).alias("period"), "users_sketch"), ["period"])
    # One sketch of bounded size, which every task gets as a constant.
    wanted = stored.where(_within(chosen)).agg(F.theta_union_agg("users_sketch", audience.LG_K)).scalar()
    counted = sets.select(
        "period", audience.estimate().alias("period_users"), audience.estimate_common("users_sketch", wanted).alias("common_users"))
    always = run.spark.createDataFrame([(name,) for name in periods], "period string")
    return counted.join(always, "period", "full").fillna(0.0)


def campaign_audience(spark: SparkSession, folder: str, campaign: Span = CAMPAIGN["campaign"], periods: dict[str, Span] | None = None) -> DataFrame:
    """How many of the campaign's users were active before it, after it and on each day."""
    start, end = campaign
    return common_users(backfill(spark, folder), campaign, periods or {"before": (None, start), "after": (end, None)})
