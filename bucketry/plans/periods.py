"""Comparing periods by users, revenue and leading tags, from stored bucket state alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.operators import distinct, heavy_hitters
from bucketry.plans import revenue_jobs, trends, unique_users
from bucketry.plans.metric import IncrementalRun

Periods = dict[str, tuple[dt.datetime, dt.datetime]]


def _evening(day: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(2026, 2, day, 19, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(minutes=90)


#: The campaign evening and the same hours a week earlier.
CAMPAIGN: Periods = {"campaign": _evening(11), "baseline": _evening(4)}


def _in_period(rows: DataFrame, periods: Periods) -> DataFrame:
    """The rows of buckets that start in a period, once for each period that holds them."""
    def name(period: str, start: dt.datetime, end: dt.datetime) -> Column:
        return F.when((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)), F.lit(period))

    held = F.array_compact(F.array(*[name(p, *span) for p, span in periods.items()]))
    return rows.withColumn("period", F.explode(held))


def values_of_periods(named: DataFrame, users: DataFrame, tags: DataFrame, revenue: DataFrame, k: int = 10) -> DataFrame:
    """One row per row of ``named`` (period, ...) with the values of its summaries.

    ``users``, ``tags`` and ``revenue`` are stored rows of the three jobs with
    the ``period`` that they belong to. Adds ``users, revenue, transactions,
    tag_occurrences, top_tags``. A user active in several buckets counts once.
    A period without events has zeros and no tags.
    """
    sketches = distinct.merge(users, ["period"])
    totals = revenue.groupBy("period").agg(F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"))
    summaries = heavy_hitters.merge(tags, ["period"])
    top = heavy_hitters.top_k(summaries.where("total > 0"), ["period"], k).groupBy("period").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag", "count", "error"))).alias("_top"))
    listed = F.transform("_top", lambda t: F.struct(t["tag"].alias("tag"), t["count"].alias("count"), t["error"].alias("error")))
    joined = named
    for part in (sketches.select("period", distinct.estimate("sketch").alias("users")), totals,
                 summaries.select("period", F.col("total").alias("tag_occurrences")), top):
        joined = joined.join(part, "period", "left")
    zero = F.lit(0)
    return joined.select(
        *named.columns, F.coalesce("users", zero).cast("double").alias("users"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("revenue", "transactions", "tag_occurrences")],
        F.coalesce(listed, F.array().cast("array<struct<tag:string,count:bigint,error:bigint>>")).alias("top_tags"))


def compare_periods(users: IncrementalRun, tags: IncrementalRun, revenue: IncrementalRun, periods: Periods, k: int = 10) -> DataFrame:
    """One row per period: ``period, users, revenue, transactions, tag_occurrences, top_tags``."""
    named = users.spark.createDataFrame([(p,) for p in periods], "period string")
    stored = (users.current()["summary"], tags.current()["summary"], revenue.current()["totals"])
    return values_of_periods(named, *[_in_period(rows, periods) for rows in stored], k)


def campaign_comparison(spark: SparkSession, folder: str, periods: Periods = CAMPAIGN) -> DataFrame:
    """The campaign evening against the same hours a week earlier, after storing the state of all landed files."""
    return compare_periods(
        unique_users.backfill(spark, folder), trends.backfill(spark, folder), revenue_jobs.backfill(spark, folder), periods)
