"""Visits: a user's activity without longer breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, HOUR_MS, bucket_start
from bucketry.plans import feeds
from bucketry.plans.ingest import write_table

#: The longest break within a visit.
BREAK_MS = 1_800_000


def _joined(parts: DataFrame, within: list[str], break_ms: int) -> DataFrame:
    """Join the stretches ``first_ms`` to ``last_ms`` of a user that lie no further apart than the break."""
    in_turn = Window.partitionBy(*within).orderBy("first_ms")
    begins = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(in_turn) > break_ms, F.lit(True))
    numbered = parts.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(in_turn))
    return numbered.groupBy(*within, "_visit").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")).drop("_visit")


def visits(events: DataFrame, break_ms: int = BREAK_MS) -> DataFrame:
    """The visits of each user in ``events`` (user_id, fired_ts): ``user_id, start, end``.

    Events are joined within each hour first. What is left for a user then is
    bounded by the calendar, so the busiest user doesn't hold up one task.
    """
    ms = F.unix_millis("fired_ts")
    moments = events.select("user_id", F.floor(ms / HOUR_MS).alias("_hour"), ms.alias("first_ms"), ms.alias("last_ms")).distinct()
    hourly = _joined(moments, ["user_id", "_hour"], break_ms).drop("_hour")
    return _joined(hourly, ["user_id"], break_ms).select(
        "user_id", F.timestamp_millis("first_ms").alias("start"), F.timestamp_millis("last_ms").alias("end"))


def user_sessions_daily(spark: SparkSession, folder: str, break_ms: int = BREAK_MS) -> DataFrame:
    """Per UTC day on which visits start: how many, of how many users, and how long they last on average.

    The visits are written as a table of their own.
    """
    written = write_table(spark, visits(feeds.events(spark, folder, "unique"), break_ms), "visits")
    lasted = F.unix_millis("end") - F.unix_millis("start")
    return written.groupBy(bucket_start("start", DAY_MS).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users"),
        F.count_if(lasted == 0).alias("single_visits"), (F.avg(lasted) / 1000).alias("mean_seconds"))


# Expected-result SQL (DuckDB).
DAILY_VISITS_SQL = feeds.with_valid(
    f"""WITH moments AS (SELECT DISTINCT user_id, epoch_ms(fired_ts) AS ms FROM activity),
        breaks AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > {BREAK_MS}, true)::INT AS begins FROM moments),
        numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ms) AS visit FROM breaks),
        found AS (SELECT user_id, min(ms) AS first_ms, max(ms) AS last_ms FROM numbered GROUP BY user_id, visit)
        SELECT epoch_ms(first_ms - first_ms % {DAY_MS}) AS day, count(*) AS visits, count(DISTINCT user_id) AS users,
               count(*) FILTER (last_ms = first_ms) AS single_visits, avg(last_ms - first_ms) / 1000 AS mean_seconds
        FROM found GROUP BY 1""",
    "unique",
)
