"""Hours in which users, revenue or tag volume are far from what is usual at that time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, HOUR_MS, bucket_start
from bucketry.operators.revenue import kept_rows
from bucketry.plans import feeds
from bucketry.plans.revenue_jobs import transactions

#: Days before an hour that tell what is usual, and how many times more or less is worth an alert.
DAYS, FACTOR = 7, 2


def hourly_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact users, revenue and tag occurrences of every hour that has any: ``hour_ms, metric, value``."""
    hour = lambda column: F.unix_millis(bucket_start(column, HOUR_MS)).alias("hour_ms")
    active = feeds.events(spark, folder, "unique").groupBy(hour("fired_ts")).agg(F.count_distinct("user_id").alias("value"))
    money = kept_rows(transactions(spark, folder)).groupBy(hour("time")).agg(F.sum(F.col("amount").cast("long")).alias("value"))
    tags = feeds.events(spark, folder, "trends").groupBy(hour("fired_ts")).agg(F.sum(F.size("tags")).alias("value"))
    parts = {"users": active, "revenue": money, "tag_occurrences": tags}
    named = [df.select("hour_ms", F.lit(name).alias("metric"), F.col("value").cast("long").alias("value")) for name, df in parts.items()]
    return named[0].union(named[1]).union(named[2])


def unusual_hours(values: DataFrame, first_ms: int, last_ms: int, days: int = DAYS, factor: int = FACTOR) -> DataFrame:
    """The hours from ``first_ms`` to ``last_ms`` with unusual ``values``: ``hour, metric, kind, value, expected``.

    Expected is the median of the same hour on the ``days`` days before; an
    hour without events counts as 0. Every value is dealt to the hours that it
    is compared in, so nothing is joined.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("days")
    compared = values.select("metric", "value", "hour_ms", ahead).select(
        "metric", "value", "days", (F.col("hour_ms") + F.col("days").cast("long") * DAY_MS).alias("hour_ms")
    ).where(F.col("hour_ms").between(first_ms, last_ms))
    earlier = F.collect_list(F.when(F.col("days") > 0, F.col("value")))
    gathered = compared.groupBy("hour_ms", "metric").agg(
        F.coalesce(F.max(F.when(F.col("days") == 0, F.col("value"))), F.lit(0)).alias("value"), earlier.alias("earlier"))
    every = F.array_sort(F.concat("earlier", F.array_repeat(F.lit(0).cast("long"), F.lit(days) - F.size("earlier"))))
    expected = gathered.select("hour_ms", "metric", "value", F.element_at(every, days // 2 + 1).alias("expected"))
    kind = F.when(F.col("value") >= factor * F.col("expected"), "high").when(factor * F.col("value") <= F.col("expected"), "low")
    return expected.where("expected > 0").withColumn("kind", kind).where("kind IS NOT NULL").select(
        F.timestamp_millis("hour_ms").alias("hour"), "metric", "kind", "value", "expected")


def hourly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual hours while files landed, from a week after the first one on."""
    landed = feeds.read_feed_files(spark, folder).agg(F.min("modified_at"), F.max("modified_at"))
    first, last = landed.select(*[F.unix_micros(c) for c in landed.columns]).first()
    if first is None:
        first = last = 0
    begin = -(-first // (1000 * HOUR_MS)) * HOUR_MS + DAYS * DAY_MS
    end = last // (1000 * HOUR_MS) * HOUR_MS - HOUR_MS
    return unusual_hours(hourly_values(spark, folder), begin, end)


# Expected-result SQL (DuckDB).
UNUSUAL_HOURS_SQL = feeds.with_valid(
    f"""WITH found AS (
          SELECT {feeds.bucket_sql('fired_ts', HOUR_MS)} AS hour, 'users' AS metric, count(DISTINCT user_id)::BIGINT AS value FROM activity GROUP BY 1
          UNION ALL SELECT {feeds.bucket_sql('time', HOUR_MS)}, 'revenue', sum(amount)::BIGINT FROM kept GROUP BY 1
          UNION ALL SELECT {feeds.bucket_sql('fired_ts', HOUR_MS)}, 'tag_occurrences', sum(len(tags))::BIGINT FROM tag_events GROUP BY 1),
        span AS (SELECT min(modified_at) AS first, max(modified_at) AS last FROM feed_files),
        hours AS (SELECT hour FROM span, unnest(generate_series(date_trunc('hour', first::TIMESTAMP), last::TIMESTAMP, INTERVAL 1 HOUR)) AS s(hour)
                  WHERE hour >= first::TIMESTAMP + INTERVAL 7 DAY AND hour + INTERVAL 1 HOUR <= last::TIMESTAMP),
        judged AS (SELECT hour, metric FROM hours, (VALUES ('users'), ('revenue'), ('tag_occurrences')) m(metric)),
        expected AS (SELECT j.hour, j.metric, list_sort(list(coalesce(f.value, 0)))[4] AS expected
                     FROM judged j, range(1, 8) d(days) LEFT JOIN found f ON f.metric = j.metric AND f.hour = j.hour - d.days * INTERVAL 1 DAY
                     GROUP BY ALL)
        SELECT e.hour, e.metric, CASE WHEN coalesce(f.value, 0) >= 2 * expected THEN 'high' ELSE 'low' END AS kind,
               coalesce(f.value, 0) AS value, expected
        FROM expected e LEFT JOIN found f USING (hour, metric)
        WHERE expected > 0 AND (coalesce(f.value, 0) >= 2 * expected OR 2 * coalesce(f.value, 0) <= expected)""",
    "unique", "trends", "revenue",
)
