"""Cross-feed reports: arrival and clock health, state sizing, dashboards.

All reports read the landed tables through the same decoding and bucketing
as the jobs, and join per-feed aggregates on their bucket or day, never raw
events across feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, HOUR_MS, bucket_start
from bucketry.operators import distinct, revenue
from bucketry.operators.files import replayed_files
from bucketry.plans import feeds
from bucketry.plans.metrics import sums
from bucketry.plans.revenue_jobs import transactions
from bucketry.plans.unique_users import exact_users, resume_in_two_runs
from bucketry.sources.tables import file_order, read_feed_files


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and UTC day: events, late and very late arrivals, largest delay."""
    ev = feeds.all_events(spark, folder, arrival=True).withColumn("_bucket", bucket_start("fired_ts"))
    end = F.col("_bucket") + F.expr("INTERVAL 5 MINUTES")
    late = F.col("modified_at") > end + F.expr("INTERVAL 15 MINUTES")
    very = F.col("modified_at") > end + F.expr("INTERVAL 24 HOURS")
    return ev.groupBy("feed", bucket_start("fired_ts", DAY_MS).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_events"),
        F.sum(F.when(very, 1).otherwise(0)).cast("long").alias("very_late_events"),
        F.max(_seconds_between("modified_at", "fired_ts")).alias("max_delay_seconds"),
    )


def producer_clock_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and producer: events with clocks ahead, an hour late, before 2000 or 30 days ahead."""
    ev = feeds.all_events(spark, folder, arrival=True)
    delay = _seconds_between("modified_at", "fired_ts")

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return ev.groupBy("feed", "producer").agg(
        F.count(F.lit(1)).alias("events"),
        flag(F.col("fired_ts") > F.col("modified_at")).alias("ahead"),
        flag(delay > 3600).alias("late_hour"),
        flag(F.col("fired_ts") < F.lit("2000-01-01 00:00:00").cast("timestamp")).alias("before_2000"),
        flag(F.col("fired_ts") > F.col("modified_at") + F.expr("INTERVAL 30 DAYS")).alias("future_30d"),
    )


def state_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: buckets its events touch, those already stored, those it creates."""
    ev = feeds.all_events(spark, folder, arrival=True).withColumn("time", bucket_start("fired_ts"))
    per_file = ev.select("feed", "file_id", "modified_at", "time").distinct()
    first = per_file.groupBy("feed", "time").agg(F.min(file_order()).alias("_first"))
    marked = per_file.join(first, ["feed", "time"]).withColumn("_known", file_order() > F.col("_first"))
    counts = marked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum(F.when(F.col("_known"), 1).otherwise(0)).alias("known_buckets")
    )
    files = read_feed_files(spark, folder).select("feed", "file_id")
    b = F.coalesce("buckets", F.lit(0)).cast("long")
    k = F.coalesce("known_buckets", F.lit(0)).cast("long")
    return files.join(counts, "file_id", "left").select(
        "feed", "file_id", b.alias("buckets"), k.alias("known_buckets"), (b - k).alias("new_buckets")
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that re-deliver an earlier file of the same feed."""
    parts = [replayed_files(spark, folder, feed) for feed in feeds.FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _tag_counts(spark: SparkSession, folder: str, width_ms: int, key: str) -> DataFrame:
    """``key, tag, n`` from one pass over the tag feed.

    ``explode_outer`` keeps events with an empty tag array as a row with a
    null tag, so periods holding only such events still appear.
    """
    ev = feeds.bucketed(spark, folder, "trends", width_ms).withColumnRenamed("time", key)
    occ = ev.select(key, F.explode_outer("tags").alias("tag"))
    return occ.groupBy(key, "tag").agg(F.count(F.lit(1)).alias("n"))


def _tag_volume_and_top(counts: DataFrame, key: str) -> DataFrame:
    """``key, tag_occurrences, top_tag``: most occurrences, ties by tag, null when none."""
    tagged = F.col("tag").isNotNull()
    return counts.groupBy(key).agg(
        F.sum(F.when(tagged, F.col("n")).otherwise(0)).cast("long").alias("tag_occurrences"),
        F.min(F.when(tagged, F.struct((-F.col("n")).alias("_neg"), "tag"))).alias("_m"),
    ).select(key, "tag_occurrences", F.col("_m.tag").alias("top_tag"))


def bucket_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per 5-minute bucket: estimated users, exact revenue, tag volume and top tag."""
    users = distinct.build(feeds.bucketed(spark, folder, "unique"), "user_id", ["time"]).select(
        "time", distinct.estimate("sketch").alias("users")
    )
    rev = revenue.exact_totals(transactions(spark, folder))
    tags = _tag_volume_and_top(_tag_counts(spark, folder, 300_000, "time"), "time")
    out = users.join(rev, "time", "full").join(tags, "time", "full")
    return out.select(
        "time",
        F.coalesce("users", F.lit(0.0)).alias("users"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("tag_occurrences", F.lit(0)).cast("long").alias("tag_occurrences"),
        "top_tag",
    )


def _daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    rev = revenue.exact_totals(transactions(spark, folder))
    return rev.groupBy(bucket_start("time", DAY_MS).alias("day")).agg(
        F.sum("revenue").cast("long").alias("revenue"), F.sum("transactions").cast("long").alias("transactions")
    )


def _daily_users(spark: SparkSession, folder: str) -> DataFrame:
    ev = feeds.bucketed(spark, folder, "unique", DAY_MS).withColumnRenamed("time", "day")
    return exact_users(ev, "day")


def daily_overview(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """One exact row per UTC day: users, revenue, tag volume and the top ``k`` tags."""
    counts = _tag_counts(spark, folder, DAY_MS, "day")
    volume = counts.groupBy("day").agg(
        F.sum(F.when(F.col("tag").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("tag_occurrences")
    )
    order = Window.partitionBy("day").orderBy(F.desc("n"), F.asc("tag"))
    top = counts.where(F.col("tag").isNotNull()).withColumn("_r", F.row_number().over(order)).where(
        F.col("_r") <= k
    ).groupBy("day").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "tag"))), lambda x: x["tag"]).alias("top_tags")
    )
    out = (
        _daily_users(spark, folder)
        .join(_daily_revenue(spark, folder), "day", "full")
        .join(volume, "day", "full")
        .join(top, "day", "left")
    )
    return out.select(
        "day",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("tag_occurrences", F.lit(0)).cast("long").alias("tag_occurrences"),
        F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags"),
    )


def revenue_per_active_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    out = _daily_users(spark, folder).join(_daily_revenue(spark, folder), "day", "full")
    users = F.coalesce("users", F.lit(0)).cast("long")
    rev = F.coalesce("revenue", F.lit(0)).cast("long")
    return out.select(
        "day", users.alias("users"), rev.alias("revenue"),
        F.when(users > 0, rev / users).alias("revenue_per_user"),
    )


def revenue_peak_buckets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` buckets with the highest de-duplicated revenue (a top-k report)."""
    rev = revenue.exact_totals(transactions(spark, folder))
    top = rev.orderBy(F.desc("revenue"), F.asc("time")).limit(k)
    users = exact_users(feeds.bucketed(spark, folder, "unique")).join(top.select("time"), "time", "left_semi")
    order = Window.orderBy(F.desc("revenue"), F.asc("time"))
    return top.join(users, "time", "left").select(
        F.row_number().over(order).alias("rank"), "time", "revenue", "transactions",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
    )


def generic_bucketed_metric(spark: SparkSession, folder: str) -> DataFrame:
    """A user-assembled metric run through the shared machinery.

    Time extractor: the event time; value extractor: the amount; bucket: one
    hour; summary: count, sum, min and max. It runs as two resumed runs (files
    landed before and after the split), so the second merges into the stored
    rows of the hours it touches.
    """
    metric = sums("revenue", HOUR_MS, value_of=lambda ev: F.col("amount"))
    return resume_in_two_runs(spark, folder, metric, "amount_by_hour").report().select(
        "time", "rows", "value_sum", "value_min", "value_max"
    )


# Expected-result SQL (DuckDB) of the exact reports.
_ARRIVAL_EVENTS = """
    SELECT e.feed, e.fired_ts, f.modified_at, f.producer FROM (
      SELECT 'unique' AS feed, file_id, fired_ts FROM activity
      UNION ALL SELECT 'trends', file_id, fired_ts FROM tag_events
      UNION ALL SELECT 'revenue', file_id, fired_ts FROM transactions) e
    LEFT JOIN feed_files f ON f.file_id = e.file_id AND f.feed = e.feed"""
LATE_ARRIVALS_PER_DAY_SQL = feeds.with_valid(
    f"""SELECT feed, {feeds.bucket_sql('fired_ts', DAY_MS)} AS day, count(*) AS events,
              count(*) FILTER (WHERE modified_at > {feeds.bucket_sql('fired_ts')} + INTERVAL 20 MINUTE) AS late_events,
              count(*) FILTER (WHERE modified_at > {feeds.bucket_sql('fired_ts')} + INTERVAL 5 MINUTE + INTERVAL 24 HOUR)
                AS very_late_events,
              max((epoch_us(modified_at) - epoch_us(fired_ts)) / 1e6) AS max_delay_seconds
       FROM ({_ARRIVAL_EVENTS}) GROUP BY ALL""",
    "unique", "trends", "revenue",
)
PRODUCER_CLOCKS_SQL = feeds.with_valid(
    f"""SELECT feed, producer, count(*) AS events,
              count(*) FILTER (WHERE fired_ts > modified_at) AS ahead,
              count(*) FILTER (WHERE epoch_us(modified_at) - epoch_us(fired_ts) > 3600e6) AS late_hour,
              count(*) FILTER (WHERE fired_ts < TIMESTAMP '2000-01-01') AS before_2000,
              count(*) FILTER (WHERE fired_ts > modified_at + INTERVAL 30 DAY) AS future_30d
       FROM ({_ARRIVAL_EVENTS}) GROUP BY ALL""",
    "unique", "trends", "revenue",
)
STATE_LOOKUPS_PER_FILE_SQL = feeds.with_valid(
    f"""WITH fb AS (
          SELECT DISTINCT e.feed, e.file_id, f.modified_at, {feeds.bucket_sql('e.fired_ts')} AS time FROM (
            SELECT 'unique' AS feed, file_id, fired_ts FROM activity
            UNION ALL SELECT 'trends', file_id, fired_ts FROM tag_events
            UNION ALL SELECT 'revenue', file_id, fired_ts FROM transactions) e
          JOIN feed_files f ON f.file_id = e.file_id AND f.feed = e.feed),
        firsts AS (SELECT feed, time, arg_min(file_id, (modified_at, file_id)) AS first_file,
                          min((modified_at, file_id)) AS first_key FROM fb GROUP BY ALL),
        c AS (SELECT fb.file_id, count(*) AS buckets,
                     count(*) FILTER (WHERE (fb.modified_at, fb.file_id) > firsts.first_key) AS known_buckets
              FROM fb JOIN firsts USING (feed, time) GROUP BY fb.file_id)
       SELECT f.feed, f.file_id, coalesce(c.buckets, 0) AS buckets, coalesce(c.known_buckets, 0) AS known_buckets,
              coalesce(c.buckets, 0) - coalesce(c.known_buckets, 0) AS new_buckets
       FROM feed_files f LEFT JOIN c USING (file_id)""",
    "unique", "trends", "revenue",
)
_DAILY_USERS = f"SELECT {feeds.bucket_sql('fired_ts', DAY_MS)} AS day, count(DISTINCT user_id) AS users FROM activity GROUP BY 1"
_DAILY_REVENUE = (f"SELECT {feeds.bucket_sql('time', DAY_MS)} AS day, sum(amount) AS revenue, count(*) AS transactions "
                  "FROM kept GROUP BY 1")
DAILY_OVERVIEW_SQL = feeds.with_valid(
    f"""SELECT day, coalesce(u.users, 0) AS users, coalesce(r.revenue, 0)::BIGINT AS revenue,
              coalesce(r.transactions, 0) AS transactions, coalesce(t.n, 0) AS tag_occurrences,
              coalesce(k.top_tags, []) AS top_tags
       FROM ({_DAILY_USERS}) u
       FULL JOIN ({_DAILY_REVENUE}) r USING (day)
       FULL JOIN (SELECT {feeds.bucket_sql('fired_ts', DAY_MS)} AS day, sum(len(tags)) AS n FROM tag_events GROUP BY 1) t
            USING (day)
       LEFT JOIN (SELECT day, list(tag ORDER BY rk) AS top_tags FROM (
                    SELECT day, tag, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, tag) AS rk
                    FROM (SELECT {feeds.bucket_sql('fired_ts', DAY_MS)} AS day, unnest(tags) AS tag FROM tag_events)
                    GROUP BY day, tag) WHERE rk <= 3 GROUP BY day) k USING (day)""",
    "unique", "trends", "revenue",
)
REVENUE_PER_ACTIVE_USER_SQL = feeds.with_valid(
    f"""SELECT day, coalesce(u.users, 0) AS users, coalesce(r.revenue, 0)::BIGINT AS revenue,
              CASE WHEN coalesce(u.users, 0) > 0 THEN coalesce(r.revenue, 0) / u.users END AS revenue_per_user
       FROM ({_DAILY_USERS}) u FULL JOIN ({_DAILY_REVENUE}) r USING (day)""",
    "unique", "revenue",
)
PEAK_REVENUE_BUCKETS_SQL = feeds.with_valid(
    f"""SELECT row_number() OVER (ORDER BY revenue DESC, time) AS rank, time, revenue, transactions,
              coalesce(u.users, 0) AS users
       FROM (SELECT time, sum(amount)::BIGINT AS revenue, count(*) AS transactions FROM kept GROUP BY time
             ORDER BY revenue DESC, time LIMIT 10) r
       LEFT JOIN (SELECT {feeds.bucket_sql('fired_ts')} AS time, count(DISTINCT user_id) AS users FROM activity
                  GROUP BY 1) u USING (time)""",
    "unique", "revenue",
)
AMOUNTS_PER_HOUR_SQL = feeds.with_valid(
    f"""SELECT {feeds.bucket_sql('fired_ts', HOUR_MS)} AS time, count(*) AS rows, sum(amount)::BIGINT AS value_sum,
               min(amount)::BIGINT AS value_min, max(amount)::BIGINT AS value_max FROM transactions GROUP BY 1""",
    "revenue",
)
REDELIVERED_FILES_SQL = """
WITH rows AS (
  SELECT 'unique' AS feed, file_id, line_no, line FROM activity_lines
  UNION ALL SELECT 'trends', file_id, line_no, line FROM tag_lines
  UNION ALL SELECT 'revenue', file_id, line_no, line FROM revenue_lines),
sets AS (
  SELECT feed, file_id, string_agg(line_no || ':' || md5(line), ',' ORDER BY line_no, md5(line)) AS content,
         count(*) AS lines
  FROM (SELECT DISTINCT feed, file_id, line_no, line FROM rows) GROUP BY feed, file_id),
ordered AS (
  SELECT s.*, f.modified_at,
         first_value(s.file_id) OVER (PARTITION BY s.feed, s.content ORDER BY f.modified_at, s.file_id) AS original
  FROM sets s JOIN feed_files f ON f.file_id = s.file_id AND f.feed = s.feed)
SELECT file_id, feed, original AS original_file_id, lines FROM ordered WHERE file_id <> original"""
