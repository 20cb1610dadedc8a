"""Distinct-user jobs on the activity feed.

The stored table holds one 12-bit HLL sketch per 5-minute bucket. Roll-ups
to hours, days, 7-day periods, a sliding hour or the whole span merge stored
sketches only; the raw lines are read once, by the backfill that builds the
table. Exact counts (``count(DISTINCT)``) are the answers used to
audit the sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, FIVE_MINUTES_MS, HOUR_MS, WEEK_MS, bucket_start
from bucketry.operators import distinct
from bucketry.plans import feeds
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import unique_users
from bucketry.session import run_folder

#: Files landed before this instant form the first of two resumed runs.
SPLIT_AT = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)


def backfill(spark: SparkSession, folder: str, state_folder: str | None = None, events: DataFrame | None = None) -> IncrementalRun:
    """Build the per-bucket sketch table from all landed activity lines in one batch; ``events`` are these already decoded."""
    metric = unique_users()
    run = IncrementalRun(spark, metric, state_folder or run_folder(spark, "unique_users"))
    run.apply(metric.events(feeds.events(spark, folder, "unique") if events is None else events), run=0, batch=0)
    return run


def stored_sketches(run: IncrementalRun) -> DataFrame:
    """The stored table: ``time, sketch``."""
    return run.current()["summary"]


def backfill_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-minute bucket: ``time, users`` estimated from the stored sketch."""
    return backfill(spark, folder).report()


def roll_up(run: IncrementalRun, width_ms: int, name: str) -> DataFrame:
    """Distinct users of longer periods from the stored sketches alone."""
    periods = stored_sketches(run).select(bucket_start("time", width_ms).alias(name), "sketch")
    return distinct.merge(periods, [name]).select(name, distinct.estimate("sketch").alias("users"))


def unique_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return roll_up(backfill(spark, folder), HOUR_MS, "hour")


def unique_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return roll_up(backfill(spark, folder), DAY_MS, "day")


def unique_users_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """7-day periods aligned to 1970-01-01 (they start on Thursdays)."""
    return roll_up(backfill(spark, folder), WEEK_MS, "week")


def unique_users_rolling_hour(spark: SparkSession, folder: str, buckets: int = 12) -> DataFrame:
    """Distinct users over the ``buckets`` 5-minute buckets ending at each ``window_end``.

    Each stored sketch is fanned out to the ``buckets`` windows that contain
    it, so the merge stays one partial aggregation keyed by window end.
    """
    sketches = stored_sketches(backfill(spark, folder))
    step = F.expr(f"INTERVAL {FIVE_MINUTES_MS // 1000} SECONDS")
    ends = sketches.select(
        F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("_j"), "time", "sketch"
    ).select((F.col("time") + step * F.col("_j")).alias("window_end"), "sketch")
    return distinct.merge(ends, ["window_end"]).select("window_end", distinct.estimate("sketch").alias("users"))


def unique_users_whole_span(spark: SparkSession, folder: str) -> DataFrame:
    sketches = stored_sketches(backfill(spark, folder))
    return sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(distinct.estimate("sketch").alias("users"))


def exact_users(events: DataFrame, key: str = "time") -> DataFrame:
    """Exact distinct ``user_id`` strings per key (two-phase distinct aggregation)."""
    return events.groupBy(key).agg(F.count_distinct("user_id").alias("users"))


def unique_users_exact(spark: SparkSession, folder: str) -> DataFrame:
    return exact_users(feeds.bucketed(spark, folder, "unique"))


def unique_users_daily_exact(spark: SparkSession, folder: str) -> DataFrame:
    ev = feeds.bucketed(spark, folder, "unique", DAY_MS).withColumnRenamed("time", "day")
    return exact_users(ev, "day")


def user_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day (their cohort), how many are active on that and each later day.

    A user's days are gathered in one row, at most one entry per calendar day,
    so repeated events are gone before the shuffle and nothing is joined.
    """
    seen = feeds.bucketed(spark, folder, "unique", DAY_MS).groupBy("user_id").agg(F.collect_set("time").alias("days"))
    active = seen.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where("day = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    after = (F.unix_millis("day") - F.unix_millis("cohort")) / DAY_MS
    return counts.join(sizes, "cohort").select(
        "cohort", "day", after.cast("int").alias("days_after"), "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def unique_users_accuracy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored estimate against the exact count of every bucket."""
    estimated = backfill(spark, folder).report().withColumnRenamed("users", "estimated_users")
    exact = unique_users_exact(spark, folder).withColumnRenamed("users", "exact_users")
    return exact.join(estimated, "time").select(
        "time", "exact_users", "estimated_users",
        (F.abs(F.col("estimated_users") - F.col("exact_users")) / F.col("exact_users")).alias("rel_error"),
    )


def split_by_arrival(events: DataFrame, files: DataFrame, split_at) -> tuple[DataFrame, DataFrame]:
    """The ``events`` of those ``files`` that landed before ``split_at``, and all other events.

    Spark moves a condition on ``file_id`` below the decoding, down to the lines.
    It leaves a semi join above it, so that every line would be decoded for both.
    """
    early = files.where((F.col("modified_at") < F.lit(split_at)) & (F.col("file_id") == F.col("events.file_id").outer())).exists()
    events = events.alias("events")
    return events.where(early), events.where(~early)


def resume_in_two_runs(spark: SparkSession, folder: str, metric, name: str, split_at=SPLIT_AT) -> IncrementalRun:
    """Run a metric over files landed before ``split_at``, then merge the rest into its state.

    The second run looks up only the stored rows of the buckets its events
    touch; every other bucket keeps the row the first run wrote. Each run
    decodes only the lines of its own files.
    """
    run = IncrementalRun(spark, metric, run_folder(spark, name))
    ev = metric.events(feeds.events(spark, folder, metric.feed, arrival=True))
    files = feeds.read_feed_files(spark, folder).where(F.col("feed") == metric.feed)
    for batch, part in enumerate(split_by_arrival(ev, files, split_at)):
        run.apply(part, run=0, batch=batch)
    return run


def unique_users_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    return resume_in_two_runs(spark, folder, unique_users(), "unique_users_resume").report()


# Expected-result SQL (DuckDB) of the exact counts.
DAILY_RETENTION_SQL = feeds.with_valid(
    f"""WITH active AS (SELECT DISTINCT user_id, {feeds.bucket_sql('fired_ts', DAY_MS)} AS day FROM activity),
        cohorts AS (SELECT user_id, min(day) AS cohort FROM active GROUP BY 1),
        sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY 1)
        SELECT cohort, day, ((epoch_ms(day) - epoch_ms(cohort)) // {DAY_MS})::INT AS days_after, cohort_users,
               count(*) AS active_users, count(*) / cohort_users AS retention
        FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, day, cohort_users""",
    "unique",
)
EXACT_USERS_PER_BUCKET_SQL = feeds.with_valid(
    f"SELECT {feeds.bucket_sql('fired_ts')} AS time, count(DISTINCT user_id) AS users FROM activity GROUP BY 1",
    "unique",
)
EXACT_USERS_PER_DAY_SQL = feeds.with_valid(
    f"SELECT {feeds.bucket_sql('fired_ts', DAY_MS)} AS day, count(DISTINCT user_id) AS users FROM activity GROUP BY 1",
    "unique",
)
