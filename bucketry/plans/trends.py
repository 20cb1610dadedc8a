"""Tag jobs on the tag feed: exact counts and bounded heavy-hitter summaries.

Occurrences are the elements of valid events' tag arrays: repeats inside an
array, repeated lines and re-delivered files all count, and tags compare
exactly. The stored table holds one heavy-hitter summary (capacity 400) per
5-minute bucket; hourly and daily reports merge stored summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, HOUR_MS, bucket_start
from bucketry.operators import heavy_hitters
from bucketry.operators.files import replayed_files
from bucketry.plans import feeds
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import trending_tags
from bucketry.plans.unique_users import resume_in_two_runs
from bucketry.session import run_folder


def backfill(spark: SparkSession, folder: str, state_folder: str | None = None, events: DataFrame | None = None) -> IncrementalRun:
    """Build the per-bucket summary table from all landed tag lines in one batch; ``events`` are these already decoded."""
    metric = trending_tags()
    run = IncrementalRun(spark, metric, state_folder or run_folder(spark, "trending_tags"))
    run.apply(metric.events(feeds.events(spark, folder, "trends") if events is None else events), run=0, batch=0)
    return run


def backfill_trending_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 tags per 5-minute bucket with bounds: ``time, rank, tag, count, error``."""
    return backfill(spark, folder).report()


def backfill_without_replays(spark: SparkSession, folder: str, state_folder: str | None = None) -> IncrementalRun:
    """The per-bucket summary table without the lines of re-delivered files."""
    metric = trending_tags()
    run = IncrementalRun(spark, metric, state_folder or run_folder(spark, "replay_free_tags"))
    replays = replayed_files(spark, folder, "trends").select("file_id")
    run.apply(metric.events(feeds.events(spark, folder, "trends").join(replays, "file_id", "left_anti")), run=0, batch=0)
    return run


def tag_replay_free_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 tags per 5-minute bucket, with re-delivered files counted once."""
    return backfill_without_replays(spark, folder).report()


def related_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every tag, the ``k`` tags that share the largest part of their events with it.

    Each pair is counted once per event and in one direction, also every tag with
    itself, so that the same counts tell how many events hold a tag and the lines
    are decoded once. The other direction is added when the similarity is known.
    """
    events = feeds.events(spark, folder, "trends").select(F.sort_array(F.array_distinct("tags")).alias("tags"))
    # All conditions stand before the counting. Spark would move later ones there, for one use of the counts only, and count again for the others.
    counts = (
        events.select("tags", F.posexplode("tags").alias("_pos", "tag"))
        .select("tag", F.explode(F.slice("tags", F.col("_pos") + 1, F.size("tags"))).alias("related_tag"))
        .where("tag IS NOT NULL AND related_tag IS NOT NULL")
        .groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("together"))
    )
    with_itself = F.when(F.col("tag") == F.col("related_tag"), F.col("together"))
    sizes = counts.groupBy("tag").agg(F.sum(with_itself).alias("events"))
    others = sizes.select(F.col("tag").alias("related_tag"), F.col("events").alias("_others"))
    alike = counts.join(sizes, "tag").join(others, "related_tag").withColumn(
        "similarity", F.col("together") / (F.col("events") + F.col("_others") - F.col("together")))
    there = F.struct("tag", "related_tag", "events")
    back = F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"), F.col("_others").alias("events"))
    both = alike.select("together", "similarity", F.inline(F.when(F.col("tag") != F.col("related_tag"), F.array(there, back))))
    order = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("together"), "related_tag")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "tag", "rank", "related_tag", "events", "together", "similarity")


def roll_up(run: IncrementalRun, width_ms: int, name: str, k: int = 10) -> DataFrame:
    """Top tags of longer periods from the stored summaries alone."""
    stored = run.current()["summary"]
    periods = stored.select(bucket_start("time", width_ms).alias(name), *heavy_hitters.SUMMARY_COLUMNS)
    merged = heavy_hitters.merge(periods, [name])
    return heavy_hitters.top_k(merged.where(F.col("total") > 0), [name], k)


def trending_tags_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return roll_up(backfill(spark, folder), HOUR_MS, "hour")


def trending_tags_daily(spark: SparkSession, folder: str) -> DataFrame:
    return roll_up(backfill(spark, folder), DAY_MS, "day")


def trending_tags_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    return resume_in_two_runs(spark, folder, trending_tags(), "trending_tags_resume").report()


def exact_counts(occurrences: DataFrame, key: str = "time") -> DataFrame:
    """``key, tag, occurrences`` (partial aggregation before the shuffle)."""
    return occurrences.groupBy(key, "tag").agg(F.count(F.lit(1)).alias("occurrences"))


def tag_counts_exact(spark: SparkSession, folder: str) -> DataFrame:
    return exact_counts(feeds.tag_occurrences(spark, folder))


def ranked(counts: DataFrame, key: str | None, k: int) -> DataFrame:
    """Top ``k`` per key by occurrences, ties by tag (code-point order)."""
    spec = Window.partitionBy(key) if key else Window.partitionBy()
    order = spec.orderBy(F.desc("occurrences"), F.asc("tag"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_tags_exact(spark: SparkSession, folder: str) -> DataFrame:
    return ranked(tag_counts_exact(spark, folder), "time", 10).select("time", "rank", "tag", "occurrences")


def top_tags_whole_span(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tags overall with their share of all occurrences.

    Counts aggregate partially per task; the global ranking sees one row per
    distinct tag and keeps ``k`` per task before the final sort. The total is
    a scalar subquery.
    """
    occ = feeds.tag_occurrences(spark, folder)
    counts = occ.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))
    total = occ.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("occurrences"), F.asc("tag")).limit(k)
    order = Window.orderBy(F.desc("occurrences"), F.asc("tag"))
    return top.select(
        F.row_number().over(order).alias("rank"), "tag", "occurrences",
        (F.col("occurrences") / total).alias("share"),
    )


def heavy_hitter_bound_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored summary against exact counts: tracked tags and bound violations."""
    stored = backfill(spark, folder).current()["summary"]
    counts = tag_counts_exact(spark, folder)
    per_bucket = counts.groupBy("time").agg(
        F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("distinct_tags")
    )
    tracked = heavy_hitters.tracked(stored, ["time"]).join(counts, ["time", "tag"], "left")
    bad = (F.coalesce(F.col("occurrences"), F.lit(0)) < F.col("count") - F.col("error")) | (
        F.coalesce(F.col("occurrences"), F.lit(0)) > F.col("count")
    )
    checks = tracked.groupBy("time").agg(
        F.count(F.lit(1)).alias("tracked"), F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("violations")
    )
    return per_bucket.join(checks, "time", "left").select(
        "time", "occurrences", "distinct_tags",
        F.coalesce("tracked", F.lit(0)).cast("long").alias("tracked"),
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
    )


def tag_risers_hourly(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per hour, the ``k`` tags whose count rose most over the previous hour.

    The previous hour is an equi-join on ``(hour - 1h, tag)``, not a window
    over each tag's whole history, so a hot tag never lands in one task.
    """
    counts = exact_counts(feeds.tag_occurrences(spark, folder, HOUR_MS)).withColumnRenamed("time", "hour")
    prev = counts.select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "tag", F.col("occurrences").alias("previous")
    )
    rises = counts.join(prev, ["hour", "tag"], "left").select(
        "hour", "tag", "occurrences", F.coalesce("previous", F.lit(0)).alias("previous"),
    ).withColumn("rise", F.col("occurrences") - F.col("previous")).where(F.col("rise") > 0)
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), F.desc("occurrences"), F.asc("tag"))
    return rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "hour", "rank", "tag", "occurrences", "previous", "rise"
    )


def tag_counts_replay_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket, the share of tag occurrences that come from replayed files."""
    replays = replayed_files(spark, folder, "trends").select("file_id").withColumn("_replay", F.lit(True))
    occ = feeds.tag_occurrences(spark, folder).join(replays, "file_id", "left")
    return occ.groupBy("time").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.when(F.col("_replay"), 1).otherwise(0)).cast("long").alias("replayed_occurrences"),
    ).withColumn("share", F.col("replayed_occurrences") / F.col("occurrences"))


# Expected-result SQL (DuckDB) of the exact tag reports.
_OCC = f"SELECT {feeds.bucket_sql('fired_ts')} AS time, unnest(tags) AS tag FROM tag_events"
EXACT_TAG_COUNTS_SQL = feeds.with_valid(
    f"SELECT time, tag, count(*) AS occurrences FROM ({_OCC}) GROUP BY ALL", "trends"
)
TOP_TAGS_PER_BUCKET_SQL = feeds.with_valid(
    f"""SELECT time, rank, tag, occurrences FROM (
          SELECT time, tag, occurrences, row_number() OVER (PARTITION BY time ORDER BY occurrences DESC, tag) AS rank
          FROM (SELECT time, tag, count(*) AS occurrences FROM ({_OCC}) GROUP BY ALL)) WHERE rank <= 10""",
    "trends",
)
TOP_TAGS_OVERALL_SQL = feeds.with_valid(
    f"""SELECT rank, tag, occurrences, occurrences / sum(occurrences) OVER () AS share FROM (
          SELECT tag, occurrences, row_number() OVER (ORDER BY occurrences DESC, tag) AS rank
          FROM (SELECT tag, count(*) AS occurrences FROM ({_OCC}) GROUP BY ALL)) QUALIFY rank <= 20""",
    "trends",
)
HOURLY_TAG_RISES_SQL = feeds.with_valid(
    f"""WITH c AS (SELECT {feeds.bucket_sql('fired_ts', HOUR_MS)} AS hour, unnest(tags) AS tag FROM tag_events),
         n AS (SELECT hour, tag, count(*) AS occurrences FROM c GROUP BY ALL),
         r AS (SELECT a.hour, a.tag, a.occurrences, coalesce(b.occurrences, 0) AS previous,
                      a.occurrences - coalesce(b.occurrences, 0) AS rise
               FROM n a LEFT JOIN n b ON b.hour = a.hour - INTERVAL 1 HOUR AND b.tag = a.tag)
       SELECT hour, rank, tag, occurrences, previous, rise FROM (
         SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, occurrences DESC, tag) AS rank
         FROM r WHERE rise > 0) WHERE rank <= 5""",
    "trends",
)
RELATED_TAGS_SQL = feeds.with_valid(
    """WITH t AS (SELECT file_id, line_no, unnest(list_distinct(tags)) AS tag FROM tag_events),
            n AS (SELECT tag, count(*) AS events FROM t GROUP BY tag),
            p AS (SELECT a.tag, b.tag AS related_tag, count(*) AS together
                  FROM t a JOIN t b USING (file_id, line_no) WHERE a.tag <> b.tag GROUP BY ALL),
            s AS (SELECT p.tag, p.related_tag, n.events, together, together / (n.events + m.events - together) AS similarity
                  FROM p JOIN n USING (tag) JOIN n m ON m.tag = p.related_tag)
       SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, together DESC, related_tag) AS rank,
              related_tag, events, together, similarity FROM s QUALIFY rank <= 10""",
    "trends",
)
