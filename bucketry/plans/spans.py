"""Reports for periods of any length that read few stored summaries.

The summaries of neighbouring buckets are merged into ones for spans of two,
four, eight buckets and so on. Any period is made up of at most two spans of
each length, so a year costs hardly more than an hour. Spans that hold nothing
aren't stored: all of them together are about as many as the buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, FIVE_MINUTES_MS, bucket_start
from bucketry.operators import distinct, heavy_hitters
from bucketry.plans import revenue_jobs, trends, unique_users
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.periods import values_of_periods
from bucketry.session import run_folder

#: So many lengths of spans are merged from the same rows, each twice the one before.
LENGTHS_AT_ONCE = 6

Merge = Callable[[DataFrame, list[str]], DataFrame]


def merge_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"))


@dataclass
class SpanTable:
    """Merged summaries of spans: ``level`` is the exponent of their length in buckets, ``span`` their place."""

    rows: DataFrame
    width_ms: int
    levels: int

    @classmethod
    def build(cls, buckets: DataFrame, merge: Merge, path: str, width_ms: int = FIVE_MINUTES_MS) -> SpanTable:
        """Write the spans of stored ``buckets`` (time and summary columns) to ``path``.

        ``merge(rows, keys)`` makes one summary of all rows with the same keys.
        """
        spark = buckets.sparkSession
        columns = [c for c in buckets.columns if c != "time"]
        finest = buckets.select(F.lit(0).alias("level"), F.expr(f"unix_millis(time) div {width_ms}").alias("span"), *columns)
        schema = finest.schema
        finest.write.partitionBy("level").parquet(path)
        read = lambda: spark.read.schema(schema).parquet(path)
        first, last = read().agg(F.min("span"), F.max("span")).first()
        levels = 1 if first is None else (last - first + 1).bit_length()
        for done in range(0, levels - 1, LENGTHS_AT_ONCE):
            longer = min(LENGTHS_AT_ONCE, levels - 1 - done)
            steps = read().where(F.col("level") == done).select(F.explode(F.sequence(F.lit(1), F.lit(longer))).alias("step"), "span", *columns)
            spans = steps.select((F.col("step") + done).alias("level"), F.call_function("shiftright", "span", "step").alias("span"), *columns)
            merge(spans, ["level", "span"]).select(*schema.names).write.mode("append").partitionBy("level").parquet(path)
        return cls(read(), width_ms, levels)

    def of_periods(self, periods: DataFrame) -> DataFrame:
        """The spans that make up each of ``periods`` (period, start, end), with its ``period``.

        ``start`` and ``end`` (excluded) are starts of buckets. At a length of
        2**l buckets, a span is taken at either end where the next length
        doesn't fit.
        """
        at = lambda c: F.expr(f"unix_millis({c}) div {self.width_ms}")
        first = F.expr("-shiftright(-first, level)")  # rounded up
        end = F.expr("shiftright(end, level)")
        edges = (
            periods.select("period", at("start").alias("first"), at("end").alias("end"))
            .select("period", "first", "end", F.explode(F.sequence(F.lit(0), F.lit(self.levels - 1))).alias("level"))
            .select("period", "level", first.alias("first"), end.alias("end")).where("first < end")
        )
        taken = F.array_compact(F.array(
            F.when(F.col("first") % 2 != 0, F.col("first")), F.when(F.col("end") % 2 != 0, F.col("end") - 1)))
        spans = edges.select("period", "level", F.explode(taken).alias("span"))
        return self.rows.join(spans, ["level", "span"]).drop("level", "span")


@dataclass
class SpanReports:
    """Spans of the three jobs' stored state."""

    users: SpanTable
    tags: SpanTable
    revenue: SpanTable

    @classmethod
    def build(cls, users: IncrementalRun, tags: IncrementalRun, revenue: IncrementalRun, path: str) -> SpanReports:
        return cls(
            SpanTable.build(users.current()["summary"], distinct.merge, f"{path}/users"),
            SpanTable.build(tags.current()["summary"], heavy_hitters.merge, f"{path}/tags"),
            SpanTable.build(revenue.current()["totals"], merge_totals, f"{path}/revenue"))

    def report(self, periods: DataFrame, k: int = 10) -> DataFrame:
        """``periods`` (period, start, end, ...) with users, revenue, tag volume and the ``k`` leading tags of each.

        ``start`` is included, ``end`` isn't; both are starts of buckets.
        """
        return values_of_periods(periods, *[t.of_periods(periods) for t in (self.users, self.tags, self.revenue)], k)


def days_with_events(*runs: IncrementalRun) -> DataFrame:
    """The UTC days of all stored buckets: ``day``."""
    times = [next(iter(run.current().values())).select(bucket_start("time", DAY_MS).alias("day")) for run in runs]
    every = times[0]
    for more in times[1:]:
        every = every.union(more)
    return every.distinct()


def between_days(days: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """The period from every one of ``days`` to itself and each later one: ``period, start, end``.

    Buckets and days round toward 1970. So days before it end with the bucket
    that they are named for, and 1970-01-01 also has the buckets of the day before.
    """
    first, last = F.unix_millis("first_day"), F.unix_millis("last_day")
    start = F.when(first > 0, first).otherwise(first - DAY_MS + width_ms)
    end = F.when(last >= 0, last + DAY_MS).otherwise(last + width_ms)
    pairs = days.select(F.col("day").alias("first_day")).join(days.select(F.col("day").alias("last_day")), F.col("first_day") <= F.col("last_day"))
    return pairs.select(
        F.struct("first_day", "last_day").alias("period"), F.timestamp_millis(start).alias("start"), F.timestamp_millis(end).alias("end"))


def any_period_report(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Users, revenue and leading tags between any two days with events, after storing the state of all landed files.

    ``periods`` (period, start, end) asks for others instead.
    """
    jobs = unique_users.backfill(spark, folder), trends.backfill(spark, folder), revenue_jobs.backfill(spark, folder)
    reports = SpanReports.build(*jobs, run_folder(spark, "spans"))
    if periods is not None:
        return reports.report(periods)
    between = between_days(days_with_events(*jobs))
    return reports.report(between).select("period.*", "users", "revenue", "transactions", "tag_occurrences", "top_tags")
