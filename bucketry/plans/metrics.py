"""The three jobs as bucketed metrics: unique users, trending tags, revenue.

Each metric turns a batch of decoded events into new state rows for the
buckets it touches, given their stored rows; see :mod:`bucketry.plans.metric`
for the run machinery shared by backfills, resumed runs and streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry.operators import audience, bloom, distinct, growing_bloom, heavy_hitters, quantiles, revenue
from bucketry.plans.metric import Metric, SummaryMetric


def unique_users(width_ms: int = 300_000, lg_k: int = distinct.LG_K) -> SummaryMetric:
    """Distinct users per bucket: one HLL sketch per bucket, estimates on read-out."""
    return SummaryMetric(
        feed="unique",
        width_ms=width_ms,
        ddl="sketch binary",
        build=lambda ev: distinct.build(ev, "user_id", ["time"], lg_k),
        merge=lambda rows: distinct.merge(rows, ["time"]),
        readout=lambda rows: rows.select("time", distinct.estimate("sketch").alias("users")),
    )


def user_sets(width_ms: int = 300_000, lg_k: int = audience.LG_K) -> SummaryMetric:
    """The users of each bucket as sketches that can be intersected."""
    return SummaryMetric(
        feed="unique",
        width_ms=width_ms,
        ddl="users_sketch binary",
        build=lambda ev: audience.build(ev, "user_id", ["time"], lg_k),
        merge=lambda rows: audience.merge(rows, ["time"], lg_k),
        readout=lambda rows: rows.select("time", audience.estimate().alias("users")),
    )


def delivery_delays(feed: str, width_ms: int = 300_000, k: int = quantiles.K) -> SummaryMetric:
    """Seconds from firing to landing per bucket; needs the ``modified_at`` of each event's file."""
    return SummaryMetric(
        feed=feed,
        width_ms=width_ms,
        ddl="values bigint, quantiles binary",
        value_of=lambda ev: (F.unix_micros("modified_at") - F.unix_micros("fired_ts")) / 1e6,
        build=lambda ev: quantiles.build(ev, "value", ["time"], k),
        merge=lambda rows: quantiles.merge(rows, ["time"], k),
        readout=lambda rows: rows.select("time", "values", quantiles.quantile(0.5).alias("median")),
    )


_HH_DDL = "counters array<struct<tag:string,cnt:bigint>>, offset bigint, total bigint"


@dataclass
class TrendingTags(Metric):
    """Bounded heavy-hitter summary of tags per bucket; read-out is the top ``k``."""

    one_pass = True

    capacity: int = heavy_hitters.CAPACITY
    k: int = 10

    def __post_init__(self) -> None:
        self.state = {"summary": ("latest", _HH_DDL)}

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        occ = batch.select("time", F.explode_outer("tags").alias("tag"))  # a bucket whose events have no tags keeps an empty summary
        counts = occ.groupBy("time", "tag").agg(F.count("tag").alias("cnt"))
        return {"summary": heavy_hitters.merge_counts_into(previous["summary"], counts, ["time"], self.capacity)}

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        summaries = current["summary"].where(F.col("total") > 0)
        return heavy_hitters.top_k(summaries, ["time"], self.k)


def trending_tags(width_ms: int = 300_000, capacity: int = heavy_hitters.CAPACITY, k: int = 10) -> TrendingTags:
    return TrendingTags(feed="trends", width_ms=width_ms, capacity=capacity, k=k)


@dataclass
class RevenueExact(Metric):
    """Revenue counting each ``(bucket, tx_id)`` once; stores totals and the seen ids."""

    def __post_init__(self) -> None:
        self.state = {
            "totals": ("latest", "revenue bigint, transactions bigint"),
            "seen": ("append", "tx_id string", "time", "tx_id"),
        }

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        totals, seen = revenue.exact_step(batch, previous["totals"], previous["seen"])
        return {"totals": totals, "seen": seen}

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        return current["totals"].select("time", "revenue", "transactions")


@dataclass
class RevenueCrossBatch(Metric):
    """Revenue dropping ids seen in earlier batches, keeping repeats inside a batch."""

    def __post_init__(self) -> None:
        self.state = {
            "totals": ("latest", "revenue bigint, accepted_rows bigint"),
            "seen": ("append", "tx_id string", "time", "tx_id"),
        }

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        totals, seen = revenue.cross_batch_step(batch, previous["totals"], previous["seen"])
        return {"totals": totals, "seen": seen}

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        return current["totals"].select("time", "revenue", "accepted_rows")


@dataclass
class RevenueBloom(Metric):
    """Revenue skipping ids a per-bucket Bloom filter reports as seen; filter and total share a row."""

    ids: int = bloom.DEFAULT_IDS
    fp_rate: float = bloom.DEFAULT_FP_RATE

    def __post_init__(self) -> None:
        self.bits, self.hashes = bloom.size_for(self.ids, self.fp_rate)
        self.state = {"filters": ("latest", f"revenue bigint, accepted_rows bigint, bloom {bloom.WORDS_TYPE}")}

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"filters": revenue.bloom_step(batch, previous["filters"], self.bits, self.hashes)}

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        return current["filters"].select("time", "revenue", "accepted_rows")


@dataclass
class RevenueOnceOverall(Metric):
    """Revenue counting each ``tx_id`` once in all buckets together; a growing filter holds the seen ids."""

    fp_rate: float = growing_bloom.FALSE_POSITIVES

    def __post_init__(self) -> None:
        self.state = {
            "totals": ("latest", "revenue bigint, transactions bigint"),
            "seen": ("latest", f"filters {growing_bloom.FILTERS_TYPE}", "segment"),
        }

    def events(self, decoded: DataFrame) -> DataFrame:
        return super().events(decoded).withColumn("segment", growing_bloom.segment_of(F.col("tx_id")))

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        self.fresh = revenue.first_seen_overall(batch, previous["seen"], self.fp_rate).persist()
        return {
            "totals": revenue.once_overall_totals(batch, self.fresh, previous["totals"]),
            "seen": growing_bloom.insert(self.fresh, "tx_id", previous["seen"], self.fp_rate),
        }

    def release(self) -> None:
        self.fresh.unpersist()

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        return current["totals"].select("time", "revenue", "transactions")


def revenue_once_overall(width_ms: int = 300_000, fp_rate: float = growing_bloom.FALSE_POSITIVES) -> RevenueOnceOverall:
    return RevenueOnceOverall(feed="revenue", width_ms=width_ms, fp_rate=fp_rate)


def revenue_exact(width_ms: int = 300_000) -> RevenueExact:
    return RevenueExact(feed="revenue", width_ms=width_ms)


def revenue_cross_batch(width_ms: int = 300_000) -> RevenueCrossBatch:
    return RevenueCrossBatch(feed="revenue", width_ms=width_ms)


def revenue_bloom(width_ms: int = 300_000, ids: int = bloom.DEFAULT_IDS, fp_rate: float = bloom.DEFAULT_FP_RATE) -> RevenueBloom:
    return RevenueBloom(feed="revenue", width_ms=width_ms, ids=ids, fp_rate=fp_rate)


def sums(feed: str, width_ms: int, value_of, time_of=None) -> SummaryMetric:
    """A user-defined metric: count, sum, min and max of a numeric value per bucket."""

    def build(ev: DataFrame) -> DataFrame:
        v = F.col("value").cast("long")
        return ev.groupBy("time").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(v).alias("value_sum"),
            F.min(v).alias("value_min"), F.max(v).alias("value_max"),
        )

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("time").agg(
            F.sum("rows").alias("rows"), F.sum("value_sum").alias("value_sum"),
            F.min("value_min").alias("value_min"), F.max("value_max").alias("value_max"),
        )

    return SummaryMetric(
        feed=feed, width_ms=width_ms, time_of=time_of, value_of=value_of,
        ddl="rows bigint, value_sum bigint, value_min bigint, value_max bigint",
        build=build, merge=merge, readout=lambda rows: rows,
    )
