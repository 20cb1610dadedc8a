"""Bucketed approximate analytics on raw JSON event feeds, built on Spark.

Three feeds of JSON lines (user activity, tagged events, transactions) are
decoded with explicit schemas, assigned to event-time buckets, and folded into
small mergeable summaries per bucket:

* distinct users with a HyperLogLog sketch (``operators.distinct``),
* trending tags with a bounded heavy-hitter summary (``operators.heavy_hitters``),
* revenue with redelivered transactions removed, exactly or with a Bloom
  filter (``operators.revenue``, ``operators.bloom``).

Summaries live in versioned Parquet state tables (``plans.state``) so that a
batch backfill, an incremental run and a Structured Streaming job
(``streaming.jobs``) all share the same merge code, late events update old
buckets, and roll-ups to hours, days or weeks never reread raw lines.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
