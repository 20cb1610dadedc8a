"""Bucketed metrics: pluggable build, merge, upsert and read-out.

A metric names a feed, how events become ``time`` buckets and values, and a
mergeable summary. The same :class:`IncrementalRun` then serves a one-shot
backfill (all files as one batch), a resumed run (later files merged into
stored state) and every micro-batch of a stream:

1. decode the batch's lines and bucket the events,
2. look up the stored rows of the touched buckets only,
3. fold the batch into them (``Metric.step``),
4. write the new rows as one version of each state table.

A user plugs in a new metric by subclassing :class:`Metric` or by building a
:class:`SummaryMetric` from a time extractor, a value extractor, a bucket
width and a pair of summary functions (build from events, merge stored rows).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import FIVE_MINUTES_MS, bucket_start
from bucketry.functions.json_decode import decode_lines
from bucketry.plans.state import Batch, StateTable
from bucketry.session import side_by_side


@dataclass
class Metric:
    """Base of all bucketed metrics.

    ``state`` maps each state table name to ``(kind, ddl)``, where ``kind`` is
    ``latest``, ``append`` or ``sum`` (see :mod:`bucketry.plans.state`) and ``ddl``
    the table's columns after ``time``. A third entry names another key than
    ``time``, which ``events`` has to provide. A fourth names a column of ids that
    events have too; a step then gets the stored rows of its own ids only. ``one_pass`` says that ``step``
    reads its batch once when nothing is stored yet.
    """

    one_pass = False

    feed: str
    width_ms: int = FIVE_MINUTES_MS
    state: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def decoded(self, lines: DataFrame) -> DataFrame:
        """Valid events of a stream's lines (file_id, line_no, line, modified_at)."""
        return decode_lines(lines, self.feed, keep=["modified_at"])

    def events(self, decoded: DataFrame) -> DataFrame:
        """Valid decoded events with their bucket in ``time``."""
        return decoded.withColumn("time", bucket_start("fired_ts", self.width_ms))

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        raise NotImplementedError

    def release(self) -> None:
        """Called after the rows of a step are written, for metrics that persist what these share."""

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        raise NotImplementedError


@dataclass
class SummaryMetric(Metric):
    """A metric whose state is one summary row per bucket.

    ``build(events)`` returns ``time`` plus the summary columns for a batch;
    ``merge(rows)`` combines several summary rows per ``time`` into one;
    ``readout(rows)`` turns stored rows into the report.
    """

    one_pass = True

    time_of: Callable[[DataFrame], Column] | None = None
    value_of: Callable[[DataFrame], Column] | None = None
    build: Callable[[DataFrame], DataFrame] | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    readout: Callable[[DataFrame], DataFrame] | None = None
    ddl: str = ""

    def __post_init__(self) -> None:
        if not self.state:
            self.state = {"summary": ("latest", self.ddl)}

    def events(self, decoded: DataFrame) -> DataFrame:
        ts = self.time_of(decoded) if self.time_of else F.col("fired_ts")
        out = decoded.withColumn("time", bucket_start(ts, self.width_ms))
        if self.value_of is not None:
            out = out.withColumn("value", self.value_of(out))
        return out

    def step(self, batch: DataFrame, previous: dict[str, DataFrame]) -> dict[str, DataFrame]:
        fresh = self.build(batch)
        return {"summary": self.merge(previous["summary"].unionByName(fresh))}

    def report(self, current: dict[str, DataFrame]) -> DataFrame:
        return self.readout(current["summary"])


class Prepared(NamedTuple):
    """A batch's persisted events and, per key of the state tables, the days or parts that they lie in."""

    events: DataFrame
    parts: dict[str, list[int]]


class IncrementalRun:
    """Applies batches of events to a metric's state tables under ``folder``.

    With ``one_task``, a step brings its batch and the stored rows it needs
    together in one task, so that no join or aggregation shuffles them again.
    That is for small batches and small state.
    """

    def __init__(self, spark: SparkSession, metric: Metric, folder: str, one_task: bool = False):
        self.spark = spark
        self.one_task = one_task
        self.metric = metric
        self.folder = folder.rstrip("/")
        self.tables = {
            name: StateTable(spark, f"{self.folder}/{name}", columns, kind, *key)
            for name, (kind, columns, *key) in metric.state.items()
        }

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.tables[name].ddl)

    def prepare(self, events: DataFrame) -> Prepared:
        """Do the part of a step that needs no stored rows, for which earlier steps needn't be finished."""
        events = events.persist()
        parts = {table.key: F.collect_set(table.part_of_key()).alias(table.key) for table in self.tables.values()}
        return Prepared(events, events.agg(*parts.values()).first().asDict())

    def apply(self, events: DataFrame | Prepared, run: int, batch: int, divided: bool = True) -> None:
        """Fold one batch of bucketed events into the state as version ``(run, batch)``.

        A batch that merges into stored rows is persisted, because the touched
        buckets, the lookup and the aggregation each read it; so is one whose
        metric reads it several times. A replayed batch that a rewrite of the
        state already holds changes nothing. Writers of many small batches, who
        compact regularly, leave the rows of a batch undivided by day (``divided``).
        """
        this = Batch(run, batch)
        try:
            if self._holds(this):
                return
            if not isinstance(events, Prepared):
                stored = any(table.live(this) for table in self.tables.values())
                if not stored and self.metric.one_pass:
                    self._write(events, {name: self._empty(name) for name in self.tables}, this, divided)
                    return
                events = self.prepare(events)
            if all(events.parts.values()):
                batch = events.events.coalesce(1) if self.one_task else events.events
                lookups = [partial(t.lookup, batch, this, events.parts[t.key]) for t in self.tables.values()]
                previous = [rows.repartition(1) if self.one_task else rows for rows in side_by_side(*lookups)]
                self._write(batch, dict(zip(self.tables, previous)), this, divided)
        finally:
            if isinstance(events, Prepared):
                events.events.unpersist()

    def _holds(self, this: Batch) -> bool:
        """Whether a rewrite of the state already holds a batch."""
        for table in self.tables.values():
            held = table.manifest()
            if held.covers(this):
                if held.version.run > this.run:
                    raise ValueError(f"run {held.version.run} has taken over the state in {self.folder} from run {this.run}")
                return True
        return False

    def _write(self, events: DataFrame, previous: dict[str, DataFrame], this: Batch, divided: bool) -> None:
        new = self.metric.step(events, previous)
        try:
            side_by_side(*[partial(self.tables[name].write, rows, *this, divided=divided) for name, rows in new.items()])
        finally:
            self.metric.release()

    def _newest(self) -> Batch | None:
        """The last batch that every table holds."""
        newest = [table.newest() for table in self.tables.values()]
        return None if None in newest else min(newest)

    def compact(self) -> None:
        """Between two batches, bring the days that changed to one row per bucket and remove what that supersedes."""
        newest = self._newest()
        if newest is not None:
            for table in self.tables.values():
                table.compact(newest)

    def correct(self, touched: DataFrame, events: DataFrame) -> None:
        """Let ``events`` alone decide the state of the ``touched`` buckets (a frame with ``time``).

        Other buckets keep their stored rows, and touched ones without events
        lose theirs. Only the days of touched buckets are written. For metrics
        whose tables are all keyed by ``time``. Not to be called while a batch
        is being applied.
        """
        newest = self._newest()
        if newest is None:
            return
        if not all(table.is_divided() for table in self.tables.values()):
            self.compact()
        touched = touched.select("time").distinct()
        days = next(iter(self.tables.values())).parts_of(touched)
        events = events.join(touched, "time", "left_semi").persist()
        try:
            fresh = self.metric.step(events, {name: self._empty(name) for name in self.tables})
            for name, table in self.tables.items():
                kept = table.current(newest.following, days).join(touched, "time", "left_anti")
                table.replace(days, kept.unionByName(fresh[name]), newest)
        finally:
            events.unpersist()

    def current(self) -> dict[str, DataFrame]:
        """The stored state now: latest row per bucket (or all rows for append tables)."""
        return {name: table.current() for name, table in self.tables.items()}

    def report(self) -> DataFrame:
        return self.metric.report(self.current())
