"""Versioned per-bucket state tables in Parquet.

A state table is a folder of versions, ``<path>/version=<v>/day=<days since
1970>/part-*.parquet``. A version holds the rows of the buckets that one batch
of a run touched, or rewritten days as they stand between two batches. A run is
one writer: a backfill, a resumed run or a streaming query with its own
checkpoint. The names of versions sort in the order in which they apply.

* Upsert: a step writes only touched buckets; untouched ones keep their
  stored rows. A replayed batch writes its version anew, and the last complete
  attempt counts. A write that was cut short never counts.
* Lookup: a step reads the latest row of each bucket it touches among
  versions before its own. Only folders of the touched days are read, and a
  semi join keeps only the touched buckets.
* Small steps: a folder and file per day cost a small batch more than its rows.
  Streams write each version undivided, and readers take it whole. The next
  compaction divides it, so there are never many.
* Compaction: days that several versions hold rows of are rewritten, one row
  per bucket. All others keep their files, so the cost follows what changed and
  not the length of the history. A manifest, ``<path>/manifests/<v>``, then
  lists which versions count for each day. Readers take the last manifest and
  the versions after it.
* Removal: rewritten days are removed if this process wrote them. Those of
  earlier processes are no longer read; :meth:`StateTable.superseded` lists them.

Tables of kind ``append`` (the seen-id sets of exact revenue) keep the rows of
all versions that count: each row is added once, in the version that first saw
it. In tables of kind ``sum`` the rows of all versions add up, column by column,
so a batch writes differences and needs no lookup.

A table may have another ``key`` than ``time``: a whole number. Its rows are then
kept in parts of KEYS_PER_PART neighbouring keys instead of days.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import day_of

KEYS_PER_PART = 64
#: Versions of at most so many days are read by one path, because Spark starts a job to list more than 32 paths.
DAYS_PER_PATH = 32
#: What Spark calls the folder of rows without a day: those of undivided versions.
UNDIVIDED = "__HIVE_DEFAULT_PARTITION__"

#: Version folders that this process has written and may remove.
_WRITTEN: set[str] = set()


class Batch(NamedTuple):
    """One step of one writer."""

    run: int
    batch: int

    @property
    def following(self) -> Batch:
        return Batch(self.run, self.batch + 1)


class Version(NamedTuple):
    """A stored version: a batch's rows, or days rewritten after it if ``rewrite`` isn't 0."""

    run: int
    batch: int
    rewrite: int
    attempt: int

    @property
    def after(self) -> Batch:
        return Batch(self.run, self.batch)

    @property
    def name(self) -> str:
        return f"{self.run:06d}-{self.batch:018d}-{self.rewrite:06d}-{self.attempt:06d}"

    @classmethod
    def named(cls, name: str) -> Version:
        return cls(*map(int, name.split("-")))


class Manifest(NamedTuple):
    """The versions that count for each day (counted from 1970) or part, as of after a batch; all are divided."""

    version: Version | None
    days: dict[int, list[Version]]

    def covers(self, batch: Batch) -> bool:
        return self.version is not None and self.version.after >= batch


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files at or below a path; 0 if there is nothing."""
    fs, hadoop_path = _file_system(spark, path)
    return int(fs.getContentSummary(hadoop_path).getLength()) if fs.exists(hadoop_path) else 0


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _file_system(spark, pattern)
    return [str(s.getPath()) for s in fs.globStatus(hadoop_path) or []]


@dataclass
class StateTable:
    """One versioned table of per-bucket rows keyed by ``time``, or by another ``key``."""

    spark: SparkSession
    path: str
    columns: str  # the columns after the key, as DDL
    kind: str = "latest"  # "latest": one current row per key; "append": all rows count; "sum": they add up
    key: str = "time"
    ids: str | None = None  # a column that lookups match besides the key
    _known: dict[Version, list[int | None]] = field(default_factory=dict, repr=False)  # the days of complete versions, which never change

    @property
    def ddl(self) -> str:
        return f"{self.key} {'timestamp' if self.key == 'time' else 'bigint'}, {self.columns}"

    @property
    def part(self) -> str:
        """The name of the column that divides a version into folders."""
        return "day" if self.key == "time" else "part"

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The days or parts of the table that ``keys`` lie in: few, whatever the number of rows."""
        return [r[0] for r in keys.select(self.part_of_key().alias("p")).distinct().collect()]

    def part_of_key(self) -> Column:
        return F.unix_date(day_of("time")) if self.key == "time" else F.expr(f"CAST({self.key} div {KEYS_PER_PART} AS INT)")

    def folder(self, version: Version, day: int | None = None) -> str:
        return f"{self.path}/version={version.name}" + ("" if day is None else f"/{self.part}={day}")

    def _found(self, below: str = "") -> list[Version]:
        """Version folders that hold ``below``, in order."""
        names = [p.split("/version=")[1].split("/")[0] for p in _matching(self.spark, f"{self.path}/version=*{below}")]
        return sorted(map(Version.named, names))

    def _days_of(self, versions: list[Version]) -> dict[int | None, list[Version]]:
        """The days that ``versions`` hold rows of, each with its versions in order; None for undivided ones."""
        days: dict[int | None, list[Version]] = {}
        if versions:
            for path in _matching(self.spark, f"{self.path}/version={{{','.join(v.name for v in versions)}}}/{self.part}=*"):
                version, day = path.split("/version=")[1].split(f"/{self.part}=")
                days.setdefault(None if day == UNDIVIDED else int(day), []).append(Version.named(version))
        return {day: sorted(found) for day, found in days.items()}

    def manifest(self, before: Batch | None = None) -> Manifest:
        """The last manifest (as of before a batch); without one, no version counts yet."""
        names = [Version.named(p.rsplit("/", 1)[1]) for p in _matching(self.spark, f"{self.path}/manifests/*-*")]
        version = max((v for v in names if before is None or v.after < before), default=None)
        if version is None:
            return Manifest(None, {})
        fs, path = _file_system(self.spark, f"{self.path}/manifests/{version.name}")
        stream = fs.open(path)
        try:
            listed = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Manifest(version, {int(day): [Version.named(n) for n in found] for day, found in listed.items()})

    def _since(self, manifest: Manifest, before: Batch | None) -> list[Version]:
        """The batches written after a manifest (and before a batch), by their last complete attempt."""
        complete = {v[:3]: v for v in self._found("/_SUCCESS")
                    if not v.rewrite and not manifest.covers(v.after) and (before is None or v.after < before)}
        return list(complete.values())

    def live(self, before: Batch | None = None) -> list[Version]:
        """The versions that make up the table (as of before a batch), in order."""
        manifest = self.manifest(before)
        return sorted({v for found in manifest.days.values() for v in found}) + self._since(manifest, before)

    def newest(self) -> Batch | None:
        """The last batch that the table holds."""
        manifest = self.manifest()
        held = [manifest.version] if manifest.version else []
        return max((v.after for v in [*held, *self._since(manifest, None)]), default=None)

    def _days(self, before: Batch | None = None) -> dict[int | None, list[Version]]:
        """The versions that count for each day, and undivided ones under None."""
        manifest = self.manifest(before)
        days = {day: list(found) for day, found in manifest.days.items()}
        since = self._since(manifest, before)
        self._learn(since)
        for version in since:
            for day in self._known[version]:
                days.setdefault(day, []).append(version)
        return days

    def _learn(self, versions: list[Version]) -> None:
        """List the days of complete versions that aren't known yet."""
        new = [v for v in versions if v not in self._known]
        self._known.update({v: [] for v in new})
        for day, found in self._days_of(new).items():
            for version in found:
                self._known[version].append(day)

    def write(self, rows: DataFrame, run: int, batch: int, rewrite: int = 0, divided: bool = True) -> Version:
        """Write the rows of one version, by day unless not ``divided``; it takes the place of earlier attempts."""
        attempts = [v.attempt for v in self._found() if v[:3] == (run, batch, rewrite)]
        version = Version(run, batch, rewrite, max(attempts, default=-1) + 1)
        _WRITTEN.add(self.folder(version))
        part = self.part_of_key() if divided else F.lit(None).cast("int")
        rows.withColumn(self.part, part).write.partitionBy(self.part).parquet(self.folder(version))
        return version

    def replace(self, days: list[int], rows: DataFrame, after: Batch) -> None:
        """Let ``rows`` be all there is on ``days``, as of after a batch; other days keep their files.

        The writer goes on with its next batch. Whoever still reads what this
        supersedes has to start again. ``days`` have to include those of
        undivided versions, which no longer count.
        """
        counting = self._days(after.following)
        counting.pop(None, None)
        last = self.manifest().version
        earlier = [v.rewrite for v in [*self._found(), *([last] if last else [])] if v.after == after]
        rewrite = 1 + max(earlier, default=0)
        version = Version(*after, rewrite, 0)
        if days:
            version = self.write(rows, *after, rewrite)
            written = self._days_of([version])
            counting = {d: found for d, found in counting.items() if d not in days} | written
        self._publish(Manifest(version, counting))
        for folder in self.superseded():
            if folder.split(f"/{self.part}=")[0] in _WRITTEN:
                fs, path = _file_system(self.spark, folder)
                fs.delete(path, True)

    def _publish(self, manifest: Manifest) -> None:
        """Write a manifest under another name first, so that it appears whole or not at all."""
        name = f"{self.path}/manifests/{manifest.version.name}"
        fs, draft = _file_system(self.spark, f"{name}.draft")
        out = fs.create(draft, True)
        try:
            out.write(bytearray(json.dumps({day: [v.name for v in found] for day, found in manifest.days.items()}), "utf-8"))
        finally:
            out.close()
        if not fs.rename(draft, _file_system(self.spark, name)[1]):
            raise OSError(f"another writer has written {name}")

    def superseded(self) -> list[str]:
        """Folders that no longer count: versions, or days of versions that still count for others."""
        manifest = self.manifest()
        old = [v for v in self._found() if manifest.covers(v.after)]
        counting = {(day, v) for day, found in manifest.days.items() for v in found}
        used = {v for _, v in counting}
        days = [self.folder(v, day) for day, found in self._days_of([v for v in old if v in used]).items()
                for v in found if (day, v) not in counting]
        return [self.folder(v) for v in old if v not in used] + days

    def compact(self, after: Batch) -> None:
        """Rewrite the days that several versions hold rows of to one row per bucket, as of after a batch."""
        counting = self._days(after.following)
        undivided = counting.pop(None, [])
        days = {day for day, found in counting.items() if len(found) > 1}
        if undivided:
            days.update(self.parts_of(self._read([self.folder(v) for v in undivided])))
        self.replace(sorted(days), self.current(after.following, sorted(days)), after)

    def is_divided(self) -> bool:
        return None not in self._days()

    def _read(self, folders: list[str]) -> DataFrame:
        """The rows in some folders, with ``version`` and ``day`` (or ``part``); the schema is given, so versions without rows read as empty."""
        schema = f"{self.ddl}, version string, {self.part} int"
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def rows(self, before: Batch | None = None, days: list[int] | None = None) -> DataFrame:
        """Every stored row that counts, on all days or some, with its ``version`` and ``day`` (or ``part``)."""
        counting: dict[Version, list[int | None]] = {}
        for day, found in self._days(before).items():
            for version in found:
                counting.setdefault(version, []).append(day)
        folders = []
        for version, held in counting.items():
            wanted = held if days is None else [day for day in held if day is None or day in days]
            whole = len(held) <= DAYS_PER_PATH and sorted(held) == sorted(self._known.get(version, []))
            folders += [self.folder(version)] if wanted and whole else [self.folder(version, day) for day in wanted]
        rows = self._read(folders)
        if [None] in counting.values():
            rows = rows.withColumn(self.part, F.coalesce(self.part, self.part_of_key()))
        return rows if days is None else rows.where(F.col(self.part).isin(days))

    def _latest(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in (self.key, "version", self.part)]
        if self.kind == "append":
            return rows.select(self.key, *columns)
        if self.kind == "sum":
            return rows.groupBy(self.key).agg(*[F.sum(c).alias(c) for c in columns])
        latest = F.max_by(F.struct(*columns), "version")
        return rows.groupBy(self.key).agg(latest.alias("_s")).select(self.key, "_s.*")

    def current(self, before: Batch | None = None, days: list[int] | None = None) -> DataFrame:
        """The table now, or as of before a batch, without version columns."""
        return self._latest(self.rows(before, days))

    def lookup(self, touched: DataFrame, before: Batch, days: list[int]) -> DataFrame:
        """Stored rows of the ``touched`` keys (a frame with the key, and with ``ids`` if set), which lie on ``days``."""
        matched = [self.key, self.ids] if self.ids else [self.key]
        return self._latest(self.rows(before, days).join(touched.select(*matched).distinct(), matched, "left_semi"))
