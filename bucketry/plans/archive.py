"""An archive of landed files: few large files per feed and day instead of many small ones.

The archive keeps the listing of each feed and the lines as they landed, valid or
not, by the UTC day of arrival. A file that repeats an earlier one of its feed as
a whole keeps its row in the listing, which names the original, and its lines
aren't stored again. Restoring gives every file its lines back.

Files can be added at any time and in any order. Only days that get new files are
written, or whose files turn out to repeat one that was added later. Each day is
replaced as a whole and lines go before the listing, so an addition that was cut
short can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import day_of
from bucketry.operators.files import fingerprints
from bucketry.plans import feeds, reports
from bucketry.plans.ingest import write_table
from bucketry.plans.state import Batch, StateTable
from bucketry.session import run_folder
from bucketry.sources.tables import file_order, read_feed_files, read_lines

CONTENT = ["fp1", "fp2", "lines"]
#: Bytes of text per archived file, about; compressed files are smaller.
BYTES_PER_FILE = 512 * 1024 * 1024
#: State tables count batches of a writer. The archive only ever replaces days.
ONLY_BATCH = Batch(0, 0)


class FeedArchive:
    """The archived files of one feed below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, feed: str):
        self.spark = spark
        self.feed = feed
        listing = "file_id bigint, path string, producer string, fp1 bigint, fp2 bigint, lines bigint, bytes bigint, original_file_id bigint"
        self._listing = StateTable(spark, f"{folder}/{feed}/listing", listing, "append")
        self._lines = StateTable(spark, f"{folder}/{feed}/lines", "file_id bigint, line_no int, line string", "append")

    def listing(self) -> DataFrame:
        """Every archived file: ``time`` (of arrival), its columns, and ``original_file_id`` if it repeats another."""
        return self._listing.current()

    def contents(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """The fingerprints of the feed's ``files``, written as a table so that several steps can use them without reading the ``lines`` again."""
        listed = files.where(F.col("feed") == self.feed).select("file_id")
        return write_table(self.spark, fingerprints(lines.join(listed, "file_id", "left_semi")), f"contents_{self.feed}")

    def add(self, files: DataFrame, lines: DataFrame, contents: DataFrame | None = None) -> None:
        """Archive the ``files`` of a landed listing that aren't in the archive yet, with their ``lines``.

        ``contents`` of these files, or of more, are computed here unless given.
        """
        held = self.listing()
        new = files.where(F.col("feed") == self.feed).join(held.select("file_id"), "file_id", "left_anti")
        contents = self.contents(new, lines) if contents is None else contents
        described = new.join(contents, "file_id", "left").select(
            F.col("modified_at").alias("time"), "file_id", "path", "producer", "fp1", "fp2",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "bytes")], F.lit(True).alias("is_new"))
        every = described.unionByName(held.withColumnRenamed("original_file_id", "known").withColumn("is_new", F.lit(False)), True)
        first = every.where("lines > 0").groupBy(*CONTENT).agg(F.min(file_order("time")).alias("first"))
        original = F.when(F.col("first.file_id") != F.col("file_id"), F.col("first.file_id"))
        every = write_table(self.spark, every.join(first, CONTENT, "left").withColumn("original_file_id", original), f"archive_{self.feed}")

        days = self._listing.parts_of(every.where("is_new OR NOT original_file_id <=> known"))
        if not days:
            return
        on_days = every.where(F.unix_date(day_of("time")).isin(days))
        stored = on_days.where("original_file_id IS NULL AND lines > 0").select("time", "file_id", "is_new", "bytes")
        size = stored.agg(F.sum("bytes")).first()[0] or 0
        kept = self._lines.current(days=days).join(stored.where("NOT is_new").select("file_id"), "file_id", "left_semi")
        added = lines.join(stored.where("is_new").select("file_id", "time"), "file_id")
        rows = kept.unionByName(added).repartitionByRange(1 + size // BYTES_PER_FILE, "time", "file_id", "line_no")
        self._lines.replace(days, rows.sortWithinPartitions("time", "file_id", "line_no"), ONLY_BATCH)
        self._listing.replace(days, on_days.drop("first", "known", "is_new").repartition(day_of("time")), ONLY_BATCH)

    def files(self) -> DataFrame:
        """The listing as it landed: ``file_id, feed, path, modified_at, producer``."""
        return self.listing().select("file_id", F.lit(self.feed).alias("feed"), "path", F.col("time").alias("modified_at"), "producer")

    def lines(self) -> DataFrame:
        """The lines of all files as they landed: ``file_id, line_no, line``."""
        sources = self.listing().where("lines > 0").select("file_id", F.coalesce("original_file_id", "file_id").alias("source"))
        stored = self._lines.current().select(F.col("file_id").alias("source"), "line_no", "line")
        return stored.join(sources, "source").select("file_id", "line_no", "line")

    def check(self, files: DataFrame, lines: DataFrame, contents: DataFrame | None = None) -> None:
        """Raise an error unless the archive gives back the ``lines`` of all ``files`` of its feed; ``contents`` as in :meth:`add`."""
        listed = files.where(F.col("feed") == self.feed).select("file_id")
        contents = self.contents(files, lines) if contents is None else contents
        landed = contents.join(listed, "file_id", "left_semi").withColumn("here", F.lit(1))
        restored = fingerprints(self.lines().join(listed, "file_id", "left_semi")).withColumn("there", F.lit(1))
        wrong = landed.join(restored, ["file_id", *CONTENT], "full").where("here IS NULL OR there IS NULL").select("file_id").first()
        if wrong:
            raise ValueError(f"file {wrong['file_id']} of feed {self.feed} differs from its archived lines")

    def overview(self) -> DataFrame:
        """Per day: ``feed, day, files, replays, lines, stored_lines``."""
        repeats = F.col("original_file_id").isNotNull()
        return self.listing().groupBy(F.lit(self.feed).alias("feed"), feeds.day_start("time").alias("day")).agg(
            F.count(F.lit(1)).alias("files"), F.count_if(repeats).alias("replays"), F.sum("lines").alias("lines"),
            F.sum(F.when(repeats, 0).otherwise(F.col("lines"))).alias("stored_lines"))


def archive_landed_files(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Bring an archive up to date with the landed files, check that it restores them, and count what each day holds.

    Without ``archive``, a new one is made below the shared work folder. Complete
    days go first and the newest day, which may still grow, after them.
    """
    archive = archive or run_folder(spark, "archive")
    files = read_feed_files(spark, folder)
    newest = files.agg(F.max(day_of("modified_at"))).first()[0]
    parts = []
    for feed in feeds.FEEDS:
        kept, lines = FeedArchive(spark, archive, feed), read_lines(spark, folder, feed)
        contents = kept.contents(files, lines)
        kept.add(files.where(day_of("modified_at") < F.lit(newest)), lines, contents)
        kept.add(files, lines, contents)
        kept.check(files, lines, contents)
        parts.append(kept.overview())
    return parts[0].union(parts[1]).union(parts[2])


# Expected-result SQL (DuckDB): files and lines per feed and day of arrival.
ARCHIVED_PER_DAY_SQL = f"""
    WITH replays AS ({reports.REDELIVERED_FILES_SQL}),
    landed AS (SELECT 'unique' AS feed, file_id FROM activity_lines UNION ALL SELECT 'trends', file_id FROM tag_lines
               UNION ALL SELECT 'revenue', file_id FROM revenue_lines),
    sizes AS (SELECT feed, file_id, count(*) AS n FROM landed GROUP BY ALL)
    SELECT f.feed, date_trunc('day', f.modified_at) AS day, count(*) AS files, count(r.file_id) AS replays,
           coalesce(sum(n), 0)::BIGINT AS lines, coalesce(sum(n) FILTER (WHERE r.file_id IS NULL), 0)::BIGINT AS stored_lines
    FROM feed_files f LEFT JOIN sizes USING (feed, file_id) LEFT JOIN replays r ON r.file_id = f.file_id GROUP BY 1, 2"""
