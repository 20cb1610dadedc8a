"""The archive of landed files, on the landed tables and on files that the test makes up."""

import datetime as dt

from pyspark.sql import functions as F

from bucketry.plans import archive as archives
from bucketry.plans.archive import ARCHIVED_PER_DAY_SQL, FeedArchive, archive_landed_files
from bucketry.session import run_folder
from bucketry.sources.tables import FEED_FILES_SCHEMA, LINES_SCHEMA
from sql_check import compare, duck

DAY = dt.datetime(2015, 5, 1, 10, 0)


def test_counts_equal_the_landed_files(spark, sf001):
    got, want = compare(archive_landed_files(spark, sf001), duck(sf001), ARCHIVED_PER_DAY_SQL)
    assert got == want and sum(r[3] for r in got)


def test_any_order_of_additions_gives_the_same_archive(spark):
    texts = {1: ["x", "", " y "], 2: ["z"], 3: ["x", "", " y "], 4: [], 5: ["x", "", " y "], 6: ["", "x", " y "]}
    days = {1: 0, 2: 0, 3: 1, 4: 1, 5: 2, 6: 2}
    files = spark.createDataFrame([(i, "revenue", f"/landing/{i}", DAY + dt.timedelta(days=d), None) for i, d in days.items()], FEED_FILES_SCHEMA)
    rows = [(i, n + 1, line) for i, lines in texts.items() for n, line in enumerate(lines)]
    lines = spark.createDataFrame([*rows, (99, 1, "of a file that isn't listed")], LINES_SCHEMA)
    # The second order adds the original last, and file 2 twice.
    for order in ([[1, 2, 3, 4, 5, 6]], [[2, 5], [2, 3, 6], [1, 4]]):
        archive = FeedArchive(spark, run_folder(spark, "test_archive"), "revenue")
        for part in order:
            archive.add(files.where(F.col("file_id").isin(part)), lines)
        assert sorted(map(tuple, archive.lines().collect())) == sorted(rows)
        assert sorted(map(tuple, archive.files().collect())) == sorted(map(tuple, files.collect()))
        assert {r.file_id: r.original_file_id for r in archive.listing().collect() if r.original_file_id} == {3: 1, 5: 1}
        assert sorted(tuple(r)[2:] for r in archive.overview().collect()) == [(2, 0, 4, 4), (2, 1, 3, 0), (2, 1, 6, 3)]
        archive.check(files, lines)


def test_other_days_keep_their_files(spark):
    archive = FeedArchive(spark, run_folder(spark, "test_archive_days"), "revenue")
    stored = lambda: {r[0] for r in archive._lines.rows().where("day = 16556").select(F.input_file_name()).collect()}
    for n in range(3):
        rows = [(n, "revenue", f"/landing/{n}", DAY + dt.timedelta(days=min(n, 1)), None)]
        archive.add(spark.createDataFrame(rows, FEED_FILES_SCHEMA), spark.createDataFrame([(n, 1, str(n))], LINES_SCHEMA))
        first = stored() if n == 0 else first
    assert len(first) == 1 and stored() == first
    assert archive.lines().count() == 3


def test_landed_lines_are_fingerprinted_once(spark, sf001, monkeypatch):
    read = []
    fingerprints = archives.fingerprints
    monkeypatch.setattr(archives, "fingerprints", lambda lines: read.extend(lines.inputFiles()) or fingerprints(lines))
    archive_landed_files(spark, sf001)
    landed = [path.rsplit("/", 1)[1] for path in read if "_lines.parquet" in path]
    assert sorted(landed) == ["activity_lines.parquet", "revenue_lines.parquet", "tag_lines.parquet"]


def test_repeated_rows_and_missing_texts_are_kept(spark):
    files = spark.createDataFrame([(i, "revenue", f"/landing/{i}", DAY, None) for i in (1, 2)], FEED_FILES_SCHEMA)
    rows = [(1, 1, "\u00e9"), (1, 1, "\u00e9"), (1, 2, None)]
    archive = FeedArchive(spark, run_folder(spark, "test_archive_odd"), "revenue")
    archive.add(files, spark.createDataFrame(rows, LINES_SCHEMA))
    assert sorted(map(tuple, archive.lines().collect()), key=str) == rows
    assert {(r.file_id, r.lines, r.bytes) for r in archive.listing().collect()} == {(1, 2, 4), (2, 0, 0)}
