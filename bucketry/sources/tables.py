"""Landed feed tables, read with explicit schemas.

A collector lands each feed as files of JSON lines. The landing is described
by two kinds of tables:

* ``feed_files``: one row per landed file (``file_id``, ``feed``, ``path``,
  ``modified_at``, ``producer``). ``modified_at`` is the arrival order;
  ties are broken by ``file_id``.
* one line table per feed (``activity_lines``, ``tag_lines``,
  ``revenue_lines``): ``file_id``, ``line_no``, ``line``.

Nothing is inferred: every read names its schema, so a changed file cannot
silently change column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Feed name -> its line table, as the collector names them.
FEED_TABLES = {
    "unique": "activity_lines",
    "trends": "tag_lines",
    "revenue": "revenue_lines",
}

LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

FEED_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("feed", StringType()),
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("producer", StringType()),
    ]
)


def read_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The raw lines of one feed (``unique``, ``trends`` or ``revenue``)."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/{FEED_TABLES[feed]}.parquet")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-file listing of all feeds."""
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(f"{folder}/feed_files.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other table of the folder, by name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def file_order(modified_at: Column | str = "modified_at", file_id: Column | str = "file_id") -> Column:
    """A comparable arrival key: ``modified_at``, then ``file_id``.

    Comparing structs avoids a global window: the earliest file of any group
    is simply ``min(file_order)``, which aggregates partially on each task.
    """
    return F.struct(F.col(modified_at) if isinstance(modified_at, str) else modified_at,
                    F.col(file_id) if isinstance(file_id, str) else file_id)


def with_arrival(lines: DataFrame, files: DataFrame, feed: str) -> DataFrame:
    """Attach ``modified_at`` and ``producer`` of the landed file to each line.

    The file listing has one row per file, far smaller than the lines; the
    join is left to the optimizer, which broadcasts it when its measured size
    allows and shuffles otherwise.
    """
    meta = files.where(F.col("feed") == feed).select("file_id", "modified_at", "producer")
    return lines.join(meta, "file_id", "left")
