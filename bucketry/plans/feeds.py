"""Typed events of the landed feeds, shared by all jobs.

Each job reads the raw lines of a feed with an explicit schema, decodes them
strictly, and (where arrival order matters) attaches the landed file's
``modified_at`` and ``producer``.

The decode is CPU-bound. When a scan yields fewer partitions than the
cluster has cores (a few large row groups), the lines are spread
round-robin first; a scan of many files already has enough partitions and
is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, FIVE_MINUTES_MS, bucket_start
from bucketry.functions.json_decode import FEED_MEMBERS, bad_lines, decode_lines
from bucketry.session import ensure_utc
from bucketry.sources.tables import FEED_TABLES, read_feed_files, read_lines, with_arrival

FEEDS = list(FEED_TABLES)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a too-coarse scan over the cluster's cores before heavy per-row work."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def raw_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    ensure_utc(spark)
    return read_lines(spark, folder, feed)


def events(spark: SparkSession, folder: str, feed: str, arrival: bool = False) -> DataFrame:
    """Valid events of a feed: ``file_id, line_no, fired_ts, <members>``.

    With ``arrival``, also ``modified_at`` and ``producer`` of the file.
    """
    decoded = decode_lines(spread(spark, raw_lines(spark, folder, feed)), feed)
    return with_arrival(decoded, read_feed_files(spark, folder), feed) if arrival else decoded


def bucketed(spark: SparkSession, folder: str, feed: str, width_ms: int = FIVE_MINUTES_MS,
             arrival: bool = False) -> DataFrame:
    """Valid events with their bucket in ``time``."""
    return events(spark, folder, feed, arrival).withColumn("time", bucket_start("fired_ts", width_ms))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines of all feeds: ``feed, file_id, line_no, line, reason``."""
    parts = [
        bad_lines(spread(spark, raw_lines(spark, folder, feed)), feed).select(
            F.lit(feed).alias("feed"), "file_id", "line_no", "line", "reason"
        )
        for feed in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_events(spark: SparkSession, folder: str, arrival: bool = False) -> DataFrame:
    """Valid events of all feeds: ``feed, file_id, line_no, fired_ts`` (+ arrival columns)."""
    extra = ["modified_at", "producer"] if arrival else []
    parts = [
        events(spark, folder, feed, arrival).select(F.lit(feed).alias("feed"), "file_id", "line_no", "fired_ts", *extra)
        for feed in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_occurrences(spark: SparkSession, folder: str, width_ms: int = FIVE_MINUTES_MS,
                    arrival: bool = False) -> DataFrame:
    """One row per tag occurrence: ``file_id, line_no, position, time, tag`` (+ arrival)."""
    ev = bucketed(spark, folder, "trends", width_ms, arrival)
    extra = ["modified_at"] if arrival else []
    return ev.select("file_id", "line_no", "time", *extra, F.posexplode("tags").alias("_pos", "tag")).select(
        "file_id", "line_no", (F.col("_pos") + 1).alias("position"), "time", "tag", *extra
    )


def day_start(ts_col: str = "time"):
    """The UTC day (as a timestamp) of a bucket start."""
    return bucket_start(ts_col, DAY_MS)


__all__ = [
    "FEEDS", "FEED_MEMBERS", "spread", "raw_lines", "events", "bucketed", "quarantine",
    "all_events", "tag_occurrences", "day_start", "read_feed_files",
]


# Expected-result SQL (DuckDB, over the landed tables registered as views) of the
# valid events of each feed. json_valid rejects text after the object but
# accepts trailing commas and NaN, so those are refused separately.
_SQL_TEXT = "trim(line, chr(32) || chr(9) || chr(13) || chr(10))"
_SQL_FIRED = """
    CASE WHEN json_type(s, '$.fired_ts') = 'VARCHAR'
              AND regexp_full_match(s ->> '$.fired_ts',
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{1,9}(Z|[+-][0-9]{2}:[0-9]{2})')
              AND substr(s ->> '$.fired_ts', 12, 2)::INT < 24
              AND (right(s ->> '$.fired_ts', 1) = 'Z'
                   OR (substr(right(s ->> '$.fired_ts', 6), 2, 2)::INT <= 18
                       AND substr(right(s ->> '$.fired_ts', 6), 5, 2)::INT <= 59))
         THEN TRY_CAST(substr(s ->> '$.fired_ts', 1, 19) || '.'
                       || rpad(substr(regexp_extract(s ->> '$.fired_ts', '\\.([0-9]+)', 1), 1, 3), 3, '0')
                       AS TIMESTAMP)
              - CASE WHEN right(s ->> '$.fired_ts', 1) = 'Z' THEN INTERVAL 0 MINUTE
                     ELSE (CASE WHEN substr(right(s ->> '$.fired_ts', 6), 1, 1) = '+' THEN 1 ELSE -1 END)
                          * (substr(right(s ->> '$.fired_ts', 6), 2, 2)::INT * 60
                             + substr(right(s ->> '$.fired_ts', 6), 5, 2)::INT) * INTERVAL 1 MINUTE END
    END"""
_SQL_OBJECTS = (
    "SELECT file_id, line_no, s FROM (SELECT file_id, line_no, " + _SQL_TEXT + " AS s FROM __TABLE__) "
    "WHERE json_valid(s) AND left(s, 1) = '{' "
    "AND NOT regexp_matches(regexp_replace(s, '\"(?:[^\"\\\\]|\\\\.)*\"', '\"\"', 'g'), ',\\s*[}\\]]|NaN|Infinity')"
)


def _valid_sql(table: str, members: str, checks: str) -> str:
    objects = _SQL_OBJECTS.replace("__TABLE__", table)
    return f"""
    SELECT file_id, line_no, fired_ts, {members} FROM (
      SELECT file_id, line_no, s, {_SQL_FIRED} AS fired_ts FROM ({objects})
    ) WHERE fired_ts IS NOT NULL AND {checks}"""


VALID_ACTIVITY_SQL = _valid_sql(
    "activity_lines", "s ->> '$.user_id' AS user_id", "json_type(s, '$.user_id') = 'VARCHAR'"
)
VALID_TAG_EVENTS_SQL = _valid_sql(
    "tag_lines", "json_extract_string(s, '$.tags[*]') AS tags",
    "json_type(s, '$.tags') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_type(s, '$.tags[*]'), "
    "lambda x: x = 'VARCHAR')), true)",
)
VALID_TRANSACTIONS_SQL = _valid_sql(
    "revenue_lines", "s ->> '$.tx_id' AS tx_id, (s ->> '$.amount')::BIGINT::INT AS amount",
    "json_type(s, '$.tx_id') = 'VARCHAR' AND json_type(s, '$.amount') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(s ->> '$.amount' AS BIGINT) BETWEEN -2147483648 AND 2147483647",
)


def bucket_sql(ts: str, width_ms: int = FIVE_MINUTES_MS) -> str:
    """SQL of the bucket rule: epoch milliseconds truncated toward zero to the width."""
    return f"epoch_ms(epoch_ms({ts}) - epoch_ms({ts}) % {int(width_ms)})"


def with_valid(body: str, *feeds_used: str) -> str:
    """``WITH`` clause naming the valid events of the given feeds, then ``body``.

    Names: ``activity``, ``tag_events``, ``transactions`` (transactions carry
    ``modified_at`` of their file and ``time``, their 5-minute bucket).
    """
    parts = []
    if "unique" in feeds_used:
        parts.append(f"activity AS ({VALID_ACTIVITY_SQL})")
    if "trends" in feeds_used:
        parts.append(f"tag_events AS ({VALID_TAG_EVENTS_SQL})")
    if "revenue" in feeds_used:
        parts.append(
            f"transactions AS (SELECT v.*, f.modified_at, {bucket_sql('v.fired_ts')} AS time "
            f"FROM ({VALID_TRANSACTIONS_SQL}) v "
            "LEFT JOIN (SELECT file_id, modified_at FROM feed_files WHERE feed = 'revenue') f USING (file_id))"
        )
        parts.append(
            "kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY time, tx_id "
            "ORDER BY modified_at, file_id, fired_ts, amount, line_no) AS _rn FROM transactions) WHERE _rn = 1)"
        )
    head = "WITH " + ",\n".join(parts)
    rest = body.lstrip()
    if rest.upper().startswith("WITH "):
        return head + ",\n" + rest[5:]
    return head + "\n" + body
