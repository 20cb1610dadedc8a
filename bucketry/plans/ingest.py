"""Ingest, quarantine and export jobs.

Ingest decodes each feed's raw lines into typed events and writes them as a
table; lines that do not decode go to a quarantine table with a reason, and
the two together account for every input line. Export writes valid events
back as canonical JSON lines, which ingest reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.functions.event_time import FIVE_MINUTES_MS, bucket_start, epoch_millis, render_iso_utc
from bucketry.functions.json_decode import with_object
from bucketry.functions.event_time import parse_iso_utc
from bucketry.plans import feeds
from bucketry.session import run_folder
from bucketry.sources.tables import read_feed_files


# Largest epoch milliseconds a timestamp holds (microseconds in a signed long).
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result as a Parquet table under the run folder and read it back."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Typed events of one feed, written as a table."""
    return write_table(spark, feeds.events(spark, folder, feed), f"events_{feed}")


def ingest_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, folder, "unique")


def ingest_tag_events(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, folder, "trends")


def ingest_revenue_events(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, folder, "revenue")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that fails decoding, with its feed, location and reason, written as a table."""
    return write_table(spark, feeds.quarantine(spark, folder), "quarantine")


def line_quality_by_file(spark: SparkSession, folder: str, events: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per landed file: lines read, kept and dropped by decoding; ``events`` are the decoded ones per feed, if at hand."""
    files = read_feed_files(spark, folder)
    parts = []
    for feed in feeds.FEEDS:
        lines = feeds.raw_lines(spark, folder, feed).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
        kept = feeds.events(spark, folder, feed) if events is None else events[feed]
        valid = kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("valid_lines"))
        parts.append(lines.join(valid, "file_id", "left").withColumn("feed", F.lit(feed)))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    joined = files.join(counts, ["file_id", "feed"], "left")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    valid = F.coalesce("valid_lines", F.lit(0)).cast("long")
    return joined.select(
        "file_id", "feed", "path", "modified_at", "producer",
        lines.alias("lines"), valid.alias("valid_lines"), (lines - valid).alias("invalid_lines"),
    )


def json_string(value: Column) -> Column:
    """A JSON string literal: only ``"``, ``\\`` and control characters escaped.

    Other characters, non-ASCII included, are written as themselves. The
    rare value holding a control character takes the slow path of one
    replacement per control code (as ``\\u00XX``).
    """
    out = F.regexp_replace(value, r"\\", r"\\\\")
    out = F.regexp_replace(out, '"', '\\\\"')
    slow = out
    for code in range(0x20):
        slow = F.replace(slow, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    body = F.when(value.rlike("[\\x00-\\x1f]"), slow).otherwise(out)
    return F.concat(F.lit('"'), body, F.lit('"'))


def canonical_json(feed: str) -> Column:
    """The canonical JSON line of a decoded event of ``feed``."""
    ts = F.concat(F.lit('{"fired_ts":"'), render_iso_utc("fired_ts"), F.lit('"'))
    if feed == "unique":
        body = F.concat(F.lit(',"user_id":'), json_string(F.col("user_id")))
    elif feed == "trends":
        items = F.array_join(F.transform("tags", json_string), ",")
        body = F.concat(F.lit(',"tags":['), F.coalesce(items, F.lit("")), F.lit("]"))
    else:
        body = F.concat(
            F.lit(',"tx_id":'), json_string(F.col("tx_id")), F.lit(',"amount":'), F.col("amount").cast("string")
        )
    return F.concat(ts, body, F.lit("}"))


def export(spark: SparkSession, folder: str, feed: str, out_folder: str | None = None) -> DataFrame:
    """Write valid events as JSON-lines text files; return ``file_id, line_no, json``."""
    rows = feeds.events(spark, folder, feed).select("file_id", "line_no", canonical_json(feed).alias("json"))
    path = out_folder or run_folder(spark, f"export_{feed}")
    written = write_table(spark, rows, f"export_{feed}_rows")
    written.select("json").write.text(path)
    return written


def export_activity_json(spark: SparkSession, folder: str) -> DataFrame:
    return export(spark, folder, "unique")


def export_tag_events_json(spark: SparkSession, folder: str) -> DataFrame:
    return export(spark, folder, "trends")


def export_revenue_json(spark: SparkSession, folder: str) -> DataFrame:
    return export(spark, folder, "revenue")


def normalize_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each object line's raw ``fired_ts`` as a UTC instant: ISO text or epoch milliseconds."""
    parts = []
    for feed in feeds.FEEDS:
        lines = feeds.spread(spark, feeds.raw_lines(spark, folder, feed))
        members = with_object(lines.select("file_id", "line_no", "line")).select(
            "file_id", "line_no", F.try_variant_get("_v", "$.fired_ts", "variant").alias("_m")
        )
        # Keep lines with the member; the filter sits inside a generator so it
        # is not pushed below the parse.
        stage = members.select(
            "file_id", "line_no", F.inline(F.filter(F.array(F.struct("_m")), lambda x: x["_m"].isNotNull()))
        )
        stage = stage.select("file_id", "line_no", "_m", F.schema_of_variant("_m").alias("_k"))
        fired = (
            F.when(F.col("_k") == "STRING", parse_iso_utc(F.try_variant_get("_m", "$", "string")))
            .when(F.col("_k").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
                  & F.try_variant_get("_m", "$", "bigint").between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
                  F.timestamp_millis(F.try_variant_get("_m", "$", "bigint")))
        )
        parts.append(stage.select(F.lit(feed).alias("feed"), "file_id", "line_no", fired.alias("fired_utc")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def render_event_time(spark: SparkSession, folder: str) -> DataFrame:
    ev = feeds.events(spark, folder, "unique")
    return ev.select(
        "file_id", "line_no", render_iso_utc("fired_ts").alias("iso_utc"), epoch_millis("fired_ts").alias("epoch_ms")
    )


def assign_time_buckets(spark: SparkSession, folder: str, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    ev = feeds.all_events(spark, folder)
    return ev.select("feed", "file_id", "line_no", "fired_ts", bucket_start("fired_ts", width_ms).alias("bucket"))


def unnest_tags(spark: SparkSession, folder: str) -> DataFrame:
    occ = feeds.tag_occurrences(spark, folder)
    return occ.select("file_id", "line_no", "position", F.col("time").alias("bucket"), "tag")


# Expected-result SQL (DuckDB) of the queries whose results SQL states exactly.
ACTIVITY_EVENTS_SQL = feeds.with_valid("SELECT file_id, line_no, fired_ts, user_id FROM activity", "unique")
TAG_EVENTS_SQL = feeds.with_valid("SELECT file_id, line_no, fired_ts, tags FROM tag_events", "trends")
REVENUE_EVENTS_SQL = feeds.with_valid(
    "SELECT file_id, line_no, fired_ts, tx_id, amount FROM transactions", "revenue"
)
LINE_COUNTS_PER_FILE_SQL = feeds.with_valid(
    """SELECT f.file_id, f.feed, f.path, f.modified_at, f.producer,
              coalesce(l.n, 0) AS lines, coalesce(v.n, 0) AS valid_lines,
              coalesce(l.n, 0) - coalesce(v.n, 0) AS invalid_lines
       FROM feed_files f
       LEFT JOIN (SELECT 'unique' AS feed, file_id, count(*) AS n FROM activity_lines GROUP BY ALL
                  UNION ALL SELECT 'trends', file_id, count(*) FROM tag_lines GROUP BY ALL
                  UNION ALL SELECT 'revenue', file_id, count(*) FROM revenue_lines GROUP BY ALL) l
              USING (feed, file_id)
       LEFT JOIN (SELECT 'unique' AS feed, file_id, count(*) AS n FROM activity GROUP BY ALL
                  UNION ALL SELECT 'trends', file_id, count(*) FROM tag_events GROUP BY ALL
                  UNION ALL SELECT 'revenue', file_id, count(*) FROM transactions GROUP BY ALL) v
              USING (feed, file_id)""",
    "unique", "trends", "revenue",
)
RENDERED_EVENT_TIME_SQL = feeds.with_valid(
    """SELECT file_id, line_no, strftime(fired_ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS iso_utc,
              epoch_ms(fired_ts) AS epoch_ms FROM activity""",
    "unique",
)
BUCKETED_EVENTS_SQL = feeds.with_valid(
    f"""SELECT 'unique' AS feed, file_id, line_no, fired_ts, {feeds.bucket_sql('fired_ts')} AS bucket FROM activity
        UNION ALL SELECT 'trends', file_id, line_no, fired_ts, {feeds.bucket_sql('fired_ts')} FROM tag_events
        UNION ALL SELECT 'revenue', file_id, line_no, fired_ts, time FROM transactions""",
    "unique", "trends", "revenue",
)
TAG_OCCURRENCES_SQL = feeds.with_valid(
    f"""SELECT file_id, line_no, generate_subscripts(tags, 1) AS position,
               {feeds.bucket_sql('fired_ts')} AS bucket, unnest(tags) AS tag FROM tag_events""",
    "trends",
)
