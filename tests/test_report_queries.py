"""Exports, quarantine and reports, held against exact answers over the landed lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bucketry.functions.json_decode import FEED_MEMBERS, decode_lines
from bucketry.plans import feeds, ingest, reports, revenue_jobs, trends, unique_users
from bucketry.session import run_folder
from sql_check import duck, rows_of

FIVE = dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def exact_tags(con):
    sql = f"SELECT {feeds.bucket_sql('fired_ts')} AS t, tag, count(*) FROM (SELECT fired_ts, unnest(tags) AS tag FROM tag_events) GROUP BY ALL"
    counts = {}
    for time, tag, n in con.execute(feeds.with_valid(sql, "trends")).fetchall():
        counts.setdefault(time, {})[tag] = n
    return counts


def test_every_line_is_kept_or_quarantined(spark, sf001):
    bad = ingest.quarantine_bad_lines(spark, sf001).persist()
    for feed in feeds.FEEDS:
        lines = feeds.raw_lines(spark, sf001, feed).persist()
        found = bad.where(F.col("feed") == feed)
        kept = feeds.events(spark, sf001, feed).select("file_id", "line_no")
        assert found.count() > 0 and found.where("reason IS NULL").count() == 0
        assert found.select("file_id", "line_no", "line").exceptAll(lines.select("file_id", "line_no", "line")).count() == 0
        both = found.select("file_id", "line_no").unionByName(kept)
        every = lines.select("file_id", "line_no")
        assert both.exceptAll(every).count() == every.exceptAll(both).count() == 0


@pytest.mark.parametrize("feed, query", [
    ("unique", ingest.export_activity_json), ("trends", ingest.export_tag_events_json), ("revenue", ingest.export_revenue_json)])
def test_exported_files_read_back_unchanged(spark, sf001, feed, query):
    members = ["fired_ts", *FEED_MEMBERS[feed]]
    events = feeds.events(spark, sf001, feed).select(*members).persist()
    out = run_folder(spark, "test_export")
    ingest.export(spark, sf001, feed, out)
    text = spark.read.text(out).select(F.lit(0).cast("long").alias("file_id"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    read = decode_lines(text, feed).select(*members)
    assert read.exceptAll(events).count() == events.exceptAll(read).count() == 0
    listed = query(spark, sf001)
    assert listed.columns == ["file_id", "line_no", "json"] and listed.select("file_id", "line_no").distinct().count() == events.count()


def test_overview_of_buckets(spark, sf001, con, exact_tags):
    users = dict(con.execute(unique_users.EXACT_USERS_PER_BUCKET_SQL).fetchall())
    money = {t: r for t, *r in con.execute(revenue_jobs.EXACT_REVENUE_PER_BUCKET_SQL).fetchall()}
    empty = con.execute(feeds.with_valid(f"SELECT DISTINCT {feeds.bucket_sql('fired_ts')} FROM tag_events", "trends")).fetchall()
    found = {r[0]: r[1:] for r in rows_of(reports.bucket_overview(spark, sf001).collect())}
    assert found.keys() == users.keys() | money.keys() | {t for t, in empty}
    for time, (estimate, revenue, transactions, occurrences, top) in found.items():
        tags = exact_tags.get(time, {})
        assert abs(estimate - users.get(time, 0)) <= 0.05 * users.get(time, 0)
        assert [revenue, transactions] == money.get(time, [0, 0]) and occurrences == sum(tags.values())
        assert top == min(tags, key=lambda t: (-tags[t], t.encode()), default=None)


def test_false_positives_of_the_filters(spark, sf001, con):
    exact = {t: (n, money) for t, money, n in con.execute(revenue_jobs.CROSS_BATCH_REVENUE_PER_BUCKET_SQL).fetchall()}
    found = {r[0]: r[1:] for r in rows_of(revenue_jobs.bloom_false_positive_audit(spark, sf001).collect())}
    assert found.keys() == exact.keys()
    for time, (rows, money, kept_rows, kept_money, lost_rows, lost_money) in found.items():
        assert (rows, money) == exact[time] and 0 <= lost_rows <= max(3, 0.03 * rows)
        assert (lost_rows, lost_money) == (rows - kept_rows, money - kept_money)


def test_users_of_a_sliding_hour(spark, sf001, con):
    windows = {}
    sql = f"SELECT DISTINCT {feeds.bucket_sql('fired_ts')}, user_id FROM activity"
    for time, user in con.execute(feeds.with_valid(sql, "unique")).fetchall():
        for step in range(1, 13):
            windows.setdefault(time + step * FIVE, set()).add(user)
    found = dict(rows_of(unique_users.unique_users_rolling_hour(spark, sf001).collect()))
    assert found.keys() == windows.keys()
    assert all(abs(found[t] - len(users)) <= 0.05 * len(users) for t, users in windows.items())


def test_audit_of_tag_summaries(spark, sf001, exact_tags):
    found = rows_of(trends.heavy_hitter_bound_audit(spark, sf001).collect())
    assert found == sorted(((t, sum(c.values()), len(c), min(400, len(c)), 0) for t, c in exact_tags.items()), key=repr)


def test_occurrences_in_replayed_files(spark, sf001, con):
    replays = [str(r.file_id) for r in trends.replayed_files(spark, sf001, "trends").collect()]
    sql = f"""SELECT {feeds.bucket_sql('fired_ts')} AS t, sum(len(tags))::BIGINT AS n,
                     coalesce(sum(len(tags)) FILTER (file_id IN ({', '.join(replays)})), 0)::BIGINT AS replayed
              FROM tag_events GROUP BY t HAVING n > 0"""
    exact = con.execute(feeds.with_valid(sql, "trends")).fetchall()
    found = rows_of(trends.tag_counts_replay_excess(spark, sf001).collect())
    assert found == rows_of([(t, n, replayed, replayed / n) for t, n, replayed in exact]) and any(r for _, _, r, _ in found)


def test_trends_of_resumed_runs(spark, sf001, exact_tags):
    found = {}
    for time, _, tag, count, error in rows_of(trends.trending_tags_incremental_merge(spark, sf001).collect()):
        found.setdefault(time, {})[tag] = count
        assert count - error <= exact_tags[time][tag] <= count
    assert found.keys() == exact_tags.keys()
    for time, counts in exact_tags.items():
        assert len(found[time]) == min(10, len(counts))
        assert all(n <= min(found[time].values()) for tag, n in counts.items() if tag not in found[time])
