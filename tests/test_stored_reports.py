"""Reports from stored state, held against exact answers over the landed lines."""

import datetime as dt
import json
from collections import Counter

import pytest

from bucketry.functions.event_time import DAY_MS, FIVE_MINUTES_MS, HOUR_MS, WEEK_MS
from bucketry.plans import feeds, periods, revenue_jobs, trends, unique_users
from bucketry.session import run_folder
from bucketry.sources.tables import  LINES_SCHEMA
from sql_check import compare, duck, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _exact_users(con, width_ms):
    sql = f"SELECT {feeds.bucket_sql('fired_ts', width_ms)} AS t, count(DISTINCT user_id) FROM activity GROUP BY 1"
    return dict(rows_of(con.execute(feeds.with_valid(sql, "unique")).fetchall()))


def _within(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in want.items())


def test_user_periods_from_stored_sketches(spark, sf001, con):
    run = unique_users.backfill(spark, sf001)
    for width in (HOUR_MS, DAY_MS, WEEK_MS):
        _within(dict(rows_of(unique_users.roll_up(run, width, "t").collect())), _exact_users(con, width))


def test_users_of_resumed_runs_and_the_whole_span(spark, sf001, con):
    _within(dict(rows_of(unique_users.unique_users_incremental_merge(spark, sf001).collect())), _exact_users(con, FIVE_MINUTES_MS))
    every = con.execute(feeds.with_valid("SELECT count(DISTINCT user_id) FROM activity", "unique")).fetchone()[0]
    assert unique_users.unique_users_whole_span(spark, sf001).first().users == pytest.approx(every, rel=0.05)
    assert max(r.rel_error for r in unique_users.unique_users_accuracy_audit(spark, sf001).collect()) <= 0.05


def _check_bounds(rows, exact):
    """``rows``: period, rank, tag, count, error; ``exact``: the count of each (period, tag)."""
    listed = {}
    for period, rank, tag, count, error in rows:
        assert count - error <= exact.get((period, tag), 0) <= count
        listed.setdefault(period, {})[tag] = count
    assert listed.keys() == {p for p, _ in exact}
    for (period, tag), n in exact.items():
        assert tag in listed[period] or (len(listed[period]) == 10 and n <= min(listed[period].values()))


def _exact_tags(con, width_ms, where="true"):
    sql = f"""SELECT {feeds.bucket_sql('fired_ts', width_ms)} AS t, tag, count(*) FROM
              (SELECT fired_ts, unnest(tags) AS tag FROM tag_events WHERE {where}) GROUP BY ALL"""
    return {(t, tag): n for t, tag, n in rows_of(con.execute(feeds.with_valid(sql, "trends")).fetchall())}


def test_tag_periods_from_stored_summaries(spark, sf001, con):
    run = trends.backfill(spark, sf001)
    for width in (HOUR_MS, DAY_MS):
        _check_bounds(rows_of(trends.roll_up(run, width, "t").collect()), _exact_tags(con, width))


def test_trends_without_replayed_files(spark, sf001, con):
    replays = ", ".join(str(r.file_id) for r in trends.replayed_files(spark, sf001, "trends").collect())
    assert replays
    found = rows_of(trends.tag_replay_free_trends(spark, sf001).collect())
    _check_bounds(found, _exact_tags(con, FIVE_MINUTES_MS, f"file_id NOT IN ({replays})"))


def test_related_tags_decode_the_lines_once(spark, sf001):
    related = trends.related_tags(spark, sf001)
    related.collect()
    final = related._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Generate inline(filter(array(struct(fired_ts") == 1


def test_related_tags_of_odd_events(spark):
    # Made-up tag events: repeated tags and lines, one tag alone, none, a missing tag and a line without text.
    tags = ['"b", "a", "b"', '"a", "b"', '"a", "A"', '"alone"', "", '"a", null']
    lines = [f'{{"fired_ts": "2015-05-01T10:00:00.0Z", "tags": [{t}]}}' for t in tags] + [None]
    folder = run_folder(spark, "test_related_tags")
    rows = [(1, n, line) for n, line in enumerate(lines)] + [(2, 0, lines[0])]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{folder}/tag_lines.parquet")
    assert sorted(map(tuple, trends.related_tags(spark, folder).collect())) == [
        ("A", 1, "a", 1, 1, 1 / 4), ("a", 1, "b", 4, 3, 3 / 4), ("a", 2, "A", 4, 1, 1 / 4), ("b", 1, "a", 3, 3, 3 / 4)]


def test_related_tags(spark, sf001, con):
    got, want = compare(trends.related_tags(spark, sf001), con, trends.RELATED_TAGS_SQL)
    assert got == want and got


def test_bloom_revenue_with_filters_of_each_buckets_size(spark, sf001, con):
    exact = {r[0]: r for r in rows_of(con.execute(revenue_jobs.CROSS_BATCH_REVENUE_PER_BUCKET_SQL).fetchall())}
    ids = {r[0]: r[1] for r in rows_of(con.execute(revenue_jobs.BLOOM_FILL_PER_BUCKET_SQL).fetchall())}
    found = revenue_jobs.revenue_bloom_sized_per_bucket(spark, sf001)
    assert found.columns == ["time", "ids", "filter_bits", "revenue", "accepted_rows"]
    rows = rows_of(found.collect())
    assert {r[0]: r[1] for r in rows} == ids
    assert all(0 <= exact[t][2] - accepted <= max(3, 0.03 * exact[t][2]) for t, _, _, _, accepted in rows)


def test_campaign_against_the_week_before(spark, sf001, con):
    found = {r.period: r for r in periods.campaign_comparison(spark, sf001).collect()}
    assert found.keys() == {"campaign", "baseline"}
    for name, (start, end) in periods.CAMPAIGN.items():
        span = f"BETWEEN '{start:%Y-%m-%d %H:%M}' AND '{end:%Y-%m-%d %H:%M}'::TIMESTAMP - INTERVAL 1 MILLISECOND"
        users = con.execute(feeds.with_valid(f"SELECT count(DISTINCT user_id) FROM activity WHERE fired_ts {span}", "unique")).fetchone()[0]
        money = con.execute(feeds.with_valid(f"SELECT sum(amount)::BIGINT, count(*) FROM kept WHERE fired_ts {span}", "revenue")).fetchone()
        tags = con.execute(feeds.with_valid(f"SELECT coalesce(sum(len(tags)), 0)::BIGINT FROM tag_events WHERE fired_ts {span}", "trends")).fetchone()[0]
        r = found[name]
        assert r.users == pytest.approx(users, rel=0.05) and (r.revenue, r.transactions, r.tag_occurrences) == (money[0] or 0, money[1], tags)
        counts = con.execute(feeds.with_valid(
            f"SELECT tag, count(*) FROM (SELECT unnest(tags) AS tag FROM tag_events WHERE fired_ts {span}) GROUP BY tag", "trends")).fetchall()
        listed = [(name, i, *t) for i, t in enumerate(r.top_tags, 1)]
        _check_bounds(listed, {(name, tag): n for tag, n in counts})
        assert len(listed) <= 10 and listed == sorted(listed, key=lambda t: (-t[3], t[2]))
