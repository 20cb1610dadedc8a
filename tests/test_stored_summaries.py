"""Audiences, delays and fading trends from stored state, against exact answers over all lines."""

import bisect
import datetime as dt

import pytest

from bucketry.functions.event_time import DAY_MS, FIVE_MINUTES_MS
from bucketry.plans import audience, delays, feeds, trending_now
from bucketry.plans.periods import CAMPAIGN
from sql_check import duck, rows_of

HOUR = dt.timedelta(hours=1)
VALID = {"unique": feeds.VALID_ACTIVITY_SQL, "trends": feeds.VALID_TAG_EVENTS_SQL, "revenue": feeds.VALID_TRANSACTIONS_SQL}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_campaign_audience(spark, sf001, con):
    users = con.execute(feeds.with_valid(
        f"SELECT DISTINCT {feeds.bucket_sql('fired_ts', FIVE_MINUTES_MS)}, {feeds.bucket_sql('fired_ts', DAY_MS)}, user_id FROM activity", "unique")).fetchall()
    start, end = (t.replace(tzinfo=None) for t in CAMPAIGN["campaign"])
    sets = {"before": set(), "after": set()}
    campaign = {u for t, _, u in users if start <= t < end}
    for t, day, user in users:
        sets.setdefault(f"{day:%Y-%m-%d}", set()).add(user)
        if not start <= t < end:
            sets["before" if t < start else "after"].add(user)
    found = {r.period: r for r in audience.campaign_audience(spark, sf001).collect()}
    assert found.keys() == sets.keys() and campaign
    for name, exact in sets.items():
        assert abs(found[name].period_users - len(exact)) <= 0.05 * len(exact)
        assert abs(found[name].common_users - len(exact & campaign)) <= 0.02 * len(exact | campaign)


def test_periods_without_users(spark, sf001):
    nobody = (dt.datetime(1980, 1, 1), dt.datetime(1980, 1, 2))
    found = audience.common_users(audience.backfill(spark, sf001), nobody, {"never": nobody, "ever": (None, None)}, each_day=False)
    rows = {r.period: r for r in found.collect()}
    assert rows["never"][1:] == (0.0, 0.0) and rows["ever"].period_users > 100 and rows["ever"].common_users == 0.0


def test_delay_percentiles(spark, sf001, con):
    found = {(r.feed, r.day.replace(tzinfo=None)): r for r in delays.delivery_delay_percentiles(spark, sf001).collect()}
    exact = {}
    for feed, valid in VALID.items():
        for day, delay in con.execute(f"""SELECT {feeds.bucket_sql('fired_ts', DAY_MS)}, (epoch_us(modified_at) - epoch_us(fired_ts)) / 1e6
                                          FROM ({valid}) JOIN feed_files f USING (file_id) WHERE f.feed = '{feed}'""").fetchall():
            exact.setdefault((feed, day), []).append(delay)
    assert found.keys() == exact.keys()
    for key, values in exact.items():
        values.sort()
        row = found[key]
        assert row.events == len(values) and row.p50 <= row.p95 <= row.p99
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert bisect.bisect_left(values, v - 0.001) <= (q + 0.005) * len(values)
            assert bisect.bisect_right(values, v + 0.001) >= (q - 0.005) * len(values)


def test_fading_trends(spark, sf001, con):
    counts = con.execute(feeds.with_valid(
        f"""SELECT {feeds.bucket_sql('fired_ts')}, {feeds.bucket_sql('fired_ts', 3_600_000)}, tag, count(*)
            FROM (SELECT fired_ts, unnest(tags) AS tag FROM tag_events) GROUP BY ALL""", "trends")).fetchall()
    found = {}
    for as_of, rank, tag, score, error in rows_of(trending_now.trending_now(spark, sf001).collect()):
        found.setdefault(as_of, {})[tag] = (score, error, rank)
    moments = sorted({hour + HOUR for _, hour, _, _ in counts})
    assert set(found) == set(moments)
    for as_of in moments[::7] + moments[-3:]:
        exact = {}
        for time, _, tag, n in counts:
            if time < as_of:
                exact[tag] = exact.get(tag, 0) + n * 0.5 ** min(1000, (as_of - time) / HOUR)
        top, near = found[as_of], 2e-6
        assert sorted(r for _, _, r in top.values()) == list(range(1, len(top) + 1)) and len(top) <= 10
        for tag, (score, error, _) in top.items():
            assert score - error - near <= exact[tag] * (1 + 1e-6) + near and exact[tag] <= score * (1 + 1e-6) + near
            assert error <= sum(exact.values()) / 400 + near
        least = min(s for s, _, _ in top.values()) if len(top) == 10 else 0.001
        assert all(n <= least + near for tag, n in exact.items() if tag not in top)
