"""Periods put together from spans, against exact answers over all lines and over made-up buckets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS
from bucketry.plans import feeds, spans
from bucketry.session import run_folder
from sql_check import duck, rows_of

EPOCH = dt.datetime(1970, 1, 1)
FIVE = dt.timedelta(minutes=5)


def test_periods_read_few_spans(spark):
    draw = random.Random(4)
    places = sorted({draw.randint(-3000, 3000) for _ in range(1500)} | {-900_000, 400_000})
    buckets = spark.createDataFrame([(EPOCH + FIVE * i, i, 1) for i in places], "time timestamp, revenue long, transactions long")
    table = spans.SpanTable.build(buckets, spans.merge_totals, run_folder(spark, "test_spans"))
    periods = [(-10**6, 10**6), (-900_000, -899_999), (0, 0), (5, 5), (-3, 4), (400_001, 500_000)]
    periods += [tuple(sorted((draw.randint(-3500, 3500), draw.randint(-3500, 3500)))) for _ in range(60)]
    asked = spark.createDataFrame([(n, EPOCH + FIVE * a, EPOCH + FIVE * b) for n, (a, b) in enumerate(periods)], "period int, start timestamp, end timestamp")
    found = {r.period: r for r in table.of_periods(asked).groupBy("period").agg(
        F.sum("revenue").alias("sum"), F.sum("transactions").alias("buckets"), F.count("*").alias("read")).collect()}
    for n, (a, b) in enumerate(periods):
        inside = [i for i in places if a <= i < b]
        assert (n in found) == bool(inside)
        if inside:
            assert (found[n]["sum"], found[n].buckets) == (sum(inside), len(inside))
            assert found[n].read <= 2 * (b - a).bit_length()
    assert table.rows.count() < 4 * len(places) + 2 * table.levels


def test_any_two_days(spark, sf001):
    con = duck(sf001)
    found = {(a, b): r for a, b, *r in rows_of(spans.any_period_report(spark, sf001).collect())}
    day = lambda c: feeds.bucket_sql(c, DAY_MS)
    users = con.execute(feeds.with_valid(f"SELECT DISTINCT {day('fired_ts')}, user_id FROM activity", "unique")).fetchall()
    tags = con.execute(feeds.with_valid(f"SELECT {day('fired_ts')}, tag, count(tag) FROM (SELECT fired_ts, unnest(CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END) AS tag FROM tag_events) GROUP BY ALL", "trends")).fetchall()
    money = con.execute(feeds.with_valid(f"SELECT {day('time')}, sum(amount)::BIGINT, count(*) FROM kept GROUP BY 1", "revenue")).fetchall()
    days = sorted({r[0] for part in (users, tags, money) for r in part})
    assert found.keys() == {(a, b) for a in days for b in days if a <= b}
    for (a, b), (estimate, revenue, transactions, occurrences, top) in found.items():
        exact = len({u for d, u in users if a <= d <= b})
        assert abs(estimate - exact) <= 0.06 * exact
        assert (revenue, transactions) == tuple(sum(r[i] for r in money if a <= r[0] <= b) for i in (1, 2))
        counts = {}
        for d, tag, n in tags:
            if a <= d <= b and n:
                counts[tag] = counts.get(tag, 0) + n
        assert occurrences == sum(counts.values()) and len(top) == min(10, len(counts))
        assert all(count - error <= counts[tag] <= count and error <= occurrences / 400 for tag, count, error in top)
        assert max((n for t, n in counts.items() if t not in {x[0] for x in top}), default=0) <= min([x[1] for x in top], default=0)
