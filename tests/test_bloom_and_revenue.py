import datetime as dt
import random

import xxhash
from pyspark.sql import functions as F

from bucketry.operators import revenue

T0 = dt.datetime(2015, 5, 1, 10, 0)

# The redelivery scenario, made up for the test: (batch, minutes after 10:00, id, amount).
DELIVERIES = [
    (0, 0.02, "a", 10), (0, 1, "a", 10), (0, 2, "b", 5),
    (1, 3, "a", 10), (1, 4, "c", -3), (1, 5, "a", 10),
    (2, 120, "d", 1), (3, 121, "f", 1), (4, 0.5, "e", 7),
]


def _tx(spark, rows=DELIVERIES):
    data = []
    for i, (batch, minute, tx, amount) in enumerate(rows):
        fired = T0 + dt.timedelta(minutes=minute)
        bucket = fired.replace(minute=fired.minute - fired.minute % 5, second=0, microsecond=0)
        data.append((bucket, tx, amount, fired, T0 + dt.timedelta(hours=10 + batch), batch, i))
    return spark.createDataFrame(
        data, "time timestamp, tx_id string, amount int, fired_ts timestamp, modified_at timestamp, file_id bigint, line_no int"
    )


def _by_time(df, col):
    return {r.time.strftime("%H:%M"): r[col] for r in df.collect()}


def _signed(v):
    return v - (1 << 64) if v >= (1 << 63) else v


def _positions(tx_id, m, k):
    h1 = _signed(xxhash.xxh64(tx_id.encode(), seed=42).intdigest()) % m
    second = xxhash.xxh64(b"bloom-second-hash", seed=_signed(xxhash.xxh64(tx_id.encode(), seed=42).intdigest()) & ((1 << 64) - 1)).intdigest()
    h2 = _signed(second) % m
    return {(h1 + i * h2) % m for i in range(k)}


def test_bloom_against_file_by_file_simulation(spark):
    rng = random.Random(3)
    rows = []
    for batch in range(8):
        for _ in range(60):
            rows.append((batch, rng.choice([0.5, 7.0]), f"id{rng.randint(0, 150)}", rng.randint(-5, 50)))
    tx = _tx(spark, rows)
    m, k = 300, 3  # small on purpose, so that false positives occur
    got = _by_time(revenue.bloom_totals(tx, m, k), "accepted_rows")
    # Plain simulation: one filter per bucket, batches in order.
    filters, accepted = {}, {}
    for batch in range(8):
        in_batch = [r for r in rows if r[0] == batch]
        for bucket in {("10:00" if r[1] < 5 else "10:05") for r in in_batch}:
            bits = filters.setdefault(bucket, set())
            mine = [r for r in in_batch if ("10:00" if r[1] < 5 else "10:05") == bucket]
            fresh = {r[2] for r in mine if not _positions(r[2], m, k) <= bits}
            accepted[bucket] = accepted.get(bucket, 0) + sum(1 for r in mine if r[2] in fresh)
            for t in fresh:
                bits |= _positions(t, m, k)
    assert got == accepted
    exact = _by_time(revenue.cross_batch_totals(tx), "accepted_rows")
    assert all(got[b] <= exact[b] for b in got)
    assert sum(exact.values()) > sum(got.values())


def test_incremental_steps_match_whole_table(spark):
    tx = _tx(spark)
    empty_totals = spark.createDataFrame([], "time timestamp, revenue bigint, transactions bigint")
    seen = spark.createDataFrame([], "time timestamp, tx_id string")
    totals = empty_totals
    for batch in range(5):
        part = tx.where(F.col("file_id") == batch)
        new_totals, new_seen = revenue.exact_step(part, totals.join(part.select("time").distinct(), "time", "left_semi"), seen)
        new_totals = spark.createDataFrame(new_totals.collect(), new_totals.schema)
        totals = totals.join(new_totals.select("time"), "time", "left_anti").unionByName(new_totals)
        seen = seen.unionByName(spark.createDataFrame(new_seen.collect(), new_seen.schema))
    assert _by_time(totals, "revenue") == {"10:00": 19, "10:05": 10, "12:00": 2}
