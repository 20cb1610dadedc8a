"""Streams over a listing of landed files, on files that the tests make up."""

import datetime as dt
import json
import threading

from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import revenue_once_overall
from bucketry.session import run_folder, session_for_small_steps, side_by_side
from bucketry.sources.tables import FEED_FILES_SCHEMA

T0 = dt.datetime(2015, 5, 1, 10, 0)


def _land(spark, root, files):
    """``files``: (file_id, minutes after 10:00, transactions as (id, amount)), listed together."""
    for file_id, _, transactions in files:
        lines = [json.dumps({"fired_ts": "2015-05-01T10:00:00.0Z", "tx_id": t, "amount": a}) for t, a in transactions]
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{root}/landing/{file_id}")
    rows = [(i, "revenue", f"{root}/landing/{i}", T0 + dt.timedelta(minutes=m), None) for i, m, _ in files]
    spark.createDataFrame(rows, FEED_FILES_SCHEMA).repartition(2).write.mode("append").parquet(f"{root}/listing")


def test_ids_count_once_overall_in_one_task(spark):
    run = IncrementalRun(spark, revenue_once_overall(), run_folder(spark, "test_one_task"), one_task=True)
    step, partitions = run.metric.step, []

    def counted(batch, previous):
        partitions.extend(rows.rdd.getNumPartitions() for rows in [batch, *previous.values()])
        return step(batch, previous)

    run.metric.step = counted
    for n, rows in enumerate([[("a", 0, 1), ("b", 6, 2)], [("a", 6, 50), ("c", 6, 4)]]):  # a comes again in the next bucket
        data = [(n, T0 + dt.timedelta(days=n), T0 + dt.timedelta(minutes=m), i, a) for i, m, a in rows]
        events = spark.createDataFrame(data, "file_id bigint, modified_at timestamp, fired_ts timestamp, tx_id string, amount int")
        run.apply(run.metric.events(events.repartition(3)), 0, n)
    assert partitions == [1] * 6
    assert sorted(map(tuple, run.report().collect())) == [(T0, 1, 1), (T0 + dt.timedelta(minutes=5), 6, 2)]


def test_small_steps_leave_the_session_alone(spark):
    before = spark.conf.getAll
    small = session_for_small_steps(spark)
    assert spark.conf.getAll == before
    assert small.conf.get("spark.sql.session.timeZone") == "UTC" and small.conf.get("spark.sql.shuffle.partitions") == "1"


def test_jobs_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=20)

    def job(n):
        both.wait()
        return spark.range(n).count()

    assert side_by_side(lambda: job(3), lambda: job(4)) == [3, 4]
