import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from bucketry.functions.event_time import parse_iso_utc
from bucketry.plans import feeds, state
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import revenue_exact, unique_users
from bucketry.plans.state import Version
from bucketry.plans.unique_users import SPLIT_AT, split_by_arrival
from bucketry.session import run_folder

T0 = dt.datetime(2015, 5, 1, 10, 0)


def _activity(spark, rows):
    # Made-up activity events for the test: (minutes after 10:00, user).
    data = [(T0 + dt.timedelta(minutes=m), u) for m, u in rows]
    return spark.createDataFrame(data, "fired_ts timestamp, user_id string")


def _users(run):
    return {r.time.strftime("%Y-%m-%d %H:%M"): r.users for r in run.report().collect()}


def test_replayed_batch_changes_nothing(spark):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_replay"))
    b0 = metric.events(_activity(spark, [(0, "a"), (1, "b"), (6, "a")]))
    b1 = metric.events(_activity(spark, [(2, "c"), (2, ""), (-60 * 24, "late")]))
    run.apply(b0, 0, 0)
    run.apply(b1, 0, 1)
    before = _users(run)
    run.apply(b1, 0, 1)  # the same batch id again, as after a failure
    assert _users(run) == before
    assert before["2015-05-01 10:00"] == 4.0 and before["2015-05-01 10:05"] == 1.0
    assert before["2015-04-30 10:00"] == 1.0


def test_second_run_reads_only_touched_buckets(spark):
    metric = unique_users()
    folder = run_folder(spark, "test_touched")
    run = IncrementalRun(spark, metric, folder)
    run.apply(metric.events(_activity(spark, [(0, "a"), (30, "b"), (60 * 30, "c")])), 0, 0)
    run.apply(metric.events(_activity(spark, [(1, "d")])), 0, 1)
    table = run.tables["summary"]
    second = table.rows().where(F.col("version") == table.live()[-1].name).collect()
    assert table.live()[-1].after == (0, 1)
    assert [r.time for r in second] == [T0]
    assert _users(run)["2015-05-01 10:00"] == 2.0 and _users(run)["2015-05-01 10:30"] == 1.0


def test_exact_revenue_across_runs_matches_one_run(spark):
    metric = revenue_exact()
    rows = [(0, "a", 10, 0), (1, "a", 12, 0), (2, "b", 5, 1), (3, "a", 10, 1), (7, "a", 9, 2), (4, "c", -3, 2)]
    data = [
        (T0 + dt.timedelta(minutes=m), tx, amt, T0 + dt.timedelta(hours=f), f, i)
        for i, (m, tx, amt, f) in enumerate(rows)
    ]
    tx = spark.createDataFrame(
        data, "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    )
    once = IncrementalRun(spark, metric, run_folder(spark, "test_once"))
    once.apply(metric.events(tx), 0, 0)
    split = IncrementalRun(spark, metric, run_folder(spark, "test_split"))
    for f in range(3):
        split.apply(metric.events(tx.where(F.col("file_id") == f)), 0, f)
    a = sorted(map(tuple, once.report().collect()))
    b = sorted(map(tuple, split.report().collect()))
    assert a == b == [(T0, 12, 3), (T0 + dt.timedelta(minutes=5), 9, 1)]


def test_state_starts_after_a_first_write_that_was_cut_short(spark):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_cut_short"))
    # What a crashed writer leaves: the version's folder with an unfinished attempt.
    table = run.tables["summary"]
    spark.range(1).write.parquet(f"{table.folder(Version(0, 0, 0, 0))}/_temporary/0")
    run.apply(metric.events(_activity(spark, [(0, "a"), (1, "b")])), 0, 0)
    assert _users(run) == {"2015-05-01 10:00": 2.0}


def test_events_in_extreme_years_join_stored_state(spark):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_years"))
    texts = ["0000-06-01T00:00:00.0Z", "9999-12-31T23:59:59.9-08:00", "2015-05-01T10:00:00.0Z"]
    far = spark.createDataFrame([(t, "a") for t in texts], "text string, user_id string").select(
        parse_iso_utc("text").alias("fired_ts"), "user_id")
    for batch in range(3):
        run.apply(metric.events(far), 0, batch)
    stored = run.report().select(F.unix_millis("time").alias("ms"), "users").collect()
    assert len(stored) == 3 and {r.users for r in stored} == {1.0}


def test_compacting_between_batches_changes_nothing(spark):
    metric = revenue_exact()
    columns = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    batches = [[("a", 10), ("b", 5)], [("b", 5), ("c", 1)], [("a", 10), ("d", 2)]]
    results, seen = [], []
    for compacting in (False, True):
        run = IncrementalRun(spark, metric, run_folder(spark, "test_compact"))
        for b, rows in enumerate(batches):
            run.apply(metric.events(spark.createDataFrame([(T0, t, a, T0, b, i) for i, (t, a) in enumerate(rows)], columns)), 0, b)
            if compacting:
                run.compact()
        results.append(sorted(map(tuple, run.report().collect())))
        seen.append(sorted(t.count() for t in run.current().values()))
    assert results[0] == results[1] == [(T0, 18, 4)]
    assert seen[0] == seen[1] == [1, 4]


def test_compacting_bounds_the_versions_read_and_kept(spark):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_bounded"))
    table, read = run.tables["summary"], []
    for batch in range(9):
        if batch and batch % 3 == 0:
            run.compact()
        run.apply(metric.events(_activity(spark, [(0, f"user {batch}"), (10 * batch + 5, "a")])), 0, batch)
        read.append(len(table.live()))
    assert read == [1, 2, 3, 2, 3, 4, 2, 3, 4]
    assert len(table._found()) == 4  # superseded versions are gone
    assert _users(run)["2015-05-01 10:00"] == 9.0 and len(_users(run)) == 10


def test_a_batch_replayed_after_compaction_is_not_added_again(spark):
    metric = revenue_exact()
    columns = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    rows = lambda *ids: metric.events(spark.createDataFrame([(T0, t, 1, T0, 0, 0) for t in ids], columns))
    run = IncrementalRun(spark, metric, run_folder(spark, "test_replay_compacted"))
    run.apply(rows("a", "b"), 0, 0)
    run.apply(rows("b", "c"), 0, 1)
    run.compact()
    run.apply(rows("b", "c"), 0, 1)
    assert [tuple(r) for r in run.report().collect()] == [(T0, 3, 3)]
    run.apply(rows("a", "d"), 1, 0)
    run.compact()
    with pytest.raises(ValueError):
        run.apply(rows("e"), 0, 2)


def test_a_write_cut_short_between_two_tables_is_made_good(spark):
    metric = revenue_exact()
    columns = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    rows = lambda *ids: metric.events(spark.createDataFrame([(T0, t, 1, T0, 0, 0) for t in ids], columns))
    run = IncrementalRun(spark, metric, run_folder(spark, "test_between_tables"))
    run.apply(rows("a"), 0, 0)
    # The writer stopped after the totals of its second batch, and the state was compacted before the restart.
    run.tables["totals"].write(spark.createDataFrame([(T0, 3, 3)], "time timestamp, revenue bigint, transactions bigint"), 0, 1)
    run.compact()
    run.apply(rows("a", "b", "c"), 0, 1)
    assert [tuple(r) for r in run.report().collect()] == [(T0, 3, 3)]
    assert run.current()["seen"].count() == 3


def _files(table):
    """Every stored file with its time of writing, by day."""
    found = {}
    for path in glob.glob(f"{table.path.removeprefix('file:')}/version=*/day=*/*.parquet"):
        found.setdefault(int(path.split("/day=")[1].split("/")[0]), set()).add((path, os.stat(path).st_mtime_ns))
    return found


def test_compaction_rewrites_only_days_that_changed(spark):
    metric = unique_users()
    folder = run_folder(spark, "test_days")
    run = IncrementalRun(spark, metric, folder)
    day = 24 * 60
    run.apply(metric.events(_activity(spark, [(0, "a"), (day, "b"), (2 * day, "c")])), 0, 0)
    run.compact()
    first = _files(run.tables["summary"])
    run.apply(metric.events(_activity(spark, [(day + 1, "d"), (3 * day, "e")])), 0, 1)
    run.apply(metric.events(_activity(spark, [(3 * day, "f")])), 0, 2)
    before = _users(run)
    run.compact()
    second = _files(run.tables["summary"])
    days = sorted(second)
    assert [second[d] == first.get(d) for d in days] == [True, False, True, False]
    assert all(len({path.split("/version=")[1].split("/")[0] for path, _ in files}) == 1 for files in second.values())
    assert _users(run) == before and before["2015-05-02 10:00"] == 2.0
    # A later process reads the same state and goes on with it.
    later = IncrementalRun(spark, metric, folder)
    later.apply(metric.events(_activity(spark, [(0, "z")])), 1, 0)
    assert _users(later) == before | {"2015-05-01 10:00": 2.0}
    assert later.tables["summary"].superseded() == []


def test_what_another_process_wrote_is_listed_and_kept(spark, monkeypatch):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_other_process"))
    for batch in range(2):
        run.apply(metric.events(_activity(spark, [(0, f"user {batch}")])), 0, batch)
    monkeypatch.setattr(state, "_WRITTEN", set())
    run.compact()
    table = run.tables["summary"]
    assert table.superseded() == [table.folder(Version(0, b, 0, 0)) for b in range(2)]
    assert _users(run) == {"2015-05-01 10:00": 2.0} and len(table._found()) == 3


def test_a_compaction_that_was_cut_short_never_counts(spark):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_half_compacted"))
    for batch in range(2):
        run.apply(metric.events(_activity(spark, [(0, f"user {batch}")])), 0, batch)
    table, before = run.tables["summary"], _users(run)
    table.write(table.current().limit(0), 0, 1, rewrite=1)  # rewritten days without their manifest
    assert _users(run) == before
    run.compact()
    assert _users(run) == before


def test_correcting_buckets_leaves_other_days_alone(spark):
    metric = revenue_exact()
    columns = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    rows = lambda *found: metric.events(spark.createDataFrame([(T0 + dt.timedelta(days=d), t, a, T0, 0, 0) for d, t, a in found], columns))
    run = IncrementalRun(spark, metric, run_folder(spark, "test_correct"))
    run.apply(rows((0, "a", 1), (1, "b", 2), (1, "c", 3), (2, "d", 4)), 0, 0)
    before = {name: _files(table) for name, table in run.tables.items()}
    run.correct(rows((1, "", 0), (2, "", 0)), rows((0, "a", 1), (1, "c", 3)))
    assert [tuple(r) for r in run.report().orderBy("time").collect()] == [(T0, 1, 1), (T0 + dt.timedelta(days=1), 3, 1)]
    for name, table in run.tables.items():
        after = _files(table)
        first = min(after)
        assert after[first] == before[name][first] and len(after) == 2
    run.apply(rows((1, "b", 2), (1, "c", 3)), 0, 1)
    assert run.report().agg(F.sum("revenue")).first()[0] == 6


def test_many_small_versions_are_read_without_a_job_to_list_them(spark):
    metric = unique_users()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_listing"))
    day = 60 * 24
    for batch in range(3):
        run.apply(metric.events(_activity(spark, [(day * d, f"user {batch}") for d in range(14)])), 0, batch)
    spark.sparkContext.setJobGroup("listing", "reads three versions of 14 days")
    rows = run.tables["summary"].rows()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == 42
    assert set(_users(run).values()) == {3.0}


def test_buckets_without_new_transactions_keep_their_totals(spark):
    # Made-up transactions: the second batch repeats an id, and brings a new one to another bucket.
    later = T0 + dt.timedelta(minutes=5)
    columns = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    batches = [[(T0, "a", 5), (later, "b", 7)], [(T0, "a", 900), (later, "c", 1)]]
    metric = revenue_exact()
    run = IncrementalRun(spark, metric, run_folder(spark, "test_totals"))
    for n, rows in enumerate(batches):
        events = spark.createDataFrame([(*r, T0 + dt.timedelta(days=n), n, i) for i, r in enumerate(rows)], columns)
        run.apply(run.prepare(metric.events(events)), 0, n)
    assert sorted(map(tuple, run.report().collect())) == [(T0, 5, 1), (later, 8, 2)]


def test_small_batches_are_written_whole_and_divided_by_compaction(spark):
    metric = revenue_exact()
    columns = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"
    rows = lambda *found: metric.events(spark.createDataFrame([(T0 + dt.timedelta(days=d), t, a, T0, 0, 0) for d, t, a in found], columns))
    values = lambda: [(r.time.day, r.revenue, r.transactions) for r in run.report().orderBy("time").collect()]
    run = IncrementalRun(spark, metric, run_folder(spark, "test_whole"))
    run.apply(rows((0, "a", 1), (1, "b", 2), (2, "c", 3)), 0, 0, divided=False)
    run.apply(rows((1, "b", 900), (1, "d", 4)), 0, 1, divided=False)
    table = run.tables["totals"]
    folders = lambda: glob.glob(f"{table.path.removeprefix('file:')}/version=*/day=*")
    assert len(folders()) == 2 and not table.is_divided()
    assert values() == [(1, 1, 1), (2, 6, 2), (3, 3, 1)]
    assert {r.day for r in table.rows().collect()} == {16556, 16557, 16558}
    run.compact()
    assert len(folders()) == 3 and table.is_divided()
    assert values() == [(1, 1, 1), (2, 6, 2), (3, 3, 1)]
    # Days that only a whole batch holds keep their rows when others are corrected.
    run.apply(rows((3, "e", 5), (4, "f", 6), (0, "a", 900)), 0, 2, divided=False)
    run.correct(rows((1, "", 0), (3, "", 0)), rows((1, "d", 4)))
    assert values() == [(1, 1, 1), (2, 4, 1), (3, 3, 1), (5, 6, 1)]
    run.apply(rows((4, "f", 900), (4, "g", 1)), 0, 3)
    assert values()[-1] == (5, 7, 2)


def test_each_of_two_runs_decodes_only_its_own_files(spark, sf001):
    events = revenue_exact().events(feeds.events(spark, sf001, "revenue", arrival=True))
    files = feeds.read_feed_files(spark, sf001).where("feed = 'revenue'")
    for part, join in zip(split_by_arrival(events, files, SPLIT_AT), ("LeftSemi", "LeftAnti")):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.rindex("parseJson") < plan.index(f"Join {join}")


def test_every_event_belongs_to_one_of_two_runs(spark):
    files = spark.createDataFrame([(1, T0), (2, T0 + dt.timedelta(days=1)), (3, None)], "file_id long, modified_at timestamp")
    events = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, None)], "file_id long")
    early, late = split_by_arrival(events, files, T0 + dt.timedelta(days=1))
    assert [r.file_id for r in early.collect()] == [1, 1]
    assert sorted((r.file_id for r in late.collect()), key=str) == [2, 3, 4, None]
