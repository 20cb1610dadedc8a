"""Revenue that counts an id once overall, on transactions that the tests make up."""

import datetime as dt
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import revenue_once_overall
from bucketry.session import run_folder

T0 = dt.datetime(2015, 5, 1, 10, 0)
COLUMNS = "fired_ts timestamp, tx_id string, amount int, modified_at timestamp, file_id bigint, line_no int"


def test_an_id_counts_once_in_all_buckets(spark):
    run = IncrementalRun(spark, revenue_once_overall(), run_folder(spark, "test_once_overall"))
    later = dt.timedelta(minutes=5)
    batches = [[(0, "a", 9), (0, "a", 7), (1, "b", 5), (1, "", 1)], [(1, "a", 7), (0, "c", 3)], [(2, "b", 5)], [(1, "a", 7), (0, "c", 3)]]
    for n, rows in enumerate(batches):
        data = [(T0 + b * later, t, a, T0 + dt.timedelta(days=n), n, i) for i, (b, t, a) in enumerate(rows)]
        run.apply(run.metric.events(spark.createDataFrame(data, COLUMNS)), 0, n)
        if n == 1:
            run.compact()
    assert [tuple(r) for r in run.report().orderBy("time").collect()] == [(T0, 10, 2), (T0 + later, 6, 2), (T0 + 2 * later, 0, 0)]
