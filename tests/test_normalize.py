import datetime as dt

from bucketry.plans import ingest

# Made-up lines for the test: raw fired_ts values of several kinds.
LINES = [
    '{"fired_ts":99999999999999999999,"user_id":"a"}',
    '{"fired_ts":9223372036854775807}',
    '{"fired_ts":-1000}',
    '{"fired_ts":"2015-05-01T10:00:00.1+01:00","user_id":7}',
    '{"fired_ts":null}',
    '{"fired_ts":"2015-05-01T10:00:00Z"}',
    '{"x":1}',
    "[1]",
    '{"fired_ts":1430474400000} trailing',
]


def test_normalize_event_time(spark, scratch):
    folder = f"{scratch}/normalize"
    for table in ["activity_lines", "tag_lines", "revenue_lines"]:
        spark.createDataFrame(
            [(1, i, line) for i, line in enumerate(LINES)], "file_id bigint, line_no int, line string"
        ).write.parquet(f"{folder}/{table}.parquet")
    rows = ingest.normalize_event_time(spark, folder).where("feed = 'trends'").orderBy("line_no").collect()
    got = {r.line_no: r.fired_utc for r in rows}
    assert got == {
        0: None, 1: None, 2: dt.datetime(1969, 12, 31, 23, 59, 59),
        3: dt.datetime(2015, 5, 1, 9, 0, 0, 100000), 4: None, 5: None,
    }
