import datetime as dt

from bucketry.functions.event_time import DAY_MS, bucket_start, epoch_millis, parse_iso_utc, render_iso_utc
from bucketry.functions.json_decode import decode_lines
from bucketry.plans.ingest import canonical_json


def _ts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string").select(parse_iso_utc("s").alias("ts"))


def test_bucket_edges(spark):
    df = _ts(spark, ["2015-05-01T10:04:59.999Z", "2015-05-01T10:05:00.000Z", "1969-12-31T23:58:00.000Z",
                     "1969-12-30T23:58:00.000Z"])
    got = [r.b for r in df.select(bucket_start("ts").alias("b")).collect()]
    assert got == [
        dt.datetime(2015, 5, 1, 10, 0), dt.datetime(2015, 5, 1, 10, 5),
        dt.datetime(1970, 1, 1, 0, 0), dt.datetime(1969, 12, 31, 0, 0),
    ]
    days = [r.d for r in df.select(bucket_start("ts", DAY_MS).alias("d")).collect()]
    assert days[2] == dt.datetime(1970, 1, 1) and days[3] == dt.datetime(1969, 12, 31)


def test_render_round_trip(spark):
    df = _ts(spark, ["2015-05-01T10:04:59.999+02:00", "1969-12-31T23:58:00.5Z", "0999-01-02T03:04:05.006Z"])
    out = df.select("ts", render_iso_utc("ts").alias("iso"), epoch_millis("ts").alias("ms")).collect()
    assert [r.iso for r in out] == ["2015-05-01T08:04:59.999Z", "1969-12-31T23:58:00.500Z", "0999-01-02T03:04:05.006Z"]
    assert out[1].ms == -119500
    back = spark.createDataFrame([(r.iso,) for r in out], "s string").select(parse_iso_utc("s").alias("ts")).collect()
    assert [r.ts for r in back] == [r.ts for r in out]


def test_export_reads_back_unchanged(spark):
    # Made-up events for the test, with characters that need escaping.
    lines = [
        '{"fired_ts":"2015-05-01T10:00:00.1+01:00","tags":["a\\"b","c\\\\d","tab\\tx","caf\\u00e9","",  "\\u0001"]}',
        '{"tags":[],"fired_ts":"1969-12-31T23:58:00.000Z"}',
    ]
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate(lines)], "file_id bigint, line_no int, line string")
    events = decode_lines(df, "trends")
    exported = events.select("file_id", "line_no", canonical_json("trends").alias("line"))
    texts = [r.line for r in exported.orderBy("line_no").collect()]
    assert texts[1] == '{"fired_ts":"1969-12-31T23:58:00.000Z","tags":[]}'
    assert '"tab\\tx"' not in texts[0] and '"tab\\u0009x"' in texts[0] and "café" in texts[0]
    again = decode_lines(exported, "trends")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, events.collect()))


def test_export_revenue_and_activity(spark):
    lines = ['{"fired_ts":"2015-05-01T10:00:00.123456Z","tx_id":"x\\u0007","amount":-2147483648}']
    df = spark.createDataFrame([(1, 1, lines[0])], "file_id bigint, line_no int, line string")
    ev = decode_lines(df, "revenue")
    js = ev.select(canonical_json("revenue").alias("j")).first().j
    assert js == '{"fired_ts":"2015-05-01T10:00:00.123Z","tx_id":"x\\u0007","amount":-2147483648}'
    ua = spark.createDataFrame([(1, 1, '{"user_id":"\\u00fc \\"q\\"","fired_ts":"2015-05-01T10:00:00.000Z"}')],
                               "file_id bigint, line_no int, line string")
    js = decode_lines(ua, "unique").select(canonical_json("unique").alias("j")).first().j
    assert js == '{"fired_ts":"2015-05-01T10:00:00.000Z","user_id":"ü \\"q\\""}'
