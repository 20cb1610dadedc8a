import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bucketry.functions.json_decode import bad_lines, decode_lines
from bucketry.sources.tables import read_lines
from plain_decoder import decode

GOOD_TS = "2015-05-01T10:00:01.000Z"

# Made-up lines for the test: each changes one thing in a valid line.
ACTIVITY_CASES = [
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"}', (dt.datetime(2015, 5, 1, 10, 0, 1), "u1")),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1","extra":{"a":[1,2]}}', (dt.datetime(2015, 5, 1, 10, 0, 1), "u1")),
    ('{"fired_ts":"2015-05-01T10:00:00.1+01:00","user_id":"u1"}', (dt.datetime(2015, 5, 1, 9, 0, 0, 100000), "u1")),
    ('{"fired_ts":"2015-05-01T10:00:00.123456Z","user_id":"u1"}', (dt.datetime(2015, 5, 1, 10, 0, 0, 123000), "u1")),
    ('{"fired_ts":"2015-05-01T10:00:00.123456789-08:00","user_id":"u1"}', (dt.datetime(2015, 5, 1, 18, 0, 0, 123000), "u1")),
    (' \t{"user_id":"","fired_ts":"2015-05-01T10:00:01.000Z"}\r\n', (dt.datetime(2015, 5, 1, 10, 0, 1), "")),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"caf\\u00e9"}', (dt.datetime(2015, 5, 1, 10, 0, 1), "café")),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"U1 "}', (dt.datetime(2015, 5, 1, 10, 0, 1), "U1 ")),
    ('{"fired_ts":"1969-12-31T23:58:00.000Z","user_id":"old"}', (dt.datetime(1969, 12, 31, 23, 58), "old")),
    ('{"fired_ts":"2015-05-01T10:00:00Z","user_id":"u1"}', None),
    ('{"fired_ts":"no","user_id":"u1"}', None),
    ('{"fired_ts":"2015-02-30T10:00:00.000Z","user_id":"u1"}', None),
    ('{"fired_ts":"2015-05-01T24:00:00.000Z","user_id":"u1"}', None),
    ('{"fired_ts":"2015-05-01 10:00:00.000Z","user_id":"u1"}', None),
    ('{"fired_ts":"2015-05-01T10:00:00.000","user_id":"u1"}', None),
    ('{"fired_ts":1430474401000,"user_id":"u1"}', None),
    ("", None),
    ("   ", None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"', None),
    ("{'fired_ts':'2015-05-01T10:00:01.000Z','user_id':'u1'}", None),
    ('[{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"}]', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1",}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"},', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"} {}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"}]}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1"} "x"', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"u1","ctx":{"a":{"b":[{}]}}} }', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z"}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":null}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":7}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":{"x":1}}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":["a"]}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","user_id":"a","user_id":"b"}', None),
]

TAG_CASES = [
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":["a","b","a"]}', ["a", "b", "a"]),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":[]}', []),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":["Sale"," sale","caf\\u0065\\u0301"]}', ["Sale", " sale", "café"]),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":["a",null]}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":["a",1]}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":"a"}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":null}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":{"a":1}}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tags":[["a"]]}', None),
]

REVENUE_CASES = [
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":10}', ("a", 10)),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"","amount":-3}', ("", -3)),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":2147483647}', ("a", 2147483647)),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":-2147483648}', ("a", -2147483648)),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":"5"}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":5.5}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":5.0}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":1e3}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":3000000000}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":"a","amount":null}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","tx_id":7,"amount":1}', None),
    ('{"fired_ts":"2015-05-01T10:00:01.000Z","amount":1}', None),
]


def _lines(spark, lines):
    return spark.createDataFrame(
        [(1, i + 1, line) for i, line in enumerate(lines)], "file_id bigint, line_no int, line string"
    )


def test_activity_cases(spark):
    df = _lines(spark, [c for c, _ in ACTIVITY_CASES])
    got = {r.line_no: (r.fired_ts, r.user_id) for r in decode_lines(df, "unique").collect()}
    for i, (_, want) in enumerate(ACTIVITY_CASES, start=1):
        assert got.get(i) == want, ACTIVITY_CASES[i - 1][0]


def test_tag_cases(spark):
    df = _lines(spark, [c for c, _ in TAG_CASES])
    got = {r.line_no: r.tags for r in decode_lines(df, "trends").collect()}
    for i, (_, want) in enumerate(TAG_CASES, start=1):
        assert got.get(i) == want, TAG_CASES[i - 1][0]


def test_revenue_cases(spark):
    df = _lines(spark, [c for c, _ in REVENUE_CASES])
    got = {r.line_no: (r.tx_id, r.amount) for r in decode_lines(df, "revenue").collect()}
    for i, (_, want) in enumerate(REVENUE_CASES, start=1):
        assert got.get(i) == want, REVENUE_CASES[i - 1][0]


def test_every_line_is_kept_or_quarantined(spark):
    df = _lines(spark, [c for c, _ in ACTIVITY_CASES])
    kept = decode_lines(df, "unique").count()
    bad = bad_lines(df, "unique")
    assert kept + bad.count() == len(ACTIVITY_CASES)
    assert bad.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["unique", "trends", "revenue"])
def test_matches_plain_decoder_on_tables(spark, data_dir, folder, feed):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    lines = read_lines(spark, path, feed)
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in decode_lines(lines, feed).collect()}
    want = {}
    for r in lines.collect():
        d = decode(feed, r.line)
        if d is not None:
            want[(r.file_id, r.line_no)] = d
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v, k


def test_long_nested_arrays_and_line_breaks(spark):
    # Made-up lines: a member with very many items, text behind such an object, and a time that ends in a line break.
    items = ",".join(["{}"] * 200_000)
    event = '{"fired_ts":"2026-02-03T10:00:01.123Z","user_id":"u","ctx":[%s]}' % items
    late = '{"fired_ts":"2026-02-03T10:00:01.123456Z\\n","user_id":"u"}'
    lines = spark.createDataFrame([(1, 1, event), (1, 2, event + " {}"), (1, 3, late)], "file_id long, line_no int, line string")
    assert [r.line_no for r in decode_lines(lines, "unique").collect()] == [1]
