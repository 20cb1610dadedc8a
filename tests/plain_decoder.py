"""A plain-Python decoder of event lines, used as a brute-force check.

It applies the validity rules line by line with the standard library: one
JSON object (repeated keys and non-finite numbers rejected), ISO-8601
``fired_ts`` truncated to milliseconds, and the feed's member types.
"""

import datetime as dt
import json
import re

TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,9})(Z|[+-][0-9]{2}:[0-9]{2})\Z")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject(value):
    raise ValueError(value)


def parse_object(line):
    if line is None:
        return None
    try:
        v = json.loads(line.strip(" \t\r\n"), object_pairs_hook=_no_repeats, parse_constant=_reject)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def parse_ts(s):
    if not isinstance(s, str):
        return None
    m = TS_RE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, fr, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((fr + "00")[:3]) * 1000)
    except ValueError:
        return None
    if off == "Z":
        return base
    hh, mm = int(off[1:3]), int(off[4:6])
    if hh > 18 or mm > 59:
        return None
    delta = dt.timedelta(hours=hh, minutes=mm)
    return base - delta if off[0] == "+" else base + delta


def decode(feed, line):
    """Typed tuple of a valid line, else None."""
    v = parse_object(line)
    if v is None:
        return None
    ts = parse_ts(v.get("fired_ts"))
    if ts is None:
        return None
    if feed == "unique":
        u = v.get("user_id")
        return (ts, u) if isinstance(u, str) else None
    if feed == "trends":
        tags = v.get("tags")
        ok = isinstance(tags, list) and all(isinstance(x, str) for x in tags)
        return (ts, tags) if ok else None
    tx, amount = v.get("tx_id"), v.get("amount")
    if not isinstance(tx, str) or type(amount) is not int or not (-(2**31) <= amount < 2**31):
        return None
    return (ts, tx, amount)
