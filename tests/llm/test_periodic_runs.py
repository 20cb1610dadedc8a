"""Periodic runs against a search over all periods, on rows that the tests build."""

import hashlib

import numpy as np

from bucketry.llm.periodic_runs import periodic_runs, run_report


def _all_runs(words):
    """(start, length, period) of every run, found by trying each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def _texts():
    draw = np.random.default_rng(5)
    short, long = "a", "ab"
    while len(long) < 300:
        short, long = long, long + short
    texts = [" ".join(long), " ".join(str(i.bit_count() % 2) for i in range(300)), "again " * 11, "again " * 12, "Again again " * 9, "x\ty\n" * 300]
    for words in draw.integers(0, 150, 300):
        text = draw.integers(0, draw.integers(1, 5), words)
        start = int(draw.integers(0, words + 1))
        period = int(draw.integers(1, 12))
        text[start:] = np.resize(text[start : start + period], words - start)
        texts.append("  ".join(map(str, text)))
    return texts + [None, "", " \n", "one", "漢字 " * 20, "no repeats " + " ".join(map(str, range(30_000)))]


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    reported = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(found) == len(reported) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _all_runs(words) if len(words) < 2000 else []
        collapsed = _collapsed(words, runs)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == collapsed
        row, longest = reported[i], min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, "a b " * 8), (None, None), (1, "a b " * 8), (1, "a b " * 8)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in found) == [(0, 0, ""), (0, 1, "a b"), (1, 1, "a b"), (1, 1, "a b")]
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
