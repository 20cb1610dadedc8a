"""Stretches of a text that repeat themselves: word runs with a period.

Online dyadic square catching. Whenever a power of two of words is complete, a
catcher is set on that block. Every appended word ends a suffix of the same
length, which is compared with the blocks that began two to four block lengths
before. An equal pair catches squares of that period. Each level of block
lengths has its own range of periods, and every square has a whole block in its
first half, so none is missed. Squares of one period that touch merge into a
run.

A word is only ever compared with words before it. The comparisons that belong
to the words of many texts are made together, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry.llm.words import small_batches, split_words

#: The least number of words of a run.
LEAST_WORDS = 12
#: Caught squares grow word by word so often before the rest grow in slices.
SINGLE_STEPS = 16

_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes; the order counts."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _caught(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, period) of all suffixes that equal a block of ``size`` words.

    ``hashes`` has the hash of the ``size`` words from each place on. The
    periods go from 2 * size - 1 to 4 * size - 2, which leaves two blocks for
    each suffix.
    """
    rows = np.concatenate([hashes, np.zeros(-len(hashes) % size, dtype=np.uint64)]).reshape(-1, size)
    blocks, periods = [], []
    for back, columns in ((1, slice(size - 1, size)), (2, slice(0, size)), (3, slice(0, size - 1))):
        block, column = np.nonzero(rows[back:, columns] == rows[: max(0, len(rows) - back), :1])
        blocks.append(block * size)
        periods.append(column + columns.start + back * size)
    return np.concatenate(blocks), np.concatenate(periods)


def _equal_words(words: np.ndarray, places: np.ndarray, periods: np.ndarray, step: int) -> np.ndarray:
    """How many words from each place on, forwards or backwards by ``step``, equal those a period later."""
    count = np.zeros(len(places), dtype=np.int64)
    growing = np.arange(len(places))
    for _ in range(SINGLE_STEPS):
        at = places[growing] + step * count[growing]
        growing = growing[words[at] == words[at + periods[growing]]]
        if not len(growing):
            return count
        count[growing] += 1
    for i in growing:
        at, period, width = places[i] + step * count[i], periods[i], 2 * SINGLE_STEPS
        while True:
            low, high = (at, min(at + width, len(words) - period)) if step > 0 else (max(0, at - width + 1), at + 1)
            other = (words[low:high] != words[low + period : high + period])[::step]
            if other.any():
                count[i] += other.argmax()
                break
            count[i] += high - low
            at, width = at + step * (high - low), 2 * width
    return count


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts that lie one after the other, as rows of start, length and period.

    ``words`` numbers the words; equal words have equal numbers from 0 on. A
    negative number that occurs once stands before the first text and after
    each. ``sizes`` has the texts' words in descending order.
    """
    ends = np.cumsum(sizes + 1) + 1
    hashes = _joined_hashes(words.astype(np.uint64), np.uint64(1))
    covered_to, covered_by = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    found = [np.zeros((0, 3), dtype=np.int64)]
    size = 1
    while long_enough := int((sizes >= max(LEAST_WORDS, 4 * size - 2)).sum()):
        hashes = hashes[: ends[long_enough - 1]]
        blocks, periods = _caught(hashes, size)
        # A multiple of the period of a run that is known here catches nothing new.
        new = (covered_to[blocks] < blocks + periods + size) | (periods % covered_by[blocks] > 0)
        blocks, periods = blocks[new], periods[new]
        order = np.lexsort((blocks, periods))
        blocks, periods = blocks[order], periods[order]
        first = np.ones(len(blocks), dtype=bool)
        first[1:] = (np.diff(blocks) != size) | (np.diff(periods) > 0)
        last = np.roll(first, -1)
        starts, stops, periods = blocks[first], blocks[last] + size, periods[first]
        starts = starts - _equal_words(words, starts - 1, periods, -1)
        stops = stops + _equal_words(words, stops, periods, 1) + periods
        whole = stops - starts >= np.maximum(LEAST_WORDS, 2 * periods)
        runs = np.stack([starts, stops - starts, periods], axis=1)[whole]
        for start, length, period in runs[np.argsort(-runs[:, 2], kind="stable")]:
            part = slice(start, start + length)
            further = covered_to[part] <= start + length
            covered_to[part][further] = start + length
            covered_by[part][further] = period
        found.append(runs)
        hashes = _joined_hashes(hashes[:-size], hashes[size:])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), dtype=bool)  # a run is also caught at multiples of its period
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[smallest]


def _batch_runs(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, sizes = split_words(texts, lower=False)
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    # Place 0 and one place after each text hold the separators.
    places = np.empty(len(sizes), dtype=np.int64)
    places[order] = 1 + np.cumsum(sizes[order] + 1) - (sizes[order] + 1)
    laid = -1 - np.arange(len(words) + len(sizes) + 1, dtype=np.int64)
    at = np.arange(len(words)) + np.repeat(places - begins, sizes)
    laid[at] = numbers
    runs = find_runs(laid, sizes[order])

    change = np.zeros(len(laid) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[at] == 0
    text_of_word = np.repeat(np.arange(len(sizes)), sizes)
    kept_sizes = np.bincount(text_of_word[kept], minlength=len(sizes))
    offsets = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets(kept_sizes), words.filter(pa.array(kept))), " ")

    text_of_run = order[np.searchsorted(places[order], runs[:, 0], side="right") - 1]
    runs, text_of_run = runs[(by_text := np.lexsort((runs[:, 2], runs[:, 0], text_of_run)))], text_of_run[by_text]
    fields = [pa.array(c) for c in (runs[:, 0] - places[text_of_run], runs[:, 1], runs[:, 2])]
    listed = pa.ListArray.from_arrays(
        offsets(np.bincount(text_of_run, minlength=len(sizes))), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.record_batch([doc_ids, listed.cast(_RUNS), collapsed], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text of ``docs`` (doc_id, text), and the text with every run cut to its first period.

    A run is a stretch of consecutive words with smallest period q, at least
    LEAST_WORDS and two periods long, that can't be longer on either side.
    Words are what lies between spaces and the ASCII controls from tab to
    carriage return. Returns doc_id, runs (start, length and period in words,
    by start, then period) and collapsed, the words that no run repeats, joined
    by one space. A null or empty text has no runs and an empty result. Null
    doc_ids and repeated rows stay as they are, other columns are ignored, and
    an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield _batch_runs(batch.column("doc_id"), batch.column("text"))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with its longest run and digests of what was found.

    Returns doc_id, n_runs; start, length, period and exponent_milli (a
    thousand times the number of periods, rounded down) of the longest run,
    the first of equals, or nulls; and the SHA-256 of all runs, one line each,
    and of the collapsed text.
    """
    order = F.expr("array_sort(runs, (a, b) -> CASE WHEN a.length <> b.length THEN CAST(sign(b.length - a.length) AS INT) "
                   "WHEN a.start <> b.start THEN CAST(sign(a.start - b.start) AS INT) ELSE CAST(sign(a.period - b.period) AS INT) END)")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(order, F.lit(0)).alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
