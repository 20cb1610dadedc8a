"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own.

Inverted multi-index: a codebook for each half of the vectors, whose pairs form
cells. For an anchor, every half has an upper bound on its part of the inner
product: that of the codeword plus what its cell's radius can add. A heap visits
the cells by the sum of both bounds. It stops when no cell left can change what
was found in the anchor's windows of scores, so results are exact.

The rows are dealt at random into slabs of bounded size, each with an index of
its own. Anchors are read one after the other beside every slab, and the best of
all slabs are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketry.llm.tables import saved

#: A slab has at most about so many rows, and at least so many where there are cores for more slabs.
SLAB_ROWS, LEAST_SLAB_ROWS = 1 << 17, 4096
#: Rows of the sample that the codebooks are fitted on, and of a cell on average.
SAMPLE_ROWS, CELL_ROWS = 4096, 64
#: Scores are inner products of components times so much, rounded down.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least so many hundredths of the positive, and at most as much.
LEAST_PERCENT = 80

_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


class ScoreWindow(NamedTuple):
    """The scores that count beside a positive; the first search has one window for all scores."""

    positive_id: int | None
    low: int
    high: int


def fit_codebook(half: np.ndarray, words: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``words`` clusters of the rows, by Lloyd's algorithm."""
    centres = half[np.linspace(0, len(half) - 1, words).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = _nearest(half, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        counts = np.bincount(nearest, minlength=words)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = [half[a : a + 8192] for a in range(0, len(half), 8192)]
    return np.concatenate([np.zeros(0, dtype=int), *[((centres**2).sum(1) - 2 * p @ centres.T).argmin(1) for p in parts]])


class MultiIndex:
    """The rows of a slab, ordered by the pair of codewords that their halves are nearest to."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.codebooks, middle = codebooks, codebooks[0].shape[1]
        halves = (vectors[:, :middle], vectors[:, middle:])
        codes = [_nearest(h, c) for h, c in zip(halves, codebooks)]
        self.radii = [np.full(len(c), -np.inf) for c in codebooks]
        for radius, half, code, centres in zip(self.radii, halves, codes, codebooks):
            np.maximum.at(radius, code, np.sqrt(((half - centres[code]) ** 2).sum(1)))
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.edges = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.longest = float(np.sqrt((vectors**2).sum(1)).max(initial=0))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The cells that hold rows, with an upper bound on their scores, highest first."""
        middle = self.codebooks[0].shape[1]
        bounds = []
        for half, centres, radius in zip((anchor[:middle], anchor[middle:]), self.codebooks, self.radii):
            used = np.flatnonzero(radius >= 0)
            bound = centres[used] @ half + np.sqrt(half @ half) * radius[used]
            order = np.argsort(-bound)
            bounds.append((bound[order].tolist(), used[order].tolist()))
        (left, i), (right, j) = bounds
        slack = 1e-9 * (1 + self.longest * float(np.sqrt(anchor @ anchor)))
        heap = [(-(left[0] + right[0]), 0, 0)] if left else []
        while heap:
            bound, x, y = heapq.heappop(heap)
            if y + 1 < len(right):
                heapq.heappush(heap, (-(left[x] + right[y + 1]), x, y + 1))
            if y == 0 and x + 1 < len(left):
                heapq.heappush(heap, (-(left[x + 1] + right[0]), x + 1, 0))
            cell = i[x] * len(self.codebooks[1]) + j[y]
            if self.edges[cell] < self.edges[cell + 1]:
                yield slack - bound, slice(self.edges[cell], self.edges[cell + 1])

    def best(self, anchor_id: int, anchor: np.ndarray, label: int, same: bool, windows: list[ScoreWindow], most: int) -> list[list[tuple[int, int]]]:
        """For each window, the first ``most`` (id, score) of the rows with the anchor's label, or with others.

        Higher scores come first, ties by id. The anchor itself isn't among them.
        """
        low, high = min(w.low for w in windows), max(w.high for w in windows)
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)

        def settled(window: ScoreWindow, bound: float) -> bool:
            if bound < window.low:
                return True
            last = np.searchsorted(-scores, -window.high) + most - 1
            return last < len(scores) and scores[last] > bound

        waiting: list[slice] = []
        rows, enough = 0, 4 * CELL_ROWS

        def read() -> None:
            nonlocal ids, scores, rows, enough
            new = np.concatenate([(self.vectors[part] @ anchor) for part in waiting])
            names, labels = (np.concatenate([a[part] for part in waiting]) for a in (self.ids, self.labels))
            new = np.clip(np.nan_to_num(new), _LOWEST, _HIGHEST)
            fits = ((labels == label) == same) & (names != anchor_id) & (new >= low) & (new <= high)
            ids, scores = np.concatenate([ids, names[fits]]), np.concatenate([scores, new[fits]])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            waiting.clear()
            rows, enough = 0, 2 * enough

        for bound, part in self.cells(anchor):
            if rows >= enough:
                read()
                if all(settled(w, bound) for w in windows):
                    break
            waiting.append(part)
            rows += part.stop - part.start
        if waiting:
            read()
        found = []
        for window in windows:
            first = np.searchsorted(-scores, -window.high)
            part = slice(first, min(first + most, np.searchsorted(-scores, -window.low, side="right")))
            found.append(list(zip(ids[part].tolist(), map(int, scores[part].tolist()))))
        return found


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The vectors times ``scale``, rounded down; short ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _best_of_all(rows: DataFrame, requests: DataFrame, codebooks, width: int, slabs: int, scale: float, most: int) -> DataFrame:
    """The first ``most`` rows in every window of ``requests`` (_FOUND).

    ``requests`` has vec_id, label, vector, same and windows.
    """
    books = rows.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        index = None
        for batch in batches:
            asked = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            vectors = _matrix(batch.column("vector"), width, scale)
            if index is None:
                parts.append((ids[~asked], labels[~asked], vectors[~asked]))
            if asked.any():
                if index is None:
                    ids_, labels_, vectors_ = (np.concatenate(c) for c in zip(*parts))
                    once = np.unique(ids_, return_index=True)[1]
                    index = MultiIndex(ids_[once], labels_[once], vectors_[once], books.value)
                    parts.clear()
                found = []
                for at in np.flatnonzero(asked):
                    windows = [ScoreWindow(w["positive_id"], w["low"], w["high"]) for w in batch.column("windows")[at].as_py()]
                    best = index.best(int(ids[at]), vectors[at], labels[at], batch.column("same")[at].as_py(), windows, most)
                    found += [(int(ids[at]), w.positive_id, w.high, *row) for w, rows_ in zip(windows, best) for row in rows_]
                if found:
                    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    none = [F.lit(None).cast("boolean").alias("same"), F.lit(None).cast("array<struct<positive_id: long, low: long, high: long>>").alias("windows")]
    index_rows = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(slabs)).cast("int").alias("slab"), "vec_id", "label", "vector", *none)
    dealt = requests.select(F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"), "vec_id", "label", "vector", "same", "windows")
    found = (
        index_rows.unionByName(dealt).repartitionById(slabs, "slab")
        .sortWithinPartitions(F.col("windows").isNotNull(), "vec_id", "label", "vector")
        .drop("slab").mapInArrow(run, _FOUND)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: str = "vec_id % 100 = 0", scale: float = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The hardest negatives beside each positive of the anchors among ``rows`` (vec_id, embedding, label).

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down. An anchor's positives are the
    first ``positives`` other rows of its label, the highest scores first, ties
    by vec_id. The negatives are the first rows of other labels that score at
    most as much as the positive and at least ``least_percent`` of it. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a null in vec_id or label, a null vector or one with a null or
    non-finite component take no part. Of rows with the same vec_id one counts,
    with the smallest label, then vector. Short vectors count as if they ended
    in zeros. Scores beyond 2**53 are rounded, and end at 2**62. Other columns
    are ignored; a table without anchors or pairs gives an empty result.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = saved(
        rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite), "vectors")
    n, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    # Every slab gets all anchors, so there are no more slabs than memory and cores ask for.
    slabs = max(1, -(-n // SLAB_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_SLAB_ROWS)))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    width = max(2, width or 0)
    drawn = _matrix(sample, width, scale)
    words = max(1, min(len(drawn), 64, round((n / slabs / CELL_ROWS) ** 0.5)))
    halves = (drawn[:, : width // 2], drawn[:, width // 2 :])
    codebooks = tuple(fit_codebook(h, words) if len(drawn) else np.zeros((1, h.shape[1])) for h in halves)

    one = F.min(F.struct("label", "vector")).alias("row")
    anchors = saved(usable.where(anchor).groupBy("vec_id").agg(one).select("vec_id", "row.*"), "anchors")
    search = lambda requests, most: _best_of_all(usable, requests, codebooks, width, slabs, scale, most)
    window = lambda of, low, high: F.struct(of.cast("long").alias("positive_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    every = F.array(window(F.lit(None), F.lit(_LOWEST), F.lit(_HIGHEST)))
    closest = search(anchors.select("*", F.lit(True).alias("same"), every.alias("windows")), positives)
    low = F.ceil(F.col("score") * least_percent / 100)
    windows = (
        closest.where(low <= F.col("score")).groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(window(F.col("found_id"), low, F.col("score"))).alias("windows"))
    )
    windows = saved(windows, "score-windows")
    found = search(anchors.join(windows, "vec_id").select("vec_id", "label", "vector", F.lit(False).alias("same"), "windows"), negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
