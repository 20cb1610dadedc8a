"""Hard negatives against a comparison of all pairs, on rows that the tests build."""

import numpy as np

from bucketry.llm import hard_negatives
from bucketry.llm.hard_negatives import MultiIndex, ScoreWindow, fit_codebook

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows, anchors):
    """(anchor, positive, rank, negative, both scores) from every anchor's scores with all ``rows`` (id: vector, label)."""
    scaled = {i: (np.floor(np.float32(v).astype(float) * 256), label) for i, (v, label) in rows.items()}
    found = []
    for a in anchors:
        vector, label = scaled[a]
        scores = sorted((-int(vector @ w), i, other == label) for i, (w, other) in scaled.items() if i != a)
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            fitting = [(n, s) for s, n, same in scores if not same and 80 * positive >= 100 * s >= 100 * positive]
            found += [(a, p, rank, n, -positive, -s) for rank, (n, s) in enumerate(fitting[:5], 1)]
    return sorted(found)


def _rows():
    """Made-up vectors in clusters, with ties, one very common vector and few rows of one label."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 10))
    rows = {i: (centres[i % 6] + draw.normal(size=10) / 4, int(draw.integers(0, 3))) for i in range(900)}
    rows |= {i: (np.round(centres[i % 2], 1), i % 3) for i in range(900, 1000)}
    return rows | {1000: (centres[0], 77), 1100: (centres[1], 78), 1101: (centres[1], 78), 1200: (np.zeros(10), 1)}


def test_all_pairs_agree(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_SLAB_ROWS", 200)
    rows = _rows()
    table = spark.createDataFrame([(i, v.tolist(), label, "clash") for i, (v, label) in rows.items()], SCHEMA).repartition(3)
    found = sorted(map(tuple, hard_negatives.hard_negatives(table).collect()))
    assert found == _expected(rows, range(0, 1300, 100)) != []


def test_rows_that_take_no_part(spark):
    rows = {i: ([1.0 + i / 50, 0.5], i % 2) for i in range(0, 12)} | {100: ([1.0, 1.0], 0), 101: ([1.5, 0.0], 1)}
    table = [(i, v, label, None) for i, (v, label) in rows.items()]
    odd = [(200, None, 1, ""), (300, [1.0, None], 1, ""), (400, [float("nan"), 1.0], 1, ""), (500, [float("inf"), 1.0], 1, ""),
           (600, [9.0, 9.0], None, ""), (None, [9.0, 9.0], 1, ""), table[0], table[0], (101, [1.5], 1, "short, but the same")]
    found = sorted(map(tuple, hard_negatives.hard_negatives(spark.createDataFrame(table + odd, SCHEMA)).collect()))
    assert found == _expected(rows, [0, 100]) != []
    assert hard_negatives.hard_negatives(spark.createDataFrame(odd[:5], SCHEMA)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_come_by_falling_bounds_that_hold():
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(size=(3000, 8)) * 50)
    vectors[:1500, :4] = vectors[0, :4] + draw.integers(-3, 4, size=(1500, 4))
    index = MultiIndex(np.arange(3000), np.zeros(3000, dtype=int), vectors, (fit_codebook(vectors[:, :4], 9), fit_codebook(vectors[:, 4:], 9)))
    cells = list(index.cells(vectors[1]))
    assert [b for b, _ in cells] == sorted((b for b, _ in cells), reverse=True)
    assert sum(part.stop - part.start for _, part in cells) == 3000
    assert all((index.vectors[part] @ vectors[1]).max() <= bound for bound, part in cells)
    window = ScoreWindow(7, -1000, 1000)
    scores = sorted((-int(v @ vectors[1]), i) for i, v in enumerate(vectors) if i != 1 and abs(v @ vectors[1]) <= 1000)
    assert index.best(1, vectors[1], 0, True, [window], 5)[0] == [(i, -s) for s, i in scores[:5]]
