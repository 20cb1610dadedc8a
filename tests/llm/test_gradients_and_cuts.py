"""Gradients against finite differences, and the shards' cuts against a plain search, on rows that the tests make up."""

import numpy as np
from pyspark.sql import functions as F

from bucketry.llm import quality, sharding, toxicity


def _loss(total_chances, above):
    return -(above * np.log(total_chances) + (1 - above) * np.log(1 - total_chances)).sum()


def test_severity_slopes():
    draw = np.random.default_rng(2)
    held = draw.random((30, 8)) < 0.3
    owner, column = np.nonzero(held)
    examples = toxicity.Examples(owner, column, draw.integers(0, 2, 30).astype(float))
    above = (examples.grades(np.ones(8))[:, None] > np.arange(3)).astype(float)
    values = np.concatenate([draw.normal(0, 1, 8), [0.5, 1.0, 2.0]])
    loss = lambda v: _loss(1 / (1 + np.exp(v[8:] - (held @ v[:8])[:, None])), above)
    slopes = np.concatenate(examples.slopes(values[:8], values[8:], above))
    steps = np.eye(11) * 1e-6
    assert np.allclose(slopes, [(loss(values + s) - loss(values - s)) / 2e-6 for s in steps], atol=1e-4)


def test_quality_gradients():
    draw = np.random.default_rng(3)
    rows, first, labels = draw.random((9, quality.FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    model = quality.Model(seed=4)
    for name, gradient in model._gradients(rows, first, labels).items():
        weights = model.weights[name]
        for place in {tuple(draw.integers(0, n) for n in weights.shape) for _ in range(5)}:
            ends = []
            kept = weights[place]
            for move in (1e-5, -1e-5):
                weights[place] = kept + move
                ends.append(_loss(model.scores(rows, first), labels) / 3)
            weights[place] = kept
            assert np.isclose(gradient[place], (ends[0] - ends[1]) / 2e-5, atol=1e-6), name


def _cut_plainly(rows, first, shards, spread, shard):
    """Split ``rows`` (id, size, at, rest of the order) at the weighted median of their widest dimension."""
    if shards == 1:
        shard.update({r[0]: first for r in rows})
        return
    widths = {axis: (max(v) - min(v)) / spread[axis] for axis, v in enumerate(zip(*(r[2] for r in rows)))}
    axis = max(sorted(widths), key=widths.__getitem__)
    rows = sorted(rows, key=lambda r: (r[2][axis], *r[3:]))
    before = np.cumsum([r[1] for r in rows])
    half = shards // 2
    at = int(np.abs(before - before[-1] * half / shards).argmin()) + 1
    _cut_plainly(rows[:at], first, half, spread, shard)
    _cut_plainly(rows[at:], first + half, shards - half, spread, shard)


def test_cuts_equal_a_plain_search(spark):
    ids = spark.range(3000)
    docs = ids.select(
        F.col("id").alias("doc_id"), F.expr("repeat(string(id), int(1 + id % 37))").alias("text"),
        F.format_string("l%d", F.col("id") % 3).alias("lang"), F.format_string("s%d", F.col("id") % 11).alias("source"))
    points = sharding.metadata(docs).select("doc_id", "size", "at", "text_place", "row_place").persist()
    rows = [(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in points.collect()]
    spread = [max(max(v) - min(v), 1) for v in zip(*(r[2] for r in rows))]
    plain = {}
    _cut_plainly(rows, 0, 4, spread, plain)
    found = {r.doc_id: r.leaf for r in sharding.with_shards(points, 4).collect()}
    # A cut may lie within its tolerance of the nearest one, so a few rows beside it may differ.
    assert sum(found[i] != s for i, s in plain.items()) <= 0.01 * len(rows)
