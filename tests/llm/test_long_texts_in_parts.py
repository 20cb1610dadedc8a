"""Working through long texts in parts gives the same model and scores."""

import numpy as np

from bucketry.llm import language_model
from bucketry.llm.language_model import Markov, side_by_side


def test_parts_change_nothing(monkeypatch):
    draw = np.random.default_rng(0)
    shares = lambda *shape: (rows := draw.random(shape)) / rows.sum(-1, keepdims=True)
    model = Markov(shares(4), shares(4, 4), shares(4, 50))
    texts = [draw.integers(0, 50, n) for n in (1, 5, 70, 70, 300, 64, 2)]
    whole = [(model.likelihood(block, lengths), model.expected_counts(block, lengths)) for _, block, lengths in side_by_side(texts)]
    monkeypatch.setattr(language_model, "POSITIONS", 32)
    for (_, block, lengths), (likelihood, counts) in zip(side_by_side(texts), whole, strict=True):
        assert np.allclose(model.likelihood(block, lengths), likelihood)
        assert np.allclose(model.expected_counts(block, lengths), counts)
