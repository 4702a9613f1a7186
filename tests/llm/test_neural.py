"""The two ways to score a sequence agree."""

from __future__ import annotations

from itertools import product

import numpy as np

from cabflow.llm import neural


def test_scores_for_reading_equal_those_for_training():
    params = neural.new_params(20, 7, 4, seed=3, scale=0.5)
    x = np.random.default_rng(1).integers(0, 20, (30, 11))
    expected = neural.scores(params, x, np.ones(x.shape, np.float32))
    assert np.allclose(neural.symbol_scores(params, x), expected, atol=1e-5)
    assert neural.symbol_scores(params, x[:, :0]).shape == (30, 0, 4)


def test_only_sequences_that_may_have_labels_are_decoded(monkeypatch):
    """Most stretches of a text have the first label alone, which is found without the Viterbi algorithm."""
    rng = np.random.default_rng(5)
    trans = rng.standard_normal((3, 3)).astype(np.float32)
    s = rng.standard_normal((6, 400, 3)).astype(np.float32)
    s[:, :, 0] += np.linspace(-1, 12, 400, dtype=np.float32)
    decoded, viterbi = [], neural._viterbi
    monkeypatch.setattr(neural, "_viterbi", lambda part, t: decoded.append(part.shape[2]) or viterbi(part, t))
    labels = neural.decode(s, trans)
    paths = np.array(list(product(range(3), repeat=6)))
    totals = s[np.arange(6), :, paths].sum(1) + trans[paths[:, :-1], paths[:, 1:]].sum(1)[:, None]
    assert (labels.T == paths[totals.argmax(0)]).all()
    assert 0 < sum(decoded) < 300
