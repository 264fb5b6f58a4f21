"""The line model against an enumeration of all labellings, and the bound on its training lines."""

import itertools

import numpy as np

from turnstile.llm.line_quality import FEATURES, LineField, stretches, with_neighbours


def test_marginals_equal_an_enumeration_of_all_labellings():
    rng = np.random.default_rng(3)
    bounds = np.array([0, 1, 6, 8, 12])
    lines = with_neighbours(rng.normal(size=(12, FEATURES)), bounds)
    field = LineField(rng.normal(size=3 * FEATURES) * 0.3, rng.normal(size=(2, 2)))
    good, pairs, total = field.marginals(lines, bounds)
    want_pairs = np.zeros((2, 2))
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        weights, labels = [], list(itertools.product((0, 1), repeat=b - a))
        for labelling in labels:
            own = sum(lines[a + i] @ field.weights for i, label in enumerate(labelling) if label)
            weights.append(np.exp(own + sum(field.moves[x, y] for x, y in zip(labelling, labelling[1:]))))
        assert np.isclose(np.log(sum(weights)), total[n])
        chance = np.array(weights) / sum(weights)
        assert np.allclose(chance @ np.array(labels), good[a:b])
        for p, labelling in zip(chance, labels):
            for x, y in zip(labelling, labelling[1:]):
                want_pairs[x, y] += p
    assert np.allclose(pairs, want_pairs)


def test_long_texts_train_with_a_stretch_of_lines():
    bounds = np.array([0, 3, 5003, 5004])
    lines, kept = stretches(bounds, np.arange(5004), 64)
    assert kept.tolist() == [0, 3, 67, 68]
    assert lines[:3].tolist() == [0, 1, 2] and lines[-1] == 5003
    assert (np.diff(lines[3:67]) == 1).all() and 3 <= lines[3] and lines[66] < 5003
