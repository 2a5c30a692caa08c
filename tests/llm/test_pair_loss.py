"""The loss that quality scores are learned with."""

import numpy as np

from seasonkit.llm import pairwise_quality as quality


def test_every_pair_of_a_good_and_a_poor_document_counts():
    random = np.random.default_rng(1)
    x, weights = random.normal(size=(60, quality.N_FEATURES)), random.normal(size=quality.N_FEATURES) / 9
    sums = np.column_stack([np.ones(60), x])  # each document has a range of scores of its own
    loss, gradient = quality._pair_loss(sums, weights)
    apart = (x[1::2, None] - x[None, ::2]).reshape(-1, quality.N_FEATURES)
    assert np.isclose(loss, np.logaddexp(0, -apart @ weights).mean() + quality.PENALTY / 2 * weights @ weights)
    assert np.allclose(gradient, -(apart / (1 + np.exp(apart @ weights))[:, None]).mean(0) + quality.PENALTY * weights)
