import datetime
import math
import random

import numpy as np
import pytest

from armfold.functions.betaprior import digamma
from armfold.operators.blocks import even_blocks
from armfold.operators.rates import pooled_rates, reward_change_points
from helpers import log


def _log_beta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _likelihood(a, b, weights):
    return sum(_log_beta(a + x, b + y) for x, y in weights) - len(weights) * _log_beta(a, b)


def _arms(spark, weights):
    rows = [("i", str(k), 5, a, b) for k, (a, b) in enumerate(weights)]
    return spark.createDataFrame(rows, "issue string, label string, n long, alpha long, beta long")


def _spread_weights():
    rng = random.Random(2)
    shares = [rng.betavariate(2, 6) for _ in range(80)]
    sizes = [rng.choice([2, 5, 40, 3000]) for _ in shares]
    return [(1 + round(s * n), 1 + n - round(s * n)) for s, n in zip(shares, sizes)]


@pytest.mark.parametrize("weights", [
    _spread_weights(),
    [(3, 9)],                          # one arm
    [(10, 30)] * 50,                   # equal rates: as narrow a prior as allowed
    [(1, 5000), (5000, 1)] * 20,       # extremes only
    [(1, 1)] * 3,
], ids=["spread", "one", "equal", "extremes", "few"])
def test_no_prior_on_a_fine_grid_is_likelier(spark, weights):
    rows = pooled_rates(_arms(spark, weights)).collect()
    assert len(rows) == len(weights)
    (a, b), = {(r.prior_alpha, r.prior_beta) for r in rows}
    assert a > 0 and b > 0 and a + b <= 10_000 * (1 + 1e-12)
    reached = _likelihood(a, b, weights)
    for size in np.geomspace(0.01, 10_000, 60):
        for mean in np.linspace(0.005, 0.995, 100):
            assert _likelihood(mean * size, (1 - mean) * size, weights) <= reached + 1e-5
    for near in (0.999, 1.001):
        assert _likelihood(a * near, b, weights) <= reached + 1e-5 or a * near + b > 10_000
        assert _likelihood(a, b * near, weights) <= reached + 1e-5 or a + b * near > 10_000
    for r in rows:
        low, high = sorted([r.alpha / (r.alpha + r.beta), a / (a + b)])
        assert low - 1e-12 <= r.pooled_rate <= high + 1e-12


def test_digamma():
    assert digamma(np.array([1.0, 0.5])) == pytest.approx([-0.5772156649015329, -1.9635100260214235], abs=1e-12)
    x = np.array([1e-6, 0.3, 7.0, 1e6])
    assert digamma(x + 1) - digamma(x) == pytest.approx(1 / x, rel=1e-9)


def test_changes_do_not_depend_on_how_the_log_is_cut(spark):
    # Made-up events: arm a changes from draws to rewards at position 30, b only has draws, c one event.
    rows = [(s, "reward" if s >= 30 else "draw", "i", "a") for s in range(60)]
    rows += [(s, "draw", "i", "b") for s in range(100, 110)] + [(200, "draw", "i", "c")]
    events = spark.createDataFrame(rows, "seq long, action string, issue string, label string")
    for per_block in (7, 1000):
        got = {r.label: r for r in reward_change_points(events, even_blocks(events, per_block)).collect()}
        assert set(got) == {"a", "b"}
        assert (got["a"].change_seq, got["a"].share_before, got["a"].share_after) == (30, 0.0, 1.0)
        assert got["a"].gain == round(60 * math.log(2), 6)
        assert (got["b"].change_seq, got["b"].gain) == (101, 0.0)
