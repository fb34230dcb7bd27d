import numpy as np
import pytest

from barloom.models import small_forests
from barloom.models.forest import fit_forest
from barloom.models.small_forests import SmallForestTrainer


@pytest.mark.parametrize("set_sizes", [[1], [2, 1, 57, 57, 118], [255, 3], [256, 3]])
@pytest.mark.parametrize(
    "values", [[0.0], [0.0, 1.0], [-np.inf, 0, 1, np.inf, np.nan], np.arange(500) / 7]
)
def test_small_forest_trainer_matches_fit_forest_exactly(set_sizes, values):
    rng = np.random.default_rng(0)
    x = rng.choice(values, size=(sum(set_sizes), 3))
    y = rng.integers(2, size=sum(set_sizes))
    x[:, 0] = x[:, 0] > np.median(values[:-1] if len(values) > 1 else values)
    with np.errstate(invalid="ignore"):
        small_forest = SmallForestTrainer().grow(x, y, set_sizes)
        reference_forest = fit_forest(x, y, 2, set_sizes=set_sizes)
    for actual, expected in zip(small_forest, reference_forest):
        np.testing.assert_array_equal(actual, expected)


def test_equal_size_training_sets_reuse_bootstrap_sample(monkeypatch):
    calls, bootstrap = [], small_forests.bootstrap
    monkeypatch.setattr(
        small_forests, "bootstrap", lambda *args: calls.append(args) or bootstrap(*args)
    )
    rng = np.random.default_rng(0)
    trainer = SmallForestTrainer()
    for _ in range(2):
        trainer.grow(rng.normal(size=(90, 3)), rng.integers(2, size=90), [30] * 3)
    assert len(calls) == 1
