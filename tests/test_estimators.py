import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from barloom.models import forest as forests
from barloom.models.forest import LEAF, fit_forest


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def holdout_accuracy(x, y):
    forest = fit_forest(x[:400], y[:400], n_classes=3)
    return (forest.probabilities(x[400:]).argmax(axis=1) == y[400:]).mean()


def test_forest_learns_synthetic_rule_and_identifies_informative_features(rng):
    x = rng.normal(size=(800, 9))
    y = np.where(x[:, 2] > 0.5, 2, x[:, 6] > 0)
    assert holdout_accuracy(x, y) > 0.95
    assert set(fit_forest(x, y, 3).impurity_decrease(9).argsort()[-2:]) == {2, 6}


def test_forest_has_chance_accuracy_on_random_labels(rng):
    assert (
        0.4
        < holdout_accuracy(rng.normal(size=(800, 3)), rng.integers(2, size=800))
        < 0.6
    )


def test_leaves_are_pure_when_most_features_are_constant(rng):
    x = np.zeros((60, 50))
    y = rng.integers(3, size=60)
    x[:, 17] = 1 + np.arange(60) * np.finfo(float).eps
    forest = fit_forest(x, y, 3)
    assert (
        np.count_nonzero(forest.counts[:, forest.feature == LEAF], axis=0) == 1
    ).all()
    assert (forest.probabilities(x).argmax(axis=1) == y).all()


def test_trees_use_independent_bootstrap_and_feature_samples(rng):
    forest = fit_forest(rng.normal(size=(200, 3)), rng.integers(2, size=200), 2)
    root_counts = forest.counts[:, :100]
    assert (root_counts.sum(axis=0) == 200).all() and 4 < root_counts[0].std() < 10
    splits_per_feature = np.bincount(forest.feature[forest.feature != LEAF])
    np.testing.assert_allclose(
        splits_per_feature / splits_per_feature.sum(), 1 / 3, atol=0.03
    )


@settings(deadline=None, database=None, max_examples=50)
@given(
    x=arrays(
        float,
        (8, 3),
        elements=st.sampled_from([0.0, 1.0, -1e308, 1e308, np.inf, np.nan]),
    ),
    y=arrays(int, 8, elements=st.integers(0, 1)),
)
def test_probabilities_are_valid_for_extreme_and_non_finite_inputs(x, y):
    probabilities = fit_forest(x, y, n_classes=3).probabilities(x)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities.min() >= 0
    assert (probabilities[:, np.setdiff1d([0, 1, 2], y)] == 0).all()


def test_batched_training_matches_standalone_training(rng):
    x = rng.normal(size=(101, 3)).round(1)
    y = rng.integers(2, size=101)
    batched_forests = fit_forest(x, y, 2, set_sizes=[1, 40, 60])
    expected = fit_forest(x[1:41], y[1:41], 2).probabilities(x)
    np.testing.assert_array_equal(batched_forests.probabilities(x, owner=1), expected)
    np.testing.assert_array_equal(batched_forests.of(1).probabilities(x), expected)
    np.testing.assert_array_equal(
        batched_forests.of(1).probabilities(x[5:6]), expected[5:6]
    )


@pytest.mark.parametrize("n_classes", [2, 3])
def test_compact_splitter_avoids_sorting_each_imputed_value_without_changing_trees(
    rng, monkeypatch, n_classes
):
    x = rng.normal(size=(200, 64)).round(1)
    y = rng.integers(n_classes, size=200)
    x[rng.random(x.shape) < 0.9] = 0.01
    original_rated_cuts = forests._CompactSplitter._rated_cuts
    n_sorted = []

    def spy_rated_cuts(splitter, entries, totals):
        n_sorted.append(len(entries) / len(totals))
        return original_rated_cuts(splitter, entries, totals)

    monkeypatch.setattr(forests._CompactSplitter, "_rated_cuts", spy_rated_cuts)
    compact_forest = fit_forest(x, y, n_classes)
    assert max(n_sorted) < len(x) / 8
    monkeypatch.setattr(forests, "_MAX_COMPACT_ROWS", 0)
    for actual, expected in zip(compact_forest, fit_forest(x, y, n_classes)):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("n_features", [1, 3, 40])
@pytest.mark.parametrize("imputed_share", [0, 0.5, 0.97])
@pytest.mark.filterwarnings("error")
def test_samples_are_counted_only_at_roots_without_changing_trees(
    rng, monkeypatch, n_features, imputed_share
):
    x = rng.normal(size=(120, n_features)).round(1)
    y = rng.integers(3, size=120)
    x[rng.random(x.shape) < imputed_share] = 0.01
    original_fill = forests.Growth._fill
    fill_calls = []
    monkeypatch.setattr(
        forests.Growth,
        "_fill",
        lambda *args: fill_calls.append(1) or original_fill(*args),
    )
    compact_forest = fit_forest(x, y, 3)
    assert len(fill_calls) == 1
    monkeypatch.setattr(forests, "_MAX_COMPACT_ROWS", 0)
    for actual, expected in zip(compact_forest, fit_forest(x, y, 3)):
        np.testing.assert_array_equal(actual, expected)


def test_prediction_uses_bounded_batches_and_matches_per_row_results(rng):
    lookup_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, *args, **kwargs):
            lookup_sizes.append(indices.size)
            return np.asarray(self).take(indices, *args, **kwargs)

    forest = fit_forest(rng.normal(size=(80, 4)), rng.integers(3, size=80), 3)
    x = rng.normal(size=(900, 4))
    probabilities = forest.probabilities(x.view(SpyArray))
    assert max(lookup_sizes) < len(x) * forest.n_trees / 4
    np.testing.assert_array_equal(
        probabilities, np.vstack([forest.probabilities(row[None]) for row in x])
    )
