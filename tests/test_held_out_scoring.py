import numpy as np

from barloom.models.screen import prepare_train_test_rows
from barloom.models.symbol_forests import fit_and_score
from barloom.sources.folders import checkpoint_to_shared_folder
from tests.support import make_bars_df, rows_of


def test_scoring_only_test_rows_preserves_their_confidence_scores(spark):
    prices = 100 * np.cumprod(
        1 + np.random.default_rng(0).normal(0, 0.02, size=(2, 120)), axis=1
    )
    dataset = checkpoint_to_shared_folder(
        prepare_train_test_rows(make_bars_df(spark, A=prices[0], B=prices[1]))
    )
    columns = ("role", "confidence")
    all_scores = rows_of(fit_and_score(dataset), "symbol", "bar_date", *columns)
    expected = [
        (*key, role, confidence if role == "test" else None)
        for *key, role, confidence in all_scores
    ]
    assert (
        rows_of(fit_and_score(dataset, tests_only=True), "symbol", "bar_date", *columns)
        == expected
    )
