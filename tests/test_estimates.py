import numpy as np

from barloom.plans.bars import coverage_counts_approx
from barloom.plans.bars_sql import EXACT_COVERAGE_COUNTS
from barloom.plans.signals import feature_quantiles_approx
from barloom.plans.signals_sql import SORTED_MONTHLY_FEATURES
from tests.support import run_sql


def test_coverage_estimates_are_within_five_percent(outcome, market):
    exact = run_sql(market, EXACT_COVERAGE_COUNTS).to_pandas()
    joined = outcome(coverage_counts_approx).rows.merge(
        exact, how="outer", on=["period", "n_rows"]
    )
    assert len(joined) == len(exact)
    for metric in ("symbols", "bars"):
        error = (joined[f"{metric}_estimate"] - joined[f"n_{metric}"]).abs()
        assert (error <= np.maximum(2, 0.05 * joined[f"n_{metric}"])).all()


def test_approx_quantiles_are_within_rank_error_bound(outcome, market):
    exact = run_sql(market, SORTED_MONTHLY_FEATURES).to_pandas()
    joined = outcome(feature_quantiles_approx).rows.merge(exact, how="outer")
    assert len(joined) == 7 * len(exact)
    for row in joined.itertuples():
        ranks = 1 + np.flatnonzero(
            np.isclose(row.sorted, row.estimate, rtol=1e-12, atol=1e-12)
        )
        assert row.n_values == len(row.sorted)
        assert (
            np.abs(ranks - row.n_values * row.pct / 100).min()
            <= 0.001 * row.n_values + 1
        )
