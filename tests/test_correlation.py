import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from barloom.functions.pearson import pairwise_pearson
from barloom.models.factor import leading_factor
from barloom.operators import correlation
from barloom.operators.components import connected_components
from barloom.operators.similar_pairs import choose_lsh_params, find_similar_pairs
from barloom.plans.comovement import (
    correlated_pairs_approx,
    correlation_matrix_by_line,
    list_market_factor,
)
from barloom.plans.comovement_sql import NON_CONSTANT_RETURNS
from tests.support import make_df, rows_of, run_sql

SYMBOLS = [f"S{n:03d}" for n in range(600)]


def make_series_blocks(spark, values: np.ndarray, block_size: int):
    """Build series blocks for one group, with one series per row and its one-step lead as `next_values`."""
    series = {
        "symbol": SYMBOLS[: len(values)],
        "keys": [np.arange(values.shape[1], dtype=np.int32)] * len(values),
        "values": list(values),
        "next_values": list(np.roll(values, -1, axis=1)),
    }
    members = make_df(
        spark,
        [("G", symbol) for symbol in series["symbol"]],
        "group string, symbol string",
    )
    return correlation.assign_series_blocks(
        members, spark.createDataFrame(pa.table(series)), "group", block_size
    )


def make_vectors_df(spark, values: np.ndarray):
    centred = values - values.mean(axis=1, keepdims=True)
    unit_vectors = list(centred / np.linalg.norm(centred, axis=1, keepdims=True))
    columns = {
        "list_name": ["G"] * len(unit_vectors),
        "symbol": SYMBOLS[: len(unit_vectors)],
        "values": unit_vectors,
    }
    return spark.createDataFrame(pa.table(columns))


def pivot_zero_filled_returns(returns: pd.DataFrame) -> pd.DataFrame:
    return returns.pivot(index="symbol", columns="bar_date", values="move").fillna(0)


def assert_leading_component(result: pd.DataFrame, values: np.ndarray):
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(values))
    expected_loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(
        result.sort_values("symbol").loading, expected_loadings, atol=1e-9
    )
    np.testing.assert_allclose(result.explained_share, eigenvalues[-1] / len(values))


@pytest.fixture(scope="module")
def holed() -> np.ndarray:
    rng = np.random.default_rng(1)
    values = np.where(rng.random((25, 40)) < 0.2, np.nan, rng.normal(size=(25, 40)))
    values[3], values[4], values[10:16] = 0.1, np.nan, values[9]
    return values


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        (5, 7),
        elements=st.sampled_from([np.nan, 0.1, 0.1, 0.3, -2.0, 1e6, 1e6 + 1]),
    )
)
def test_pairwise_pearson_matches_numpy_corrcoef(values):
    n_shared, corr = pairwise_pearson(values, values)
    for i, j in np.ndindex(corr.shape):
        pair = values[[i, j]][:, ~np.isnan(values[i] + values[j])]
        both_vary = all(len(set(series)) > 1 for series in pair)
        assert n_shared[i, j] == pair.shape[1]
        np.testing.assert_allclose(
            corr[i, j], np.corrcoef(pair)[0, 1] if both_vary else np.nan, atol=1e-9
        )


def test_computes_correlation_matrix_from_external_panel_csv(spark, tmp_path):
    (tmp_path / "mine.csv").write_bytes(
        b",A,B,C,K\r\n0,1,2,4,5\r\n1,2,4,3,5\r\n2,3,,2,5\r\n3,4,8,1,5\r\n"
    )
    matrix = correlation_matrix_by_line(
        spark, str(tmp_path), panels_path=str(tmp_path / "mine.csv")
    )
    assert matrix.count() == 16
    assert rows_of(
        matrix.filter("list_name = 'mine' AND symbol_a = 'B'"),
        "symbol_b",
        "n_lines",
        "corr",
    ) == [
        ("A", 3, pytest.approx(1)),
        ("B", 3, 1),
        ("C", 3, pytest.approx(-1)),
        ("K", 3, None),
    ]


def test_tiled_correlation_matrix_is_complete_and_symmetric(spark, holed):
    pairs = correlation.compute_correlation_matrix(
        make_series_blocks(spark, holed, block_size=2), "group"
    ).toPandas()
    matrix = pairs.pivot(index="symbol_a", columns="symbol_b", values="corr").to_numpy()
    np.testing.assert_allclose(matrix, pd.DataFrame(holed.T).corr(), atol=1e-12)
    np.testing.assert_array_equal(matrix, matrix.T)
    assert len(pairs) == 25 * 25
    assert set(np.nan_to_num(matrix.diagonal(), nan=1)) == {1}


@pytest.mark.parametrize("lagged", [False, True])
def test_tiled_top_k_matches_global_top_k(spark, holed, lagged):
    top_pairs = correlation.find_top_correlated(
        make_series_blocks(spark, holed, block_size=8), "group", 3, 25, lagged
    )
    n_shared, corr = pairwise_pearson(
        np.roll(holed, -1, axis=1) if lagged else holed, holed
    )
    expected = []
    for i in range(25):
        candidates = [
            j
            for j in range(25)
            if (lagged or i != j) and n_shared[i, j] >= 25 and corr[i, j] >= -1
        ]
        candidates.sort(
            key=lambda j: -round(abs(corr[i, j]) if lagged else corr[i, j], 9)
        )
        expected += [
            (SYMBOLS[i], rank, SYMBOLS[j])
            for rank, j in enumerate(candidates[:3], start=1)
        ]
    assert rows_of(top_pairs, "symbol_a", "rank", "symbol_b") == expected


def test_identical_series_are_connected_by_sparse_edges(spark):
    values = np.tile(np.random.default_rng(2).normal(size=(2, 70)), (100, 1))
    edges = correlation.find_spanning_edges(
        make_series_blocks(spark, values, block_size=100), "group", 0.8, 60
    )
    assert edges.count() <= 4 * len(values)
    assert rows_of(connected_components(edges)) == [
        (SYMBOLS[n], SYMBOLS[n % 2]) for n in range(2, 200)
    ]


def test_connected_components_handles_long_chains(spark):
    chains = np.random.default_rng(3).permutation(120).reshape(2, 60).tolist()
    edges = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])] + [
        (500, 500)
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        rows_of(connected_components(make_df(spark, edges, "a int, b int"))) == expected
    )


def test_lsh_finds_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    values = np.repeat(rng.normal(size=(300, 120)), 2, axis=0) + rng.normal(
        0, 0.33, size=(600, 120)
    )
    exact_corr = np.triu(np.corrcoef(values), 1)
    expected = {
        (SYMBOLS[i], SYMBOLS[j]): exact_corr[i, j]
        for i, j in zip(*np.nonzero(exact_corr >= 0.9))
    }
    actual = rows_of(
        find_similar_pairs(make_vectors_df(spark, values), 0.9, bucket_size=16)
    )
    assert 100 < len(expected) < 300
    assert len(actual) >= 0.99 * len(expected)
    assert all(corr == pytest.approx(expected[a, b]) for a, b, corr in actual)


def test_lsh_candidate_fraction_decreases_with_input_size():
    lsh_params = [
        choose_lsh_params(n_series, 0.9, 256) for n_series in (100, 10**4, 10**6, 10**8)
    ]
    candidate_fractions = [bands / 2**bits for bands, bits in lsh_params]
    assert candidate_fractions == sorted(candidate_fractions, reverse=True)
    assert candidate_fractions[0] == 1 and candidate_fractions[-1] < 0.001


def test_approx_correlated_pairs_match_brute_force(outcome, market):
    matrix = (
        pivot_zero_filled_returns(run_sql(market, NON_CONSTANT_RETURNS).to_pandas())
        .T.corr()
        .stack()
    )
    expected = {
        pair: corr for pair, corr in matrix.items() if pair[0] < pair[1] and corr >= 0.9
    }
    actual = outcome(correlated_pairs_approx).rows.set_index(["symbol_a", "symbol_b"])[
        "corr"
    ]
    assert len(expected) >= 10
    assert actual.to_dict() == pytest.approx(expected)


def test_list_market_factor_matches_first_principal_component(outcome, market):
    returns_sql = f"SELECT DISTINCT list_name, r.* FROM ({NON_CONSTANT_RETURNS}) r JOIN symbol_lists USING (symbol)"
    returns = run_sql(market, returns_sql).to_pandas()
    returns_by_list = {
        name: pivot_zero_filled_returns(rows)
        for name, rows in returns.groupby("list_name")
    }
    result = outcome(list_market_factor).rows
    assert set(result.list_name) == {
        name for name, values in returns_by_list.items() if len(values) >= 2
    }
    for name, loadings in result.groupby("list_name"):
        assert_leading_component(loadings, returns_by_list[name].to_numpy())


def test_leading_factor_is_accurate_after_multi_pass_reduction(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=30) * rng.normal(0.5, 1, size=(300, 1)) + rng.normal(
        size=(300, 30)
    )
    assert_leading_component(
        leading_factor(make_vectors_df(spark, values), block_size=20).toPandas(), values
    )


def test_skewed_bucket_is_shuffled_once_and_returns_all_pairs(spark, stages):
    rng = np.random.default_rng(6)
    values = rng.normal(size=120) + rng.normal(0, 0.4, size=(600, 120))
    exact_corr = np.triu(np.corrcoef(values), 1)
    vectors = make_vectors_df(spark, values)
    expected = {
        (SYMBOLS[i], SYMBOLS[j]): exact_corr[i, j]
        for i, j in zip(*np.nonzero(exact_corr >= 0.9))
    }
    single_block_pairs = rows_of(find_similar_pairs(vectors, 0.9, bucket_size=600))
    assert sum(stage.shuffleWriteBytes() for stage in stages()) < 1.5 * values.nbytes
    multi_block_pairs = rows_of(
        find_similar_pairs(vectors, 0.9, bucket_size=600, block_size=100)
    )
    for actual in (single_block_pairs, multi_block_pairs):
        assert len(actual) == len(expected) > 100
        assert {(a, b): corr for a, b, corr in actual} == pytest.approx(expected)
