"""Tests for correlation matrices and peer search against NumPy all-pairs correlations."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fundloom.operators.peer_forest import build_peer_forest
from fundloom.queries import funds as queries
from fundloom.queries.statements import get_statement_sql
from fundloom.session import stored
from tests.support import run_duckdb_query, prices, rows, get_sample_folder


def make_prices_from_returns(spark, codes, returns, **extra_navs):
    navs = np.cumprod(np.hstack([np.ones((len(returns), 1)), 1 + returns]), axis=1)
    return prices(spark, **dict(zip(codes, navs.tolist())), **extra_navs)


def make_return_vectors_df(spark, codes, returns):
    return stored(
        spark.createDataFrame(
            pa.table({"amfi_code": codes, "returns": returns.tolist()})
        )
    )


def assert_peer_accuracy(peers_df, codes, returns, share=1.0):
    exact_corr = np.corrcoef(returns)
    np.fill_diagonal(exact_corr, -np.inf)
    peers_by_fund = peers_df.toPandas().sort_values("rank").groupby("amfi_code")
    assert sorted(peers_by_fund.groups) == sorted(codes)
    shortfalls = []
    for code, fund_peers in peers_by_fund:
        corr_row = exact_corr[codes.index(code)]
        assert (
            list(fund_peers["rank"]) == [1, 2, 3, 4, 5]
            and fund_peers.peer_code.is_unique
        )
        assert list(fund_peers.correlation) == pytest.approx(
            [corr_row[codes.index(peer)] for peer in fund_peers.peer_code], abs=1e-9
        )
        sort_keys = list(zip(-fund_peers.correlation, fund_peers.peer_code))
        assert sort_keys == sorted(sort_keys)
        shortfalls.append(np.sort(corr_row)[-5:].mean() - fund_peers.correlation.mean())
    assert np.mean(np.array(shortfalls) <= 0.02) >= share


def test_peer_forest_needs_few_trees_despite_duplicate_return_vectors(spark):
    rng = np.random.default_rng(2)
    style_factors = rng.normal(size=(60, 80))[rng.integers(60, size=3000)]
    returns = 3 * rng.normal(size=80) + 2 * style_factors + rng.normal(size=(3000, 80))
    returns[:1000] = returns[0]
    codes = [f"F{n:04d}" for n in range(3000)]
    forest = build_peer_forest(
        make_return_vectors_df(spark, codes, returns), 5, 0.02, 0.95, cell_funds=100
    )
    assert forest.trees <= 6 and forest.audited_share > 0.97
    assert_peer_accuracy(forest.peers, codes, returns, share=0.95)


def test_peer_forest_adds_trees_until_audit_passes_and_deduplicates_pairs(spark):
    codes = [f"F{n:04d}" for n in range(2000)]
    returns = np.random.default_rng(3).normal(size=(2000, 10))
    forest = build_peer_forest(
        make_return_vectors_df(spark, codes, returns), 5, 0.02, 0.95, cell_funds=200
    )
    assert 2 < forest.trees < 10
    assert_peer_accuracy(forest.peers, codes, returns, share=0.95)


def test_correlated_peers_are_accurate_on_sample_extracts(spark):
    folder = get_sample_folder("sf0.01")
    aligned_pdf = run_duckdb_query(
        get_statement_sql("aligned_returns"), folder
    ).to_pandas()
    returns = aligned_pdf.pivot(
        index="amfi_code", columns="date", values="simple_return"
    )
    returns = returns[returns.nunique(axis=1) > 1]
    assert_peer_accuracy(
        queries.correlated_peers(spark, folder), list(returns.index), returns.to_numpy()
    )
