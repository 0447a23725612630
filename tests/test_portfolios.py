"""Tests for portfolio concentration, overlap groups and market trends."""

import itertools
import math
import random
from datetime import date

import pytest

from fundloom.operators import overlap
from fundloom.operators.components import connected_components
from tests.support import day, extract, master, rows


def make_holdings_df(spark, fields, records):
    return extract(
        spark,
        "portfolio_holdings",
        f"amfi_code {fields}",
        records,
        portfolio_date=day(9),
    )


def random_portfolios():
    """Generate stock weights by fund.

    Includes clusters of exact and near duplicates over a small set of stocks, a chain of overlapping funds,
    and funds dominated by a single stock.
    """
    rng, funds = random.Random(0), {}
    for cluster in range(12):
        base_weights = {
            f"S{stock}": rng.uniform(1, 10)
            for stock in rng.sample(range(25), rng.randint(2, 9))
        }
        for member in range(rng.randint(1, 6)):
            overrides = {
                f"S{rng.randrange(25)}": rng.uniform(1, 12)
                for _ in range(rng.randrange(4))
            }
            funds[f"F{cluster}-{member}"] = base_weights | overrides
    for code, weights in rng.sample(list(funds.items()), 20):
        funds |= {
            f"{code}~{copy}": {s: w * rng.uniform(0.7, 1.3) for s, w in weights.items()}
            for copy in range(4)
        }
    for position in range(9):
        funds[f"chain{position * 4 % 9}"] = {
            f"C{stock}": 20.0 for stock in range(2 * position, 2 * position + 5)
        }
    return funds | {
        "big1": {"S0": 60.0, "X": 40.0},
        "big2": {"S0": 90.0, "Y": 10.0},
        "big3": {"S0": 59.9, "Z": 40.1},
    }


@pytest.fixture
def links_made(monkeypatch):
    """Count the edges passed to ``connected_components`` at each level ("family" or "model")."""
    edge_counts = {}

    def connected_components_spy(edges_df, *endpoint_cols):
        edge_counts.update(edges_df.groupBy("end_a.level").count().collect())
        return connected_components(edges_df, *endpoint_cols)

    monkeypatch.setattr(overlap, "connected_components", connected_components_spy)
    return edge_counts


@pytest.mark.parametrize(
    "tuning", [{}, {"popular_from": 0}, {"popular_from": 10, "block_funds": 3}], ids=str
)
def test_overlap_groups_match_brute_force(spark, links_made, tuning):
    funds = random_portfolios()
    shares = {
        code: {stock: w / sum(weights.values()) for stock, w in weights.items()}
        for code, weights in funds.items()
    }
    groups, degrees = {code: {code} for code in funds}, dict.fromkeys(funds, 0)
    for a, b in itertools.combinations(funds, 2):
        if (
            round(
                sum(
                    min(share, shares[b].get(stock, 0))
                    for stock, share in shares[a].items()
                ),
                9,
            )
            >= 0.6
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    split_rows = [
        (code, stock, weight / 2)
        for code, weights in funds.items()
        for stock, weight in weights.items()
    ] * 2
    invalid_rows = [
        ("big1", None, 500.0),
        (None, "S0", 5.0),
        ("big2", "X", math.inf),
        ("empty", "S0", 0.0),
    ]
    result_df = overlap.portfolio_overlap_groups(
        make_holdings_df(spark, "stock_symbol weight_pct", split_rows + invalid_rows),
        **tuning,
    )
    assert rows(result_df) == sorted(
        (code, min(groups[code]), len(groups[code]), degrees[code]) for code in funds
    )
    assert len(groups["chain0"]) == 9 and links_made.keys() == {"family", "model"}


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, links_made):
    num_funds = 3000
    holdings_df = spark.range(num_funds * 12).selectExpr(
        "format_string('%04d', id div 12) AS amfi_code",
        "string(id % 12) AS stock_symbol",
        "10 + pmod(hash(id), 1000) / 1000 AS weight_pct",
        "date'2024-01-01' AS portfolio_date",
    )
    result_df = (
        overlap.portfolio_overlap_groups(holdings_df)
        .groupBy("group_code", "group_size", "linked_funds")
        .count()
    )
    assert rows(result_df) == [("0000", num_funds, num_funds - 1, num_funds)]
    assert sum(links_made.values()) < 100
