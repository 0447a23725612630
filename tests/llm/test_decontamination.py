"""Tests for greedy string tiling and benchmark contamination detection."""

import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm.decontamination import (
    TEMPLATE_ITEM_THRESHOLD,
    find_leaks,
    flag_contamination,
)
from fundloom.llm.tiling import greedy_string_tiling
from fundloom.operators import joins
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

TEMPLATE = "which of the following is true"
BENCHMARK_ITEMS = [generate_text(seed, 36) for seed in range(4)]
BENCHMARK_ITEMS += [
    f"{TEMPLATE} {generate_text(-n, 14)}" for n in range(1, TEMPLATE_ITEM_THRESHOLD + 3)
]


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        matches = (
            (
                -len(
                    list(
                        itertools.takewhile(
                            lambda pair: pair[0] == pair[1], zip(pattern[i:], text[j:])
                        )
                    )
                ),
                i,
                j,
            )
            for i, j in itertools.product(range(len(pattern)), range(len(text)))
            if pattern[i] == text[j]
        )
        negated_length, i, j = min(matches, default=(0, 0, 0))
        if (length := -negated_length) < min_match:
            return tiles
        pattern[i : i + length], text[j : j + length] = ["used"] * length, [
            "taken"
        ] * length
        tiles.append((i, j, length))


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1), max_size=60),
    st.lists(st.integers(-1, 1), max_size=30),
    st.integers(1, 5),
)
def test_karp_rabin_tiling_matches_reference_implementation(pattern, noise, min_match):
    text = pattern[len(noise) :] + noise + pattern[:9]
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_contamination_flags_match_brute_force_tiling(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    words = BENCHMARK_ITEMS[1].split()
    leaked_passages = [
        BENCHMARK_ITEMS[0].upper().replace(" ", ", "),
        " and also ".join(
            " ".join(words[start : start + 6]) for start in (30, 6, 18, 0, 24, 12)
        ),
        replace_random_words(BENCHMARK_ITEMS[2], 0, 3),
        " ".join(words[:18]),
        " ".join(BENCHMARK_ITEMS[5].split()[:10]),
        f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[2]}",
    ]
    clean_passages = [
        " ".join(words[:17]),
        " ".join(words[:9] * 4),
        " ".join(reversed(words)),
        TEMPLATE,
    ]
    texts = [
        f"{generate_text(50, 20)} {passage} {generate_text(51, 20)}"
        for passage in leaked_passages + clean_passages
    ]
    actual = (
        flag_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.contaminated for row in actual] == [True] * len(leaked_passages) + [
        False
    ] * len(clean_passages)
    for row in actual:
        tokens = re.findall(r"\w+", row.text.lower())
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item.split(), tokens, 4))
            / len(item.split())
            for item in BENCHMARK_ITEMS
        ]
        best_match = (
            (coverages.index(max(coverages)), max(coverages))
            if max(coverages) >= 0.5
            else (None, 0)
        )
        assert (row.n_items, row.item_id, row.coverage) == (
            sum(coverage >= 0.5 for coverage in coverages),
            *best_match,
        )


def test_tiles_report_token_offsets(spark):
    leaks_df = find_leaks(
        make_documents_df(spark, ["x e f g h y z a b c d"]),
        make_benchmark_df(spark, [(9, "a b c d e f g h")]),
    )
    assert leaks_df.select("item_id", "coverage", "tiles").collect() == [
        (9, 1.0, [(0, 7, 4), (4, 1, 4)])
    ]


def test_handles_edge_case_rows(spark):
    edge_case_items = [
        (1, None),
        (2, "very short"),
        (None, BENCHMARK_ITEMS[0]),
        *[(3, BENCHMARK_ITEMS[1])] * 2,
        (4, "la " * 40),
        (5, "法国的首都是哪里？"),
    ]
    benchmark_df = make_benchmark_df(spark, edge_case_items)
    texts = [
        None,
        "",
        "short, very 首都",
        BENCHMARK_ITEMS[0],
        f"{generate_text(9, LONG_TEXT_WORD_COUNT)} {BENCHMARK_ITEMS[1]}",
        "la " * 5000,
    ]
    texts += ["a very short text", "请问法国的首都是哪里呢"]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), ["digest", "coverage"]
    )
    actual = (
        flag_contamination(
            documents_df.union(documents_df.where("doc_id = 3")), benchmark_df
        )
        .sort("doc_id")
        .collect()
    )
    expected = [(0, None)] * 3 + [(1, None)] * 2 + [(1, 3), (1, 4), (1, 2), (1, 5)]
    assert [(row.n_items, row.item_id) for row in actual] == expected
    assert {row.digest for row in actual} == {"mine"}


def test_handles_empty_inputs(spark):
    assert (
        not flag_contamination(
            make_documents_df(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
    assert (
        flag_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ).collect()
        == []
    )
