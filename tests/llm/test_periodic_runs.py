"""Test periodic run detection against a brute-force search over every word and period. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm.periodic_runs import collapse_runs, find_runs
from fundloom.llm.periodic_tiles import RunRule, z_function
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(words, rule=RunRule()):
    """Return (start, length, period) tuples sorted by start and period, keeping the smallest period of each span."""
    word_hashes = np.array([hash(word) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // rule.min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_hashes[period:] == word_hashes[:-period],
                prepend=False,
                append=False,
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(rule.min_length, rule.min_exponent * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def looping_text(seed):
    """Generate adjacent and nested runs over a small vocabulary, with lengths near the detection thresholds."""
    rng = random.Random(seed)

    def generate_segment(depth):
        if depth == 0:
            return rng.choices("abcdefg"[: rng.choice([2, 3, 7])], k=rng.randint(1, 9))
        phrase = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_segment(rng.randrange(depth))
        ]
        length = max(24, 3 * len(phrase)) + rng.choice(
            [-2, -1, 0, 0, 1, rng.randrange(40)]
        )
        return (phrase * length)[:length]

    return " ".join(
        word
        for _ in range(rng.randint(1, 4))
        for word in generate_segment(rng.randrange(4))
    )


def fibonacci_text(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(0, 45))
def test_z_function(words, num_shifts):
    def common_prefix_length(shift):
        return next(
            (
                n
                for n, pair in enumerate(zip(words, words[shift:]))
                if len(set(pair)) > 1
            ),
            len(words) - shift,
        )

    assert z_function(words, num_shifts) == [
        common_prefix_length(shift) for shift in range(min(num_shifts, len(words)))
    ]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(min_length=5, min_exponent=2)])
def test_runs_and_collapsed_texts_match_brute_force(spark, like_a_cluster, rule):
    boundary_texts = [
        " ".join(
            [f"p{n}" for n in range(offset)]
            + [f"w{n % period}" for n in range(max(24, 3 * period) - shortfall)]
        )
        for period in (1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64)
        for offset in range(0, 34, 3)
        for shortfall in (0, 1)
    ]
    texts = [
        *map(looping_text, range(400)),
        *boundary_texts,
        fibonacci_text(3000),
        generate_text(1, 500),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in collapse_runs(make_documents_df(spark, texts), rule).collect()
    }
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        expected = reference_find_runs(split_words(text), rule)
        assert list(map(tuple, rows_by_id[doc_id].runs)) == expected, text
        assert rows_by_id[doc_id].collapsed_text == reference_collapse_runs(
            split_words(text), expected
        )


def test_finds_and_collapses_nested_runs(spark):
    phrase = ["la"] * 24 + ["and", "again"]
    df = make_documents_df(spark, [" ".join(["sing"] + phrase * 3 + ["end"])])
    assert rows(find_runs(df.union(df))) == [
        (0, 1, 24, 1),
        (0, 1, 78, 26),
        (0, 27, 24, 1),
        (0, 53, 24, 1),
    ]
    assert rows(collapse_runs(df), "collapsed_text") == [("sing la and again end",)]


def test_very_long_texts_are_searched_without_truncation(spark):
    period = LONG_TEXT_WORD_COUNT // 3
    phrase = " ".join(f"w{n}" for n in range(period))
    texts = [
        f"x {phrase} {phrase} {phrase}",
        "a " * LONG_TEXT_WORD_COUNT,
        generate_text(2, LONG_TEXT_WORD_COUNT) + " <>" + " b" * 24,
    ]
    actual = collapse_runs(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    expected = [
        [(1, 3 * period, period)],
        [(0, LONG_TEXT_WORD_COUNT, 1)],
        [(LONG_TEXT_WORD_COUNT + 1, 24, 1)],
    ]
    assert [list(map(tuple, row.runs)) for row in actual] == expected
    assert [row.collapsed_text for row in actual] == [
        f"x {phrase}",
        "a",
        texts[2][:-46],
    ]


def test_edge_case_rows(spark):
    ascii_run = "\ta\x0bb\r\n" * 12
    unicode_run = "é " * 30
    single_token = "a " * 30 + "a\x1c" * 30
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ascii_run),
        (4, ascii_run),
        (4, unicode_run),
        (5, single_token),
    ]
    records += [(None, ascii_run), (None, unicode_run)]
    df = with_conflicting_columns(
        make_df(spark, "doc_id int, text string", records),
        ["runs", "start", "period", "words"],
    )
    collapsed_df = collapse_runs(df)
    assert collapsed_df.columns == [name for name in df.columns if name != "runs"] + [
        "runs",
        "collapsed_text",
    ]
    actual = rows(
        collapsed_df.selectExpr(
            "doc_id", "collapsed_text", "size(runs)", "concat(key, start, `a.b`)"
        )
    )
    assert {row[3] for row in actual} == {"mine" * 3}
    expected_collapsed = [(None, "a b", 1), (None, "é", 1)], [
        (4, "a b", 1),
        (4, "a b", 1),
        (4, "é", 1),
    ]
    assert [row[:3] for row in actual] == [
        *expected_collapsed[0],
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        *expected_collapsed[1],
        (5, single_token, 0),
    ]
    assert rows(collapse_runs(df.limit(0))) == rows(find_runs(df.limit(0))) == []
    with pytest.raises(ValueError):
        RunRule(min_exponent=1)
