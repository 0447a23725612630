"""Tests for language identification with rank-order n-gram profiles."""

import re
from collections import Counter

import pytest

from fundloom.llm.language import identify_language, train_language_profiles
from tests.llm.corpus import (
    SYLLABLES,
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

LABELLED_TEXTS = [
    (lang, generate_text(seed, 60, lang)) for lang in SYLLABLES for seed in range(8)
]


def build_ngram_profile(text, size):
    words = [f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {b" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_case_rows = [(None, generate_text(0, 500, "de")), ("en", None), ("xx", "123")]
    return train_language_profiles(
        make_df(spark, "lang string, text string", LABELLED_TEXTS + edge_case_rows),
        size=200,
    )


def test_distances_match_brute_force_and_held_out_texts_are_recognised(spark, profiles):
    expected = [lang for lang in SYLLABLES for _ in range(4)]
    texts = [
        generate_text(100 + i, 4 + 3 * i, lang).title() + ", 42!"
        for i, lang in enumerate(expected)
    ]
    lang_profiles = [
        {
            ngram: rank
            for rank, ngram in enumerate(
                build_ngram_profile(
                    " ".join(t for label, t in LABELLED_TEXTS if label == lang), 200
                )
            )
        }
        for lang in SYLLABLES
    ]
    actual = (
        identify_language(make_documents_df(spark, texts), profiles, document_ngrams=80)
        .sort("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in actual] == expected
    for row in actual:
        doc_profile = list(enumerate(build_ngram_profile(row.text, 80)))
        best, second_best, _ = sorted(
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else 200
                for rank, ngram in doc_profile
            )
            for ranks in lang_profiles
        )
        assert (row.distance, row.score) == pytest.approx(
            (best / 200 / len(doc_profile), 1 - best / second_best)
        )


def test_distinguishes_600_languages(spark):
    df = make_df(
        spark,
        "lang string, text string",
        [(f"l{i}", generate_text(i, 12)) for i in range(600)],
    )
    assert (
        identify_language(df, train_language_profiles(df))
        .where("lang_pred = lang AND distance = 0")
        .count()
        == 600
    )


def test_edge_case_rows(spark, profiles):
    texts = [None, "", "12 %$ ́", generate_text(1, LONG_TEXT_WORD_COUNT, "ru"), "q"]
    df = make_documents_df(spark, texts).union(
        make_df(spark, "doc_id bigint, text string", [(None, "ung keit")] * 2)
    )
    actual = (
        identify_language(with_conflicting_columns(df, ["score", "lang"]), profiles)
        .sort("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in actual] == [
        "de",
        "de",
        "und",
        "und",
        "und",
        "ru",
        "de",
    ]
    assert [row.score > 0 for row in actual] == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert actual[0]["a.b"] == "mine"


def test_empty_inputs(spark, profiles):
    empty_profiles = train_language_profiles(
        make_df(spark, "lang string, text string", [])
    )
    assert identify_language(
        make_documents_df(spark, ["words"]), empty_profiles
    ).first()[2:] == ("und", 0, 1)
    assert identify_language(make_documents_df(spark, []), profiles).collect() == []
