"""Tests for the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fundloom.llm import shards
from fundloom.llm.suffix_tree import BACKOFF_CHOICES, score_documents, train_suffix_tree
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import make_df

PHRASES = [
    "red fox runs far",
    "old fox runs home",
    "a b c d",
    "x b c e",
    "Ünder The\tsky",
]


def generate_phrase_text(seed, length):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([*PHRASES, generate_text(rng.random(), 1)]) for _ in range(length)
    )


TRAINING_TEXTS = [generate_phrase_text(seed, 12) for seed in range(60)] + [None, ""]


def extract_token_contexts(text):
    """Return (context, token) pairs with up to three tokens of context. None marks the start and end of a text."""
    tokens = [None, *re.findall(rb"\S+", (text or "").encode().lower()), None]
    return [
        (tuple(tokens[max(0, i - 3) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        self.backoff = {}
        for history, token in (
            ngram for text in texts for ngram in extract_token_contexts(text)
        ):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        self.denominator = self.counts[()].total() + 0.1 * (len(self.counts[()]) + 1)
        for context in sorted(self.counts, key=len):
            if context and self.counts[context].total() >= 4:
                divergence, backoff = max(
                    (self.divergence(context, choice), choice)
                    for choice in BACKOFF_CHOICES
                )
                if divergence >= 0.01:
                    self.backoff[context] = backoff

    def divergence(self, context, backoff):
        token_counts = self.counts[context]
        held_out_total = max(token_counts.total() - len(token_counts) - 1, 1)
        total = 0
        for token, count in token_counts.items():
            ratio = max(count - 2, 0) / held_out_total / self.chance(context[1:], token)
            total += count * math.log(backoff + (1 - backoff) * ratio)
        return total / token_counts.total()

    def chance(self, history, token):
        if not history:
            return (self.counts[()][token] + 0.1) / self.denominator
        if history not in self.backoff:
            return self.chance(history[1:], token)
        token_counts = self.counts[history]
        backoff = self.backoff[history]
        discounted_prob = max(token_counts[token] - 1, 0) / (
            token_counts.total() - len(token_counts)
        )
        return (1 - backoff) * discounted_prob + backoff * self.chance(
            history[1:], token
        )


@pytest.fixture(scope="module")
def tree(spark):
    return train_suffix_tree(make_documents_df(spark, TRAINING_TEXTS))


def test_retained_contexts_match_reference_and_probabilities_sum_to_one(tree):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert sorted(row.backoff for row in tree.contexts.collect()) == sorted(
        reference.backoff.values()
    )
    assert (b"red", b"fox", b"runs") in reference.backoff and (
        b"b",
        b"c",
        b"d",
    ) not in reference.backoff
    for context in reference.backoff:
        assert sum(
            reference.chance(context, token)
            for token in [*reference.counts[()], b"unseen"]
        ) == pytest.approx(1)


def test_scores_match_reference_for_held_out_and_edge_case_rows(spark, tree):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = {
        1: generate_phrase_text(100, 30),
        2: None,
        3: " ",
        4: "never seen RED fox",
        5: generate_phrase_text(101, 40_000),
        None: "a b c",
    }
    df = make_df(spark, "doc_id bigint, text string", [*texts.items(), (3, " ")])
    actual = score_documents(
        with_conflicting_columns(df, ["score", "keys"]), tree
    ).collect()
    assert len(actual) == len(texts) and tree.tokens == reference.counts[()].total()
    for row in actual:
        ngrams = extract_token_contexts(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(token in reference.counts[()] for _, token in ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(reference.chance((), token)) for _, token in ngrams)
        )
        assert row.score == pytest.approx(
            sum(math.log10(reference.chance(*ngram)) for ngram in ngrams)
        )
        assert row.n_tokens < 100 or row.score > row.base_score / 2


def test_learns_passage_seen_four_times_among_millions_of_tokens(spark):
    passage = "quartz zephyr onyx"
    large_tree = train_suffix_tree(
        make_documents_df(spark, ["z " * 500_000] * 9 + [passage] * 4)
    )
    actual = score_documents(make_documents_df(spark, [passage]), large_tree).first()
    # Only the first word is uncertain: it starts 4 texts and the filler starts 9, and each count is discounted by one.
    assert large_tree.tokens > 4_000_000 and 10**actual.score == pytest.approx(
        3 / 11, rel=0.05
    )


def test_scores_are_unaffected_by_saturated_filters_hot_key_limit_and_shard_count(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "FILTER_BYTES", 1)
    monkeypatch.setattr(shards, "HOT_KEYS", 2)
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = [generate_phrase_text(seed, 20) for seed in range(50, 70)]
    unfiltered_tree = train_suffix_tree(make_documents_df(spark, TRAINING_TEXTS))
    monkeypatch.setattr(shards, "MIN_SHARDS", 37)
    actual = score_documents(make_documents_df(spark, texts), unfiltered_tree).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.score == pytest.approx(
            sum(
                math.log10(reference.chance(*ngram))
                for ngram in extract_token_contexts(texts[row.doc_id])
            )
        )


def test_handles_empty_input(spark, tree):
    empty_tree = train_suffix_tree(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, ["a b"]), empty_tree).collect() == [
        (0, 3, 0, 0, 0)
    ]
    assert score_documents(make_documents_df(spark, []), tree).collect() == []
