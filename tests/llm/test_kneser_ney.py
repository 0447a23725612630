"""Test the Kneser-Ney perplexity filter against a recursive reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundloom.llm.kneser_ney import (
    END,
    START,
    classify_quality,
    discounts,
    compute_perplexities,
    train_kneser_ney,
)
from fundloom.llm.queries import quality_by_perplexity
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

NGRAM_ORDER = 4
TRAINING_TEXTS = [
    generate_text(seed, 80, lang) for seed in range(15) for lang in ("en", "de")
] + [None, ""]


def ngrams(text):
    padded = START * (NGRAM_ORDER - 1) + (text or "").encode() + END
    return Counter(
        padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)
    )


class ReferenceKneserNey:
    def __init__(self, texts):
        counts, self.following, self.discounts = (
            sum(map(ngrams, texts), Counter()),
            defaultdict(dict),
            {},
        )
        for n in range(NGRAM_ORDER, 0, -1):
            self.discounts[n] = (
                0,
                *discounts(
                    *(
                        list(counts.values()).count(frequency)
                        for frequency in (1, 2, 3, 4)
                    )
                ),
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        symbol_discounts = {
            symbol: self.discounts[len(ngram)][min(count, 3)]
            for symbol, count in next_counts.items()
        }
        return (
            next_counts.get(ngram[-1], 0)
            - symbol_discounts.get(ngram[-1], 0)
            + sum(symbol_discounts.values()) * lower_order_prob
        ) / sum(next_counts.values())


@pytest.fixture(scope="module")
def judged(spark):
    clean_rows = [
        (doc_id, generate_text(100 + doc_id, 50, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 12)
    ]
    corrupted_rows = [
        (50, "%%% ".join(generate_text(0, 40).split()), "en"),
        (51, generate_text(0, 40, "de").upper(), "de"),
    ]
    null_lang_rows = [(60, None, None), (61, "", None), (None, TRAINING_TEXTS[0], None)]
    edge_case_rows = [
        *null_lang_rows,
        (62, generate_text(1, LONG_TEXT_WORD_COUNT), "xx"),
        clean_rows[0],
    ]
    df = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        clean_rows + corrupted_rows + edge_case_rows,
    )
    model = train_kneser_ney(make_documents_df(spark, TRAINING_TEXTS), NGRAM_ORDER)
    return classify_quality(
        with_conflicting_columns(df, ["group"]), model, quantile=0.95
    ).collect()


def test_computes_discounts_from_counts_of_counts():
    assert discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))


def test_perplexities_match_normalised_reference_model(judged):
    model = ReferenceKneserNey(TRAINING_TEXTS)
    rows_by_id = {row.doc_id: row for row in judged}
    for context in (b"the", b"zzh", START * 3):
        assert sum(
            model.probability(context + bytes([symbol])) for symbol in range(256)
        ) == pytest.approx(1)
    texts = {
        0: generate_text(100, 50),
        51: generate_text(0, 40, "de").upper(),
        60: None,
        62: generate_text(1, LONG_TEXT_WORD_COUNT),
    }
    for doc_id, text in {**texts, None: TRAINING_TEXTS[0]}.items():
        counts = ngrams(text)
        expected_log_prob = sum(
            count * math.log10(model.probability(ngram))
            for ngram, count in counts.items()
        )
        assert rows_by_id[doc_id].n_symbols == counts.total()
        assert rows_by_id[doc_id].perplexity == pytest.approx(
            10 ** (-expected_log_prob / counts.total())
        )


def test_uses_exact_quantile_threshold_per_language_and_keeps_ties(judged):
    assert len(judged) == 30 and {row.doc_id for row in judged if not row.keep} == {
        50,
        51,
    }
    for row in judged:
        lang_perplexities = [
            other.perplexity for other in judged if other.lang == row.lang
        ]
        assert row.threshold == pytest.approx(np.quantile(lang_perplexities, 0.95))


def test_rejects_frequent_corrupted_text_and_keeps_unlabelled_clean_text(
    spark, tmp_path
):
    # All texts are synthetic, including the corrupted one that is duplicated 80 times.
    clean_rows = [(doc_id, generate_text(doc_id, 60), "en") for doc_id in range(120)]
    corrupted_rows = [
        (doc_id, "%%% ".join(generate_text("junk", 40).split()), "en")
        for doc_id in range(120, 200)
    ]
    unlabelled_lang_rows = [
        (doc_id, generate_text(doc_id, 60, "ru"), "ru") for doc_id in range(200, 210)
    ]
    df = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        clean_rows + corrupted_rows + unlabelled_lang_rows,
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(
        spark, "doc_id bigint, quality int", [(n, 1) for n in range(60)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    keep_flags = [
        row.keep
        for row in quality_by_perplexity(spark, str(tmp_path)).sort("doc_id").collect()
    ]
    assert len(keep_flags) == 210 and not any(keep_flags[120:200])
    assert (
        all(keep_flags[:60])
        and sum(keep_flags[60:120]) >= 54
        and sum(keep_flags[200:]) == 9
    )


def test_empty_inputs(spark):
    uniform_model = train_kneser_ney(make_documents_df(spark, []), 2)
    schema = "doc_id bigint, text string, lang string"
    assert compute_perplexities(
        make_df(spark, schema, [(1, "any", "en")]), uniform_model
    ).first().perplexity == pytest.approx(256)
    assert classify_quality(make_df(spark, schema, []), uniform_model).collect() == []
