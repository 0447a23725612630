"""Test the built-in corpus queries on the sample tables against pure Python references and held-out labels."""

import math
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fundloom.llm import queries
from tests.support import get_sample_folder


def table(name):
    pdf = pd.read_parquet(f"{get_sample_folder('sf0.01')}/{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def result(spark, query):
    pdf = query(spark, get_sample_folder("sf0.01")).toPandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def test_language_accuracy_on_held_out_texts(spark):
    predictions = result(spark, queries.predicted_languages)
    documents = table("documents")
    assert (
        predictions.held_out == (assign_folds(documents.index, 4) == 2)
    ).all() and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == documents.lang)[predictions.held_out].mean() > 0.97


def test_quality_filter_agrees_with_labels(spark):
    labelled_predictions = result(spark, queries.quality_by_perplexity).join(
        table("labels"), how="inner"
    )
    keep_rates = labelled_predictions.groupby("quality").keep.mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.97


def test_quality_filter_on_held_out_texts(spark, tmp_path):
    """The threshold should keep 95% of unseen high-quality texts; the tolerance allows for the small sample size."""
    labels = table("labels")
    held_out = assign_folds(labels.index, 4) == 0
    labels[~held_out].reset_index().to_parquet(tmp_path / "labels.parquet")
    shutil.copyfile(
        f"{get_sample_folder('sf0.01')}/documents.parquet",
        tmp_path / "documents.parquet",
    )
    predictions = (
        queries.quality_by_perplexity(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
    )
    keep_rates = (
        predictions.join(labels[held_out], how="inner").groupby("quality").keep.mean()
    )
    assert keep_rates[0] < 0.15 and keep_rates[1] > 0.88


def test_toxicity_accuracy_on_held_out_texts(spark):
    predictions = result(spark, queries.toxicity_scores)
    assert (
        predictions.held_out == (assign_folds(predictions.index, 5) == 0)
    ).all() and (predictions.predicted == (predictions.score >= 0.5)).all()
    labelled_predictions = predictions[predictions.held_out].join(
        table("labels"), how="inner"
    )
    assert (labelled_predictions.predicted == labelled_predictions.toxic).mean() > 0.95


def test_unigram_baseline_matches_reference_and_tree_model_beats_it_on_held_out_texts(
    spark,
):
    scores = result(spark, queries.language_model_scores)
    documents = table("documents")
    tokenized_docs = [[*text.encode().lower().split(), None] for text in documents.text]
    counts = Counter(
        token
        for tokens, fold in zip(tokenized_docs, assign_folds(documents.index, 10))
        if fold
        for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    assert set(scores.train_tokens) == {counts.total()} and list(
        scores.n_tokens
    ) == list(map(len, tokenized_docs))
    assert list(scores.n_known) == [
        sum(token in counts for token in tokens) for tokens in tokenized_docs
    ]
    expected = [
        sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
        for tokens in tokenized_docs
    ]
    assert list(scores.base_score) == pytest.approx(expected, rel=1e-9)
    assert (
        scores.score[scores.held_out].sum()
        > 0.95 * scores.base_score[scores.held_out].sum()
    )


def test_contamination_flags_verbatim_matches_with_few_false_positives(spark):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    benchmark_items = list(map(normalize, table("benchmark").text))
    is_flagged = result(spark, queries.benchmark_contamination).contaminated
    has_verbatim_match = np.array(
        [
            any(item in text for item in benchmark_items)
            for text in map(normalize, table("documents").text)
        ]
    )
    assert (
        has_verbatim_match.any()
        and is_flagged[has_verbatim_match].all()
        and is_flagged[~has_verbatim_match].mean() < 0.01
    )
