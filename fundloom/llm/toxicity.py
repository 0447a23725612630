"""Toxicity scoring for texts restored by ``deobfuscation``.

A single insult makes a text toxic regardless of its length, so the classifier is a noisy-OR model: each distinct term
in the restored text has an independent probability of making it toxic. Terms are words and their stems. The
probabilities are learned from labelled documents by expectation maximisation, which attributes a toxic document to a
few terms and explains away the rest. That would also explain away a rare insult that always co-occurs with a common
one. Words significantly associated with toxic documents therefore get a minimum probability: too low to flag a text
alone, but enough in combination with another.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    Ragged,
    flatten_lists,
    hash_spans,
    keep_categories,
    split_batches,
    hash_shingles,
    utf8_bytes,
    word_spans,
)
from fundloom.llm.deobfuscation import (
    CharacterModel,
    deobfuscate,
    restore_texts,
    train_character_model,
)
from fundloom.llm.frames import (
    make_struct_array,
    row_key,
    make_text_udf,
    clean_text,
    expand_struct,
)
from fundloom.llm.shards import MIN_SHARDS, count_keys
from fundloom.session import stored

STEM_BYTES = (4, 5, 6, 7)

# Smoothing prior: a pseudo-count of clean documents added to every term.
PRIOR_CLEAN_DOCUMENTS = 1.5

# The association test's expected share of false positives, and the highest probability it can assign to a word.
FALSE_DISCOVERY_RATE = 0.05
MAX_ASSOCIATION_PROBABILITY = 0.4

_FAMILY_SHINGLE_WORDS = 5
_STEM_BIT = 2
_NUM_ITERATIONS = 500
_NEGLIGIBLE_PROBABILITY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier.

    ``chances`` holds the probability that each of the hashed ``terms`` makes a text toxic. ``leak`` is the probability
    that a text with none of them is toxic.
    """

    characters: CharacterModel
    terms: np.ndarray
    chances: np.ndarray
    leak: float


def train_toxicity(
    documents: DataFrame, labels: DataFrame, sample_per_label: int = 20_000
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    For each label, the ``sample_per_label`` ids with the lowest hashes are sampled. Rows with a null id or label are
    skipped, a document with both labels is toxic, null is treated as empty text and texts are deduplicated per label.
    Without toxic examples the model scores every text near 0.

    Only the classifier is fitted on the sample. The character model is unsupervised and is trained on all documents.
    """
    doc_labels = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    toxic_sample, clean_sample = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_per_label)
        for label in (True, False)
    )
    examples = documents.select("doc_id", clean_text().alias("text")).join(
        F.broadcast(toxic_sample.union(clean_sample)), "doc_id"
    )
    examples = stored(examples.select("toxic", "text").distinct())
    character_model = train_character_model(documents)
    restored = stored(
        deobfuscate(examples, character_model).select(
            "toxic", F.col("restored").alias("text")
        )
    )
    label_counts = dict(restored.groupBy("toxic").count().collect())
    term_counts = stored(_count_terms(restored))
    candidates = _select_candidate_terms(
        term_counts, label_counts.get(True, 0), label_counts.get(False, 0)
    )
    term_index = pd.Index(candidates["term"].to_numpy())
    doc_freqs = candidates["documents"].to_numpy()

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = _find_term_indices(batch["text"], term_index).to_arrow()
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "terms": terms,
                    "family": _near_duplicate_keys(batch["text"]),
                }
            )

    toxic_texts = restored.where("toxic").select(row_key("text").alias("row"), "text")
    features = (
        toxic_texts.mapInArrow(
            extract_features, "row bigint, terms array<bigint>, family bigint"
        )
        .toArrow()
        .sort_by("row")
    )
    doc_terms = Ragged.of_lengths(
        flatten_lists(features["terms"]),
        pc.list_value_length(features["terms"]).to_numpy(),
    )
    probabilities, leak = _fit_noisy_or(
        doc_terms, doc_freqs, sum(label_counts.values())
    )
    doc_words = doc_terms.where(
        term_index.to_numpy()[doc_terms.values] & _STEM_BIT == 0
    )
    associations = _association_scores(
        doc_words,
        features["family"].to_numpy(),
        doc_freqs,
        *_estimate_null_model(term_counts),
    )
    probabilities = np.maximum(
        probabilities, MAX_ASSOCIATION_PROBABILITY * associations
    )
    is_retained = probabilities > _NEGLIGIBLE_PROBABILITY
    return ToxicityModel(
        character_model,
        term_index.to_numpy()[is_retained],
        probabilities[is_retained],
        leak,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full deobfuscated ``text`` is toxic, and its number of ``toxic_terms``.

    Every row is kept and only ``text`` is read; the results replace columns of the same name. A null or empty text has
    no terms and gets the lowest score, the model's ``leak``. Identical texts get identical scores.
    """
    term_index = pd.Index(model.terms)
    log_clean_probs = np.log1p(-model.chances)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        doc_terms = _find_term_indices(
            restore_texts(texts, model.characters), term_index
        )
        doc_log_clean_probs = np.bincount(
            doc_terms.owners, log_clean_probs[doc_terms.values], len(texts)
        ) + np.log1p(-model.leak)
        return make_struct_array(
            score=-np.expm1(doc_log_clean_probs), toxic_terms=doc_terms.lengths
        )

    return expand_struct(
        documents,
        make_text_udf(score_batch, "score double, toxic_terms bigint")(clean_text()),
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and of every stem that is shorter than its word.

    All hashes are even, and stem hashes have ``_STEM_BIT`` set.
    """
    data = utf8_bytes(keep_categories(texts, "LM"))
    spans, lengths = word_spans(data)
    word_rows = spans.owners
    parts = [(word_rows, hash_spans(data.values, spans.values, lengths) & ~_STEM_BIT)]
    for stem_length in STEM_BYTES:
        long_word_indices = np.flatnonzero(lengths > stem_length)
        stems = ~hash_spans(
            data.values,
            spans.values[long_word_indices],
            np.full(len(long_word_indices), stem_length),
        )
        parts.append((word_rows[long_word_indices], stems | _STEM_BIT))
    rows, hashes = map(np.concatenate, zip(*parts))
    return rows, hashes & ~1


def _find_term_indices(texts: pa.Array, term_index: pd.Index) -> Ragged:
    """Return the positions in ``term_index`` of each text's distinct terms."""
    rows, hashes = _extract_terms(texts)
    indices = term_index.get_indexer(hashes)
    rows, indices = np.divmod(
        np.unique((rows * len(term_index) + indices)[indices >= 0]),
        max(len(term_index), 1),
    )
    return Ragged.of_lengths(indices, np.bincount(rows, minlength=len(texts)))


def _near_duplicate_keys(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum shingle hash (MinHash), which most of its near-duplicates share."""
    hashes = hash_shingles(texts, _FAMILY_SHINGLE_WORDS)
    return np.minimum.reduceat(hashes.values, hashes.offsets[:-1])


def _count_terms(restored: DataFrame) -> DataFrame:
    """Count the ``documents`` that contain each ``term``, and how many of them are ``toxic``."""

    def extract_labelled_terms(batch: pa.RecordBatch) -> np.ndarray:
        rows, hashes = _extract_terms(batch["text"])
        is_first = ~pd.Index(hashes + rows).duplicated()
        return (
            hashes[is_first]
            + batch["toxic"].to_numpy(zero_copy_only=False)[rows[is_first]]
        )

    is_toxic = F.col("key").bitwiseAND(1)
    by_term = count_keys(restored, extract_labelled_terms, MIN_SHARDS).groupBy(
        (F.col("key") - is_toxic).alias("term")
    )
    return by_term.agg(
        F.sum("count").alias("documents"),
        F.sum(is_toxic * F.col("count")).alias("toxic"),
    )


def _select_candidate_terms(
    term_counts: DataFrame, n_toxic: int, n_clean: int
) -> pa.Table:
    """Return each ``term`` that is far more frequent in toxic than in clean documents, with its ``documents`` count."""
    toxic_count = F.col("toxic")
    clean_count = F.col("documents") - F.col("toxic")
    candidates = term_counts.where(
        (toxic_count >= 2)
        & (toxic_count * n_clean > 2 * clean_count * n_toxic)
        & (toxic_count * 2 > clean_count)
    )
    return candidates.select("term", "documents").toArrow().sort_by("term")


def _fit_noisy_or(
    doc_terms: Ragged, doc_freqs: np.ndarray, n_documents: int
) -> tuple[np.ndarray, float]:
    """Fit the term probabilities and the leak by EM, given the terms of each toxic document in ``doc_terms``.

    ``doc_freqs`` is each term's document frequency across both labels. These counts are sufficient for the clean
    documents, since no term was activated in them.
    """
    rows = doc_terms.owners
    terms = doc_terms.values
    n_toxic = len(doc_terms.lengths)
    smoothed_freqs = doc_freqs + PRIOR_CLEAN_DOCUMENTS
    probabilities = np.bincount(terms, minlength=len(doc_freqs)) / smoothed_freqs
    leak = 0.01
    for _ in range(_NUM_ITERATIONS):
        doc_probs = -np.expm1(
            np.bincount(rows, np.log1p(-probabilities)[terms], n_toxic)
            + np.log1p(-leak)
        )
        probabilities = (
            probabilities
            * np.bincount(terms, 1 / doc_probs[rows], len(doc_freqs))
            / smoothed_freqs
        )
        leak = (np.sum(leak / doc_probs) + 0.01) / (n_documents + 1)
        is_active = probabilities[terms] > _NEGLIGIBLE_PROBABILITY**3
        rows, terms = rows[is_active], terms[is_active]
    return probabilities, float(leak)


def _estimate_null_model(term_counts: DataFrame) -> tuple[float, int]:
    """Return the rate at which neutral words occur in toxic documents, and the number of hypotheses to correct for.

    The rate is estimated from words that occur in only one document, so long texts carry more weight and
    near-duplicates almost none.
    """
    words = term_counts.where(F.col("term").bitwiseAND(_STEM_BIT) == 0)
    is_singleton = F.col("documents") == 1
    null_rate = (F.count_if(is_singleton & (F.col("toxic") == 1)) + 1) / (
        F.count_if(is_singleton) + 2
    )
    return tuple(words.agg(null_rate, F.count_if(F.col("documents") > 2) + 1).first())


def _association_scores(
    doc_words: Ragged,
    cluster_keys: np.ndarray,
    doc_freqs: np.ndarray,
    null_rate: float,
    n_tests: int,
) -> np.ndarray:
    """Return each word's excess toxic rate over ``null_rate``, scaled from 0 to 1, or 0 if it is not significant.

    The Benjamini-Hochberg procedure is applied to Chernoff bounds on the p-values, for ``n_tests`` hypotheses.
    Near-duplicates are not independent observations, so each cluster in ``cluster_keys`` counts once, and a word is
    excluded if at least half of its toxic documents are duplicates.
    """
    term_clusters = pd.DataFrame(
        {"term": doc_words.values, "family": cluster_keys[doc_words.owners]}
    ).drop_duplicates()
    raw_toxic_counts, toxic_counts = (
        np.bincount(terms, minlength=len(doc_freqs))
        for terms in (doc_words.values, term_clusters["term"])
    )
    clean_counts = doc_freqs - raw_toxic_counts
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (expected_rate * (toxic_counts + clean_counts))
        )
        for observed, expected_rate in (
            (toxic_counts, null_rate),
            (clean_counts, 1 - null_rate),
        )
    )
    excess_rate = (toxic_counts / (toxic_counts + clean_counts) - null_rate) / (
        1 - null_rate
    )
    p_bounds = np.where(
        (excess_rate > 0) & (2 * toxic_counts > raw_toxic_counts),
        np.exp(-log_likelihood_ratio),
        np.inf,
    )
    sorted_bounds = np.sort(p_bounds)
    significant_bounds = sorted_bounds[
        sorted_bounds * n_tests
        <= FALSE_DISCOVERY_RATE * np.arange(1, len(p_bounds) + 1)
    ]
    return np.where(p_bounds <= significant_bounds.max(initial=-1), excess_rate, 0.0)
