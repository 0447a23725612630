"""Language identification by rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists a text's most frequent n-grams in descending order of frequency. The n-grams are sequences of one to
five UTF-8 bytes within a lowercased word padded with a space on each side, so every script is supported.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.arrays import SPACE, Ragged, byte_windows, keep_categories, utf8_bytes
from fundloom.llm.frames import (
    make_struct_array,
    make_text_udf,
    clean_text,
    expand_struct,
)
from fundloom.llm.shards import count_keys, shard_count

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5

_NGRAM_BITS = 8 * MAX_NGRAM_LENGTH


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams in rank order. An n-gram's bytes are zero-padded and packed into one integer."""

    ngrams: dict[str, np.ndarray]
    size: int


def train_language_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, counted over its documents' full ``text``.

    Documents with a null language are skipped, duplicate rows are each counted and frequency ties are broken by byte
    order. If no labelled document contains a letter, the result has no profiles. Any number of languages is supported;
    each adds ``size`` n-grams to the profiles, regardless of how much text it has.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select(
        "lang", clean_text().alias("text")
    )
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        lang_prefixes = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
            << _NGRAM_BITS
        )
        return np.concatenate(
            [
                grams.values | np.repeat(lang_prefixes, grams.lengths)
                for grams in _extract_ngrams(batch["text"])
            ]
        )

    counts = count_keys(labelled, extract_keys, shard_count(labelled))
    rank_window = Window.partitionBy(F.shiftright("key", _NGRAM_BITS)).orderBy(
        F.desc("count"), "key"
    )
    top_keys = counts.select(
        "key", F.row_number().over(rank_window).alias("rank")
    ).where(F.col("rank") <= size)
    lang_ids, ngrams = np.divmod(
        top_keys.toArrow().sort_by("rank")["key"].to_numpy(), 1 << _NGRAM_BITS
    )
    return LanguageProfiles(
        {
            languages[lang_id]: ngrams[lang_ids == lang_id]
            for lang_id in np.unique(lang_ids)
        },
        size,
    )


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, document_ngrams: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to the full ``text``, plus ``score`` and ``distance``.

    Each of the document's ``document_ngrams`` most frequent n-grams gets an out-of-place penalty: the difference between
    its document and language ranks, or the profile size if the language lacks it. ``distance`` is the total penalty
    divided by the maximum possible. ``score`` is the relative margin over the runner-up. Both range from 0 to 1.

    All rows are kept and only ``text`` is read; existing columns with the output names are overwritten. If the text is
    null or has no letters, or there are no profiles, the result is ``und`` with score 0 and distance 1. Ties between
    languages are broken lexicographically and get score 0.
    """
    languages = np.array([*profiles.ngrams, UNDETERMINED])
    # Build an inverted index from n-gram to (language, rank) postings. A trailing empty entry handles unknown n-grams.
    profile_sizes = np.array(
        [len(ngrams) for ngrams in profiles.ngrams.values()], np.int64
    )
    profile_ngrams = Ragged.of_lengths(
        np.concatenate([np.zeros(0, np.int64), *profiles.ngrams.values()]),
        profile_sizes,
    )
    sort_order = np.argsort(profile_ngrams.values)
    distinct, starts, counts = np.unique(
        profile_ngrams.values[sort_order], return_index=True, return_counts=True
    )
    ngram_index, starts, counts = (
        pd.Index(distinct),
        np.append(starts, 0),
        np.append(counts, 0),
    )
    lang_ids = profile_ngrams.owners[sort_order]
    lang_ranks = sort_order - profile_ngrams.offsets[lang_ids]

    def compute_distances(ngrams: np.ndarray) -> np.ndarray:
        ngram_ids = ngram_index.get_indexer(_top_ngrams(ngrams, document_ngrams))
        n_postings = counts[ngram_ids]
        max_penalty = len(ngram_ids) * profiles.size
        doc_ranks = np.repeat(np.arange(len(ngram_ids)), n_postings)
        postings = (
            np.arange(len(doc_ranks))
            + (starts[ngram_ids] + n_postings - np.cumsum(n_postings))[doc_ranks]
        )
        penalty_reductions = np.maximum(
            profiles.size - np.abs(lang_ranks[postings] - doc_ranks), 0
        )
        return (
            max_penalty
            - np.bincount(lang_ids[postings], penalty_reductions, len(languages))
        ) / max_penalty

    def predict_languages(texts: pa.Array) -> pa.StructArray:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        distances = np.ones((len(texts), len(languages) + 1))
        for row, ngrams_by_length in enumerate(
            zip(*(grams.rows() for grams in _extract_ngrams(texts)))
        ):
            if has_letters[row] and len(ngrams_by_length[0]):
                distances[row, :-1] = compute_distances(
                    np.concatenate(ngrams_by_length)
                )
        best, runner_up = np.sort(distances)[:, :2].T
        predictions = np.where(
            has_letters, languages[distances.argmin(axis=1)], UNDETERMINED
        )
        margin = np.divide(
            runner_up - best, runner_up, out=np.zeros(len(texts)), where=runner_up > 0
        )
        return make_struct_array(lang_pred=predictions, score=margin, distance=best)

    predict_udf = make_text_udf(
        predict_languages, "lang_pred string, score double, distance double"
    )
    return expand_struct(documents, predict_udf(clean_text()))


def _extract_ngrams(texts: pa.Array) -> list[Ragged]:
    """Return the texts' n-grams as one ragged array per n-gram length."""
    data = utf8_bytes(keep_categories(texts, "LM"), before=b" ")
    windows = (byte_windows(data.values, ">") >> np.uint64(64 - _NGRAM_BITS)).view(
        np.int64
    )
    size = len(windows)
    is_letter = np.concatenate([data.values != SPACE, np.zeros(MAX_NGRAM_LENGTH, bool)])
    within_word = {
        1: is_letter[:size],
        2: is_letter[:size] | is_letter[1 : size + 1],
        3: is_letter[1 : size + 1],
    }
    for n in range(4, MAX_NGRAM_LENGTH + 1):
        within_word[n] = within_word[n - 1] & is_letter[n - 2 : size + n - 2]
    return [
        Ragged(windows & (-1 << _NGRAM_BITS - 8 * n), data.offsets).where(mask)
        for n, mask in within_word.items()
    ]


def _top_ngrams(ngrams: np.ndarray, size: int) -> np.ndarray:
    distinct, counts = np.unique(ngrams, return_counts=True)
    by_count_then_index = np.sort(np.arange(len(distinct)) - (counts << 32))
    return distinct[by_count_then_index[:size] & 0xFFFFFFFF]
