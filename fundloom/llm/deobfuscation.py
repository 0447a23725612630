"""Noisy-channel restoration of words obfuscated by leetspeak, spacing or repeated letters.

Each character has a few candidate interpretations, each with the channel cost of the obfuscation it implies. The
candidates form a lattice, and the Viterbi algorithm finds the path with the lowest total cost under the channel model
and a character language model. All paths merge wherever the text is unambiguous, so only the ambiguous spans are
decoded, in batches. Costs are negative natural log probabilities.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    SPACE,
    Ragged,
    characters,
    lower_case,
    split_batches,
    run_starts,
    decode_code_points,
    translate,
)
from fundloom.llm.frames import make_text_udf, clean_text

NGRAM_ORDER = 4

# Minimum and maximum vocabulary size. The maximum keeps n-gram IDs within 63 bits.
SYMBOLS, _MOST_SYMBOLS = 40, 55_108

# Costs are precomputed into a dense table if there are at most this many possible n-grams (64 MB).
_MAX_TABLE_ENTRIES = 1 << 24

# Maps each leetspeak character to the letters it may represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "gq",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}

# Channel costs of a leetspeak substitution, a doubled letter, a longer repeat, and punctuation or a space in a word.
LEET_COST = 1.0
DOUBLING_COST = 4.0
STRETCHING_COST = 0.1
JOINING_COST = 1.0
SPLITTING_COST = 7.0

_BOUNDARY, _OTHER_LETTER = 0, 1
_AS_WRITTEN, _DROPPED = 0, 1

# Spans are decoded in batches of about this many characters to bound memory use. A span is never split across batches.
_BATCH_CHARACTERS = 1 << 15


class SparseCosts:
    """Witten-Bell costs for any vocabulary size, indexed like an array but computed from the observed n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, size: int):
        self.size = size
        ngram_counts = pd.Series(counts, ngrams).drop(0, errors="ignore")
        counts_by_order = [
            ngram_counts.groupby(ngram_counts.index % size**order).sum()
            for order in range(1, NGRAM_ORDER + 1)
        ]
        self._orders = [
            (
                order_counts,
                order_counts.groupby(order_counts.index // size).agg(["sum", "size"]),
            )
            for order_counts in counts_by_order
        ]
        self._known = pd.Index(np.append(ngram_counts.index, 0))
        self._costs = self._interpolated(self._known.to_numpy())

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        indices = self._known.get_indexer(ngrams)
        costs = self._costs[indices]
        unseen = np.flatnonzero(indices < 0)
        if len(unseen):
            inverse_indices, unique_ngrams = pd.factorize(ngrams[unseen])
            costs[unseen] = self._interpolated(unique_ngrams)[inverse_indices]
        return costs

    def _interpolated(self, ngrams: np.ndarray) -> np.ndarray:
        probabilities = np.full(len(ngrams), 1 / self.size)
        for order, (counts, context_stats) in enumerate(self._orders, 1):
            suffixes = ngrams % self.size**order
            context_counts, num_continuations = (
                context_stats.reindex(suffixes // self.size, fill_value=0).to_numpy().T
            )
            backoff_weight = np.maximum(num_continuations, 1)
            suffix_counts = counts.reindex(suffixes, fill_value=0).to_numpy()
            probabilities = (suffix_counts + backoff_weight * probabilities) / (
                context_counts + backoff_weight
            )
        # Consecutive word boundaries count as one.
        return np.where(
            ngrams == 0, np.float32(0), -np.log(probabilities, dtype=np.float32)
        )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram language model, with the cost of each symbol at ``costs[state * size + symbol]``.

    The state encodes the previous three symbols of the same word. Symbol 0 is the word boundary, symbol 1 is any
    out-of-vocabulary letter, and the remaining symbols map to ``alphabet``.
    """

    alphabet: str
    costs: np.ndarray | SparseCosts
    size: int


class _Lattice(NamedTuple):
    """Candidates for each character, one per column: unchanged, dropped, and up to two leetspeak substitutions."""

    codes: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def train_character_model(
    documents: DataFrame, max_ngrams: int = 4_000_000
) -> CharacterModel:
    """Train a Witten-Bell character model on the words of all full texts, over a-z and any other letters they use.

    The model is shipped to every task, so only the ``max_ngrams`` most frequent n-grams are kept; the rest back off to
    lower orders. Null text is treated as empty. An empty input yields a uniform model.
    """
    texts = documents.select(clean_text().alias("text"))
    codes, counts = _collect_numpy_columns(
        _totals(texts, lambda lower_codes: lower_codes[lower_codes >= 128])
    )
    chars_by_frequency = (chr(code) for code in codes[np.lexsort((codes, -counts))])
    alphabet = (
        string.ascii_lowercase + "".join(filter(str.isalpha, chars_by_frequency))
    )[: _MOST_SYMBOLS - 2]
    size = max(len(alphabet) + 2, SYMBOLS)

    def encode_ngrams(lower_codes: np.ndarray) -> np.ndarray:
        symbols = _encode_symbols(lower_codes, alphabet)
        return _states_before(symbols, np.arange(len(symbols)), size) * size + symbols

    ngram_counts = _totals(texts, encode_ngrams)
    top_ngrams = (
        ngram_counts
        if size**NGRAM_ORDER <= max_ngrams
        else ngram_counts.orderBy(F.desc("count"), "key").limit(max_ngrams)
    )
    costs = SparseCosts(*_collect_numpy_columns(top_ngrams), size)
    if size**NGRAM_ORDER <= _MAX_TABLE_ENTRIES:
        costs = np.concatenate(
            [costs[chunk] for chunk in np.split(np.arange(size**NGRAM_ORDER), size)]
        )
    return CharacterModel(alphabet, costs, size)


def deobfuscate(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``, the most likely deobfuscated form of each full ``text``, in lowercase.

    All rows are kept and only ``text`` is read; an existing ``restored`` column is overwritten. Null text is treated as
    empty. Ties are broken in favour of the original spelling.
    """
    return documents.withColumn(
        "restored",
        make_text_udf(lambda texts: restore_texts(texts, model), "string")(
            clean_text()
        ),
    )


def restore_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely deobfuscated form of each text."""
    chars = characters(texts)
    codes = translate(chars.values, lower_case)
    symbols = _encode_symbols(codes, model.alphabet)
    drop_costs, is_leet = _apply_channel_model(codes, symbols, chars.offsets, model)
    starts, stops = _find_decode_spans(
        np.flatnonzero(np.isfinite(drop_costs) | is_leet), symbols
    )
    restored = codes.copy()
    keep_mask = np.ones(len(codes), bool)
    for first, last in pairwise(
        [*run_starts(np.cumsum(stops - starts) // _BATCH_CHARACTERS), len(starts)]
    ):
        batch_starts = starts[first:last]
        batch_stops = stops[first:last]
        offsets = np.concatenate([[0], np.cumsum(batch_stops - batch_starts)])
        positions = np.arange(offsets[-1]) + np.repeat(
            batch_starts - offsets[:-1], batch_stops - batch_starts
        )
        lattice = _build_lattice(
            codes[positions],
            symbols[positions],
            drop_costs[positions],
            is_leet[positions],
        )
        best_path = _viterbi(
            lattice,
            offsets,
            _states_before(symbols, batch_starts, model.size),
            model.costs,
            model.size,
        )
        restored[positions], keep_mask[positions] = (
            lattice.codes[np.arange(len(positions)), best_path],
            best_path != _DROPPED,
        )
    return decode_code_points(Ragged(restored, chars.offsets).where(keep_mask))


def _totals(texts: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Return the ``count`` of each ``key`` that ``key_fn`` extracts from the lowercased code points."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lower_codes = translate(characters(batch["text"]).values, lower_case)
            keys, counts = np.unique(key_fn(lower_codes), return_counts=True)
            yield pa.record_batch({"key": keys.astype(np.int64), "count": counts})

    return (
        texts.mapInArrow(count_keys, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _collect_numpy_columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]


def _encode_symbols(codes: np.ndarray, alphabet: str) -> np.ndarray:
    def encode_character(character: str) -> int:
        return (
            alphabet.find(character) + _OTHER_LETTER + 1
            if character.isalpha()
            else _BOUNDARY
        )

    return translate(
        codes, encode_character, np.min_scalar_type(len(alphabet) + _OTHER_LETTER)
    )


def _states_before(symbols: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Return the language model state at each position, assuming the preceding characters are unchanged."""
    states = np.zeros(len(positions), np.int64)
    for lag in range(NGRAM_ORDER - 1, 0, -1):
        prev_symbols = symbols.take(positions - lag, mode="wrap")
        states = (states * size + prev_symbols) * (prev_symbols != _BOUNDARY)
    return states


def _advance_states(states: np.ndarray, symbols: np.ndarray, size: int) -> np.ndarray:
    return np.where(
        symbols == _BOUNDARY, 0, (states * size + symbols) % size ** (NGRAM_ORDER - 1)
    )


def _build_leet_table() -> np.ndarray:
    """Build a lookup table of two letters (0 for none) per code point, up to one past the highest in ``LEETSPEAK``."""
    table = np.zeros((max(map(ord, LEETSPEAK)) + 2, 2), np.uint8)
    for character, letters in LEETSPEAK.items():
        table[ord(character), : len(letters)] = list(letters.encode())
    return table


def _find_ambiguities(
    codes: np.ndarray, is_letter: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost of dropping each character (infinite for most) and a mask of possible leetspeak characters."""
    is_leet = (_build_leet_table()[:, 0] > 0).take(codes, mode="clip")
    is_word_char = is_letter | is_leet
    prev_is_word_char = np.roll(is_word_char, 1)
    next_is_word_char = np.roll(is_word_char, -1)
    is_separator = prev_is_word_char & ~is_word_char & next_is_word_char
    is_separator[offsets[1:] - 1] = False
    is_isolated = is_word_char & ~prev_is_word_char & ~next_is_word_char
    between_isolated = is_separator & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    # The first or last letter of a spaced-out word may be adjacent to punctuation that looks like leetspeak.
    is_letter_spacing = is_separator & (
        np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
    )
    is_letter_spacing &= ~np.roll(is_letter, 2) & ~np.roll(is_letter, -2)
    is_repeat = is_word_char & (codes == np.roll(codes, 1))

    drop_costs = np.full(len(codes), np.inf, np.float32)
    drop_costs[is_separator & (codes > SPACE)] = JOINING_COST
    drop_costs[is_letter_spacing] = 0
    drop_costs[is_repeat] = DOUBLING_COST
    drop_costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        STRETCHING_COST
    )
    is_joinable = is_separator & np.isfinite(drop_costs)
    return drop_costs, is_leet & (
        ~is_isolated | np.roll(is_joinable, 1) | np.roll(is_joinable, -1)
    )


def _apply_channel_model(
    codes: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the result of ``_find_ambiguities`` with drop costs for spaces that may split a word.

    Near an obfuscation, every space between letters is a candidate and the decoder decides. In plain text the
    surrounding letters are known, so a space is a candidate only if removing it lowers the total cost.
    """
    is_letter = symbols != _BOUNDARY
    drop_costs, is_leet = _find_ambiguities(codes, is_letter, offsets)
    between_letters = (
        (codes == SPACE)
        & np.roll(is_letter | is_leet, 1)
        & np.roll(is_letter | is_leet, -1)
    )
    between_letters[offsets[1:] - 1] = False
    obfuscated = np.flatnonzero(is_leet | (drop_costs < DOUBLING_COST))
    near_obfuscation = np.zeros(len(codes), bool)
    row = np.searchsorted(offsets, obfuscated, "right")
    for distance in range(1 - NGRAM_ORDER, NGRAM_ORDER):
        near_obfuscation[
            np.clip(obfuscated + distance, offsets[row - 1], offsets[row] - 1)
        ] = True
    spaces = np.flatnonzero(between_letters)
    candidate_splits = spaces[
        near_obfuscation[spaces]
        | (_joining_savings(spaces, symbols, model) > SPLITTING_COST)
    ]
    drop_costs[candidate_splits] = np.minimum(
        drop_costs[candidate_splits], SPLITTING_COST
    )
    return drop_costs, is_leet


def _joining_savings(
    spaces: np.ndarray, symbols: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the language model cost saved by removing each space, assuming the surrounding text is unchanged."""
    costs, size = model.costs, model.size
    joined_states = _states_before(symbols, spaces, size)
    split_states = np.zeros(len(spaces), np.int64)
    savings = costs[joined_states * size + _BOUNDARY]
    for lookahead in range(1, NGRAM_ORDER):
        next_symbols = symbols.take(spaces + lookahead, mode="clip")
        savings += (
            costs[split_states * size + next_symbols]
            - costs[joined_states * size + next_symbols]
        )
        joined_states = _advance_states(joined_states, next_symbols, size)
        split_states = _advance_states(split_states, next_symbols, size)
    return savings


def _find_decode_spans(
    ambiguous_positions: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the spans to decode.

    Paths merge after an unambiguous word boundary or ``NGRAM_ORDER - 1`` unambiguous letters.
    """
    stops = ambiguous_positions + 2
    for _ in range(NGRAM_ORDER - 2):
        stops += symbols[stops - 1] != _BOUNDARY
    start_indices = np.flatnonzero(
        ambiguous_positions >= np.concatenate([[0], stops[:-1]])[: len(stops)]
    )
    return ambiguous_positions[start_indices], np.maximum.reduceat(stops, start_indices)


def _build_lattice(
    codes: np.ndarray, symbols: np.ndarray, drop_costs: np.ndarray, is_leet: np.ndarray
) -> _Lattice:
    letters = _build_leet_table().take(codes, axis=0, mode="clip") * is_leet[:, None]
    return _Lattice(
        np.column_stack([codes, codes, letters]),
        np.column_stack([symbols, symbols, letters - (ord("a") - _OTHER_LETTER - 1)]),
        np.column_stack(
            [np.zeros(len(codes)), drop_costs, np.where(letters > 0, LEET_COST, np.inf)]
        ),
    )


def _viterbi(
    lattice: _Lattice,
    offsets: np.ndarray,
    states: np.ndarray,
    lm_costs: np.ndarray | SparseCosts,
    size: int = SYMBOLS,
) -> np.ndarray:
    """Return each character's candidate index on the lowest-cost path through its span. Vectorised across spans."""
    lengths = np.diff(offsets)
    is_allowed = np.isfinite(lattice.costs)
    span_ids = np.arange(len(lengths))
    costs = np.zeros(len(lengths))
    trellis = []
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths[span_ids] > step)
        rows, candidates = np.nonzero(is_allowed[offsets[span_ids[active]] + step])
        backpointers = active[rows]
        span_ids = span_ids[backpointers]
        states = states[backpointers]
        cells = offsets[span_ids] + step, candidates
        symbols = lattice.symbols[cells]
        is_emitted = candidates != _DROPPED
        costs = (
            costs[backpointers]
            + lattice.costs[cells]
            + is_emitted * lm_costs[states * size + symbols]
        )
        states = np.where(is_emitted, _advance_states(states, symbols, size), states)
        best = _argmin_per_group(span_ids * size ** (NGRAM_ORDER - 1) + states, costs)
        span_ids = span_ids[best]
        states = states[best]
        costs = costs[best]
        finished = np.flatnonzero(lengths[span_ids] == step + 1)
        trellis.append(
            (
                span_ids,
                backpointers[best],
                candidates[best],
                finished[_argmin_per_group(span_ids[finished], costs[finished])],
            )
        )

    best_candidates = np.full(offsets[-1], _AS_WRITTEN)
    paths = np.zeros(0, np.int64)
    for step, (span_ids, backpointers, candidates, best_finished) in reversed(
        list(enumerate(trellis))
    ):
        paths = np.concatenate([paths, best_finished])
        best_candidates[offsets[span_ids[paths]] + step] = candidates[paths]
        paths = backpointers[paths]
    return best_candidates


def _argmin_per_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each group, ordered by group. Ties resolve to the first occurrence."""
    order = np.argsort(groups, kind="stable")
    groups, costs = groups[order], costs[order]
    starts = run_starts(groups)
    min_indices = np.flatnonzero(
        costs
        == np.repeat(
            np.minimum.reduceat(costs, starts), np.diff(starts, append=len(costs))
        )
    )
    return order[min_indices[run_starts(groups[min_indices])]]
