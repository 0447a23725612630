"""Executor-side helpers for ``periodic_runs``: split texts into tiles and find periodic spans at tile boundaries.

Word ``i`` *matches* at period ``q`` if it equals word ``i + q``, and a run is a maximal interval of matches. The tiles
of a period band start every ``stride`` words, where the stride is half the minimum number of matches in a run of that
band. Every run therefore crosses a left and a right tile boundary, and is fully covered by the *fragments* that start
at those boundaries and are at least one stride long.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fundloom.llm.arrays import Ragged

_NUM_PROBES = 8


class PeriodBand(NamedTuple):
    """The periods in ``[lowest, 2 * lowest)`` and the stride between their tiles."""

    lowest: int
    stride: int

    @property
    def periods(self) -> range:
        return range(self.lowest, 2 * self.lowest)

    @property
    def width(self) -> int:
        """Tile width in words, enough for two strides of matches at any period in the band."""
        return 2 * (self.stride + self.lowest)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_length`` words and at least ``min_exponent`` full periods."""

    min_length: int = 24
    min_exponent: int = 3

    def __post_init__(self) -> None:
        if self.min_length < 0 or self.min_exponent < 2:
            raise ValueError(
                "A run has a length and repeats its period at least twice."
            )

    def shortest(self, period: int) -> int:
        return max(self.min_length, self.min_exponent * period)

    def octaves(self, n_words: int) -> Iterator[PeriodBand]:
        """Yield every period band in which a text of ``n_words`` words could have a run."""
        min_period = 1
        while self.shortest(min_period) <= n_words:
            min_matches = max(
                self.min_length - (2 * min_period - 1),
                (self.min_exponent - 1) * min_period,
            )
            yield PeriodBand(min_period, (min_matches + 1) // 2)
            min_period *= 2


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace. A blank text yields a single empty word, which can't form a run."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))


def encode_words(texts: pa.Array) -> Ragged:
    """Dictionary-encode each text's words as integers that are equal if and only if the words are equal."""
    words = split_words(texts)
    return Ragged(
        words.values.dictionary_encode().indices.to_numpy(),
        words.offsets.to_numpy().astype(np.int64),
    )


def iter_candidate_tiles(
    words: Ragged, rule: RunRule
) -> Iterator[tuple[PeriodBand, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each period band with the row index, start and stop of its tiles, pruning those a few probes rule out."""
    n_words = len(words.values)
    lengths = words.lengths
    padding = np.full(2 * (lengths.max(initial=0) + rule.min_length), -1, np.int32)
    forward = np.concatenate([words.values, padding])
    backward = np.concatenate([words.values[::-1], padding])
    for band in rule.octaves(lengths.max(initial=0)):
        row_idx, start, stop = _tile_bounds(
            words, np.flatnonzero(lengths >= rule.shortest(band.lowest)), band
        )
        is_candidate = _may_repeat(forward, start, stop, band) | _may_repeat(
            backward, n_words - stop, n_words - start, band
        )
        yield band, row_idx[is_candidate], start[is_candidate], stop[is_candidate]


def _tile_bounds(
    words: Ragged, rows: np.ndarray, band: PeriodBand
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each tile, clipped to its text.

    Before clipping, tiles extend past both ends of the text so that left and right boundaries each cover all of it.
    """
    n_leading_tiles = (band.stride + band.lowest) // band.stride
    tile_counts = (words.lengths[rows] - band.lowest) // band.stride + n_leading_tiles
    row_idx = np.repeat(rows, tile_counts)
    tile_idx = (
        np.arange(tile_counts.sum())
        - np.repeat(np.cumsum(tile_counts) - tile_counts, tile_counts)
        - n_leading_tiles
    )
    text_start = words.offsets[row_idx]
    start = text_start + tile_idx * band.stride
    return (
        row_idx,
        np.maximum(start, text_start),
        np.minimum(start + band.width, words.offsets[row_idx + 1]),
    )


def _may_repeat(
    words: np.ndarray, start: np.ndarray, stop: np.ndarray, band: PeriodBand
) -> np.ndarray:
    """Return a mask of tiles whose first word and a few probes in the first stride all match at some period."""
    shifted_words = sliding_window_view(words, band.lowest)[start + band.lowest]
    tile_idx, shift = np.nonzero(shifted_words == words[start, None])
    base_pos = start[tile_idx]
    shifted_pos = start[tile_idx] + band.lowest + shift
    candidates = np.flatnonzero(shifted_pos + band.stride <= stop[tile_idx])
    for probe in np.linspace(
        band.stride - 1, 0, _NUM_PROBES, endpoint=False, dtype=np.int64
    ):
        candidates = candidates[
            words[base_pos[candidates] + probe]
            == words[shifted_pos[candidates] + probe]
        ]
    return np.bincount(tile_idx[candidates], minlength=len(start)) > 0


def z_function(words: list[int], n_shifts: int) -> list[int]:
    """Return the longest common prefix length of ``words`` and ``words[shift:]`` for each shift below ``n_shifts``."""
    n_words, left, right = len(words), 0, 0
    z = [n_words] * min(n_shifts, n_words)
    for shift in range(1, len(z)):
        if shift < right and z[shift - left] < right - shift:
            z[shift] = z[shift - left]
            continue
        left, right = shift, max(shift, right)
        while right < n_words and words[right] == words[right - left]:
            right += 1
        z[shift] = right - left
    return z


def iter_tile_fragments(
    tile: list[int], band: PeriodBand
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, stop) for the match interval of each fragment anchored at either tile boundary."""
    for period, n_matches in _periodic_prefixes(tile, band):
        yield period, 0, n_matches
    for period, n_matches in _periodic_prefixes(tile[::-1], band):
        yield period, len(tile) - period - n_matches, len(tile) - period


def _periodic_prefixes(tile: list[int], band: PeriodBand) -> Iterator[tuple[int, int]]:
    """Yield (period, match count) for each periodic prefix with at least one stride of matches.

    A period that itself consists of repeats of a shorter phrase is skipped, as it isn't the smallest period of its run.
    """
    z = z_function(tile, band.periods.stop)
    smallest_period = 1
    for period in range(band.lowest, len(z)):
        if z[period] >= band.stride:
            while smallest_period + z[smallest_period] < period:
                smallest_period += 1
            if smallest_period == period or period % smallest_period:
                yield period, z[period]


def remove_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove the words after the first period of each run, and join each text's remaining words with spaces."""
    words = split_words(texts)
    offsets = words.offsets.to_numpy()
    start, length, period = (field.to_numpy() for field in runs.flatten().flatten())
    start = start + np.repeat(offsets[:-1], runs.value_lengths().to_numpy())
    start_counts, stop_counts = (
        np.bincount(boundary, minlength=offsets[-1] + 1)
        for boundary in (start + period, start + length)
    )
    keep_idx = np.flatnonzero(np.cumsum(start_counts - stop_counts)[:-1] == 0)
    remaining_words = pa.ListArray.from_arrays(
        np.searchsorted(keep_idx, offsets).astype(np.int32), words.values.take(keep_idx)
    )
    return pc.binary_join(remaining_words, " ")
