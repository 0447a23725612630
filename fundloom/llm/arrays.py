"""Vectorized NumPy helpers for processing text as bytes, code points, words and n-grams inside Spark tasks.

Text inputs must be Arrow string arrays without nulls. Words and n-grams are represented as 64-bit hashes.
"""

import hashlib
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACE = ord(" ")

_BLOCK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` of text to bound task memory. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = (end_offsets[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying ``iter_text_slices`` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b" ") -> Ragged:
    """Return the UTF-8 bytes of each text, prefixed with ``before`` and suffixed with ``after``."""
    delimited = pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    _, offsets, data = delimited.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(delimited) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def byte_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the sliding 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def characters(texts: pa.Array) -> Ragged:
    """Return the code points of each text, with one trailing space appended."""
    strings = texts.to_pylist()
    joined = " ".join([*strings, ""]).encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(joined, np.uint32), [len(string) + 1 for string in strings]
    )


def decode_code_points(code_points: Ragged) -> pa.Array:
    """Decode code points back into strings. This is the inverse of ``characters``."""
    joined = (
        code_points.values.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")
    )
    return pa.array(
        [
            joined[start : stop - 1]
            for start, stop in pairwise(code_points.offsets.tolist())
        ],
        pa.string(),
    )


def translate(
    code_points: np.ndarray, map_fn: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map every character through a lookup table, calling ``map_fn`` only once per distinct character."""
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, dtype)
    for code_point in {
        *range(min(128, len(lookup_table))),
        *np.unique(code_points[code_points >= 128]).tolist(),
    }:
        lookup_table[code_point] = map_fn(chr(code_point))
    return lookup_table.take(code_points)


def lower_case(character: str) -> int:
    return ord(character.lower()[0])


def keep_categories(texts: pa.Array, categories: str) -> pa.Array:
    """Lowercase characters in the given major Unicode categories and replace all others with spaces."""
    code_points = characters(texts)
    normalized = translate(
        code_points.values,
        lambda c: lower_case(c) if unicodedata.category(c)[0] in categories else SPACE,
    )
    return decode_code_points(Ragged(normalized, code_points.offsets))


def word_spans(data: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split the output of ``utf8_bytes`` on ASCII whitespace and return each word's start offset and length."""
    is_word_byte = (data.values != SPACE) & (
        (data.values < ord("\t")) | (data.values > ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    return (
        Ragged(starts, np.searchsorted(starts, data.offsets)),
        boundaries[1::2] - starts,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash of each byte span, vectorized across spans in 8-byte blocks."""
    windows = byte_windows(data, "<")
    hashes = mix64(
        (windows[starts] & _BLOCK_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        block = (
            windows[starts[pending] + offset]
            & _BLOCK_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[lengths[pending] > offset + 8]
    for span in pending:
        digest = hashlib.blake2b(
            data[starts[span] : starts[span] + lengths[span]], digest_size=8
        ).digest()
        hashes[span] = int.from_bytes(digest, "little")
    return hashes.view(np.int64)


def hash_words(texts: pa.Array) -> Ragged:
    """Tokenize each text on ASCII whitespace and hash its words."""
    data = utf8_bytes(texts)
    starts, lengths = word_spans(data)
    return Ragged(hash_spans(data.values, starts.values, lengths), starts.offsets)


def ngrams(tokens: Ragged, n: int) -> tuple[Ragged, np.ndarray]:
    """Return the hash of the n-gram starting at each token, truncated at row end, and a mask of complete n-grams."""
    num_tokens = len(tokens.values)
    padded = np.concatenate([tokens.values, np.zeros(n, np.int64)]).view(np.uint64)
    remaining = np.repeat(tokens.offsets[1:], tokens.lengths) - np.arange(num_tokens)
    hashes = np.zeros(num_tokens, np.uint64)
    for offset in range(n):
        hashes *= _GOLDEN
        np.add(
            hashes,
            padded[offset : offset + num_tokens],
            out=hashes,
            where=remaining > offset,
        )
    return Ragged(mix64(hashes).view(np.int64), tokens.offsets), remaining >= n


def hash_shingles(texts: pa.Array, n: int) -> Ragged:
    """Hash each text's lowercased ``n``-word shingles. A text with fewer words, or none, yields a single shingle."""
    tokens = hash_words(pc.utf8_lower(texts))
    empty_row_offsets = tokens.offsets[:-1][tokens.lengths == 0]
    tokens = Ragged.of_lengths(
        np.insert(tokens.values, empty_row_offsets, 0), np.maximum(tokens.lengths, 1)
    )
    hashes, mask = ngrams(tokens, n)
    mask[tokens.offsets[:-1]] = True
    return hashes.where(mask)
