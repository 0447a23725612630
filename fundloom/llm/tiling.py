"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

INITIAL_SEARCH_LENGTH = 16

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

Tile = tuple[int, int, int]


class _TokenSequence:
    """A token sequence with its Karp-Rabin prefix hashes and a mask marking the tokens already covered by a tile."""

    def __init__(self, values: Sequence[int]) -> None:
        self.values = values
        self.prefixes = list(
            accumulate(
                values, lambda acc, token: (acc * _BASE + token) % _MODULUS, initial=0
            )
        )
        self.marked = bytearray(len(values)) + b"\x01"

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and hash of each window of ``length`` unmarked tokens."""
        power = pow(_BASE, length, _MODULUS)
        unmarked_count = 0
        for stop, marked in enumerate(self.marked, 1):
            unmarked_count = 0 if marked else unmarked_count + 1
            if unmarked_count >= length:
                yield stop - length, (
                    self.prefixes[stop] - self.prefixes[stop - length] * power
                ) % _MODULUS


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches (start in pattern, start in text, length), longest first.

    Ties are broken by the earliest start in the pattern, then the earliest start in the text.
    """
    left = _TokenSequence(pattern)
    right = _TokenSequence(text)
    tiles = []
    search_length = max(min_match, INITIAL_SEARCH_LENGTH)
    while bytes(min_match) in left.marked:
        matches = _longest_matches(left, right, search_length)
        for i, j, length in matches:
            if not any(left.marked[i : i + length]) and not any(
                right.marked[j : j + length]
            ):
                left.marked[i : i + length] = right.marked[j : j + length] = (
                    b"\x01" * length
                )
                tiles.append((i, j, length))
        if not matches:
            if search_length == min_match:
                break
            search_length = max(min_match, search_length // 2)
    return tiles


def _longest_matches(
    left: _TokenSequence, right: _TokenSequence, search_length: int
) -> list[Tile]:
    """Return the longest matches of unmarked tokens, or an empty list if none reaches ``search_length``."""
    starts_by_hash = defaultdict(list)
    matches = []
    max_length = search_length
    for j, window_hash in right.windows(search_length):
        starts_by_hash[window_hash].append(j)
    for i, window_hash in left.windows(search_length):
        for j in starts_by_hash.get(window_hash, ()):
            # Skip suffixes of an earlier, longer match. At position 0, index -1 wraps around to the end sentinel.
            if (
                not (left.marked[i - 1] or right.marked[j - 1])
                and left.values[i - 1] == right.values[j - 1]
            ):
                continue
            length = _match_length(left, i, right, j)
            if length > 2 * search_length:
                return _longest_matches(left, right, length)
            if length > max_length:
                matches, max_length = [], length
            if length == max_length:
                matches.append((i, j, length))
    return matches


def _match_length(left: _TokenSequence, i: int, right: _TokenSequence, j: int) -> int:
    start = i
    while not (left.marked[i] or right.marked[j]) and left.values[i] == right.values[j]:
        i, j = i + 1, j + 1
    return i - start
