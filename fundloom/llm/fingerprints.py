"""Compact document fingerprints from one-permutation MinHash, using Spark SQL functions only.

Each shingle is hashed once and assigned to a bin by the hash's leading bits (Li, Owen and Zhang, NIPS 2012). Empty
bins are filled from non-empty ones by independent random probing (optimal densification: Shrivastava, ICML 2017). Only
the lowest bits of each bin are stored, and comparisons correct for the resulting collisions (Li and König, WWW 2010).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.frames import bind_once, clean_text

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class OnePermutationHash:
    """A fingerprint scheme with ``bins`` values of ``bits`` bits each, computed over lowercased word shingles.

    Fingerprints are comparable only if they use the same scheme. The standard error of a similarity estimate J is about
    sqrt(J (1 - J) / bins).
    """

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                f"bins and bits (up to 16) must be powers of two that fill {_WORD_BITS} bits or more."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of a non-null text as ``bins * bits / 4`` hexadecimal digits."""
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
        hashes = F.sort_array(bind_once(words, self._shingle_hashes))
        return bind_once(
            bind_once(bind_once(hashes, self._bin_minima), self._densified),
            self._packed,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            shifted = (F.shiftright(xor_word, shift) for shift in range(self.bits))
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        xor_words = F.zip_with(
            self._unpacked(left), self._unpacked(right), lambda a, b: a.bitwiseXOR(b)
        )
        n_mismatches = F.aggregate(
            xor_words, F.lit(0), lambda acc, word: acc + count_mismatches(word)
        )
        collision_prob = 2.0**-self.bits
        corrected = (1 - n_mismatches / self.bins - collision_prob) / (
            1 - collision_prob
        )
        return bind_once(
            corrected, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                F.lit(self.seed),
                *(F.get(words, start + i) for i in range(self.shingle_words)),
            )

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            hash_shingle,
        )

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return a map from each non-empty bin to its minimum hash."""

        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(
                self._bin(F.get(sorted_hashes, index - 1))
            )

        min_hashes = F.filter(sorted_hashes, is_first_in_bin)
        return F.map_from_entries(
            F.transform(
                min_hashes, lambda min_hash: F.struct(self._bin(min_hash), min_hash)
            )
        )

    def _densified(self, minima: Column) -> Column:
        def compute_bin_value(bin_id: Column) -> Column:
            probes = (
                self._bin(F.xxhash64(F.lit(self.seed), bin_id, F.lit(n)))
                for n in range(_DIRECT_PROBES)
            )
            # Fall back to a uniformly chosen non-empty bin, which has the same distribution as further random probing.
            candidates = F.transform(
                F.map_keys(minima), lambda key: F.array(F.xxhash64(bin_id, key), key)
            )
            fallback_bin = F.array_min(candidates)[1].cast("int")
            min_hash = F.coalesce(
                *(
                    F.try_element_at(minima, source)
                    for source in (bin_id, *probes, fallback_bin)
                )
            )
            # Salt with the bin id so that bins filled from the same hash don't have correlated collisions.
            return F.xxhash64(min_hash, bin_id).bitwiseAND((1 << self.bits) - 1)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1)), compute_bin_value
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(start: Column) -> Column:
            parts = (
                F.shiftleft(values[start + i], (bins_per_word - 1 - i) * self.bits)
                for i in range(bins_per_word)
            )
            return F.lpad(F.hex(reduce(operator.add, parts)), _WORD_DIGITS, "0")

        word_starts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word))
        return F.lower(F.array_join(F.transform(word_starts, encode_word), ""))

    @staticmethod
    def _unpacked(fingerprint: Column) -> Column:
        words = F.regexp_extract_all(fingerprint, F.lit(f".{{{_WORD_DIGITS}}}"), 0)
        return F.transform(words, lambda word: F.conv(word, 16, 10).cast("bigint"))


def fingerprint_documents(
    documents: DataFrame, scheme: OnePermutationHash = OnePermutationHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, without a shuffle.

    All rows are kept and only ``text`` is read; an existing ``fingerprint`` column is overwritten. A text shorter than
    a shingle is treated as a single shingle, and null as empty text. Texts that differ only in case or whitespace get
    the same fingerprint, across tables and runs.
    """
    return documents.withColumn("fingerprint", scheme.fingerprint(clean_text()))
