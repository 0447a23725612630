"""Test one-permutation MinHash against a pure Python reference and exact Jaccard similarities."""

import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundloom.llm.fingerprints import OnePermutationHash, fingerprint_documents
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    replace_random_words,
    jaccard,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import make_df


def estimate_similarities(spark, scheme, pairs):
    fingerprints_df = make_df(spark, "a string, b string", pairs).select(
        *(scheme.fingerprint(F.col(c)).alias(c) for c in "ab")
    )
    return np.array(
        fingerprints_df.select(scheme.similarity(F.col("a"), F.col("b"))).collect()
    ).ravel()


def chained_xxhash64(*parts):
    """Compute Spark's ``xxhash64`` of bytes and 32-bit integers as an unsigned value. Each part's hash seeds the next."""
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(
            part if isinstance(part, bytes) else struct.pack("<i", part), hash_value
        )
    return hash_value


def reference_bins(scheme, text):
    words = (text or "").lower().encode().split()
    shingle_size = scheme.shingle_words
    min_hashes = {}
    for start in range(max(len(words) - shingle_size, 0) + 1):
        hash_value = chained_xxhash64(scheme.seed, *words[start : start + shingle_size])
        bin_index = hash_value * scheme.bins >> 64
        min_hashes[bin_index] = min(hash_value, min_hashes.get(bin_index, hash_value))
    values = []
    for bin_index in range(scheme.bins):
        probes = [
            chained_xxhash64(scheme.seed, bin_index, attempt) * scheme.bins >> 64
            for attempt in range(6)
        ]
        _, fallback_bin = min(
            (chained_xxhash64(bin_index, filled_bin) ^ 1 << 63, filled_bin)
            for filled_bin in min_hashes
        )
        source_bin = next(
            candidate
            for candidate in (bin_index, *probes, fallback_bin)
            if candidate in min_hashes
        )
        values.append(
            chained_xxhash64(struct.pack("<Q", min_hashes[source_bin]), bin_index)
            % 2**scheme.bits
        )
    return values


def reference_fingerprint(scheme, text):
    bits = "".join(f"{value:0{scheme.bits}b}" for value in reference_bins(scheme, text))
    return f"{int(bits, 2):0{len(bits) // 4}x}"


@pytest.mark.parametrize(
    "scheme", [OnePermutationHash(), OnePermutationHash(64, 1, shingle_words=2, seed=7)]
)
def test_fingerprints_and_estimates_match_reference(spark, scheme):
    texts = [
        None,
        "",
        "one",
        "Ünder\tThe  sky\n",
        "a b " * 50,
        generate_text(1, 12),
        generate_text(2, 90),
        generate_text(3, 5000),
    ]
    actual = (
        fingerprint_documents(make_documents_df(spark, texts), scheme)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert [row.fingerprint for row in sorted(actual)] == [
        reference_fingerprint(scheme, text) for text in texts
    ]

    pairs = [
        (generate_text(n, 60), replace_random_words(generate_text(n, 60), n, n))
        for n in range(1, 6)
    ] + [(generate_text(8, 60), generate_text(9, 60))]
    match_rates = np.array(
        [
            np.equal(*(reference_bins(scheme, text) for text in pair)).mean()
            for pair in pairs
        ]
    )
    collision_prob = 2.0**-scheme.bits
    assert estimate_similarities(spark, scheme, pairs) == pytest.approx(
        ((match_rates - collision_prob) / (1 - collision_prob)).clip(0)
    )


@pytest.mark.parametrize(
    "bins, bits, words", [(128, 8, 600), (128, 8, 16), (256, 1, 100), (128, 16, 100)]
)
def test_estimates_are_unbiased_even_with_mostly_empty_bins_or_single_bits(
    spark, bins, bits, words
):
    pairs = [
        (
            generate_text(n, words),
            replace_random_words(
                generate_text(n, words), n, 1 + n % max(1, words // 12)
            ),
        )
        for n in range(150)
    ]
    errors = estimate_similarities(spark, OnePermutationHash(bins, bits), pairs) - [
        jaccard(*map(shingle_set, p)) for p in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_similarity_of_equal_unrelated_and_very_long_texts(spark):
    long_text = generate_text(1, LONG_TEXT_WORD_COUNT)
    pairs = [
        ("One  two", "one two\n"),
        (generate_text(2, 300), generate_text(3, 300)),
        ("a", "b"),
    ]
    pairs.append((long_text, f"{long_text} {generate_text(4, LONG_TEXT_WORD_COUNT)}"))
    same, unrelated, single_words, half_overlap = estimate_similarities(
        spark, OnePermutationHash(), pairs
    )
    assert (
        same == 1
        and 0 <= unrelated < 0.03
        and 0 <= single_words < 0.03
        and 0.35 < half_overlap < 0.65
    )


def test_edge_case_rows(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, [None, "", " ", "a", "a"]), ["fingerprint"]
    )
    actual = [
        row.fingerprint for row in fingerprint_documents(df).sort("doc_id").collect()
    ]
    assert actual[0] == actual[1] == actual[2] != actual[3] == actual[4] and {
        len(fingerprint) for fingerprint in actual
    } == {256}
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        OnePermutationHash(bins=100)
