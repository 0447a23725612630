"""Tests for the array kernels and the sharded counts and joins."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import arrays, shards
from fundloom.llm.frames import filter_by_ids
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

TEXT_LISTS_STRATEGY = st.lists(
    st.text("abé字 \t\n", max_size=40) | st.text("ab", min_size=60, max_size=90),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    word_hashes = arrays.hash_words(pa.array(texts))
    words = [word for text in texts for word in text.split()]
    assert word_hashes.lengths.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, word_hashes.values)))
        == len(set(words))
        == len(set(word_hashes.values))
    )


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_shingles_match_sets_of_word_tuples(texts):
    actual = [set(row) for row in arrays.hash_shingles(pa.array(texts), 3).rows()]
    expected = [shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_cover_all_rows_and_isolate_long_texts():
    texts = pa.array(["a", "b" * arrays.SLICE_BYTES, "", "c"])
    assert list(arrays.iter_text_slices(texts)) == [
        slice(0, 1),
        slice(1, 2),
        slice(2, 4),
    ]


@pytest.mark.parametrize("hot_keys", [0, 5, 10_000])
def test_sharded_counts_and_sums_do_not_depend_on_which_keys_are_broadcast(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(shards, "HOT_KEYS", hot_keys)
    texts = [generate_text(i, i % 40) + " the" * 5 for i in range(200)]
    documents_df = make_documents_df(spark, texts)
    word_hashes = arrays.hash_words(pa.array(texts))
    expected = Counter(word_hashes.values.tolist())
    key_counts = shards.count_keys(
        documents_df,
        lambda batch: arrays.hash_words(batch["text"]).values,
        7,
        at_least=2,
    ).collect()
    assert dict(key_counts) == {
        key: count for key, count in expected.items() if count > 1
    }

    def build_lookups(batch):
        batch_hashes = arrays.hash_words(batch["text"])
        return shards.Lookups(
            batch_hashes.owners, batch_hashes.values, np.ones((batch.num_rows, 1))
        )

    weights_df = make_df(spark, "key bigint, weight double", key_counts)
    sums = shards.sum_weights(
        documents_df.union(documents_df.limit(3)), build_lookups, weights_df, 7
    ).collect()
    weights = dict(key_counts)
    assert sorted(sums) == [
        (doc_id, 1 + sum(weights.get(key, 0) for key in row))
        for doc_id, row in enumerate(word_hashes.rows())
    ]


def test_id_filter_is_exact_despite_bit_collisions(spark):
    df = make_df(
        spark, "doc_id bigint", [(-5,), (7,), (7,), (7 + 2**40,), (8,), (None,)]
    )
    filtered_df = filter_by_ids(
        with_conflicting_columns(df, ["word"]),
        make_df(spark, "doc_id bigint", [(7,), (-5,), (None,)]),
    )
    assert sorted((row.doc_id, row.word) for row in filtered_df.collect()) == [
        (-5, "mine"),
        (7, "mine"),
        (7, "mine"),
    ]


def test_id_filter_is_applied_before_shuffle(spark, like_a_cluster):
    plan = get_physical_plan(
        filter_by_ids(
            make_documents_df(spark, ["a", "b"]),
            make_df(spark, "doc_id bigint", [(1,)]),
        )
    )
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
