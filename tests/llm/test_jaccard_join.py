"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import itertools

import numpy as np
import pytest

from fundloom.llm import chosen_path
from fundloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from fundloom.llm.verification import Similarity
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


def brute_force_jaccard_join(texts, threshold):
    shingle_sets, cluster_ids, link_counts = (
        list(map(shingle_set, texts)),
        list(range(len(texts))),
        [0] * len(texts),
    )
    for a, b in itertools.combinations(range(len(texts)), 2):
        if jaccard(shingle_sets[a], shingle_sets[b]) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


def mixed_corpus():
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, step: replace_random_words(text, step, 3),
            initial=generate_text("chain", 200),
        )
    )
    variants = [
        replace_random_words(generate_text("family", 150), i, i % 5) for i in range(70)
    ]
    shared_prefix_texts = [
        f"{generate_text('passage', 60)} {generate_text(i, 90)}" for i in range(50)
    ]
    pairs = [
        replace_random_words(generate_text(i // 2, 120), i, i % 4)
        for i in range(200, 260)
    ]
    words = generate_text("edge", 15).split()
    boundary_texts = [
        " ".join(words[:12]),
        " ".join(words[:14]),
        " ".join(words[:15]).upper(),
    ]
    return (
        edit_chain
        + variants
        + shared_prefix_texts
        + pairs
        + boundary_texts
        + [edit_chain[4]] * 5
    )


@pytest.mark.parametrize(
    "threshold, bucket_limit", [(0.8, 1024), (0.8, 20), (0.5, 1024)]
)
def test_clusters_and_link_counts_match_brute_force(spark, threshold, bucket_limit):
    texts = mixed_corpus()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), threshold, bucket_limit=bucket_limit
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_join(texts, threshold)


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(Similarity, "compare", None)
    texts = [f"{generate_text('page', 200)} visitor {i // 2}" for i in range(600)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), bucket_limit=20
    )
    assert clusters_df.select("class_id", "n_links").distinct().collect() == [(0, 599)]


def test_miss_probability_matches_simulation():
    rng = np.random.default_rng(0)
    surviving_paths = np.ones(40_000, np.int64)
    for _ in range(3):
        surviving_paths = rng.binomial(
            surviving_paths + rng.binomial(surviving_paths, 0.25), 0.8
        )
    assert chosen_path.miss_probability(0.8, 3) == pytest.approx(
        np.mean(surviving_paths == 0), abs=0.01
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, LONG_TEXT_WORD_COUNT)
    records = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (5, "a c"),
        (6, long_text),
        (7, replace_random_words(long_text, 0, 99)),
    ]
    records.append((None, "a d"))
    df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", records), ["digest", "place"]
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
        (6, 6, 1),
        (7, 6, 1),
    ]
    assert sorted(cluster_near_duplicates(df).collect()) == expected
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted((row.doc_id, row.digest) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (1, 3, 5, 6)
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
