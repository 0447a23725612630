"""Candidate generation for a Jaccard similarity join using Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

Every set is embedded as ``NUM_MINHASHES`` MinHash tokens. Each repetition starts with all sets in one bucket. A bucket
samples 1 / threshold token positions on average and splits into one child per token value at those positions, so a
similar pair is expected to collide in one child. Small buckets are compared by brute force on the tokens' low bytes.
Repetitions are added until the false negative rate for a pair at the threshold meets the target recall.

Candidates are returned as a spanning forest, so the output is linear in the number of sets rather than of pairs.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import Ragged, mix64, run_starts
from fundloom.operators.joins import lookup_join
from fundloom.session import stored

NUM_MINHASHES = 128

# Path depth assumed when choosing the initial number of repetitions. More are added if the actual depth is greater.
PLANNED_DEPTH = 4

# A set is dense if its mean similarity to a large bucket reaches this fraction of the threshold. Further splits would
# be slow to separate it from the bucket.
DENSE_SIMILARITY_RATIO = 0.9

_ROWS_PER_GROUP = 20_000
_MIN_GROUPS = 256
_MULTIPLIERS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


def compute_minhashes(sets: Ragged) -> tuple[pa.Array, pa.Array]:
    """Return the MinHash tokens of each set and a sketch of their low bytes. The sets must be non-empty."""
    elements = sets.values.astype(np.uint32)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(elements * multiplier, sets.offsets[:-1])
            for multiplier in _MULTIPLIERS
        ]
    )
    tokens = mix64(min_hashes.astype(np.uint64)).astype(np.int32)
    sketches = pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary())
    return (
        Ragged(tokens.ravel(), np.arange(len(tokens) + 1) * NUM_MINHASHES).to_arrow(),
        sketches,
    )


def find_candidate_edges(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int, seed: int
) -> DataFrame:
    """Return edges (doc_id, anchor) that connect any two sets meeting the threshold with probability >= ``recall``.

    ``sets`` must have a unique ``doc_id`` and the ``tokens`` and ``sketch`` from ``compute_minhashes``. The false
    negative budget is divided equally between bucket splitting and sketch comparison.
    """
    max_miss_prob = (1 - recall) / 2
    miss_prob = 1.0
    num_reps = 0
    depth = PLANNED_DEPTH
    edges = None
    min_matches = min_matching_tokens(threshold, max_miss_prob)
    while miss_prob > max_miss_prob:
        extra_reps = math.ceil(
            math.log(max_miss_prob / miss_prob)
            / math.log(miss_probability(threshold, depth))
        )
        roots = mix64(
            np.arange(num_reps + 1, num_reps + extra_reps + 1, dtype=np.uint64)
            + np.uint64(seed % 2**32 << 32)
        )
        new_edges, depth = _run_repetitions(
            sets, roots.view(np.int64), threshold, min_matches, bucket_limit
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        miss_prob = miss_prob * miss_probability(threshold, depth) ** extra_reps
        num_reps = num_reps + extra_reps
    return stored(edges.distinct())


def miss_probability(threshold: float, depth: int) -> float:
    """Return the probability that a pair at the threshold shares no bucket after ``depth`` splits of one repetition."""
    min_samples, extra_sample_prob = divmod(1 / threshold, 1)
    miss_prob = 0.0
    for _ in range(depth):
        child_miss_prob = 1 - threshold + threshold * miss_prob
        miss_prob = child_miss_prob**min_samples * (
            1 - extra_sample_prob + extra_sample_prob * child_miss_prob
        )
    return max(miss_prob, 1e-12)


def min_matching_tokens(threshold: float, max_miss_prob: float) -> int:
    """Return the matching-token cutoff that rejects a pair at the threshold with probability <= ``max_miss_prob``."""
    binomial_pmf = [
        math.comb(NUM_MINHASHES, n)
        * threshold**n
        * (1 - threshold) ** (NUM_MINHASHES - n)
        for n in range(NUM_MINHASHES + 1)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), max_miss_prob, "right"))


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair. On input and output, an item's label is the lowest index in its component."""
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _sampled_positions(paths: np.ndarray, threshold: float) -> Ragged:
    """Sample the token positions on which each bucket splits. The sample is deterministic given the bucket's path."""
    uniform = (mix64(paths.view(np.uint64)) >> np.uint64(11)) / 2.0**53
    draws = np.arange(1, math.ceil(1 / threshold) + 1, dtype=np.uint64)
    is_sampled = draws <= (1 / threshold + uniform)[:, None]
    positions = mix64(paths.view(np.uint64)[:, None] + draws) % np.uint64(NUM_MINHASHES)
    return Ragged.of_lengths(
        positions[is_sampled].astype(np.int64), is_sampled.sum(axis=1)
    )


def _run_repetitions(
    sets: DataFrame,
    roots: np.ndarray,
    threshold: float,
    min_matches: int,
    bucket_limit: int,
) -> tuple[DataFrame, int]:
    """Run several repetitions together, with one pass per depth, and return their edges and the depth reached."""
    positions = _sampled_positions(roots, threshold)
    splits = zip(roots[positions.owners].tolist(), positions.values.tolist())
    child_paths = (
        F.xxhash64(F.lit(root), F.lit(pos), F.col("tokens")[pos])
        for root, pos in splits
    )
    members = sets.select("doc_id", F.explode(F.array(*child_paths)).alias("path"))
    edges = None
    for depth in count(1):
        bucket_sizes = stored(members.groupBy("path").count().where(F.col("count") > 1))
        num_rows, max_bucket_size = bucket_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        collisions = lookup_join(
            members, bucket_sizes, "path", spread_by="doc_id"
        ).join(sets.select("doc_id", "sketch"), "doc_id")
        results = stored(
            _process_buckets(
                collisions,
                max(_MIN_GROUPS, (num_rows or 0) // _ROWS_PER_GROUP),
                threshold,
                min_matches,
                bucket_limit,
            )
        )
        new_edges = results.where(F.col("anchor").isNotNull()).select(
            "doc_id", "anchor"
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        if (max_bucket_size or 0) <= bucket_limit:
            return edges, depth
        dense_edges, members = _split_large_buckets(
            results.where(F.col("path").isNotNull()), threshold, min_matches
        )
        edges = edges.union(dense_edges)


def _process_buckets(
    members: DataFrame,
    num_groups: int,
    threshold: float,
    min_matches: int,
    bucket_limit: int,
) -> DataFrame:
    """Assign an ``anchor`` to each set with candidates in a small bucket. For each set in a large bucket, compute
    ``closeness`` (its mean similarity to the bucket) and ``children`` (its child paths).

    Large buckets are salted into chunks of about ``bucket_limit`` sets, each used as a random sample of the bucket.
    """

    def process_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece", "ascending"), ("doc_id", "ascending")])
        doc_ids, paths, chunk_ids, bucket_sizes = (
            table[name].to_numpy() for name in ("doc_id", "path", "piece", "count")
        )
        sketches = np.frombuffer(
            b"".join(table["sketch"].to_pylist()), np.uint8
        ).reshape(-1, NUM_MINHASHES)
        is_small = bucket_sizes <= bucket_limit
        is_large = bucket_sizes > bucket_limit
        anchors = doc_ids[is_small][
            _brute_force_components(paths[is_small], sketches[is_small], min_matches)
        ]
        edges = pa.table({"doc_id": doc_ids[is_small], "anchor": anchors}).filter(
            anchors != doc_ids[is_small]
        )
        split_columns = {
            "doc_id": doc_ids[is_large],
            "path": paths[is_large],
            "closeness": _mean_similarity(chunk_ids[is_large], sketches[is_large]),
            "children": _child_paths(paths[is_large], sketches[is_large], threshold),
        }
        return pa.concat_tables(
            [edges, pa.table(split_columns)], promote_options="default"
        )

    chunk_id = F.xxhash64(
        "path",
        F.pmod(F.xxhash64("doc_id", "path"), F.ceil(F.col("count") / bucket_limit)),
    )
    grouped = members.withColumn("piece", chunk_id).groupBy(
        F.pmod("piece", F.lit(num_groups))
    )
    schema = "doc_id bigint, anchor bigint, path bigint, closeness double, children array<bigint>"
    return grouped.applyInArrow(process_group, schema)


def _brute_force_components(
    paths: np.ndarray, sketches: np.ndarray, min_matches: int
) -> np.ndarray:
    """Compare all pairs within each bucket, skipping those already connected, and return component labels."""
    labels = np.arange(len(paths))
    left = np.arange(len(paths))
    stops = np.repeat(*_stops_and_lengths(paths))
    for offset in count(1):
        left = left[left + offset < stops[left]]
        if not len(left):
            return labels
        unmerged = left[labels[left] != labels[left + offset]]
        match_counts = np.bitwise_count(
            (sketches[unmerged] == sketches[unmerged + offset]).view(np.uint64)
        ).sum(axis=1)
        similar = unmerged[match_counts >= min_matches]
        labels = merge_components(labels, similar, similar + offset)


def _stops_and_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.append(run_starts(values), len(values))
    return bounds[1:], np.diff(bounds)


def _mean_similarity(chunk_ids: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Return the mean fraction of tokens that each set shares with the other sets in its chunk."""
    similarity = np.zeros(len(chunk_ids))
    for stop, size in zip(*_stops_and_lengths(chunk_ids)):
        bins = sketches[stop - size : stop] + 256 * np.arange(NUM_MINHASHES)
        similarity[stop - size : stop] = (
            np.bincount(bins.ravel())[bins].mean(axis=1) - 1
        ) / max(size - 1, 1)
    return similarity


def _child_paths(
    paths: np.ndarray, sketches: np.ndarray, threshold: float
) -> pa.ListArray:
    positions = _sampled_positions(paths, threshold)
    row_indices = positions.owners
    split_keys = (
        positions.values * 256 + sketches[row_indices, positions.values] + 1
    ).view(np.uint64)
    return Ragged(
        mix64(paths[row_indices].view(np.uint64) ^ mix64(split_keys)).view(np.int64),
        positions.offsets,
    ).to_arrow()


def _split_large_buckets(
    scored_members: DataFrame, threshold: float, min_matches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges linking the dense sets of large buckets, and the (doc_id, path) rows for the next depth.

    Dense sets leave the recursion and are compared exactly. By the triangle inequality, their matches are nearly as
    similar to the bucket as they are, so every set within that margin is linked to the same anchor.
    """
    is_dense = F.col("closeness") >= DENSE_SIMILARITY_RATIO * threshold
    is_near_dense = F.col("closeness") >= DENSE_SIMILARITY_RATIO * threshold - (
        1 - min_matches / NUM_MINHASHES
    )
    anchors = stored(
        scored_members.where(is_dense)
        .groupBy("path")
        .agg(F.min("doc_id").alias("anchor"))
    )
    dense_edges = lookup_join(
        scored_members.where(is_near_dense).select("doc_id", "path"),
        anchors,
        "path",
        spread_by="doc_id",
    )
    return dense_edges.drop("path"), scored_members.where(~is_dense).select(
        "doc_id", F.explode("children").alias("path")
    )
