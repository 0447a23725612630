"""Approximate nearest-neighbour search for fund peers, using a random projection forest grown to a target accuracy.

Each tree sorts the funds by nearest pivot and by their side of several hyperplanes, then splits that order into
equal-sized cells, so clusters of similar funds cannot cause skew. Funds are compared exactly within their cell, so a
tree costs one shuffle of the vectors. A bounded audit sample is also compared with all funds, which provides the ground
truth for deciding when to stop adding trees.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.kernels import (
    top_k_correlated_pairs,
    compute_locality_codes,
    normalize_rows,
)
from fundloom.operators.ranking import with_row_number
from fundloom.session import stored

PAIR_SCHEMA = "amfi_code string, peer_code string, correlation double"
AUDIT_SAMPLE_SIZE = 512

# The audited share must exceed the target by this many standard errors, to allow for retesting after every pass.
CONFIDENCE_Z_SCORE = 3

# Each pass adds half the current tree count, clamped to these bounds. The maximum limits shuffle data on disk per pass.
TREES_PER_PASS = (2, 16)


class ForestResult(NamedTuple):
    """The ranked ``peers``, the number of ``trees`` built, and the share of audited funds within the tolerance."""

    peers: DataFrame
    trees: int
    audited_share: float


def build_peer_forest(
    vectors: DataFrame,
    k: int,
    tolerance: float,
    target_share: float,
    cell_funds: int,
    sample_size: int = AUDIT_SAMPLE_SIZE,
) -> ForestResult | None:
    """Find the approximate top ``k`` peers of each fund by correlation.

    For at least ``target_share`` of the funds, the peers' mean correlation is within ``tolerance`` of the exact result.

    ``vectors`` is a materialized table with a unique ``amfi_code`` and equal-length, non-constant ``returns``. Two
    samples of ``sample_size`` vectors are sent to the tasks: one to build the trees and one for the audit. Returns None
    if the search needs as many trees as there are cells per tree, since brute force is then no more expensive.
    """
    num_funds = vectors.count()
    num_cells = min(math.ceil(num_funds / cell_funds), num_funds // (k + 1))
    min_per_pass, max_per_pass = TREES_PER_PASS
    if num_cells <= min_per_pass:
        return None
    landmarks, audit_sample = (
        _sample_vectors(vectors, sample_size, seed) for seed in ("landmarks", "audit")
    )
    exact_means = stored(
        _mean_correlations(
            select_top_k_peers(
                _find_exact_peers(audit_sample, vectors, k, cell_funds), k
            ),
            "best",
        )
    )
    max_misses = len(audit_sample) * (
        1 - target_share
    ) - CONFIDENCE_Z_SCORE * math.sqrt(
        len(audit_sample) * target_share * (1 - target_share)
    )

    peers, num_trees = None, 0
    while (
        num_new_trees := min(
            max(num_trees // 2, min_per_pass), max_per_pass, num_cells - 1 - num_trees
        )
    ) > 0:
        candidates = _find_peers_within_cells(
            vectors,
            _assign_cells(
                vectors,
                landmarks,
                range(num_trees, num_trees + num_new_trees),
                num_funds,
                num_cells,
            ),
            k,
        )
        candidates = (
            candidates if peers is None else candidates.union(peers.drop("rank"))
        )
        peers = stored(
            select_top_k_peers(candidates.dropDuplicates(["amfi_code", "peer_code"]), k)
        )
        num_trees = num_trees + num_new_trees
        approx_means = _mean_correlations(
            peers.join(F.broadcast(exact_means), "amfi_code", "left_semi"), "reached"
        )
        num_misses = (
            approx_means.join(exact_means, "amfi_code")
            .where(F.col("best") - F.col("reached") > tolerance)
            .count()
        )
        if num_misses <= max_misses:
            return ForestResult(peers, num_trees, 1 - num_misses / len(audit_sample))
    return None


def select_top_k_peers(pairs: DataFrame, k: int) -> DataFrame:
    """Return each fund's ``k`` most correlated pairs with their ``rank``, breaking ties by lowest ``peer_code``."""
    rank_window = Window.partitionBy("amfi_code").orderBy(
        F.desc("correlation"), "peer_code"
    )
    return pairs.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _sample_vectors(vectors: DataFrame, size: int, seed: str) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64(F.lit(seed), "amfi_code"), "amfi_code")
        .limit(size)
        .toArrow()
    )


def _mean_correlations(peers: DataFrame, output_col: str) -> DataFrame:
    return peers.groupBy("amfi_code").agg(F.avg("correlation").alias(output_col))


def _find_exact_peers(
    audit_sample: pa.Table, vectors: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Find the audited funds' top ``k`` pairs in each block of ``vectors``, without shuffling the vectors."""

    def correlate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield from top_k_correlated_pairs(
                    audit_sample, pa.table(batch.slice(start, block_size)), k
                ).to_batches()

    return vectors.mapInArrow(correlate_batches, PAIR_SCHEMA)


def _assign_cells(
    vectors: DataFrame,
    landmarks: pa.Table,
    tree_ids: range,
    num_funds: int,
    num_cells: int,
) -> DataFrame:
    """Assign each fund its ``cells``, one per tree. Only the locality codes are sorted, not the vectors."""
    landmark_matrix = normalize_rows(landmarks["returns"])

    def compute_codes(returns: pa.Array) -> pa.Array:
        normalized = normalize_rows(returns)
        codes = np.column_stack(
            [
                compute_locality_codes(normalized, landmark_matrix, seed)
                for seed in tree_ids
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(normalized) + 1, dtype=np.int32) * len(tree_ids),
            codes.ravel(),
        )

    encoded = vectors.select(
        "amfi_code",
        F.arrow_udf(compute_codes, "array<bigint>")("returns").alias("codes"),
    )
    sort_keys = (
        "tree",
        "code",
        F.xxhash64(F.col("tree") + tree_ids.start, "amfi_code"),
        "amfi_code",
    )
    numbered = with_row_number(
        encoded.select("amfi_code", F.posexplode("codes").alias("tree", "code")),
        sort_keys,
        "place",
    )
    # Each tree covers exactly num_funds consecutive row numbers, so no cell spans two trees.
    return numbered.groupBy("amfi_code").agg(
        F.collect_list(F.expr(f"(place - 1) * {num_cells} DIV {num_funds}")).alias(
            "cells"
        )
    )


def _find_peers_within_cells(
    vectors: DataFrame, cell_assignments: DataFrame, k: int
) -> DataFrame:
    def correlate_cell(members: pa.Table) -> pa.Table:
        return top_k_correlated_pairs(members, members, k)

    exploded = vectors.join(cell_assignments, "amfi_code").select(
        "amfi_code", "returns", F.explode("cells").alias("cell")
    )
    return exploded.groupBy("cell").applyInArrow(correlate_cell, PAIR_SCHEMA)
