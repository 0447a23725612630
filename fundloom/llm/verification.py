"""Exact Jaccard link counts and connected components within document groups of any size.

Each group is split into blocks, and each unordered pair of blocks is compared in one tile. The members of a
multi-block group are first compared with the group's consensus shingle set. Jaccard distance is a metric, so by the
triangle inequality the members within half the maximum distance of the consensus (the core) are all linked to each
other and can skip pairwise comparison. A group of highly similar documents therefore takes linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.arrays import run_starts, hash_shingles, iter_text_slices
from fundloom.llm.chosen_path import merge_components
from fundloom.operators.joins import lookup_join, salted_join
from fundloom.session import stored

BLOCK_BYTES = 4 << 20

# Members sampled per group to build the majority-vote consensus. The sample affects performance only, never results.
CONSENSUS_SAMPLE_SIZE = 15

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """The Jaccard threshold and shingle size for linking two texts, and the executor-side operations that use them."""

    threshold: float
    shingle_words: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        rows = (
            np.sort(row)
            for chunk in iter_text_slices(texts)
            for row in hash_shingles(texts[chunk], self.shingle_words).rows()
        )
        return [row[run_starts(row)] for row in rows]

    def consensus(self, sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(self.sets(sample["text"].combine_chunks())),
            return_counts=True,
        )
        return pa.table(
            {
                "group": sample["group"][:1],
                "consensus": [shingles[2 * counts > len(sample)]],
            }
        )

    def in_core(self, texts: pa.Array, consensus: pa.Array) -> pa.Array:
        def jaccard_distance(shingles: np.ndarray, consensus_set: np.ndarray) -> float:
            overlap = len(np.intersect1d(shingles, consensus_set, assume_unique=True))
            return 1 - overlap / (len(shingles) + len(consensus_set) - overlap)

        pairs = (
            pair
            for chunk in iter_text_slices(texts)
            for pair in zip(self.sets(texts[chunk]), consensus[chunk])
        )
        radius = (1 - self.threshold) / 2 * (1 - 1e-9)
        return pa.array(
            [
                jaccard_distance(shingles, consensus_set.values.to_numpy()) <= radius
                for shingles, consensus_set in pairs
            ],
            pa.bool_(),
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, copies, block, low, high = (
            tile[name].to_numpy()
            for name in ("doc_id", "copies", "block", "low", "high")
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        is_linked = (
            _pairwise_jaccard(self.sets(tile["text"].combine_chunks()), left, right)
            >= self.threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if low[0] == high[0] else is_linked
        )
        src, dst = left[rows], right[columns]
        link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        anchors = ids[merge_components(np.arange(len(ids)), src, dst)]
        return pa.table(
            {"doc_id": ids, "links": link_counts.astype(np.int64), "anchor": anchors}
        ).filter(link_counts > 0)


def compute_exact_links(
    members: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return rows (doc_id, links, anchor): a partial link count and the lowest id reachable through those links.

    ``members`` has one row per ``doc_id`` with its ``group``, its ``text`` and the number of ``copies`` it represents.
    Blocks are limited to roughly ``block_rows`` texts and ``BLOCK_BYTES``. Every link is counted in exactly one row per
    endpoint.
    """

    def count_blocks(condition: Column) -> Column:
        num_rows = F.count_if(condition)
        num_bytes = F.sum(F.when(condition, F.octet_length("text")))
        return F.least(
            F.ceil(F.greatest(num_rows / block_rows, num_bytes / BLOCK_BYTES)), num_rows
        )

    is_core = F.col("core")
    is_large = F.col("blocks").isNotNull()
    large_groups = stored(
        members.groupBy("group")
        .agg(count_blocks(F.lit(True)).alias("blocks"))
        .where("blocks > 1")
    )
    with_block_counts = lookup_join(
        members, large_groups, "group", spread_by="doc_id", how="left"
    )
    large_group_members = _with_core_flag(
        with_block_counts.where(is_large).drop("blocks"), similarity
    )
    group_stats = large_group_members.groupBy("group").agg(
        count_blocks(~is_core).alias("loose_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("doc_id"))).alias("anchor"),
    )
    with_stats = lookup_join(
        large_group_members, stored(group_stats), "group", spread_by="doc_id"
    )
    core_links = with_stats.where(is_core).select(
        "doc_id", F.expr("core_copies - copies AS links"), "anchor"
    )

    # Core blocks are numbered after the non-core (loose) blocks and are compared only with those.
    doc_hash = F.xxhash64("doc_id")
    loose_blocks = F.col("loose_blocks")
    core_blocks = F.col("core_blocks")
    block_id = F.when(is_core, loose_blocks + F.pmod(doc_hash, core_blocks)).otherwise(
        F.pmod(doc_hash, loose_blocks)
    )
    num_paired_blocks = F.when(is_core, loose_blocks).otherwise(
        loose_blocks + core_blocks
    )
    other_block_id = F.explode(
        F.when(num_paired_blocks > 0, F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    assignments = with_stats.select(
        *members.columns, block_id.alias("block"), other_block_id.alias("other")
    )
    assignments = assignments.union(
        with_block_counts.where(~is_large).select(*members.columns, F.lit(0), F.lit(0))
    )
    tiles = assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    tile_links = tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: similarity.compare(tile), core_links.schema
    )
    return tile_links.union(core_links.where(F.col("links") > 0))


def _with_core_flag(members: DataFrame, similarity: Similarity) -> DataFrame:
    sample_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.xxhash64("doc_id"))
    )
    samples = (
        members.withColumn("drawn", sample_rank)
        .where(F.col("drawn") <= CONSENSUS_SAMPLE_SIZE)
        .groupBy("group")
    )
    group_consensus = samples.applyInArrow(
        lambda sample: similarity.consensus(sample),
        "group bigint, consensus array<bigint>",
    )
    in_core_udf = F.arrow_udf(
        lambda texts, consensus: similarity.in_core(texts, consensus), "boolean"
    )
    with_consensus = salted_join(
        members, stored(group_consensus), "group", spread_by="doc_id"
    )
    return stored(
        with_consensus.withColumn("core", in_core_udf("text", "consensus")).drop(
            "consensus"
        )
    )


def _pairwise_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between the ``left`` and ``right`` sets using incidence matrix products."""
    sizes = np.array([len(row) for row in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    doc_freqs = np.diff(run_starts(elements[order]), append=len(order))
    # A shingle that occurs in only one text cannot contribute to an intersection, so it gets no column.
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersections = np.zeros((len(left), len(right)))
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(doc_freqs), chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, len(doc_freqs) - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
