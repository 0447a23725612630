"""Tests for hierarchical sharding: agreement with a reference implementation, balance and data movement."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from fundloom.llm import queries, sharding
from fundloom.llm.sharding import (
    Shard,
    ShardTree,
    plan_moves,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import LONG_TEXT_WORD_COUNT, with_conflicting_columns
from tests.support import make_df, get_physical_plan, rows, get_sample_folder

UNBALANCED_TREE = ShardTree(
    [
        Shard("east", "a", 0, 1.0),
        Shard("east", "a", 1, 3.0),
        Shard("east", "a", 2, 5.0, vacant=True),
        Shard("east", "b", 3, 2.0),
        Shard("east", "c", 4, 2.0, vacant=True),
        Shard("west", "a", 5, 0.5),
        Shard("west", "b", 6, 1.0),
        Shard("west", "b", 7, 1.5),
        Shard("north", "a", 8, 1.0),
        Shard("south", "a", 9, 9.0, vacant=True),
    ]
)


def keys(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "string(id % 7) AS text")


def reference_assign_shard(tree, key):
    """Return the non-vacant shard with the smallest total gap to the best rendezvous hash score at each level."""
    key_hash = xxhash.xxh64_intdigest(str(key), 42).to_bytes(8, "little")

    def score_node(node):
        seed = xxhash.xxh64_intdigest(
            node["seed"].to_bytes(8, "little", signed=True), 42
        )
        return (
            -math.log(((xxhash.xxh64_intdigest(key_hash, seed) >> 12) + 0.5) / 2**52)
            / node["weight"]
        )

    def iter_score_gaps(nodes):
        best_score = min(map(score_node, nodes))
        for node in nodes:
            leaf_gap = [(math.inf if node["vacancies"] else 0, node["name"])]
            subtree_gaps = (
                iter_score_gaps(node["children"]) if "children" in node else leaf_gap
            )
            yield from (
                (gap + score_node(node) - best_score, shard)
                for gap, shard in subtree_gaps
            )

    return min(iter_score_gaps(sharding._build_nodes(tree.shards)))[1]


@pytest.mark.parametrize("tree", [UNBALANCED_TREE, ShardTree.even(41)])
def test_placement_matches_reference_and_is_proportional_to_weights(spark, tree):
    count = 60_000
    placements = (
        keys(spark, count)
        .select("doc_id", F.inline(F.array(tree.place(F.col("doc_id")))))
        .toArrow()
        .to_pydict()
    )
    assert placements["shard"][:1500] == [
        reference_assign_shard(tree, key) for key in placements["doc_id"][:1500]
    ]
    sizes = Counter(zip(placements["region"], placements["rack"], placements["shard"]))
    weights = {shard[:3]: shard.weight for shard in tree.shards if not shard.vacant}
    assert sizes.keys() == weights.keys()
    for location, weight in weights.items():
        expected = count * weight / sum(weights.values())
        assert abs(sizes[location] - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("count", [1, 16, 37, 40])
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, count):
    moves = rows(
        plan_moves(
            keys(spark, 10_000), ShardTree.even(count), ShardTree.even(count + 1)
        ),
        "target.shard",
    )
    assert set(moves) == {(count,)}
    assert len(moves) == pytest.approx(10_000 / (count + 1), rel=0.2)


def test_increasing_weight_moves_rows_only_into_reweighted_subtrees(spark):
    tree = ShardTree.even(48)
    reweighted_path = next(shard[:3] for shard in tree.shards if shard.number == 21)
    moves = plan_moves(
        keys(spark, 10_000), tree, tree.changed(21, weight=3.0)
    ).collect()
    assert 0.03 < len(moves) / 10_000 < 0.12
    for _, source, target in moves:
        divergence_depth = (
            next(level for level in range(3) if source[level] != target[level]) + 1
        )
        assert target[:divergence_depth] == reweighted_path[:divergence_depth]


def test_slots_are_contiguous_for_any_partitioning_and_hot_shard_spans_tasks(
    spark, like_a_cluster, tmp_path
):
    df = keys(spark, 3000).withColumn(
        "text", F.expr("if(doc_id % 3 = 0, 'copy', text)")
    )
    sharded_df = shard_documents(df, UNBALANCED_TREE, key="text")
    actual = rows(
        sharded_df.withColumn("task", F.spark_partition_id()),
        "shard",
        "slot",
        "doc_id",
        "text",
        "task",
    )
    repartitioned_df = shard_documents(df.repartition(5), UNBALANCED_TREE, key="text")
    assert [row[:3] for row in actual] == rows(
        repartitioned_df, "shard", "slot", "doc_id"
    )
    sizes = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    duplicates = [row for row in actual if row[3] == "copy"]
    assert (
        len({row[0] for row in duplicates}) == 1
        and max(Counter(row[4] for row in duplicates).values()) < len(duplicates) / 4
    )

    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_part=500)
    written_slots = defaultdict(list)
    for file in sorted(
        tmp_path.glob("shards/region=*/rack=*/shard=*/part=*/*.parquet")
    ):
        written_slots[file.parts[-3]] += pq.ParquetFile(file).read()["slot"].to_pylist()
    assert written_slots == {
        f"shard={shard}": list(range(size)) for shard, size in sizes.items()
    }


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a " * LONG_TEXT_WORD_COUNT),
        (4, "twice"),
        (4, "twice"),
        (None, "x"),
        (None, None),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id int, text string", input_rows),
        ["Shard", "slot", "cell", "order"],
    )
    result = shard_documents(
        df.withColumn("tags", F.expr("map(1, 2)")), ShardTree.even(1)
    )
    assert (
        result.columns[-5:] == ["tags", "region", "rack", "shard", "slot"]
        and "Shard" not in result.columns
    )
    actual = rows(
        result.selectExpr("slot", "shard", "concat(cell, `order`, `a.b`)", "doc_id")
    )
    assert [row[:3] for row in actual] == [
        (slot, 0, "mine" * 3) for slot in range(len(input_rows))
    ]
    first_slot, second_slot = (row[0] for row in actual if row[3] == 4)
    assert second_slot == first_slot + 1
    assert rows(shard_documents(df.limit(0), UNBALANCED_TREE)) == []


@pytest.mark.parametrize(
    "shards",
    [
        [],
        [Shard("r", "a", 0, vacant=True)],
        [Shard("r", "a", 0, 0.0)],
        [Shard("r", "a", 0), Shard("r", "b", 0)],
    ],
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_shard_assignments_query_matches_reference(spark):
    folder = get_sample_folder("sf0.01")
    result = queries.shard_assignments(spark, folder)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )
    actual, (tree, expanded_tree) = result.collect(), map(ShardTree.even, (40, 41))
    documents = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in documents}
    assert sorted(row[:5] + (row.grown_shard,) for row in actual) == [
        (
            key,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            reference_assign_shard(tree, key),
            reference_assign_shard(expanded_tree, key),
        )
        for key, text in sorted(texts.items())
    ]
    sizes = Counter(row.shard for row in actual)
    assert sorted((row.shard, row.slot) for row in actual) == [
        (n, slot) for n in range(40) for slot in range(sizes[n])
    ]
