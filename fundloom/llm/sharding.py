"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards. SQL functions only.

A key descends the tree. At each level every child gets an exponentially distributed arrival time, derived from the hash
of the key and the child's name, with its subtree's weight as the rate. The earliest child is selected. Each shard thus
receives keys in proportion to its weight, and a weight change only moves keys into or out of the affected subtrees.

A tree may reserve *vacant* shards. A subtree's arrival time is then delayed by the gap between its earliest occupied
shard and its earliest shard overall. Occupied shards still get exactly their shares, and filling or vacating a shard
moves only that shard's keys, which plain hierarchical rendezvous hashing does not guarantee.
"""

import hashlib
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.frames import bind_once

PLACEMENT_COLUMNS = ("region", "rack", "shard")

# Approximate total number of cells (hash buckets) across all shards. Cells are numbered in parallel.
NUM_CELLS = 1 << 16

_NODES_SCHEMA_TEMPLATE = (
    "array<struct<seed: bigint, weight: double, vacancies: boolean, {}>>"
)
_RACKS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    f"name: string, children: {_NODES_SCHEMA_TEMPLATE.format('name: int')}"
)
_REGIONS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    f"name: string, children: {_RACKS_SCHEMA}"
)


class Shard(NamedTuple):
    """A shard's position in the tree and its weight. A ``vacant`` shard keeps its position but receives no rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


class ShardTree:
    """A hierarchy of regions, racks and shards. Rack names are scoped to a region; shard numbers are globally unique."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = sorted(shards)
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number.")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError(
                "Weights must be positive and finite. To empty a shard, make it vacant."
            )
        if all(shard.vacant for shard in self.shards):
            raise ValueError("The tree needs a shard that isn't vacant.")

    @classmethod
    def even(
        cls, count: int, shards_per_rack: int = 4, racks_per_region: int = 4
    ) -> "ShardTree":
        """Build equally weighted shards 0 to ``count - 1``, rack by rack. Adding a shard moves rows only to that shard."""
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            Shard(
                f"region-{number // shards_per_region}",
                f"rack-{number // shards_per_rack}",
                number,
                vacant=number >= count,
            )
            for number in range(
                math.ceil(count / shards_per_region) * shards_per_region
            )
        )

    def changed(self, number: int, **fields: float | bool) -> "ShardTree":
        """Return a copy of this tree with one shard's ``weight`` or ``vacant`` state updated."""
        return ShardTree(
            shard._replace(**fields) if shard.number == number else shard
            for shard in self.shards
        )

    def place(self, key: Column) -> Column:
        """Return the (region, rack, shard) of a key. Keys are hashed as strings, and all null keys share one shard."""
        regions = F.from_json(
            F.lit(json.dumps(_build_nodes(self.shards))), _REGIONS_SCHEMA
        )

        def descend(key_hash: Column, nodes: Column, path: list[Column]) -> Column:
            def visit(node: Column) -> Column:
                if len(path) + 1 < len(PLACEMENT_COLUMNS):
                    return descend(key_hash, node["children"], [*path, node])
                return F.struct(
                    *(
                        path_node["name"].alias(level)
                        for level, path_node in zip(PLACEMENT_COLUMNS, [*path, node])
                    )
                )

            arrival_times = _arrival_times(key_hash, nodes, len(path))
            return bind_once(
                bind_once(
                    arrival_times,
                    lambda times: nodes[
                        F.array_position(times, F.array_min(times)) - 1
                    ],
                ),
                visit,
            )

        return bind_once(
            F.xxhash64(key.cast("string")),
            lambda key_hash: descend(key_hash, regions, []),
        )


def _build_nodes(shards: Sequence[Shard], level: int = 0) -> list[dict]:
    subtrees = defaultdict(list)
    for shard in shards:
        subtrees[shard[: level + 1]].append(shard)
    return [
        {
            "seed": int.from_bytes(
                hashlib.sha256(json.dumps(path).encode()).digest()[:8],
                "big",
                signed=True,
            ),
            "weight": math.fsum(shard.weight for shard in subtree_shards),
            "vacancies": any(shard.vacant for shard in subtree_shards),
            "name": path[-1],
            **(
                {"children": _build_nodes(subtree_shards, level + 1)}
                if level + 1 < len(PLACEMENT_COLUMNS)
                else {}
            ),
        }
        for path, subtree_shards in subtrees.items()
    ]


def _rendezvous_score(key_hash: Column, node: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(node["seed"], key_hash), 12) + 0.5
    ) / 2.0**52
    return -F.log(uniform) / node["weight"]


def _arrival_times(key_hash: Column, nodes: Column, level: int) -> Column:
    """Return the arrival time of each node's earliest occupied shard. Only subtrees with vacancies are traversed."""

    def vacancy_delay(node: Column) -> Column:
        if level + 1 == len(PLACEMENT_COLUMNS):
            return F.lit(math.inf)
        min_child_score = F.array_min(
            F.transform(
                node["children"], lambda child: _rendezvous_score(key_hash, child)
            )
        )
        return (
            F.array_min(_arrival_times(key_hash, node["children"], level + 1))
            - min_child_score
        )

    return F.transform(
        nodes,
        lambda node: _rendezvous_score(key_hash, node)
        + F.when(node["vacancies"], vacancy_delay(node)).otherwise(0.0),
    )


def shard_documents(
    documents: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's ``region``, ``rack``, ``shard`` and ``slot``, its gapless zero-based position within the shard.

    Rows with the same ``key``, including null, share a shard; pass ``key="text"`` to co-locate duplicates. Slots are
    ordered by a hash of the ``order_by`` columns, so the order is pseudorandom and independent of input partitioning.
    Duplicate rows get consecutive slots. Texts may be null, empty or of any length. Other columns pass through unless
    their names collide with an output column, and empty input produces empty output.

    No single task has to process a whole shard: each shard's hash range is split into cells, which are numbered
    independently and then offset by the cumulative cell sizes.
    """
    cell_bits = max(1, (NUM_CELLS // len(tree.shards)).bit_length() - 1)
    sort_hash = F.xxhash64(
        *(part for name in order_by for part in (F.isnull(name), name))
    )
    original_names = {
        f"column_{position}": name for position, name in enumerate(documents.columns)
    }
    rows = documents.select(
        "*", sort_hash, order_by[0], F.inline(F.array(tree.place(F.col(key))))
    )
    rows = rows.toDF(*original_names, "order", "tie", *PLACEMENT_COLUMNS).withColumn(
        "cell", F.shiftrightunsigned("order", 64 - cell_bits)
    )

    cell_sizes = rows.groupBy("shard", "cell").count()
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - F.col("count")
    # Small enough to broadcast: at most NUM_CELLS rows or two per shard, whichever is greater.
    cell_offsets = F.broadcast(
        cell_sizes.select("shard", "cell", first_slot.alias("first_slot"))
    )
    numbered = rows.withColumn(
        "nth",
        F.row_number().over(
            Window.partitionBy("shard", "cell").orderBy("order", "tie")
        ),
    )
    return numbered.join(cell_offsets, ["shard", "cell"]).select(
        *(
            F.col(column).alias(name)
            for column, name in original_names.items()
            if name.lower() not in (*PLACEMENT_COLUMNS, "slot")
        ),
        *PLACEMENT_COLUMNS,
        (F.col("first_slot") + F.col("nth") - 1).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write ``shard_documents`` output to a new directory, partitioned as ``region=/rack=/shard=/part=`` in slot order."""
    parts = sharded.withColumn(
        "part", F.floor(F.col("slot") / rows_per_part)
    ).repartition("shard", "part")
    parts.sortWithinPartitions(*PLACEMENT_COLUMNS, "part", "slot").write.partitionBy(
        *PLACEMENT_COLUMNS, "part"
    ).parquet(path)


def plan_moves(
    documents: DataFrame, before: ShardTree, after: ShardTree, key: str = "doc_id"
) -> DataFrame:
    """Return the ``doc_id`` and the ``source`` and ``target`` placement of each row that moves when the tree changes."""
    placements = F.struct(
        before.place(F.col(key)).alias("source"),
        after.place(F.col(key)).alias("target"),
    )
    return documents.select("doc_id", F.inline(F.array(placements))).where(
        F.col("source") != F.col("target")
    )
