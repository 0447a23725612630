"""Sharded counts and joins over 64-bit keys, where a text has roughly one key per word or byte.

One Spark row per key would cost several times as much as the text itself. Tasks therefore emit one row per shard with
the keys as an array, Spark shuffles those rows, and each shard is merged or joined with vectorized operations. A table
in that layout, a ``shard`` column plus equal-length array columns, is called a sharded table.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import Ragged, flatten_lists, split_batches, run_starts
from fundloom.llm.frames import row_key
from fundloom.session import stored, stored_briefly

MIN_SHARDS = 32
TEXT_BYTES_PER_SHARD = 32 << 20
HOT_KEYS = 1 << 19
FILTER_BYTES = 1 << 24

_MAX_KEYS_PER_TASK = 1 << 21
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D

Columns = dict[str, np.ndarray]
KeyCounts = tuple[np.ndarray, np.ndarray]


class Lookups(NamedTuple):
    """Weight lookups for a batch: the weights of ``keys[i]`` are added to row ``owners[i]`` of the ``known`` sums."""

    owners: np.ndarray
    keys: np.ndarray
    known: np.ndarray


class KeyFilter(NamedTuple):
    """A bitset indexed by the low bits of a table's keys. No false negatives; false positives increase as it fills."""

    bits: Broadcast

    def passes(self, keys: np.ndarray) -> np.ndarray:
        filter_bytes = self.bits.value.take((keys >> 3) & (len(self.bits.value) - 1))
        return (filter_bytes >> (keys.astype(np.uint8) & 7) & 1).view(bool)


def shard_count(rows: DataFrame) -> int:
    """Return the number of shards for at most ``TEXT_BYTES_PER_SHARD`` of ``text`` each, and at least ``MIN_SHARDS``."""
    text_bytes = (
        stored(rows.agg(F.sum(F.octet_length("text")).alias("size"))).first()["size"]
        or 0
    )
    return max(MIN_SHARDS, math.ceil(text_bytes / TEXT_BYTES_PER_SHARD))


def partition_by_key(
    partition_keys: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.Table:
    """Hash-partition the columns by ``partition_keys`` into a sharded table."""
    return _build_sharded_table(_shard_ids(partition_keys, num_shards), **columns)


def gathered(dealt: pa.Table | pa.RecordBatch) -> Columns:
    """Flatten rows of a sharded table into one array per column, dropping ``shard``."""
    return {
        name: flatten_lists(dealt[name])
        for name in dealt.column_names
        if name != "shard"
    }


def count_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    num_shards: int,
    at_least: int = 1,
) -> DataFrame:
    """Return each ``key`` from ``extract_keys`` with its ``count``, dropping keys counted fewer than ``at_least`` times.

    Tasks pre-aggregate before the shuffle, so frequent keys do not skew their shards.
    """

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_partial_counts(
            map(extract_keys, split_batches(batches))
        ):
            shard_ids = _shard_ids(keys, num_shards)
            distinct_shards = np.unique(shard_ids)
            yield pa.record_batch(
                {
                    "shard": distinct_shards,
                    **_group_by_shard(
                        distinct_shards, shard_ids, keys=keys, counts=counts
                    ),
                }
            )

    def merge_counts(shard_table: pa.Table) -> pa.Table:
        keys, counts = _merged(
            [(flatten_lists(shard_table["keys"]), flatten_lists(shard_table["counts"]))]
        )
        return pa.table(
            {"key": keys[counts >= at_least], "count": counts[counts >= at_least]}
        )

    partial_counts = rows.mapInArrow(
        emit_partial_counts, "shard int, keys array<bigint>, counts array<bigint>"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "key bigint, count bigint"
    )


def count_tagged_keys(
    rows: DataFrame,
    extract_pairs: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
    at_least: int = 1,
) -> DataFrame:
    """Like ``count_keys``, for keys that each always have the same ``tag``. The result is sharded by tag."""

    def aggregate_counts(
        key: np.ndarray, tag: np.ndarray, count: np.ndarray | None = None
    ) -> Columns:
        codes, distinct_keys = pd.factorize(key)
        tags = np.empty_like(distinct_keys)
        tags[codes] = tag
        return {
            "key": distinct_keys,
            "tag": tags,
            "count": np.bincount(codes, count).astype(np.int64),
        }

    def count_and_partition(
        buffer: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        counted = aggregate_counts(*map(np.concatenate, zip(*buffer)))
        # Runs of equal counts compress to almost nothing in the shuffle.
        order = np.argsort(counted["count"].astype(np.uint8), kind="stable")
        counted = {name: values[order] for name, values in counted.items()}
        return partition_by_key(counted["key"], num_shards, **counted).to_batches()

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for keys, tags in map(extract_pairs, split_batches(batches)):
            buffer.append((keys, tags))
            num_buffered += len(keys)
            if num_buffered > _MAX_KEYS_PER_TASK:
                yield from count_and_partition(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield from count_and_partition(buffer)

    def merge_counts(shard_table: pa.Table) -> pa.Table:
        counted = aggregate_counts(**gathered(shard_table))
        frequent = {
            name: values[counted["count"] >= at_least]
            for name, values in counted.items()
        }
        return partition_by_key(frequent["tag"], num_shards, **frequent)

    schema = "shard int, key array<bigint>, tag array<bigint>, count array<bigint>"
    return (
        rows.mapInArrow(emit_partial_counts, schema)
        .groupBy("shard")
        .applyInArrow(merge_counts, schema)
    )


def build_key_filter(
    dealt: DataFrame, extract_keys: Callable[[Columns], np.ndarray], num_shards: int
) -> KeyFilter:
    """Build a filter of at most ``FILTER_BYTES`` by applying ``extract_keys`` to a sharded table with a ``key`` column.

    Prefiltering with it removes most unmatched keys before a join and never changes the join's result.
    """
    num_entries = dealt.agg(F.sum(F.array_size("key"))).first()[0] or 0
    num_bytes = min(FILTER_BYTES, 1 << num_entries.bit_length())
    bytes_per_shard = math.ceil(num_bytes / num_shards)

    def emit_bit_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys in map(extract_keys, map(gathered, batches)):
            shard_ids, bit_positions = np.divmod(
                (keys & (8 * num_bytes - 1)).astype(np.int32), 8 * bytes_per_shard
            )
            yield from _build_sharded_table(
                shard_ids, places=bit_positions
            ).to_batches()

    def pack_bits(shard_table: pa.Table) -> pa.Table:
        bitmap = np.zeros(8 * bytes_per_shard, bool)
        bitmap[flatten_lists(shard_table["places"])] = True
        return pa.table(
            {
                "shard": shard_table["shard"][:1],
                "bits": [np.packbits(bitmap, bitorder="little").tobytes()],
            }
        )

    positions = dealt.mapInArrow(emit_bit_positions, "shard int, places array<int>")
    bits = np.zeros((num_shards, bytes_per_shard), np.uint8)
    with stored_briefly(
        positions.groupBy("shard").applyInArrow(pack_bits, "shard int, bits binary")
    ) as shard_bitmaps:
        for shard, packed in shard_bitmaps.collect():
            bits[shard] = np.frombuffer(packed, np.uint8)
    return KeyFilter(
        dealt.sparkSession.sparkContext.broadcast(bits.ravel()[:num_bytes])
    )


def sum_weights(
    rows: DataFrame,
    build_lookups: Callable[[pa.RecordBatch], Lookups],
    weight_table: DataFrame,
    num_shards: int,
) -> DataFrame:
    """For each distinct row, return its columns except ``text`` and the sum of each weight over the keys it looks up.

    ``weight_table`` has a unique ``key`` and one double column per weight; missing keys have zero weight. It is joined
    shard by shard. The ``HOT_KEYS`` most frequent keys in a sample would skew their shards, so their weights are
    broadcast instead. The sample only affects where a key is looked up, never the result.

    The table may also be already sharded by key into the same ``num_shards``. Duplicate keys' weights are then summed.
    """
    is_sharded = "shard" in weight_table.columns
    weight_columns = [
        name for name in weight_table.columns if name not in ("shard", "key")
    ]
    passthrough_columns = [name for name in rows.columns if name != "text"]
    keyed = rows.withColumn("row", row_key(*rows.columns))
    texts = keyed.select("row", "text")
    hot_keys, hot_weights = _collect_hot_key_weights(
        texts, build_lookups, weight_table, weight_columns, num_shards
    )

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_keys)
        for batch in split_batches(batches):
            row_ids, (row_indices, keys, base_sums) = batch[
                "row"
            ].to_numpy(), build_lookups(batch)
            hot_positions = hot_index.get_indexer(keys)
            cold_indices = np.flatnonzero(hot_positions < 0)
            key_shards = _shard_ids(keys[cold_indices], num_shards)
            row_shards = _shard_ids(row_ids, num_shards)
            distinct_shards = np.union1d(key_shards, row_shards)
            cold_lookups = _group_by_shard(
                distinct_shards,
                key_shards,
                askers=row_ids[row_indices[cold_indices]],
                keys=keys[cold_indices],
            )
            initial_sums = _group_by_shard(
                distinct_shards,
                row_shards,
                rows=row_ids,
                sums=base_sums
                + _sum_weights_by_row(
                    row_indices, hot_weights, hot_positions, len(row_ids)
                ),
            )
            yield pa.record_batch(
                {"shard": distinct_shards, **cold_lookups, **initial_sums}
            )

    def join_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        entries = _sum_by_key(gathered(entries)) if is_sharded else entries
        positions = pd.Index(entries["key"].to_numpy()).get_indexer(
            flatten_lists(requests["keys"])
        )
        matched = np.flatnonzero(positions >= 0)
        row_indices, row_ids = pd.factorize(flatten_lists(requests["askers"])[matched])
        matched_sums = _sum_weights_by_row(
            row_indices,
            _weight_matrix(entries, weight_columns),
            positions[matched],
            len(row_ids),
        )
        sums = np.concatenate(
            [
                matched_sums,
                flatten_lists(requests["sums"]).reshape(-1, len(weight_columns)),
            ]
        )
        return pa.table(
            {
                "row": np.concatenate([row_ids, flatten_lists(requests["rows"])]),
                **dict(zip(weight_columns, sums.T)),
            }
        )

    requests = texts.mapInArrow(
        emit_requests,
        "shard int, askers array<bigint>, keys array<bigint>, rows array<bigint>, sums array<double>",
    )
    entries = weight_table if is_sharded else _with_shard(weight_table, num_shards)
    schema = ", ".join(["row bigint", *(f"{name} double" for name in weight_columns)])
    partial_sums = (
        requests.groupBy("shard")
        .cogroup(entries.groupBy("shard"))
        .applyInArrow(join_shard, schema)
    )
    occurrences = keyed.select("row", F.lit(1).alias("copy"), *passthrough_columns)
    grouped = occurrences.unionByName(partial_sums, allowMissingColumns=True).groupBy(
        "row"
    )
    means = ((F.sum(name) / F.sum("copy")).alias(name) for name in weight_columns)
    return grouped.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in passthrough_columns),
        *means,
    ).drop("row")


def _collect_hot_key_weights(
    texts: DataFrame,
    build_lookups: Callable[[pa.RecordBatch], Lookups],
    weight_table: DataFrame,
    weight_columns: Sequence[str],
    num_shards: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequently looked-up keys in a shard-sized sample of the texts, along with their weights."""
    sample = texts.where(F.pmod("row", F.lit(num_shards)) == 0)
    key_counts = count_keys(
        sample, lambda batch: build_lookups(batch).keys, MIN_SHARDS, at_least=2
    )
    hot_keys = (
        key_counts.orderBy(F.desc("count"), "key")
        .limit(HOT_KEYS)
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )

    def filter_hot_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_keys)
        return (
            batch.filter(hot_index.get_indexer(batch["key"].to_numpy()) >= 0)
            for batch in batches
        )

    def filter_sharded_hot_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter_hot_keys(pa.record_batch(gathered(batch)) for batch in batches)

    if "shard" in weight_table.columns:
        hot_rows = weight_table.mapInArrow(
            filter_sharded_hot_keys,
            ", ".join(["key bigint", *(f"{name} double" for name in weight_columns)]),
        )
        entries = _sum_by_key(
            {
                name: values.to_numpy()
                for name, values in zip(hot_rows.columns, hot_rows.toArrow().columns)
            }
        )
    else:
        entries = weight_table.mapInArrow(
            filter_hot_keys, weight_table.schema
        ).toArrow()
    return (
        hot_keys,
        _weight_matrix(entries, weight_columns)[
            :, [*pd.Index(entries["key"].to_numpy()).get_indexer(hot_keys), -1]
        ],
    )


def _sum_by_key(entries: Columns) -> pa.Table:
    codes, keys = pd.factorize(entries["key"])
    sums = {
        name: np.bincount(codes, values)
        for name, values in entries.items()
        if name != "key"
    }
    return pa.table({"key": keys, **sums})


def _weight_matrix(entries: pa.Table, weight_columns: Sequence[str]) -> np.ndarray:
    """Build a matrix with a row per weight and a column per entry, plus a final zero column for missing keys (index -1)."""
    return np.array(
        [np.append(entries[name].to_numpy(), 0.0) for name in weight_columns]
    )


def _sum_weights_by_row(
    row_indices: np.ndarray, weights: np.ndarray, places: np.ndarray, size: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(row_indices, weight.take(places), size) for weight in weights]
    )


def _shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    hashes = (keys * _ODD_MULTIPLIER >> 32) & 0xFFFFFFFF
    return (hashes * num_shards >> 32).astype(np.int32)


def _with_shard(table: DataFrame, num_shards: int) -> DataFrame:
    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(_shard_ids(keys.to_numpy(), num_shards))

    return table.withColumn("shard", F.arrow_udf(assign_shards, "int")("key"))


def _build_sharded_table(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    distinct_shards = np.flatnonzero(np.bincount(shard_ids)).astype(np.int32)
    return pa.table(
        {
            "shard": distinct_shards,
            **_group_by_shard(distinct_shards, shard_ids, **columns),
        }
    )


def _group_by_shard(
    distinct_shards: np.ndarray, shard_ids: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.ListArray]:
    """Group each column's values by ``shard_ids``, producing one list per shard in ``distinct_shards``."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(distinct_shards.max(initial=0))),
        kind="stable",
    )
    offsets = np.append(
        np.searchsorted(shard_ids[order], distinct_shards), len(shard_ids)
    )
    return {
        name: Ragged(
            values[order].ravel(), offsets * math.prod(values.shape[1:])
        ).to_arrow()
        for name, values in columns.items()
    }


def _iter_partial_counts(chunks: Iterable[np.ndarray]) -> Iterator[KeyCounts]:
    """Yield distinct keys with their partial counts, flushing whenever the buffer exceeds ``_MAX_KEYS_PER_TASK``."""
    buffer, num_buffered = [], 0
    for keys in chunks:
        buffer.append(np.unique(keys, return_counts=True))
        num_buffered += len(buffer[-1][0])
        if num_buffered > _MAX_KEYS_PER_TASK:
            yield _merged(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _merged(buffer)


def _merged(partial_counts: Sequence[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)
