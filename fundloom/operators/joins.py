"""Shared join helpers, including joins that handle skewed keys.

Dimensions grow with the data, so none is broadcast unless its size has been checked, by Spark or by a count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.common import union_with_label
from fundloom.session import materialize, stored

SALT = "_salt"
NUM_SALTS = 4096
BUCKET_SALT = "_piece"
ROWS_PER_PIECE = 50_000
BROADCAST_ROWS = 100_000
BLOCK = "_block"
TILE_COLUMNS = ("_left_block", "_right_block")


def star_join(fact: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Inner-join a fact table to its dimensions, each passed as a keyword argument named after its join key."""
    for key, dimension in dimensions.items():
        fact = fact.join(dimension, key)
    return fact


def with_fund_attributes(
    df: DataFrame, funds: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Left-join attributes from a table with one row per fund. Unmatched funds get nulls."""
    return df.join(funds.select("amfi_code", *attributes), "amfi_code", "left")


def semi_join(df: DataFrame, selected: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``selected``."""
    return df.join(selected.select(key), key, "left_semi")


def hash_salt(column: str) -> Column:
    """Return a deterministic salt in ``[0, NUM_SALTS)`` from the hash of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(NUM_SALTS))


def group_aggregates_by_salt(
    df: DataFrame, keys: Sequence[str], spread_by: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each group and replicate the result for every salt that occurs among its rows."""
    groups = df.groupBy(*keys).agg(
        F.collect_set(hash_salt(spread_by)).alias(SALT), *aggregates
    )
    return groups.withColumn(SALT, F.explode(SALT))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    keyed = df.withColumn("_group", F.struct(*keys))
    groups = group_aggregates_by_salt(keyed, ["_group"], spread_by, *aggregates)
    return (
        keyed.withColumn(SALT, hash_salt(spread_by))
        .join(groups, ["_group", SALT])
        .drop("_group", SALT)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a large lookup table, salting hot keys to avoid skew."""
    salted, replicated = salt_join_inputs(rows, lookup, key, spread_by)
    return salted.join(replicated, [key, SALT], how).drop(SALT)


def salt_join_inputs(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with a ``SALT`` column that splits the hot keys of ``rows``.

    Only the lookup rows for hot keys are replicated. The hot keys are materialized, so that Spark knows whether it can
    broadcast them.
    """
    hot_keys = _find_hot_keys(rows, key)
    salted = _add_salt(
        rows, hot_keys, key, lambda pieces: F.pmod(F.xxhash64(spread_by), pieces)
    )
    return salted, _add_salt(lookup, hot_keys, key, _explode_salts)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    hot_key_counts = (
        rows.groupBy(F.col(key).alias("_hot"))
        .count()
        .where(F.col("count") > ROWS_PER_PIECE)
    )
    return stored(
        hot_key_counts.select(
            "_hot", F.ceil(F.col("count") / ROWS_PER_PIECE).alias("_pieces")
        )
    )


def _add_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    key: str,
    salt_fn: Callable[[Column], Column],
    name: str = SALT,
) -> DataFrame:
    joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot")), "left")
    return joined.withColumn(name, salt_fn(F.coalesce("_pieces", F.lit(1)))).drop(
        *hot_keys.columns
    )


def _explode_salts(pieces: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), pieces - 1))


def with_bucket_salt(rows: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Add a ``BUCKET_SALT`` column that splits hot keys to avoid skewed buckets. All other keys get salt 0."""
    return _add_salt(
        rows,
        _find_hot_keys(rows, key),
        key,
        lambda pieces: F.pmod(F.xxhash64(spread_by), pieces),
        BUCKET_SALT,
    )


def bucket_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join rows bucketed by ``key`` and ``BUCKET_SALT`` to a lookup table of any size.

    Only the lookup is shuffled. It is the build side of a hash join, so the bucketed rows need no shuffle or sort.
    """
    by_hot_key = rows.where(F.col(BUCKET_SALT) > 0).groupBy(F.col(key).alias("_hot"))
    replicated = _add_salt(
        lookup,
        stored(by_hot_key.agg((F.max(BUCKET_SALT) + 1).alias("_pieces"))),
        key,
        _explode_salts,
        BUCKET_SALT,
    )
    return rows.join(replicated.hint("shuffle_hash"), [key, BUCKET_SALT]).drop(
        BUCKET_SALT
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a narrow lookup table, choosing the join strategy by the lookup's size.

    A lookup within Spark's broadcast threshold, or with at most ``BROADCAST_ROWS`` rows, is broadcast to avoid
    shuffling ``rows``. A salted join is used if the lookup is larger or the session has broadcasts disabled.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold >= 0 and (
        _estimate_size_bytes(lookup) <= threshold or lookup.count() <= BROADCAST_ROWS
    ):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def tile_join_inputs(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides of a many-to-many join into tiles of bounded size.

    Both sides are returned with ``TILE_COLUMNS`` added. Each pair of left and right rows with the same key falls in
    exactly one tile, which holds at most about ``block_rows`` rows per side. Keys within that limit use a single tile.
    """
    sides = union_with_label(
        {"left": left.select(key), "right": right.select(key)}, "side"
    )
    left_blocks, right_blocks = (
        F.ceil(F.count_if(F.col("side") == side) / block_rows)
        for side in ("left", "right")
    )
    block_counts = sides.groupBy(key).agg(
        F.array(left_blocks, right_blocks).alias("_blocks")
    )
    hot_keys = materialize(block_counts.where(F.array_max("_blocks") > 1))
    if hot_keys.count() <= BROADCAST_ROWS:
        hot_keys = F.broadcast(hot_keys)

    def assign_tiles(rows: DataFrame, own_side: int, other_side: int) -> DataFrame:
        own_blocks, other_blocks = (
            F.greatest(F.col("_blocks")[side], F.lit(1))
            for side in (own_side, other_side)
        )
        # Alias the columns to avoid ambiguous self-join references when both sides come from the same table.
        return rows.join(hot_keys, key, "left").select(
            *(F.col(name).alias(name) for name in rows.columns),
            F.pmod(F.xxhash64(spread_by), own_blocks).alias(TILE_COLUMNS[own_side]),
            F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(
                TILE_COLUMNS[other_side]
            ),
        )

    return assign_tiles(left, 0, 1), assign_tiles(right, 1, 0)


def tile_self_join_input(
    rows: DataFrame, key: str, spread_by: str, block_rows: int
) -> DataFrame:
    """Tile rows for a self-join, like ``tile_join_inputs`` but with one tile per unordered pair of blocks.

    Each row is replicated once per tile that it belongs to, with ``TILE_COLUMNS`` and its own ``BLOCK`` added.
    """
    counted = with_group_aggregates(
        rows, [key], spread_by, F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    with_block = counted.withColumn(BLOCK, F.pmod(F.xxhash64(spread_by), "_blocks"))
    replicated = with_block.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    block_pair = F.least(BLOCK, "_other"), F.greatest(BLOCK, "_other")
    return replicated.withColumns(dict(zip(TILE_COLUMNS, block_pair))).drop(
        "_blocks", "_other"
    )
