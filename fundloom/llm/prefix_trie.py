"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by deduplicating them.

Identical conversations are first deduplicated into one weighted sequence with the list of conversations that end
there. A sequence that isn't a proper prefix of another is a leaf. The weighted prefixes of all sequences are then
aggregated into nodes. The number of shuffles is independent of the trie's depth, and text is never shuffled.

Each prefix is identified by a 128-bit key: the XOR of the hashes of its turns' depth, role and text. Because this is a
running aggregate, even a single long conversation is processed in blocks rather than collected in one task.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.frames import clean_text
from fundloom.operators import joins
from fundloom.session import write_with_metrics, stored

TURNS_PER_BLOCK = 1 << 12
IDS_PER_PAGE = 1 << 16

_HASH_HALVES = ("high", "low")


class PrefixTrie(NamedTuple):
    """A trie represented as two DataFrames. A given prefix has the same ``node`` key in every trie.

    ``nodes``: node, parent, depth, the word count of its last turn (n_tokens), the smallest conversation id of the node
    (conv_id) and of its parent (parent_conv_id), its conversation count (n_convs) and child count (n_children), and two
    subtree totals: leaves (n_leaves) and words saved by storing shared turns only once (saved_tokens).

    ``ends``: node, page and the sorted conv_ids that end at the node, split into ascending pages of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame


class TurnSpan(NamedTuple):
    """The minimum and maximum turn position across all conversations, or None if there are no positions."""

    lowest: int | None
    highest: int | None

    def blocked(self, rows: DataFrame, position: Column) -> DataFrame:
        """Add a ``block`` column that buckets ``position``, unless the span fits in one block. Null maps to ``lowest``."""
        if self.highest is None or self.highest - self.lowest < TURNS_PER_BLOCK:
            return rows
        return rows.withColumn(
            "block", _block_index(F.coalesce(position, F.lit(self.lowest)))
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows, where ``conv_id`` and ``turn`` are integers.

    Each conversation is ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows count as
    separate turns. A null role or text is treated as empty, texts may be of any length, and rows with a null id are
    dropped. ``conversations`` may supply additional ids; those without turns end at the root. Other columns are
    ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    hashed_turns = _hash_turns(turns)
    ends, metrics = write_with_metrics(
        _group_conversations_by_sequence(hashed_turns, conversations),
        stored,
        deepest=F.max("depth"),
    )
    depth_span = TurnSpan(0, metrics["deepest"])
    sequences = ends.groupBy("node").agg(
        F.min(F.col("conv_ids")[0]).alias("conv_id"),
        F.max("depth").alias("depth"),
        F.sum(F.size("conv_ids")).alias("weight"),
    )
    prefixes = stored(_weighted_prefixes(hashed_turns, sequences, depth_span))
    leaves = sequences.join(
        prefixes.select(F.col("parent").alias("node")).distinct(), "node", "left_anti"
    )
    nodes = _aggregate_nodes(_with_root(prefixes, ends), leaves, depth_span)
    return PrefixTrie(_join_parents(nodes), ends.drop("depth"))


def get_turn_span(turns: DataFrame) -> TurnSpan:
    """Return the minimum and maximum of the ``turn`` column."""
    return TurnSpan(*turns.agg(F.min("turn"), F.max("turn")).first())


def with_depth(
    turns: DataFrame, tie_breakers: Sequence[str], span: TurnSpan
) -> DataFrame:
    """Add ``depth``, the 1-based row number per conversation, ordered by ``turn`` (nulls first) and ``tie_breakers``."""
    rows = span.blocked(turns.withColumn("one", F.lit(1)), F.col("turn"))
    return _with_running_totals(rows, ["turn", *tie_breakers], {"depth": "one"}).drop(
        "block", "one"
    )


def _block_index(position: Column) -> Column:
    return F.shiftright(position.cast("bigint"), TURNS_PER_BLOCK.bit_length() - 1)


def _piece(rows: DataFrame) -> list[str]:
    """Return the partition columns that limit how much of a conversation a single task holds."""
    return ["conv_id", "block"] if "block" in rows.columns else ["conv_id"]


def _with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
    xor: bool = False,
) -> DataFrame:
    """Add running sums or XORs per conversation. Blocks, if present, are aggregated separately and then combined."""
    agg_func = F.bit_xor if xor else F.sum
    partition_cols = _piece(rows)
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = rows.withColumns(
        {
            name: agg_func(source_col).over(running_window)
            for name, source_col in totals.items()
        }
    )
    if "block" not in partition_cols:
        return local_totals

    carry_cols = {name: f"carried_{name}" for name in totals}
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = rows.groupBy(partition_cols).agg(
        *(agg_func(source_col).alias(name) for name, source_col in totals.items())
    )
    carries = block_totals.select(
        *partition_cols,
        *(
            agg_func(name).over(preceding_window).alias(carry_cols[name])
            for name in totals
        ),
    ).dropna()
    operands = {
        name: (F.col(name), F.coalesce(carry_cols[name], F.lit(0))) for name in totals
    }
    combined = {
        name: local.bitwiseXOR(carry) if xor else local + carry
        for name, (local, carry) in operands.items()
    }
    return (
        local_totals.join(carries, partition_cols, "left")
        .withColumns(combined)
        .drop(*carry_cols.values())
    )


def _node_key(halves: Sequence[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return the conversation id, depth, word count and hash of each turn."""
    digests = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.regexp_count(clean_text(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("n_tokens"),
        *(
            F.xxhash64(F.lit(half), clean_text("role"), clean_text()).alias(half)
            for half in _HASH_HALVES
        ),
    )
    digests, metrics = write_with_metrics(
        digests, stored, lowest=F.min("turn"), highest=F.max("turn")
    )
    ranked_turns = with_depth(digests, _HASH_HALVES, TurnSpan(**metrics))
    return ranked_turns.select(
        "conv_id",
        "depth",
        "n_tokens",
        *(F.xxhash64("depth", half).alias(half) for half in _HASH_HALVES),
    )


def _group_conversations_by_sequence(
    hashed_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Collect the conversation ids of each distinct sequence. Paging by id limits skew from very common sequences."""
    conv_hashes = hashed_turns.groupBy("conv_id").agg(
        F.count("*").alias("depth"), *(F.bit_xor(h).alias(h) for h in _HASH_HALVES)
    )
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"))
            .dropna()
            .distinct()
        )
        conv_hashes = conv_hashes.join(conv_ids, "conv_id", "full").fillna(0)
    node = _node_key(list(map(F.col, _HASH_HALVES))).alias("node")
    page = F.shiftright("conv_id", IDS_PER_PAGE.bit_length() - 1).alias("page")
    return conv_hashes.groupBy(node, "depth", page).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids")
    )


def _weighted_prefixes(
    hashed_turns: DataFrame, sequences: DataFrame, depth_span: TurnSpan
) -> DataFrame:
    """Return every non-empty prefix of each distinct sequence. A sequence is represented by its smallest conv_id."""
    sequence_blocks = sequences.withColumn(
        "block", F.explode(F.sequence(F.lit(0), _block_index(F.col("depth"))))
    )
    hashed_turns = depth_span.blocked(hashed_turns, F.col("depth"))
    weighted_turns = hashed_turns.join(
        sequence_blocks.select(*_piece(hashed_turns), "weight"), _piece(hashed_turns)
    )
    return _with_running_totals(
        weighted_turns,
        ["depth"],
        {f"all_{half}": half for half in _HASH_HALVES},
        xor=True,
    ).select(
        _node_key([F.col(f"all_{half}") for half in _HASH_HALVES]).alias("node"),
        _node_key(
            [F.col(f"all_{half}").bitwiseXOR(F.col(half)) for half in _HASH_HALVES]
        ).alias("parent"),
        "conv_id",
        "depth",
        "n_tokens",
        "weight",
    )


def _with_root(prefixes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add root (empty prefix) rows for every non-empty sequence and for the conversations without turns."""
    empty_conversations = ends.where(F.col("depth") == 0).select(
        F.col("conv_ids")[0], F.size("conv_ids")
    )
    root_members = (
        prefixes.where(F.col("depth") == 1)
        .select("conv_id", "weight")
        .union(empty_conversations)
    )
    root_cols = {
        "node": _node_key([F.lit(0)] * len(_HASH_HALVES)),
        "depth": F.lit(0),
        "n_tokens": F.lit(0),
    }
    return prefixes.unionByName(
        root_members.withColumns(root_cols), allowMissingColumns=True
    )


def _aggregate_nodes(
    prefixes: DataFrame, leaves: DataFrame, depth_span: TurnSpan
) -> DataFrame:
    """Aggregate prefixes into nodes with subtree totals.

    Each node's own metrics are attributed to the sequence with its smallest conv_id. Every node in a subtree is then
    counted on exactly one of the sequences through the subtree's root, so the subtree total is the sum over those
    sequences from that depth onward.
    """
    savings = prefixes.groupBy("node", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"),
        ((F.sum("weight") - 1) * F.col("n_tokens")).alias("saving"),
    )
    # Each node has exactly one savings row. Key it by the parent so that it also counts toward n_children.
    contributions = (
        savings.select("conv_id", "depth", "saving", F.col("parent").alias("node")),
        leaves.select("conv_id", "depth", F.lit(1).alias("leaf")),
    )
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        contributions,
        prefixes,
    )
    entries = depth_span.blocked(
        entries.fillna(0, subset=["saving", "leaf"]), -F.col("depth")
    )
    is_prefix = F.col("weight").isNotNull()
    suffix_sums = _with_running_totals(
        entries,
        [F.desc("depth"), is_prefix],
        {"n_leaves": "leaf", "saved_tokens": "saving"},
    )
    return (
        suffix_sums.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("parent", "depth", "n_tokens", "conv_id")
            ),
            F.sum("weight").alias("n_convs"),
            F.count_if(~is_prefix).alias("n_children"),
            *(
                F.sum(F.when(is_prefix, F.col(name))).alias(name)
                for name in ("n_leaves", "saved_tokens")
            ),
        )
    )


def _join_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` to each node, salting the join if the parent key is skewed.

    Skew occurs when the root or a common prefix is the parent of most nodes.
    """
    nodes, metrics = write_with_metrics(
        nodes, stored, most_children=F.coalesce(F.max("n_children"), F.lit(0))
    )
    parents = (
        nodes.where(F.col("n_children") > 0)
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    if metrics["most_children"] > joins.ROWS_PER_PIECE:
        return joins.salted_join(nodes, parents, "parent", spread_by="node", how="left")
    return nodes.join(parents, "parent", "left")
