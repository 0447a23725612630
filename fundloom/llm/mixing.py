"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into a tree, by default by domain, language and source. The budget is allocated top-down: each
node splits its budget among its children by weight, and any amount beyond a child's capacity is redistributed to its
siblings. A shortfall therefore propagates to an ancestor only when an entire subtree is exhausted. Each leaf then
samples its documents in a seeded order per epoch until its budget is used up.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.frames import pack_rows, row_key, unpack_rows, clean_text
from fundloom.operators.joins import lookup_join
from fundloom.session import stored

# Each leaf's budget cutoff is found by radix selection on the top 8, top 16 and then all bits of the sort key.
_RANGE_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that identifies its nodes, and their weights relative to their siblings.

    ``weights`` is keyed by node name or by path (the tuple of names from the top level down to the node), and paths
    take precedence. Nodes with no entry, and nodes with a null name, use ``default``.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )


def count_words() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return F.regexp_count(clean_text(), F.lit(r"\S+"))


def plan_budgets(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | float,
    max_epochs: int = 3,
    tokens: Column | None = None,
) -> DataFrame:
    """Return (path, available, budget) with each leaf's available tokens and the number to sample from it.

    ``budget`` is a token count or, if a float, a multiple of the total available tokens. A leaf's capacity is
    ``max_epochs`` times its tokens, or zero if it or an ancestor has weight 0. Leaf budgets are integers that sum to
    ``budget``, capped at the total capacity. ``tokens`` gives each document's token count (default: its word count).
    """
    return _allocate_budgets(
        _pack_with_token_counts(documents, levels, tokens), levels, budget, max_epochs
    )


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | float,
    max_epochs: int = 3,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row each time a document is sampled, with its zero-based ``epoch``, ``n_tokens`` and ``tokens_taken``.

    A leaf's ``tokens_taken`` sum exactly to its budget from ``plan_budgets``. They equal ``n_tokens`` except for the
    document at the budget cutoff, whose text is not truncated. The order within an epoch depends only on ``seed``,
    ``doc_id`` and ``text``, so the sample is independent of partitioning.

    Documents with no tokens, such as null and empty texts, are never sampled. Null is a valid node name and id.
    Duplicate rows are each counted and are sampled together; at the cutoff they split the remaining budget, rounded
    up. Existing columns with the output names are overwritten, and empty input returns an empty result.
    """
    packed = _pack_with_token_counts(documents, levels, tokens)
    token_counts = stored(packed.drop("row"))
    plan = _allocate_budgets(token_counts, levels, budget, max_epochs).where(
        F.col("budget") > 0
    )
    plan = stored(
        plan.selectExpr(
            "path", "budget div available AS full_epochs", "budget % available AS rest"
        )
    )
    sort_key = F.xxhash64(F.lit(seed), "full_epochs", "identity")
    keyed_docs = lookup_join(
        token_counts, plan, "path", spread_by="identity"
    ).withColumn("place", sort_key)
    plan = stored(plan.join(_find_epoch_cutoffs(keyed_docs), "path", "left"))

    sampled = lookup_join(packed, plan, "path", spread_by="identity")
    n_epochs = F.col("full_epochs") + F.coalesce(
        sort_key <= F.col("last_place"), F.lit(False)
    ).cast("int")
    epoch_tokens = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0),
        F.array_repeat("n_tokens", n_epochs.cast("int")),
    )
    sampled = sampled.select("*", F.posexplode(epoch_tokens).alias("epoch", "size"))
    is_cutoff = (F.col("epoch") == F.col("full_epochs")) & (
        sort_key == F.col("last_place")
    )
    tokens_taken = F.when(is_cutoff, F.col("last_tokens")).otherwise(F.col("size"))
    return unpack_rows(
        sampled, epoch=F.col("epoch"), n_tokens=F.col("size"), tokens_taken=tokens_taken
    )


def _pack_with_token_counts(
    documents: DataFrame, levels: Sequence[MixtureLevel], tokens: Column | None
) -> DataFrame:
    return pack_rows(
        documents,
        path=F.array(*(F.col(level.column).cast("string") for level in levels)),
        identity=row_key("doc_id", "text"),
        n_tokens=F.greatest(
            (count_words() if tokens is None else tokens).cast("bigint"), F.lit(0)
        ),
    )


def _node_weight(level: MixtureLevel, depth: int) -> Column:
    def lookup_weight(
        key: Column, weights: list[tuple[str | list[str], float]]
    ) -> Column:
        entries = (
            F.lit(part) for name, weight in weights for part in (name, float(weight))
        )
        return F.try_element_at(F.create_map(*entries), key) if weights else F.lit(None)

    by_path = [
        (list(name), weight)
        for name, weight in level.weights.items()
        if isinstance(name, tuple)
    ]
    by_name = [
        (name, weight)
        for name, weight in level.weights.items()
        if isinstance(name, str)
    ]
    path = F.slice("path", 1, depth)
    name = F.col("path")[depth - 1]
    return F.coalesce(
        lookup_weight(path, by_path),
        lookup_weight(name, by_name),
        F.lit(float(level.default)),
    )


def _allocate_budgets(
    token_counts: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | float,
    max_epochs: int,
) -> DataFrame:
    if not levels or budget < 0 or max_epochs < 1:
        raise ValueError(
            "Mixing needs a level, a budget that isn't negative and at least one epoch."
        )
    weights = [_node_weight(level, depth) for depth, level in enumerate(levels, 1)]
    leaves = token_counts.groupBy("path").agg(F.sum("n_tokens").alias("available"))
    is_eligible = F.array_min(F.array(*weights)) > 0
    leaves = stored(
        leaves.withColumn(
            "capacity",
            F.when(is_eligible, F.col("available") * max_epochs).otherwise(0),
        )
    )
    total_budget = (
        F.floor(F.sum("available") * budget)
        if isinstance(budget, float)
        else F.lit(budget).cast("bigint")
    )
    nodes = None
    for depth, weight in enumerate(weights, 1):
        children = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        children = children.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth - 1)}
        )
        if nodes is None:
            with_parent_budget = children.withColumn(
                "budget", leaves.agg(total_budget).scalar()
            )
        else:
            with_parent_budget = children.join(
                nodes.withColumnRenamed("path", "parent"), "parent"
            )
        nodes = _water_fill(with_parent_budget.where(F.col("capacity") > 0))
    return (
        leaves.join(nodes, "path", "left")
        .fillna({"budget": 0})
        .select("path", "available", "budget")
    )


def _water_fill(children: DataFrame) -> DataFrame:
    """Divide each parent's ``budget`` among its children by water-filling.

    Children are ordered by capacity-to-weight ratio. A child is exhausted if its weighted share of the budget left by
    earlier siblings is at least its ``capacity``. The others split the remainder, rounded to preserve the total.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    asc_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.partitionBy("parent").orderBy(
        (capacity / weight).desc(), F.desc("path")
    )

    budget_left = F.col("budget") - (F.sum(capacity).over(running_window) - capacity)
    flagged = children.withColumn(
        "exhausted",
        budget_left * (weight / F.sum(weight).over(desc_window)) >= capacity,
    )
    remainder = F.col("budget") - F.sum(
        F.when(F.col("exhausted"), capacity).otherwise(0)
    ).over(full_window)
    active_weight = F.sum(F.when(~F.col("exhausted"), weight))
    cumulative_share = active_weight.over(running_window) / active_weight.over(
        full_window
    )
    allocated = flagged.withColumn(
        "dealt",
        F.coalesce(F.rint(remainder * cumulative_share).cast("bigint"), F.lit(0)),
    )
    child_budget = F.least(
        F.col("dealt") - F.lag("dealt", 1, 0).over(asc_window), capacity
    )
    return allocated.select(
        "path",
        F.when(F.col("exhausted"), capacity).otherwise(child_budget).alias("budget"),
    )


def _find_epoch_cutoffs(candidates: DataFrame) -> DataFrame:
    """Return (path, last_place, last_tokens) for the document at which each leaf's final, partial epoch ends."""
    running_total = F.sum("tokens").over(Window.partitionBy("path").orderBy("range"))
    aggregates = F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    join_key = F.struct("path", "range").alias("key")
    for shift in _RANGE_SHIFTS:
        bucketed = candidates.withColumn("range", F.shiftright("place", shift))
        bucket_totals = bucketed.groupBy("path", "rest", "range").agg(*aggregates)
        with_remaining = bucket_totals.withColumn(
            "rest", F.col("rest") - running_total + F.col("tokens")
        )
        cutoffs = stored(
            with_remaining.where(F.col("rest").between(1, F.col("tokens")))
        )
        candidates = lookup_join(
            bucketed.select("path", "place", "n_tokens", join_key),
            cutoffs.select(join_key, "rest"),
            "key",
            "place",
        )
    tokens_per_row = F.ceil(F.col("rest") / F.col("rows"))
    return cutoffs.select(
        "path", F.col("range").alias("last_place"), tokens_per_row.alias("last_tokens")
    )
