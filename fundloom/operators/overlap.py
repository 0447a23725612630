"""Group funds whose portfolios largely overlap.

The result is exact, but most pairs of funds are never compared:

- Identical portfolios are deduplicated (``model``), and near-duplicates are clustered around a centre (``family``).
- One minus the overlap is a metric. By the triangle inequality a cluster's members are all linked, and comparing two
  centres usually decides every pair of their members.
- Clusters are compared only if they share a signature, which every linked pair is guaranteed to do (prefix filtering;
  Chaudhuri et al., ICDE 2006).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import array_sum
from fundloom.operators.components import connected_components
from fundloom.operators.holdings import current_weights
from fundloom.operators.joins import (
    TILE_COLUMNS,
    tile_join_inputs,
    with_group_aggregates,
)
from fundloom.session import materialize

# Bounds are relaxed by this much, so that rounding errors can't prune a pair that lies exactly on the threshold.
_OVERLAP_TOLERANCE = 1e-8
_NUM_MINHASHES = 3


def portfolio_overlap_groups(
    holdings: DataFrame,
    threshold: float = 0.6,
    popular_from: int = 200,
    block_funds: int = 512,
) -> DataFrame:
    """Return each fund's overlap group (identified by its lowest code), group size and number of directly linked funds.

    Two funds in the latest snapshot are linked if the smaller of their two weights, summed over their common stocks,
    is at least ``threshold``. Groups are the connected components of the resulting graph. ``popular_from`` and
    ``block_funds`` only affect performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    funds = materialize(_build_portfolios(holdings))
    portfolios = materialize(
        _cluster_distinct_portfolios(funds, family_radius=(1 - threshold) / 3)
    )
    candidates = _find_candidate_cluster_pairs(
        portfolios, threshold, popular_from, block_funds
    )
    edges = materialize(
        _build_overlap_edges(candidates, portfolios, threshold, block_funds)
    )

    # An edge connects either two clusters or two distinct portfolios, and counts for every fund in its endpoints.
    endpoints = edges.select("end_a", "funds_b").union(edges.select("end_b", "funds_a"))
    endpoints = endpoints.union(portfolios.select(_end("family"), "funds")).toDF(
        "end", "partners"
    )
    degrees = endpoints.groupBy("end").agg(F.sum("partners").alias("partners"))
    components = connected_components(edges, "family_a", "family_b").withColumnRenamed(
        "node", "family"
    )
    assignments = materialize(
        portfolios.withColumn("end", F.explode(F.array(_end("family"), _end("model"))))
        .join(materialize(degrees), "end")
        .groupBy("fingerprint", "family", "funds")
        .agg((F.sum("partners") - 1).alias("linked_funds"))
        .join(components, "family", "left")
        .withColumn("group_code", F.coalesce("component", "family"))
    )
    with_sizes = with_group_aggregates(
        assignments, ["group_code"], "fingerprint", F.sum("funds").alias("group_size")
    )
    return funds.join(with_sizes, "fingerprint").select(
        "amfi_code", "group_code", "group_size", "linked_funds"
    )


def _end(level: str, suffix: str = "") -> Column:
    return F.struct(
        F.lit(level).alias("level"), F.col(level + suffix).alias("code")
    ).alias("end" + suffix)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(name + suffix for name in df.columns))


def _overlap_weight(shares_a: str, shares_b: str) -> Column:
    min_shares = F.map_zip_with(
        shares_a,
        shares_b,
        lambda _, a, b: F.when(a < b, a).when(b <= a, b).otherwise(0.0),
    )
    return array_sum(F.map_values(min_shares))


def _build_portfolios(holdings: DataFrame) -> DataFrame:
    """Build each fund's ``positions``, sorted from least to most widely held stock, and their ``fingerprint``.

    A position contains the stock, its share, and ``rest``, the suffix sum of shares from this position onward. A fund
    has at most one position per listed stock.
    """
    weights = (
        current_weights(holdings)
        .where(F.col("stock_symbol").isNotNull())
        .groupBy("amfi_code", F.col("stock_symbol").alias("stock"))
        .agg(F.sum("weight_pct").alias("weight"))
    )
    popular_first = Window.partitionBy("amfi_code").orderBy(
        F.desc("holders"), F.desc("stock")
    )
    total = F.sum("weight").over(
        popular_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        with_group_aggregates(
            weights, ["stock"], "amfi_code", F.count("weight").alias("holders")
        )
        .withColumns(
            {
                "share": F.col("weight") / total,
                "rest": F.sum("weight").over(popular_first) / total,
            }
        )
        .groupBy("amfi_code")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("holders", "stock", "share", "rest"))
            ).alias("positions")
        )
        .withColumn(
            "fingerprint",
            F.sha2(F.to_json(F.struct("positions.stock", "positions.share")), 256),
        )
    )


def _weighted_minhash() -> Column:
    """Hash stocks sampled in proportion to their shares. All funds share the seeds, so near-duplicates mostly match."""

    def sample_stock(seed: int) -> Column:
        def compute_sort_key(position: Column) -> Column:
            uniform = (
                F.pmod(F.xxhash64(F.lit(seed), position["stock"]), F.lit(2**30)) + 1
            ) / 2**30
            return F.struct(
                F.try_divide(-F.log(uniform), position["share"]),
                position["stock"].alias("stock"),
            )

        return F.array_min(F.transform("positions", compute_sort_key))["stock"]

    return F.xxhash64(*map(sample_stock, range(_NUM_MINHASHES)))


def _cluster_distinct_portfolios(funds: DataFrame, family_radius: float) -> DataFrame:
    """Return each distinct portfolio with its number of ``funds``, cluster (``family``) and ``distance`` to the centre.

    Among portfolios with the same MinHash sketch, the one with the lowest code is the centre. A portfolio farther than
    ``family_radius`` from it forms a singleton cluster.
    """
    portfolios = (
        funds.groupBy("fingerprint")
        .agg(
            F.min("amfi_code").alias("model"),
            F.count("*").alias("funds"),
            F.first("positions").alias("positions"),
        )
        .withColumns(
            {
                "sketch": _weighted_minhash(),
                "shares": F.map_from_arrays("positions.stock", "positions.share"),
            }
        )
    )
    centre_aggs = F.min("model").alias("centre"), F.min_by("shares", "model").alias(
        "centre_shares"
    )
    within_radius = F.col("distance") <= family_radius
    return (
        with_group_aggregates(portfolios, ["sketch"], "model", *centre_aggs)
        .withColumn(
            "distance",
            F.greatest(1 - _overlap_weight("shares", "centre_shares"), F.lit(0.0)),
        )
        .select(
            *portfolios.columns,
            F.when(within_radius, F.col("centre"))
            .otherwise(F.col("model"))
            .alias("family"),
            F.when(within_radius, F.col("distance")).otherwise(0.0).alias("distance"),
        )
    )


def _build_prefix_signatures(
    portfolios: DataFrame, threshold: float, popular_from: int
) -> DataFrame:
    """Build each cluster's prefix-filter signatures from the first stocks a member could share with a linked portfolio.

    The suffix sum at the first common stock must be at least ``threshold``. A popular stock alone would generate too
    many candidate pairs, so it is paired with each possible second common stock, and with itself if its share alone
    reaches the threshold. ``share`` + ``rest`` is an upper bound on the overlap for a signature.
    """
    min_overlap = threshold - _OVERLAP_TOLERANCE
    first, second = F.col("first"), F.col("second")
    later_positions = F.slice("positions", F.col("place") + 2, F.size("positions"))
    is_rare = first["holders"] < popular_from
    self_pair = F.array(first.withField("rest", first["rest"] - first["share"]))
    second_candidates = F.concat(
        F.filter(self_pair, lambda _: is_rare | (first["share"] >= min_overlap)),
        F.filter(
            later_positions,
            lambda position: ~is_rare
            & (first["share"] + position["rest"] >= min_overlap),
        ),
    )
    return (
        portfolios.select(
            "family", "positions", F.posexplode("positions").alias("place", "first")
        )
        .where(first["rest"] >= min_overlap)
        .select("family", "first", F.explode(second_candidates).alias("second"))
        .groupBy(
            "family", F.xxhash64(first["stock"], second["stock"]).alias("signature")
        )
        .agg(F.max(first["share"]).alias("share"), F.max(second["rest"]).alias("rest"))
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, block_funds: int
) -> DataFrame:
    """Join two tables on ``key`` in tiles, suffixing their columns with ``_a`` and ``_b``."""
    left, right = tile_join_inputs(left, right, key, spread_by, block_funds)
    same_tile = [
        F.col(f"{name}_a") == F.col(f"{name}_b") for name in (key, *TILE_COLUMNS)
    ]
    return _add_column_suffix(left, "_a").join(
        _add_column_suffix(right, "_b"), same_tile
    )


def _find_candidate_cluster_pairs(
    portfolios: DataFrame, threshold: float, popular_from: int, block_funds: int
) -> DataFrame:
    signatures = _build_prefix_signatures(portfolios, threshold, popular_from)
    may_match = (
        F.least("share_a", "share_b") + F.least("rest_a", "rest_b")
        >= threshold - _OVERLAP_TOLERANCE
    )
    pairs = _tiled_join(signatures, signatures, "signature", "family", block_funds)
    return (
        pairs.where((F.col("family_a") < F.col("family_b")) & may_match)
        .select("family_a", "family_b")
        .distinct()
    )


def _build_overlap_edges(
    candidates: DataFrame, portfolios: DataFrame, threshold: float, block_funds: int
) -> DataFrame:
    """Build edges between whole clusters where comparing centres is conclusive, otherwise between their portfolios."""
    clusters = portfolios.groupBy("family").agg(
        F.sum("funds").alias("funds"),
        F.max("distance").alias("radius"),
        F.min_by("shares", "model").alias("shares"),
    )
    cluster_pairs = candidates.join(
        _add_column_suffix(clusters, "_a"), "family_a"
    ).join(_add_column_suffix(clusters, "_b"), "family_b")
    overlap = _overlap_weight("shares_a", "shares_b")
    scored = materialize(
        cluster_pairs.withColumn("overlap", overlap).drop("shares_a", "shares_b")
    )
    error_bound = F.col("radius_a") + F.col("radius_b")
    is_fully_linked = F.round(F.col("overlap") - error_bound, 9) >= threshold
    ambiguous = scored.where(
        ~is_fully_linked
        & (F.col("overlap") + error_bound >= threshold - _OVERLAP_TOLERANCE)
    )

    members = portfolios.select("family", "model", "funds", "shares")
    probes = members.join(
        ambiguous.selectExpr("family_a AS family", "family_b AS host"), "family"
    )
    member_pairs = _tiled_join(
        probes,
        members.withColumn("host", F.col("family")),
        "host",
        "model",
        block_funds,
    )
    matches = {
        "family": scored.where(is_fully_linked),
        "model": member_pairs.where(F.round(overlap, 9) >= threshold),
    }
    cluster_edges, portfolio_edges = (
        pairs.select(
            "family_a",
            "family_b",
            "funds_a",
            "funds_b",
            _end(level, "_a"),
            _end(level, "_b"),
        )
        for level, pairs in matches.items()
    )
    return cluster_edges.union(portfolio_edges)
