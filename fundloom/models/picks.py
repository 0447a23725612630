"""Personalized fund recommendations, learned from the purchase history of all investors.

Investors favour popular funds and fund houses that they already invest with. This is modelled as a Polya urn
(Dirichlet-multinomial) over fund houses, which gives each fund the score

    (1 - loyalty) x its share of all buyers + loyalty x funds held from its house x its share of the house's buyers

Within one house, and across the houses that an investor has no holdings in, the score increases with popularity. An
investor's best funds are therefore near the top of either the market-wide ranking or the ranking of one of their own
houses, so only those candidates are scored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.finance import LUMPSUM, SIP
from fundloom.operators.common import filter_identified_transactions, max_date_subquery
from fundloom.operators.joins import lookup_join, with_group_aggregates
from fundloom.operators.ranking import with_row_number
from fundloom.operators.sizing import repartition_by_input_size
from fundloom.session import materialize

_LOYALTY_GRID = [step / 20 for step in range(20)]
_PAGE_SIZE = 1024


def personalized_fund_picks(
    transactions: DataFrame,
    fund_master: DataFrame,
    k: int = 3,
    held_out_days: int = 180,
) -> DataFrame:
    """Recommend to each investor the top ``k`` funds in ``fund_master`` that others have bought and they have not.

    The last ``held_out_days`` of purchases are held out for evaluation; pass 0 to use all purchases.
    """
    folios = (
        filter_identified_transactions(transactions)
        .where(F.col("transaction_type").isin(SIP, LUMPSUM))
        .groupBy("investor_id", "amfi_code")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    purchases = materialize(
        lookup_join(
            folios,
            fund_master.select("amfi_code", "fund_house"),
            "amfi_code",
            "investor_id",
        )
    )
    holdings = purchases.where(
        F.col("first_date")
        <= F.date_sub(max_date_subquery(purchases, "last_date"), held_out_days)
    )
    rankings = materialize(_build_popularity_rankings(holdings))
    # A null fund_house denotes the market-wide total.
    holding_counts = materialize(
        holdings.rollup("investor_id", "fund_house")
        .count()
        .where(F.col("investor_id").isNotNull())
    )
    loyalty = _estimate_fund_house_loyalty(holding_counts, rankings)

    house_affinity = F.when(
        F.col("fund_house").isNotNull(), F.col("count") * F.col("list_share")
    ).otherwise(0.0)
    score = (1 - loyalty) * F.col("market_share") + loyalty * house_affinity
    candidates = _get_top_candidates(holding_counts, rankings, k).select(
        "investor_id", "amfi_code", score.alias("score")
    )
    rank_window = Window.partitionBy("investor_id").orderBy(
        F.desc("score"), "amfi_code"
    )
    folio_keys = ["investor_id", "amfi_code"]
    # Use a left join and filter: Spark would push an anti-join below the repartition and shuffle the candidates twice.
    return (
        repartition_by_input_size(candidates, *folio_keys, like=transactions)
        .join(
            holdings.select(*folio_keys, F.lit(True).alias("owned")), folio_keys, "left"
        )
        .where(F.col("owned").isNull())
        .groupBy(folio_keys)
        .agg(F.max("score").alias("score"))
        .select(
            "investor_id",
            F.row_number().over(rank_window).alias("rank"),
            "amfi_code",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _build_popularity_rankings(holdings: DataFrame) -> DataFrame:
    """Return each fund's zero-based rank (``place``) and share of buyers, both within its house and market-wide."""
    buyer_counts = holdings.groupBy("amfi_code", "fund_house").agg(
        F.count("*").alias("buyers")
    )
    entries = buyer_counts.withColumn(
        "fund_house", F.explode(F.array(F.lit(None), "fund_house"))
    )
    numbered = with_row_number(
        entries, ["fund_house", F.desc("buyers"), "amfi_code"], "number"
    )
    aggregates = F.min("number").alias("first_number"), F.sum("buyers").alias(
        "list_buyers"
    )
    total_buyers = (
        numbered.where(F.col("fund_house").isNull()).agg(F.sum("buyers")).scalar()
    )
    return with_group_aggregates(
        numbered, ["fund_house"], "amfi_code", *aggregates
    ).select(
        "fund_house",
        (F.col("number") - F.col("first_number")).alias("place"),
        "amfi_code",
        (F.col("buyers") / F.col("list_buyers")).alias("list_share"),
        (F.col("buyers") / total_buyers).alias("market_share"),
    )


def _estimate_fund_house_loyalty(
    holding_counts: DataFrame, rankings: DataFrame
) -> float:
    """Grid-search the loyalty that maximises the likelihood of each held fund's house given the investor's other funds.

    Each probability is the house's urn weight divided by the market-wide weight, so the log-likelihood is a sum over
    the rows of ``holding_counts``.
    """
    shares = rankings.groupBy(F.col("fund_house").alias("list")).agg(
        F.sum("market_share").alias("share")
    )
    histogram = holding_counts.groupBy("fund_house", "count").agg(
        F.count("*").alias("investors")
    )
    loyalty = F.col("loyalty")
    num_funds = F.col("count")
    weight = (1 - loyalty) * F.col("share") + loyalty * (num_funds - 1)
    signed_log_weight = F.when(F.col("fund_house").isNull(), -1).otherwise(1) * F.log(
        weight
    )
    log_likelihoods = (
        histogram.join(shares, F.col("fund_house").eqNullSafe(F.col("list")))
        .withColumn("loyalty", F.explode(F.lit(_LOYALTY_GRID)))
        .groupBy("loyalty")
        .agg(
            F.sum(signed_log_weight * num_funds * F.col("investors")).alias(
                "likelihood"
            )
        )
    )
    best = log_likelihoods.orderBy(F.round("likelihood", 6).desc(), "loyalty").first()
    return best.loyalty if best else 0.0


def _get_top_candidates(
    holding_counts: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the top n + ``k`` funds of each ranking in which an investor holds n, covering its top ``k`` unheld funds.

    Ranks are generated in pages so that a pooled account with many holdings never needs one large array. Every
    investor joins to the top of the market-wide ranking, so those join keys are heavily skewed.
    """
    max_rank = F.col("count") + k - 1
    page_start = F.col("page")
    pages = holding_counts.withColumn(
        "page", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_PAGE_SIZE)))
    )
    ranks = pages.withColumn(
        "place",
        F.explode(
            F.sequence(page_start, F.least(page_start + _PAGE_SIZE - 1, max_rank))
        ),
    )
    join_key = F.struct("fund_house", "place").alias("entry")
    return lookup_join(
        ranks.select("investor_id", "count", join_key),
        rankings.select("*", join_key),
        "entry",
        "investor_id",
    )
