"""Perplexity-based quality filtering with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no vocabulary, supports every script and scores markup, all-caps text and
symbol noise that a word-level model would map to a single unknown token. Each n-gram is packed into one integer, so its
context is a bit shift and its suffix a bit mask. A context has at most 256 continuations.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import Ragged, byte_windows, utf8_bytes
from fundloom.llm.frames import clean_text
from fundloom.llm.shards import Lookups, count_keys, shard_count, sum_weights
from fundloom.operators.distributions import exact_percentiles
from fundloom.operators.joins import lookup_join
from fundloom.session import (
    SHUFFLE_CLEANUP_KEY,
    run_concurrently,
    settings_unless_set,
    stored,
)

VOCAB_SIZE = 256

# Sentinel bytes that never occur in valid UTF-8.
START, END = b"\xfe", b"\xff"

# Discounts for counts 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Round log probabilities to multiples of this so sums are exact and identical texts tie regardless of partitioning.
_RESOLUTION = 2.0**-26


@dataclass(frozen=True)
class KneserNeyModel:
    """A model with one row per (order, context): discounted probabilities (``shares``) and a ``backoff`` weight."""

    contexts: DataFrame
    order: int


def train_kneser_ney(trusted: DataFrame, order: int = 5) -> KneserNeyModel:
    """Train a model of the given order (at most 7) on the full ``text`` of all trusted documents.

    Null is treated as empty text, and duplicate rows are each counted. Empty input produces a uniform distribution over
    bytes.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must lie between 1 and 7.")
    texts = trusted.select(clean_text().alias("text"))
    counts_by_order = {order: _count_ngrams(texts, order, shard_count(texts))}
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    for n in range(order - 1, 0, -1):
        counts_by_order[n] = (
            counts_by_order[n + 1].groupBy(_key_suffix(n).alias("key")).count()
        )
    counts = stored(
        reduce(
            DataFrame.union,
            (df.withColumn("order", F.lit(n)) for n, df in counts_by_order.items()),
        )
    )

    count_stats = (
        counts.groupBy("order")
        .agg(*(F.count_if(F.col("count") == k) for k in range(1, 5)))
        .collect()
    )
    discounts_by_order = {
        n: discounts(*counts_of_counts) for n, *counts_of_counts in count_stats
    }
    discount_table = F.lit(
        [list(discounts_by_order.get(n, FALLBACK_DISCOUNTS)) for n in range(order + 1)]
    )
    discount = discount_table[F.col("order")][F.least("count", F.lit(3)) - 1]
    contexts = counts.groupBy("order", F.shiftright("key", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        F.sum(discount).alias("discounted"),
        F.map_from_entries(
            F.collect_list(F.struct(_key_suffix(1), F.col("count") - discount))
        ).alias("remaining"),
    )
    discounted_probs = F.transform_values(
        "remaining", lambda _, count: count / F.col("total")
    ).alias("shares")
    backoff = (F.col("discounted") / F.col("total")).alias("backoff")
    return KneserNeyModel(
        stored(contexts.select("order", "context", discounted_probs, backoff)), order
    )


def discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the numbers of n-grams seen exactly 1, 2, 3 and 4 times."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return (doc_id, lang, n_symbols, log10_probability, perplexity) for each full ``text`` plus its end marker.

    Each distinct n-gram in the documents is joined to the model once per order, and the documents' n-grams are then
    joined to those results shard by shard. Null is treated as empty text, whose only symbol is the end marker. Ids and
    languages may be null, duplicate rows produce a single result and other columns are ignored.
    """
    order = model.order
    docs = documents.select("doc_id", "lang", clean_text().alias("text"))
    n_shards = shard_count(docs)
    ngrams = _count_ngrams(docs.select("text"), order, n_shards).select(
        "key", F.lit(1 / VOCAB_SIZE).alias("probability")
    )
    for n in range(1, order + 1):
        contexts = model.contexts.where(F.col("order") == n).select(
            "context", "shares", "backoff"
        )
        # Broadcast the two lowest orders, which have at most 256 contexts.
        joined = ngrams.withColumn("context", F.shiftright(_key_suffix(n), 8)).join(
            F.broadcast(contexts) if n <= 2 else contexts, "context", "left"
        )
        discounted_prob = F.coalesce(
            F.try_element_at("shares", _key_suffix(1)), F.lit(0)
        )
        backoff = F.coalesce("backoff", F.lit(1))
        ngrams = joined.select(
            "key",
            (discounted_prob + backoff * F.col("probability")).alias("probability"),
        )
    log_prob = F.rint(F.log10("probability") / _RESOLUTION) * _RESOLUTION
    log_prob_table = stored(ngrams.select("key", log_prob.alias("log10_probability")))

    def build_lookups(batch: pa.RecordBatch) -> Lookups:
        batch_ngrams = _extract_ngrams(batch["text"], order)
        return Lookups(
            batch_ngrams.owners, batch_ngrams.values, np.zeros((batch.num_rows, 1))
        )

    with_lengths = docs.withColumn(
        "n_symbols", F.octet_length("text").cast("bigint") + 1
    )
    scored = sum_weights(with_lengths, build_lookups, log_prob_table, n_shards)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("log10_probability") / F.col("n_symbols"))
    )


def compute_held_out_perplexities(trusted: DataFrame, order: int = 5) -> DataFrame:
    """Compute the perplexities of all trusted documents using two-fold cross-validation.

    A model gives its own training data lower perplexity, so a threshold derived from that data would reject new texts
    of equal quality. Duplicate texts are assigned to the same fold for the same reason.
    """
    spark = trusted.sparkSession
    fold = F.pmod(F.xxhash64(clean_text()), F.lit(2))

    def score_fold(held_out_fold: int) -> DataFrame:
        model = train_kneser_ney(trusted.where(fold != held_out_fold), order)
        return stored(compute_perplexities(trusted.where(fold == held_out_fold), model))

    with settings_unless_set(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        return reduce(DataFrame.union, run_concurrently(spark, score_fold, range(2)))


def classify_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.9,
    trusted: DataFrame | None = None,
    trusted_quantile: float = 0.95,
) -> DataFrame:
    """Return ``compute_perplexities`` rows with a per-language ``threshold`` and ``keep`` (perplexity <= threshold).

    The threshold is the ``trusted_quantile`` of the held-out perplexities of the ``trusted`` documents with the same
    ``lang``, so low-quality input does not affect it. A language with no trusted documents falls back to the
    ``quantile`` of its own documents, regardless of how many are low quality. Quantiles are exact and linearly
    interpolated, a null language forms its own group, and ties at the threshold are all kept. Empty input returns an
    empty result.
    """
    if not (0 <= quantile <= 1 and 0 <= trusted_quantile <= 1):
        raise ValueError("quantile and trusted_quantile must lie between 0 and 1.")
    group_key = F.to_json(F.array("lang"))

    def compute_thresholds(df: DataFrame, fraction: float) -> DataFrame:
        return stored(
            exact_percentiles(df, "perplexity", {"threshold": fraction}, ["group"])
        )

    scored = stored(compute_perplexities(documents, model))
    grouped = scored.withColumn("group", group_key)
    if trusted is None:
        thresholds = compute_thresholds(grouped, quantile)
    else:
        thresholds = compute_thresholds(
            compute_held_out_perplexities(trusted, model.order).withColumn(
                "group", group_key
            ),
            trusted_quantile,
        )
        joined = lookup_join(
            grouped, thresholds, "group", spread_by="doc_id", how="left"
        )
        unmatched = joined.where(F.col("threshold").isNull())
        if not unmatched.isEmpty():
            thresholds = thresholds.union(compute_thresholds(unmatched, quantile))
    with_threshold = lookup_join(grouped, thresholds, "group", spread_by="doc_id")
    return with_threshold.select(
        *scored.columns,
        "threshold",
        (F.col("perplexity") <= F.col("threshold")).alias("keep")
    )


def _key_suffix(n: int) -> Column:
    return F.col("key").bitwiseAND((1 << 8 * n) - 1).cast("bigint")


def _count_ngrams(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    return count_keys(
        texts, lambda batch: _extract_ngrams(batch["text"], order).values, n_shards
    )


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return the n-gram ending at each byte of each text, including the end marker."""
    data = utf8_bytes(texts, START * (order - 1), END)
    windows = (byte_windows(data.values, ">") >> np.uint64(64 - 8 * order)).view(
        np.int64
    )
    last_bytes = data.values[order - 1 :]
    return Ragged.of_lengths(
        windows[: len(last_bytes)][last_bytes != START[0]], data.lengths - order + 1
    )
