"""Language-model scores from a probabilistic suffix tree over words (Ron, Singer and Tishby, Machine Learning 1996).

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. The root predicts a
token from its smoothed count. A context is a candidate if it is frequent, and is retained if its next-token
distribution diverges from that of its suffix. A retained context predicts

    P(token | context) = (1 - backoff) * (count - 1) / mass + backoff * P(token | suffix)

where ``mass`` is the sum of ``count - 1`` over its next tokens. The vocabulary, the contexts and their next-token
counts all grow with the corpus, so they are kept in DataFrames.

An event is an n-gram: a context followed by a token. Events and contexts are both keyed by a 64-bit rolling hash of
their tokens, so an event has the same key as the longer context made of the same tokens.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import Ragged, hash_words
from fundloom.llm.frames import row_key, clean_text
from fundloom.llm.shards import (
    Columns,
    KeyFilter,
    Lookups,
    count_tagged_keys,
    partition_by_key,
    gathered,
    build_key_filter,
    shard_count,
    sum_weights,
)
from fundloom.session import stored, stored_briefly

BACKOFF_CHOICES = (0.01, 0.03, 0.08, 0.15, 0.25, 0.4, 0.55, 0.7, 0.85, 0.95)

_END_TOKEN = 1


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    ``contexts`` has one row (context, backoff) per retained context. The other tables are partitioned by key into
    ``shards`` shards. ``vocabulary`` holds the token counts. ``gains`` has one table per n-gram length (1, 2, ...) with
    each n-gram's contribution to the score, both as an event and as the context of the next token.
    """

    contexts: DataFrame
    vocabulary: DataFrame
    gains: Sequence[DataFrame]
    shards: int
    tokens: int
    smoothing: float
    unseen_probability: float


def train_suffix_tree(
    documents: DataFrame,
    max_depth: int = 3,
    min_count: int = 4,
    min_divergence: float = 0.01,
    smoothing: float = 0.1,
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of all documents, one depth per pass.

    A candidate context occurs at least ``min_count`` times, regardless of corpus size. It is retained if its
    Kullback-Leibler divergence from its suffix is at least ``min_divergence`` nats. The divergence is a leave-one-out
    estimate, which avoids overfitting to noise, and the same estimate selects the backoff weight. The root adds
    ``smoothing`` to the count of each known token and of the single unknown token.

    Null is treated as empty text and duplicate rows are all counted. Empty input gives a root with an empty vocabulary.
    """
    texts = documents.select(clean_text().alias("text"))
    num_shards = shard_count(texts)
    counts = count_tagged_keys(
        texts, lambda batch: (_tokenize(batch["text"]).values,) * 2, num_shards
    )
    vocabulary = stored(counts.drop("tag"))
    totals = F.aggregate(
        "count", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    ), F.array_size("key")
    num_tokens, vocab_size = (
        total or 0 for total in vocabulary.agg(*map(F.sum, totals)).first()
    )
    denominator = num_tokens + smoothing * (vocab_size + 1)

    root_probability = F.transform(
        "count", lambda count: (count + smoothing) / denominator
    )
    events = vocabulary.withColumns(
        {"token": F.col("key"), "probability": root_probability}
    )
    gains = [
        vocabulary.select("shard", "key", _repeat_per_key(0.0).alias("gain")).limit(0)
    ]
    contexts = documents.sparkSession.createDataFrame(
        [], "context bigint, backoff double"
    )
    with ExitStack() as stack:
        for depth in range(1, max_depth + 1):
            # Release each depth's counts and probabilities as soon as the next depth has been built from them.
            with stack.pop_all(), stored_briefly(
                _count_events(texts, events, depth, min_count, num_shards)
            ) as counts:
                fitted = _apply_divergence_test(
                    _with_inherited_probability(counts, events, num_shards),
                    events,
                    min_count,
                    min_divergence,
                    num_shards,
                )
                level = stack.enter_context(stored_briefly(fitted))
            events = level.where(F.col("key").isNotNull())
            level_weights = stored(
                level.select("shard", "key", "gain", "context", "backoff")
            )
            retained = level_weights.where(F.col("context").isNotNull())
            contexts = contexts.union(
                retained.select(F.inline(F.arrays_zip("context", "backoff")))
            )
            gains[-1] = gains[-1].union(
                retained.select("shard", "context", F.transform("backoff", F.log10))
            )
            gains.append(
                level_weights.where(F.col("key").isNotNull()).select(
                    "shard", "key", "gain"
                )
            )
    return SuffixTree(
        contexts,
        vocabulary,
        gains,
        num_shards,
        num_tokens,
        smoothing,
        smoothing / denominator,
    )


def score_documents(
    documents: DataFrame, tree: SuffixTree, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document's full ``text`` and return rows (*keys, n_tokens, n_known, base_score, score).

    ``score`` is the text's log10 probability when each token is predicted from the longest retained suffix of the
    preceding tokens. ``base_score`` is the log10 probability under the root alone, and ``n_known`` counts the tokens
    seen in training. Null is treated as empty text, which contains only the end token. Keys may be null, rows with the
    same keys and text are deduplicated, other columns are ignored and empty input gives an empty result.
    """
    rows = documents.select(F.struct(*keys).alias("keys"), clean_text().alias("text"))
    rows = rows.withColumn("identity", row_key("keys", "text"))
    num_shards = max(tree.shards, shard_count(rows))
    ngram_filter = build_key_filter(
        reduce(DataFrame.union, tree.gains).select("key"),
        lambda entries: entries["key"],
        num_shards,
    )

    zeros = _repeat_per_key(0.0)
    gain_over_unseen = F.transform(
        "count", lambda count: F.log10(count / tree.smoothing + 1)
    )
    odd_weights = reduce(DataFrame.union, tree.gains[::2]).withColumns(
        dict.fromkeys(("known", "base", "tokens"), zeros)
    )
    odd_weights = odd_weights.union(
        tree.vocabulary.select(
            "shard", "key", zeros, _repeat_per_key(1.0), gain_over_unseen, zeros
        )
    )
    even_weights = reduce(DataFrame.union, tree.gains[1::2], tree.gains[0].limit(0))
    # Process odd- and even-length n-grams in separate passes to halve the peak shuffle data on disk.
    odd_sums, even_sums = (
        stored(
            _sum_event_weights(
                rows,
                weights,
                range(start, len(tree.gains), 2),
                ngram_filter,
                tree.shards,
                num_shards,
            )
        )
        for start, weights in enumerate((odd_weights, even_weights))
    )
    sums = odd_sums.join(
        even_sums.select("identity", F.col("gain").alias("further_gain")), "identity"
    )
    base_score = F.col("base") + F.col("tokens") * math.log10(tree.unseen_probability)
    return sums.select(
        "keys.*",
        F.col("tokens").cast("bigint").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain") + F.col("further_gain")).alias("score"),
    )


def _sum_event_weights(
    rows: DataFrame,
    weights: DataFrame,
    depths: range,
    ngram_filter: KeyFilter,
    num_weight_shards: int,
    num_shards: int,
) -> DataFrame:
    """Sum each row's event weights at the given depths. A ``tokens`` weight column, if any, receives the token count.

    In log space, the tree's formula is a sum over the retained contexts preceding a token and the token's events in
    those contexts. A text's end token also accounts for its start-of-text context.
    """
    per_token_weights = [
        float(name == "tokens") for name in weights.drop("shard", "key").columns
    ]

    def build_lookups(batch: pa.RecordBatch) -> Lookups:
        tokens = _tokenize(batch["text"])
        row_indices = tokens.owners
        is_candidate = np.ones(len(tokens.values), bool)
        requests = [(row_indices[:0], tokens.values[:0])]
        for depth, (events, in_bounds) in enumerate(
            _iter_events(tokens, max(depths, default=0))
        ):
            if depth:
                # An n-gram can only be in the tree if its (n-1)-token prefix and suffix both are.
                is_candidate = in_bounds & is_candidate & np.roll(is_candidate, 1)
                indices = np.flatnonzero(is_candidate)
                is_candidate[indices] = ngram_filter.passes(events[indices])
            if depth in depths:
                indices = np.flatnonzero(is_candidate)
                requests.append((row_indices[indices], events[indices]))
        return Lookups(
            *map(np.concatenate, zip(*requests)),
            np.outer(tokens.lengths, per_token_weights)
        )

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(gathered, batches):
            yield from partition_by_key(
                entries["key"], num_shards, **entries
            ).to_batches()

    sharded_weights = (
        weights
        if num_weight_shards == num_shards
        else weights.mapInArrow(reshard, weights.schema)
    )
    return sum_weights(rows, build_lookups, sharded_weights, num_shards)


def _repeat_per_key(value: float) -> Column:
    return F.array_repeat(F.lit(value), F.array_size("key")).cast("array<double>")


def _tokenize(texts: pa.Array) -> Ragged:
    word_hashes = hash_words(pc.ascii_lower(texts))
    return Ragged.of_lengths(
        np.insert(word_hashes.values, word_hashes.offsets[1:], _END_TOKEN),
        word_hashes.lengths + 1,
    )


def _event_key(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute event keys by rotating each context key left by one bit and XORing it with the token hash."""
    return (contexts << 1 | (contexts < 0)) ^ tokens


def _context_key(events: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    rotated = (events ^ tokens).view(np.uint64)
    return (rotated >> np.uint64(1) | rotated << np.uint64(63)).view(np.int64)


def _iter_events(
    tokens: Ragged, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, yield every token's event key and a mask of the events that fit within their text.

    Each text is treated as being preceded by an end token.
    """
    positions = np.arange(len(tokens.values)) - np.repeat(
        tokens.offsets[:-1], tokens.lengths
    )
    events = tokens.values
    for depth in range(max_depth + 1):
        if depth:
            events = _event_key(np.roll(events, 1), tokens.values)
        yield events, positions >= depth - 1


def _count_events(
    texts: DataFrame,
    parent_events: DataFrame,
    depth: int,
    min_count: int,
    num_shards: int,
) -> DataFrame:
    """Count the tokens that follow each candidate context at ``depth``, including the key filter's false positives.

    Each event is tagged with its parent in ``parent_events``: the same token after the context's suffix. Events that
    occur only once are dropped because they carry no probability mass.
    """

    def get_filter_keys(events: Columns) -> np.ndarray:
        # Candidate context keys are bitwise inverted so that one filter can hold both them and the repeated events.
        return np.concatenate(
            [
                events["key"][events["count"] > 1],
                ~events["key"][events["count"] >= min_count],
            ]
        )

    key_filter = build_key_filter(
        parent_events.select("key", "count"), get_filter_keys, num_shards
    )

    def extract_events(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        *_, (parent_keys, _), (events, in_bounds) = _iter_events(
            _tokenize(batch["text"]), depth
        )
        indices = np.flatnonzero(
            in_bounds & key_filter.passes(~np.roll(parent_keys, 1))
        )
        indices = indices[key_filter.passes(parent_keys[indices])]
        return events[indices], parent_keys[indices]

    return count_tagged_keys(texts, extract_events, num_shards, at_least=2)


def _with_inherited_probability(
    event_counts: DataFrame, parent_events: DataFrame, num_shards: int
) -> DataFrame:
    """Return entries (context, token, count) with the probability ``inherited`` from the suffix, sharded by context."""

    def join_parent_probability(
        event_table: pa.Table, parent_table: pa.Table
    ) -> pa.Table:
        events = gathered(event_table)
        parents = gathered(parent_table)
        parent_indices = pd.Index(parents["key"]).get_indexer(events["tag"])
        key, count, parent_indices = (
            values[parent_indices >= 0]
            for values in (events["key"], events["count"], parent_indices)
        )
        token = parents["token"][parent_indices]
        inherited = parents["probability"][parent_indices]
        context = _context_key(key, token)
        return partition_by_key(
            context,
            num_shards,
            context=context,
            token=token,
            count=count,
            inherited=inherited,
        )

    probabilities = parent_events.select("shard", "key", "token", "probability")
    schema = "shard int, context array<bigint>, token array<bigint>, count array<bigint>, inherited array<double>"
    return (
        event_counts.groupBy("shard")
        .cogroup(probabilities.groupBy("shard"))
        .applyInArrow(join_parent_probability, schema)
    )


def _apply_divergence_test(
    observed_events: DataFrame,
    parent_events: DataFrame,
    min_count: int,
    min_divergence: float,
    num_shards: int,
) -> DataFrame:
    """Apply the divergence test to the candidate contexts, which are the frequent n-grams in ``parent_events``.

    Each row holds either events (key, token, count, probability, gain) or retained contexts (context, backoff).
    """
    backoff_grid = np.array(BACKOFF_CHOICES[::-1])

    def fit_shard(event_table: pa.Table, parent_table: pa.Table) -> pa.Table:
        events = gathered(event_table)
        parents = gathered(parent_table)
        contexts, context_counts = (
            parents[name][parents["count"] >= min_count] for name in ("key", "count")
        )
        context_indices = pd.Index(contexts).get_indexer(events["context"])
        token, count, inherited = (
            events[name][context_indices >= 0]
            for name in ("token", "count", "inherited")
        )
        context_indices = context_indices[context_indices >= 0]
        mass = np.bincount(context_indices, count - 1, len(contexts))
        leave_one_out_ratio = (
            (count - 2) / np.maximum(mass - 1, 1)[context_indices] / inherited
        )

        def estimate_divergence(backoff: float) -> np.ndarray:
            log_ratio_sum = np.bincount(
                context_indices,
                count * np.log1p(leave_one_out_ratio * ((1 - backoff) / backoff)),
                len(contexts),
            )
            return log_ratio_sum / context_counts + math.log(backoff)

        divergences = np.array(
            [estimate_divergence(backoff) for backoff in backoff_grid]
        )
        is_retained = (mass > 0) & (divergences.max(axis=0) >= min_divergence)
        backoff = np.where(is_retained, backoff_grid[divergences.argmax(axis=0)], 1.0)
        context_prob = (
            (1 - backoff[context_indices]) * (count - 1) / mass[context_indices]
        )
        backoff_prob = backoff[context_indices] * inherited
        key = _event_key(contexts[context_indices], token)
        gain = np.log10(1 + context_prob / backoff_prob)
        tables = (
            partition_by_key(
                key,
                num_shards,
                key=key,
                token=token,
                count=count,
                probability=context_prob + backoff_prob,
                gain=gain,
            ),
            partition_by_key(
                contexts[is_retained],
                num_shards,
                context=contexts[is_retained],
                backoff=backoff[is_retained],
            ),
        )
        return pa.concat_tables(tables, promote_options="default")

    schema = (
        "shard int, key array<bigint>, token array<bigint>, count array<bigint>, probability array<double>, "
        "gain array<double>, context array<bigint>, backoff array<double>"
    )
    parent_counts = parent_events.select("shard", "key", "count")
    return (
        observed_events.groupBy("shard")
        .cogroup(parent_counts.groupBy("shard"))
        .applyInArrow(fit_shard, schema)
    )
