"""Benchmark contamination detection using greedy string tiling, which also finds reordered or scattered passages.

Tokens are lowercased runs of letters and digits, or single characters in scripts without spaces. A seed is an n-gram
of ``min_match`` tokens, or the whole item if it is shorter. Every tile consists of seeds, so each document is reduced
to an excerpt of the tokens covered by benchmark seeds, and only the excerpts are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    Ragged,
    keep_categories,
    ngrams,
    split_batches,
    hash_words,
)
from fundloom.llm.frames import (
    pack_rows,
    make_struct_array,
    make_text_udf,
    unpack_rows,
    clean_text,
)
from fundloom.llm.tiling import greedy_string_tiling
from fundloom.operators.joins import lookup_join, salted_join
from fundloom.session import write_with_metrics, stored

# A seed that occurs in more items than this is treated as part of a template.
TEMPLATE_ITEM_THRESHOLD = 16

# Tasks use a Bloom filter to skip non-benchmark seeds. It is capped at 2^28 bits regardless of benchmark size.
_FILTER_BITS_PER_SEED = 1 << 12
_MAX_FILTER_BITS = 1 << 28

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_GAP_TOKEN = 0
_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_start", "start", "length")])
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return a (digest, item_id, coverage, tiles) row for each benchmark item found in each full ``text``.

    ``digest`` is the text's SHA-256, so duplicate texts yield one row per item. ``coverage`` is the fraction of the
    item's tokens covered by tiles of at least ``min_match`` tokens, and must be at least ``min_coverage``. Each tile
    holds its length and its zero-based start offsets in the item and in the text, all measured in tokens.

    An item shorter than ``min_match`` tokens matches wherever it occurs in full. Null text is treated as empty and
    matches nothing. ``item_id`` may be null, and duplicate items count once. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    seed_length = F.when(
        F.size("seeds") > 0, F.least(F.size("item_tokens"), F.lit(min_match))
    )
    items, metrics = write_with_metrics(
        _prepare_benchmark_items(benchmark, min_match),
        stored,
        lengths=F.collect_set(seed_length),
    )
    seeds = stored(
        items.select(
            "item",
            F.size("item_tokens").alias("size"),
            F.posexplode("seeds").alias("at", "seed"),
        )
    )
    excerpts = stored(
        _extract_excerpts(
            documents, _build_seed_filter(seeds), metrics["lengths"] or [min_match]
        )
    )
    candidate_pairs = stored(
        _find_candidate_pairs(excerpts, seeds, min_match, min_coverage)
    )

    def compute_tiles(
        item_tokens: pa.Array, tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = []
        for item, excerpt, text_positions in zip(item_tokens, tokens, positions):
            matches = greedy_string_tiling(
                item.as_py(), excerpt.as_py(), min(min_match, len(item))
            )
            tiles.append(
                [(i, text_positions[j].as_py(), length) for i, j, length in matches]
            )
        return pa.array(tiles, _TILES_TYPE)

    tiles_udf = F.arrow_udf(
        compute_tiles, "array<struct<item_start bigint, start bigint, length bigint>>"
    ).asNondeterministic()
    joined = salted_join(
        candidate_pairs, items.drop("seeds"), "item", spread_by="digest"
    ).join(excerpts.drop("seeds"), "digest")
    covered_tokens = F.aggregate(
        "tiles", F.lit(0.0), lambda acc, tile: acc + tile["length"]
    )
    tiled = joined.withColumn("tiles", tiles_udf("item_tokens", "tokens", "positions"))
    leaks = tiled.select(
        "digest",
        "item_id",
        (covered_tokens / F.size("item_tokens")).alias("coverage"),
        "tiles",
    )
    return leaks.where(F.col("coverage") >= min_coverage)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (matches from ``find_leaks``), and the best match's ``item_id`` and ``coverage``.

    All rows are kept, and existing columns with these names are overwritten. Results depend only on ``text``;
    ``doc_id`` may be null or duplicated and is only used to mitigate skew from duplicate texts. A clean document has a
    null ``item_id`` and coverage 0. Ties in coverage are broken by the lowest ``item_id``.
    """
    leaks = find_leaks(documents, benchmark, min_match, min_coverage)
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage")).alias(
        "best"
    )
    leak_summary = stored(
        leaks.groupBy("digest").agg(F.count("*").alias("n_items"), best_match)
    )
    packed = pack_rows(
        documents, digest=F.sha2(clean_text(), 256), spread=F.col("doc_id")
    )
    return unpack_rows(
        lookup_join(packed, leak_summary, "digest", spread_by="spread", how="left"),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        coverage=F.coalesce("best.coverage", F.lit(0.0)),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    return hash_words(
        pc.replace_substring_regex(
            keep_categories(texts, "LMN"), _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return (item, item_id, item_tokens, seeds) rows, where ``item`` is a unique, non-null surrogate key."""

    def tokenize_items(texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        seeds, is_complete = ngrams(tokens, min_match)
        for length in range(1, min_match):
            short_starts = tokens.offsets[:-1][tokens.lengths == length]
            seeds.values[short_starts], is_complete[short_starts] = (
                ngrams(tokens, length)[0].values[short_starts],
                True,
            )
        return make_struct_array(
            item_tokens=tokens.to_arrow(), seeds=seeds.where(is_complete).to_arrow()
        )

    parsed = make_text_udf(
        tokenize_items, "item_tokens array<bigint>, seeds array<bigint>"
    )("text").alias("parsed")
    items = benchmark.select("item_id", clean_text().alias("text")).distinct()
    keyed_items = items.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", parsed
    )
    return keyed_items.select("item", "item_id", "parsed.*")


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter, stored as 32-bit words and indexed by the low bits of each seed."""
    num_words = (
        min(_MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seeds.count().bit_length()) // 32
    )
    word_index = F.shiftright("seed", 5).bitwiseAND(num_words - 1).cast("int")
    nonzero_words = (
        seeds.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1, int(seed & 31))")))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int32)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset


def _extract_excerpts(
    documents: DataFrame, seed_filter: np.ndarray, seed_lengths: Sequence[int]
) -> DataFrame:
    """Return the ``seeds`` that pass the filter and the ``tokens`` they cover, for each distinct text that has any.

    A gap token follows each contiguous run of tokens, and ``positions`` holds each token's offset in the original text.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            is_covered = np.zeros(len(tokens.values), bool)
            filter_hits = []
            for length in seed_lengths:
                (hashes, _), is_hit = ngrams(tokens, length)
                is_hit &= (
                    seed_filter.take(hashes >> 5 & len(seed_filter) - 1)
                    >> (hashes & 31)
                    & 1
                ) > 0
                is_covered[np.flatnonzero(is_hit)[:, None] + np.arange(length)] = True
                filter_hits.append((np.flatnonzero(is_hit), hashes[is_hit]))
            starts, hashes = map(np.concatenate, zip(*filter_hits))
            seeds = Ragged(
                hashes[np.argsort(starts)],
                np.searchsorted(np.sort(starts), tokens.offsets),
            )
            indices = Ragged(np.arange(len(is_covered)), tokens.offsets).where(
                is_covered | np.roll(is_covered, 1)
            )
            columns = {
                "digest": batch["digest"],
                "seeds": seeds.to_arrow(),
                "tokens": indices._replace(
                    values=np.where(is_covered, tokens.values, _GAP_TOKEN)[
                        indices.values
                    ]
                ).to_arrow(),
                "positions": indices._replace(
                    values=indices.values - tokens.offsets[indices.owners]
                ).to_arrow(),
            }
            yield pa.record_batch(columns).filter(
                pc.greater(pc.list_value_length(columns["seeds"]), 0)
            )

    texts = documents.select(clean_text().alias("text")).withColumn(
        "digest", F.sha2("text", 256)
    )
    schema = "digest string, seeds array<bigint>, tokens array<bigint>, positions array<bigint>"
    return texts.mapInArrow(extract_partition, schema).dropDuplicates(["digest"])


def _find_candidate_pairs(
    excerpts: DataFrame, seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (digest, item) pairs that share enough seeds to potentially reach ``min_coverage``.

    Joining on template seeds would pair every document that quotes a template with every item that uses it. These seeds
    are excluded from the join and their tokens assumed covered, unless those tokens alone would reach ``min_coverage``.
    """
    template_seeds = (
        seeds.groupBy("seed")
        .agg(F.count_distinct("item").alias("items"))
        .where(F.col("items") > TEMPLATE_ITEM_THRESHOLD)
    )
    flagged_seeds = lookup_join(
        seeds, stored(template_seeds), "seed", spread_by="item", how="left"
    )
    in_template = F.col("items").isNotNull()
    template_tokens = flagged_seeds.where(in_template).select(
        "item", F.explode(F.sequence("at", F.col("at") + min_match - 1)).alias("token")
    )
    template_token_counts = template_tokens.groupBy("item").agg(
        F.count_distinct("token").alias("granted")
    )
    can_skip_template = F.coalesce(
        F.col("granted") / F.col("size") < min_coverage, F.lit(False)
    )
    seed_lookup = (
        flagged_seeds.join(template_token_counts, "item", "left")
        .where(~(can_skip_template & in_template))
        .groupBy(
            "seed",
            "item",
            "size",
            F.when(can_skip_template, F.col("granted")).otherwise(0).alias("granted"),
        )
        .agg((F.count("*") * min_match).alias("tokens"))
    )
    document_seeds = excerpts.select(
        "digest", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    matches_by_pair = lookup_join(
        document_seeds, stored(seed_lookup), "seed", spread_by="digest"
    ).groupBy("digest", "item", "size", "granted")
    upper_bounds = matches_by_pair.agg(
        ((F.sum("tokens") + F.col("granted")) / F.col("size")).alias("at_most")
    )
    return upper_bounds.where(F.col("at_most") >= min_coverage).select("digest", "item")
