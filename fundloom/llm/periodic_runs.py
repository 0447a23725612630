"""Detect periodic runs: phrases of any length repeated back to back, as in spam or looping model output.

Each document is exploded into overlapping tiles for every power-of-two band of periods. The tiles are repartitioned
across the cluster and processed independently by computing the Z-function from both boundaries. The resulting
fragments are shuffled by document and period and merged into runs. The total work is O(n log n) for n words, and words
are compared exactly rather than by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.arrays import Ragged, split_batches, iter_text_slices
from fundloom.llm.frames import pack_rows, make_text_udf, unpack_rows, clean_text
from fundloom.llm.periodic_tiles import (
    PeriodBand,
    RunRule,
    iter_candidate_tiles,
    encode_words,
    split_words,
    iter_tile_fragments,
    remove_repeats,
)
from fundloom.session import stored

_RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return one row (doc_id, start, length, period) per run, measured in words and indexed from 0.

    Words are split on ASCII whitespace. A run is a maximal periodic span that satisfies ``rule`` at its smallest period.
    Runs may overlap and nest. Null and empty texts have no runs, and long texts are never truncated. Duplicate rows
    yield their runs once, null ids are preserved, other columns are ignored and empty input returns no rows.
    """
    return _compute_runs(
        _with_document_key(documents.select("doc_id", "text")), rule
    ).select("key.doc_id", "start", "length", "period")


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add each document's ``runs``, ordered by start and then period, and its ``collapsed_text``.

    The collapsed text is the document's words joined by single spaces, omitting every word that lies in a run after its
    first period. Each input row produces one output row, including duplicates and rows with a null id. Null and empty
    texts have no runs and collapse to an empty string. Other columns pass through unless they share a name with an
    output column, and empty input returns no rows.

    Only documents with a candidate tile are materialized and shuffled; the rest are processed map-side.
    """

    def has_candidate_tile(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for _, row_idx, _, _ in iter_candidate_tiles(encode_words(texts), rule):
            mask[row_idx] = True
        return pa.array(mask)

    @F.arrow_udf("string")
    def collapse_text(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                remove_repeats(texts[row_slice], runs[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    text = clean_text("row.text")
    empty_runs = F.array().cast(_RUNS_SCHEMA)
    is_candidate = make_text_udf(has_candidate_tile, "boolean")(clean_text())
    candidates = _with_document_key(stored(documents.where(is_candidate)))
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs_array = F.transform(
        sorted_runs, lambda run: F.struct(run["start"], run["length"], run["period"])
    ).cast(_RUNS_SCHEMA)
    candidates_with_runs = candidates.join(
        _compute_runs(candidates, rule).groupBy("key").agg(runs_array.alias("runs")),
        "key",
        "left",
    )
    runs = F.coalesce("runs", empty_runs)
    normalize_whitespace = make_text_udf(
        lambda texts: pc.binary_join(split_words(texts), " "), "string"
    )
    non_candidates = unpack_rows(
        pack_rows(documents.where(~is_candidate)),
        runs=empty_runs,
        collapsed_text=normalize_whitespace(text),
    )
    return non_candidates.union(
        unpack_rows(
            candidates_with_runs, runs=runs, collapsed_text=collapse_text(text, runs)
        )
    )


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Pack each row and add a composite key of its id and text digest.

    The id spreads duplicate texts across partitions, and the digest distinguishes texts with the same or a null id.
    """
    return pack_rows(
        documents,
        key=F.struct("doc_id", F.unhex(F.sha2(clean_text(), 256)).alias("digest")),
    )


def _compute_runs(keyed_documents: DataFrame, rule: RunRule) -> DataFrame:
    tiles = _explode_tiles(
        keyed_documents.select("key", clean_text("row.text").alias("text")), rule
    )
    return _merge_fragments(
        _find_fragments(tiles.repartition("key", "lowest", "start")), rule
    )


def _key_field_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _explode_tiles(texts: DataFrame, rule: RunRule) -> DataFrame:
    def generate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = encode_words(batch["text"])
            for band, row_idx, start, stop in iter_candidate_tiles(words, rule):
                if len(row_idx):
                    tile_words = np.concatenate(
                        [
                            words.values[tile_start:tile_stop]
                            for tile_start, tile_stop in zip(start, stop)
                        ]
                    )
                    yield pa.RecordBatch.from_pydict(
                        {
                            "key": batch["key"].take(row_idx),
                            "lowest": np.full(len(row_idx), band.lowest),
                            "stride": np.full(len(row_idx), band.stride),
                            "start": start - words.offsets[row_idx],
                            "words": Ragged.of_lengths(
                                tile_words, stop - start
                            ).to_arrow(),
                        }
                    )

    return texts.mapInArrow(
        generate_tiles,
        f"{_key_field_ddl(texts)}, lowest long, stride long, start long, words array<int>",
    )


def _find_fragments(tiles: DataFrame) -> DataFrame:
    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Ragged.of_lengths(
                batch["words"].flatten().to_numpy(),
                batch["words"].value_lengths().to_numpy(),
            )
            bands = map(
                PeriodBand, batch["lowest"].to_pylist(), batch["stride"].to_pylist()
            )
            fragments = [
                (row_idx, *fragment)
                for row_idx, (tile, band) in enumerate(zip(words.rows(), bands))
                for fragment in iter_tile_fragments(tile.tolist(), band)
            ]
            row_idx, period, start, stop = (
                np.array(fragments, np.int64).reshape(-1, 4).T
            )
            offset = batch["start"].to_numpy()[row_idx]
            yield pa.RecordBatch.from_pydict(
                {
                    "key": batch["key"].take(row_idx),
                    "period": period,
                    "start": offset + start,
                    "stop": offset + stop,
                }
            )

    return tiles.mapInArrow(
        extract_fragments,
        f"{_key_field_ddl(tiles)}, period long, start long, stop long",
    )


def _merge_fragments(fragments: DataFrame, rule: RunRule) -> DataFrame:
    """Merge adjacent or overlapping fragments per document and period. Document length bounds each window's size."""
    window = Window.partitionBy("key", "period").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_length = F.max("stop") - F.min("start") + F.col("period")
    return (
        fragments.groupBy("key", "period", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "period", "run")
        .agg(F.min("start").alias("start"), run_length.alias("length"))
        .where(
            F.col("length")
            >= F.greatest(F.lit(rule.min_length), F.col("period") * rule.min_exponent)
        )
    )
