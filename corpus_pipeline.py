"""Build a training mixture from raw documents: remove toxic texts, near duplicates and benchmark contamination,
pseudonymize personal data, and sample the remainder to the target weights.

Each stage takes the session, the previous stage's output and the corpus directory. All stages process texts of any
length without truncation, pass extra columns through and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.decontamination import flag_contamination
from fundloom.llm.frames import pack_rows, unpack_rows
from fundloom.llm.jaccard_join import drop_near_duplicates
from fundloom.llm.pseudonyms import pseudonymize
from fundloom.llm.queries import (
    TOXICITY_THRESHOLD,
    get_pseudonym_secret,
    read_corpus_table,
    build_standard_mixture,
)
from fundloom.llm.toxicity import score_toxicity, train_toxicity
from fundloom.session import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows scoring at or above the threshold.

    Null and empty texts are kept, as are all rows if there are no labels. Duplicate rows are kept or dropped together.
    """
    model = train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return unpack_rows(
        score_toxicity(_pack_with_text(docs), model).where(
            F.col("score") < TOXICITY_THRESHOLD
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged_df = flag_contamination(
        _pack_with_text(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_df.where(~F.col("contaminated")))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize the text of every row, including duplicates. Text lengths and nulls are preserved."""
    pseudonymized_df = pseudonymize(_pack_with_text(docs), get_pseudonym_secret(spark))
    return unpack_rows(
        pseudonymized_df.withColumn(
            "row", F.col("row").withField("text", F.col("text"))
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample, with its domain, epoch and tokens. Null and empty texts are never sampled.

    Duplicates and ties are handled as in ``mix_sources``. The domain is derived from the source and overwrites any
    existing value.
    """
    return build_standard_mixture(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet.

    Extra columns pass through unchanged unless the last stage adds one with the same name. Empty input gives empty
    output. Once a stage's output is written, its materialized input and intermediate data are deleted, so no copy
    containing personal data is left behind.
    """

    def apply_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            spark, lambda: stage_fn(spark, apply_stages(upstream_stages), sf_dir)
        )

    return apply_stages(STAGES)


def _pack_with_text(docs: DataFrame) -> DataFrame:
    return pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
