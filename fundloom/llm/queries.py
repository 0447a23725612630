"""Predefined queries and curation stages over a directory with the tables ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.decontamination import flag_contamination
from fundloom.llm.frames import clean_text, filter_by_ids
from fundloom.llm.jaccard_join import cluster_near_duplicates
from fundloom.llm.kneser_ney import classify_quality, train_kneser_ney
from fundloom.llm.language import identify_language, train_language_profiles
from fundloom.llm.mixing import MixtureLevel, mix_sources
from fundloom.llm.pseudonyms import pseudonymize
from fundloom.llm.sharding import ShardTree, shard_documents
from fundloom.llm.suffix_tree import score_documents, train_suffix_tree
from fundloom.llm.toxicity import score_toxicity, train_toxicity
from fundloom.session import stored

TOXICITY_THRESHOLD = 0.5

# The default number of shards, and the storage overhead per document in bytes, excluding its text.
NUM_SHARDS = 40
RECORD_OVERHEAD = 16

# Set this config key to your own secret. Anyone can reverse pseudonyms generated with the public default.
SECRET_CONFIG_KEY = "spark.fundloom.pseudonyms.secret"
PUBLIC_SECRET = "fundloom example secret"

# The standard mixture's token budget is 60% of the corpus. Unlisted sources belong to the web domain.
MIXTURE_BUDGET = 0.6
MIXTURE_DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8",),
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 0.45, "books": 0.25, "news": 0.2, "science": 0.1}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.18, "fr": 0.17, "es": 0.15}, default=0.05),
    MixtureLevel("source"),
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to the given fold. A null id belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, falling back to the public default."""
    return spark.conf.get(SECRET_CONFIG_KEY, PUBLIC_SECRET)


def build_standard_mixture(documents: DataFrame) -> DataFrame:
    """Sample documents with the standard weights. ``domain`` is derived from ``source``, overwriting any existing one."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in MIXTURE_DOMAINS.items()
    )
    with_domain = documents.withColumn(
        "domain", F.coalesce(*domain_cases, F.lit("web"))
    )
    return mix_sources(with_domain, MIXTURE_LEVELS, MIXTURE_BUDGET)


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_secret(spark))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% ``held_out`` split."""
    documents = read_corpus_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    profiles = train_language_profiles(documents.where(~F.col("held_out")))
    return identify_language(
        documents.select("doc_id", "held_out", "text"), profiles
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links."""
    return cluster_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def quality_by_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's perplexity under a model of the high-quality documents, and whether it is as low as theirs."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    high_quality_ids = (
        read_corpus_table(spark, sf_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    trusted = stored(
        filter_by_ids(documents.select("doc_id", "lang", "text"), high_quality_ids)
    )
    return classify_quality(documents, train_kneser_ney(trusted), trusted=trusted)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained without the labels of the 20% ``held_out`` split."""
    documents = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", in_fold(5, 0).alias("held_out"), "text"
    )
    model = train_toxicity(
        documents, read_corpus_table(spark, sf_dir, "labels").where(~in_fold(5, 0))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", predicted, "toxic_terms"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained without the 10% ``held_out`` split."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    tree = train_suffix_tree(documents.where(~in_fold(10, 0)))
    held_out = in_fold(10, 0).alias("held_out")
    train_tokens = F.lit(tree.tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(documents, tree)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every sampled row of the standard mixture, without the text."""
    sampled = build_standard_mixture(read_corpus_table(spark, sf_dir, "documents"))
    return sampled.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "tokens_taken"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and which item it covers most fully."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contamination(
        documents, read_corpus_table(spark, sf_dir, "benchmark")
    ).drop("text")


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and the shard it would get if one more were added.

    The ``law`` column is ``key``: assignment depends only on the id and the number of shards, and adding a shard moves
    rows only to the new shard.
    """
    documents = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        "text",
        (F.octet_length(clean_text()).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        F.crc32(clean_text().cast("binary")).alias("text_crc32"),
    )
    grown_shard = (
        ShardTree.even(NUM_SHARDS + 1)
        .place(F.col("doc_id"))["shard"]
        .alias("grown_shard")
    )
    return shard_documents(documents, ShardTree.even(NUM_SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )
