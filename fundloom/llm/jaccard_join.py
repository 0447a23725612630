"""Jaccard similarity self-join on documents' word shingles, and near-duplicate removal.

Exact duplicates are collapsed before the join. ``chosen_path`` groups candidates into connected components, within
which ``verification`` counts and connects the exact links. Document pairs are never materialized as rows.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.arrays import hash_shingles
from fundloom.llm.chosen_path import find_candidate_edges, compute_minhashes
from fundloom.llm.frames import (
    pack_rows,
    make_struct_array,
    make_text_udf,
    unpack_rows,
    clean_text,
    filter_by_ids,
)
from fundloom.llm.verification import Similarity, compute_exact_links
from fundloom.operators.components import connected_components
from fundloom.operators.joins import lookup_join
from fundloom.session import stored


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    bucket_limit: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, class_id, n_links) for every document.

    Two documents are linked if their sets of lowercased shingles, over the full ``text``, have a Jaccard similarity of
    at least ``threshold``. ``n_links`` counts a document's links, including exact duplicates, and ``class_id`` is the
    minimum id in its connected component. Every link is verified exactly. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``bucket_limit`` is the maximum size at
    which buckets and tiles are compared by brute force.

    A text shorter than a shingle is treated as a single shingle, so null and empty texts form one cluster. Rows with a
    null ``doc_id`` are dropped. Rows that share a ``doc_id`` are deduplicated, keeping the text with the lowest digest.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0 and bucket_limit > 1
    ):
        raise ValueError(
            "Expected 0 < threshold <= 1, 0 < recall < 1, shingle_words > 0 and bucket_limit > 1."
        )

    def compute_signatures(texts: pa.Array) -> pa.StructArray:
        tokens, sketch = compute_minhashes(hash_shingles(texts, shingle_words))
        return make_struct_array(tokens=tokens, sketch=sketch)

    valid_docs = documents.where(F.col("doc_id").isNotNull())
    texts = valid_docs.select(
        F.col("doc_id").cast("bigint"),
        _text_digest().alias("digest"),
        clean_text().alias("text"),
    )
    signature_col = make_text_udf(
        compute_signatures, "tokens array<int>, sketch binary"
    )("text")
    signatures = texts.select("doc_id", "digest", signature_col.alias("set"))
    signatures = stored(
        _deduplicate_by_id(signatures, "digest").select("doc_id", "digest", "set.*")
    )

    digest_counts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    exact_duplicates = stored(digest_counts.where(F.col("copies") > 1))
    with_counts = lookup_join(
        signatures, exact_duplicates, "digest", spread_by="doc_id", how="left"
    ).withColumns(
        {
            "original": F.coalesce("original", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    originals = with_counts.where(F.col("doc_id") == F.col("original"))

    edges = find_candidate_edges(
        originals.select("doc_id", "tokens", "sketch"),
        threshold,
        recall,
        bucket_limit,
        seed,
    )
    candidates = stored(
        _connected_components(edges).join(
            originals.select("doc_id", "digest", "copies"), "doc_id"
        )
    )
    candidate_texts = (
        filter_by_ids(texts, candidates)
        .join(candidates, ["doc_id", "digest"])
        .dropDuplicates(["doc_id"])
        .drop("digest")
    )
    verified = stored(
        compute_exact_links(
            stored(candidate_texts), Similarity(threshold, shingle_words), bucket_limit
        )
    )
    groups_and_links = (
        _connected_components(verified)
        .unionByName(verified, allowMissingColumns=True)
        .withColumnRenamed("doc_id", "original")
    )
    clusters = stored(
        groups_and_links.groupBy("original").agg(
            F.min("group").alias("group"), F.sum("links").alias("links")
        )
    )
    return lookup_join(
        with_counts.select("doc_id", "original", "copies"),
        clusters,
        "original",
        "doc_id",
        "left",
    ).select(
        "doc_id",
        F.coalesce("group", "original").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the lowest id in each cluster from ``cluster_near_duplicates``, with all its columns.

    If several rows share that id, only one is kept. Rows with a null ``doc_id`` belong to no cluster and are dropped.
    """
    clusters = cluster_near_duplicates(documents, **options)
    canonical_ids = clusters.where(F.col("doc_id") == F.col("class_id")).select(
        "doc_id"
    )
    packed = pack_rows(
        documents, doc_id=F.col("doc_id").cast("bigint"), digest=_text_digest()
    )
    canonical_rows = packed.join(canonical_ids, "doc_id", "left_semi")
    return unpack_rows(
        _deduplicate_by_id(
            canonical_rows, "digest", F.col("row").dropFields("text").cast("string")
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(clean_text(), 256))


def _deduplicate_by_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") == 1)


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, group), mapping each vertex of the (doc_id, anchor) edges to the minimum id in its component."""
    non_roots = connected_components(edges, "doc_id", "anchor").toDF("doc_id", "group")
    return non_roots.union(
        non_roots.select("group").distinct().select("group", "group")
    )
