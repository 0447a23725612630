"""Tests for hierarchical token budget allocation and sampling."""

from collections import Counter

from pyspark.sql import functions as F

from fundloom.llm.frames import row_key
from fundloom.llm.mixing import MixtureLevel, mix_sources, plan_budgets
from tests.llm.corpus import LONG_TEXT_WORD_COUNT, with_conflicting_columns
from tests.support import make_df

CORPUS_SCHEMA = "doc_id bigint, text string, domain string, lang string, source string"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 2, "spam": 0}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 1}),
    MixtureLevel("source"),
]
AVAILABLE = {
    ("web", "en", "small"): 20,
    ("web", "en", "large"): 2000,
    ("web", "de", "large"): 150,
    ("books", "en", "large"): 900,
    ("books", "de", "small"): 30,
    ("spam", "en", "large"): 500,
}


def corpus(spark):
    records = [
        (" w" * size, *path)
        for path, token_count in AVAILABLE.items()
        for size in [3, 7] * (token_count // 10)
    ]
    return make_df(
        spark,
        CORPUS_SCHEMA,
        [(doc_id, *fields) for doc_id, fields in enumerate(records)],
    )


def compute_budgets(spark, budget):
    budget_by_path = {
        tuple(row.path): row.budget
        for row in plan_budgets(corpus(spark), LEVELS, budget, max_epochs=2).collect()
    }
    return [budget_by_path[path] for path in AVAILABLE]


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    assert compute_budgets(spark, 1000) == [40, 360, 200, 340, 60, 0]
    assert compute_budgets(spark, 5000) == [40, 2800, 300, 1800, 60, 0]


def test_oversized_budget_exhausts_all_sources_with_nonzero_weight(spark):
    assert compute_budgets(spark, 10.0) == [40, 4000, 300, 1800, 60, 0]


def test_sample_is_token_prefix_of_seeded_epoch_order(spark):
    sort_keys = (
        F.xxhash64(F.lit(7), F.lit(epoch).cast("bigint"), row_key("doc_id", "text"))
        for epoch in range(2)
    )
    rows = corpus(spark).withColumn("places", F.array(*sort_keys)).collect()
    expected = []
    for path, remaining_budget in zip(AVAILABLE, [40, 360, 200, 340, 60, 0]):
        for epoch in range(2):
            for row in sorted(
                (row for row in rows if row[2:5] == path),
                key=lambda row: row.places[epoch],
            ):
                if tokens_taken := min(remaining_budget, len(row.text.split())):
                    expected.append((row.doc_id, epoch, tokens_taken))
                    remaining_budget -= tokens_taken
    sampled_df = mix_sources(
        corpus(spark).repartition(5), LEVELS, 1000, max_epochs=2, seed=7
    )
    assert sorted(
        sampled_df.select("doc_id", "epoch", "tokens_taken").collect()
    ) == sorted(expected)


def test_edge_case_rows(spark):
    records = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (3, "x y z", None),
        (3, "x y z", None),
    ]
    records.append((4, "w " * LONG_TEXT_WORD_COUNT, "b"))
    df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", records),
        ["epoch", "path"],
    )
    sampled_rows = mix_sources(df, [MixtureLevel("source")], 22).collect()
    tokens_by_doc = Counter()
    for row in sampled_rows:
        tokens_by_doc[row.doc_id] += row.tokens_taken
    assert tokens_by_doc == {None: 6, 3: 8, 4: 8} and {
        (row.path, row["a.b"]) for row in sampled_rows
    } == {("mine", "mine")}
    assert sorted(row.epoch for row in sampled_rows if row.doc_id == 3) == [0, 0, 1, 1]


def test_empty_input(spark):
    assert mix_sources(make_df(spark, CORPUS_SCHEMA, []), LEVELS, 0.5).collect() == []
