"""End-to-end tests of the corpus pipeline with injected cases. All texts, insults and PII are synthetic."""

from itertools import cycle, pairwise

import pytest

import corpus_pipeline
from fundloom.session import stored
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, list_scratch_entries

CARD_NUMBER = "4111111111111111"
CLEAN, TOXIC = range(80), range(100, 120)
INJECTED_TEXTS = {
    200: f"{generate_text(200, 50)} 1d10t",
    201: generate_text(5, 100),
    202: replace_random_words(generate_text(6, 100), 0, 1),
    203: f"{generate_text(203, 50)} {generate_text('item', 30)}",
    204: f"{generate_text(204, 50)} {CARD_NUMBER}",
    205: None,
    206: "",
    207: generate_text(207, LONG_TEXT_WORD_COUNT),
}


def save_corpus(spark, corpus_dir, texts, labels, benchmark_items):
    lang_source_pairs = zip(cycle(["en", "de", None]), cycle(["src1", None]))
    rows = [
        (doc_id, text, *lang_source, len(text or ""))
        for (doc_id, text), lang_source in zip(texts, lang_source_pairs)
    ]
    documents_df = make_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )
    with_conflicting_columns(documents_df, ["score", "contaminated"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    texts = [
        (n, generate_text(n, 100) + " idiot" * (n in TOXIC))
        for n in [*CLEAN, *TOXIC, 0, None]
    ] + list(INJECTED_TEXTS.items())
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    corpus_dir = save_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        labels,
        [(1, generate_text("item", 30))],
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_each_filter_drops_exactly_the_expected_documents(stages):
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stages[:5]
    ]
    assert [before - after for before, after in pairwise(ids_by_stage)] == [
        {*TOXIC, 200},
        {201, 202, 206, None},
        {203},
        set(),
    ]
    assert stages[2].count() == len(ids_by_stage[2])


def test_columns_pass_through_and_pii_is_replaced(stages):
    assert all(df.columns == stages[0].columns for df in stages[:5])
    assert stages[5].select("score", "contaminated").distinct().collect() == [
        ("mine", "mine")
    ]
    (changed_row,) = stages[4].exceptAll(stages[3]).collect()
    assert (
        changed_row.doc_id == 204
        and CARD_NUMBER not in changed_row.text
        and len(changed_row.text) == changed_row.n_chars
    )


def test_mixture_fills_token_budget_from_filtered_documents(stages):
    available_tokens = sum(len((row.text or "").split()) for row in stages[4].collect())
    assert sum(row.tokens_taken for row in stages[5].collect()) == int(
        0.6 * available_tokens
    )


def test_empty_corpus_returns_no_rows_and_intermediate_files_are_removed(
    spark, tmp_path
):
    entries_before = list_scratch_entries(spark)
    assert (
        corpus_pipeline.run(spark, save_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
    (new_entry,) = list_scratch_entries(spark) - entries_before
    assert "/result-" in new_entry
