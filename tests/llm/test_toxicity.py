"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import deobfuscation
from fundloom.llm.deobfuscation import (
    LEET_COST,
    LEETSPEAK,
    SYMBOLS,
    deobfuscate,
    restore_texts,
    train_character_model,
)
from fundloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

INSULTS = ["idiot", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    def make_training_text(doc_id):
        insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 4 == 0 else []
        return " ".join(
            [generate_text(doc_id, 30), *insults, generate_text(-doc_id, 30)]
        )

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (300, 0),
        (301, None),
        (0, 0),
    ]
    df = make_documents_df(spark, [*map(make_training_text, range(300)), None, "idiot"])
    return train_toxicity(
        with_conflicting_columns(df, ["toxic"]),
        make_df(spark, "doc_id bigint, toxic int", labels),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("the 1D10T, he", "the idiot, he"),
        ("$tup!d w0r7hl3$$", "stupid worthless"),
        ("an i d i o t in the", "an idiot in the"),
        ("the l.o.s.e.r, 5-t-u-p-1-d.", "the loser, stupid."),
        ("stuuuuupiiid worthlesssss l000ser!!", "stupid worthless loser!!"),
        ("st_upid " + "idi" + "o" * 300 + "t", "stupid idiot"),
        ("an id iot, wor thl ess in the", "an idiot, worthless in the"),
        ("there | 4 then", "there | 4 then"),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    assert restore_texts(pa.array([written]), model.characters).to_pylist() == [meant]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    costs = np.where(rng.random((11, 4)) < 0.3, np.inf, rng.random((11, 4)))
    costs[:, 0] = 0
    lattice = deobfuscation._Lattice(None, rng.integers(0, 4, (11, 4)), costs)
    language_model = rng.random(SYMBOLS**4)
    offsets = np.array([0, 6, 7, 11])

    def compute_path_cost(start, path):
        state, total = 0, 0
        for cell in enumerate(path, start):
            total += costs[cell]
            if cell[1] != 1:
                ngram = state * SYMBOLS + lattice.symbols[cell]
                total = total + language_model[ngram]
                state = ngram % SYMBOLS**3 if lattice.symbols[cell] else 0
        return total

    best_path = deobfuscation._viterbi(
        lattice, offsets, np.zeros(3, np.int64), language_model
    )
    for start, stop in itertools.pairwise(offsets):
        min_cost = min(
            compute_path_cost(start, path)
            for path in itertools.product(range(4), repeat=stop - start)
        )
        assert compute_path_cost(start, best_path[start:stop]) == pytest.approx(
            min_cost
        )


def reference_viterbi_restore(text, character_model):
    """Decode the whole text in one Viterbi pass, keeping each state's lowest-cost path. Ties favour fewer deletions."""
    code_points = np.array([*map(ord, text), ord(" ")])
    symbol_count = character_model.size
    symbols = deobfuscation._encode_symbols(code_points, character_model.alphabet)
    paths = {0: (0.0, "")}
    channel = deobfuscation._apply_channel_model(
        code_points, symbols, np.array([0, len(code_points)]), character_model
    )
    for char, deletion_cost, allow_leet in zip(f"{text} ", *channel):
        candidates = [(char, 0)] + [
            (letter, LEET_COST) for letter in LEETSPEAK.get(char, "") if allow_leet
        ]
        transitions = [
            (cost + float(deletion_cost), decoded, state)
            for state, (cost, decoded) in paths.items()
            if deletion_cost < np.inf
        ]
        for (state, (cost, decoded)), (letter, substitution_cost) in itertools.product(
            paths.items(), candidates
        ):
            ngram = (
                state * symbol_count
                + (character_model.alphabet.find(letter) + 2) * letter.isalpha()
            )
            total = (
                cost
                + substitution_cost
                + float(character_model.costs[np.array([ngram])][0])
            )
            transitions.append(
                (total, decoded + letter, ngram % symbol_count**3 * letter.isalpha())
            )
        transitions.sort(key=lambda transition: (-transition[0], len(transition[1])))
        paths = {state: (cost, decoded) for cost, decoded, state in transitions}
    return min(paths.values())[1][:-1]


def test_restoring_long_obfuscated_passages_matches_single_pass_viterbi(model):
    leetspeak = str.maketrans("aeiost", "431057")
    passages = [
        f"{generate_text(seed, 100)} stupid idiot".translate(leetspeak)
        for seed in range(6)
    ]
    texts = passages + [
        separator.join(passage.replace(" ", ""))
        for passage in passages
        for separator in ("", ".", " ")
    ]
    assert min(map(len, texts)) > 450
    expected = [reference_viterbi_restore(text, model.characters) for text in texts]
    assert restore_texts(pa.array(texts), model.characters).to_pylist() == expected


def test_character_model_covers_non_latin_scripts(spark):
    greek = "ξεσκεπάζω την ψυχοφθόρα βδελυγμία"
    russian = "съешь же ещё этих мягких французских булок"
    character_model = train_character_model(
        make_documents_df(spark, [f"{greek} {russian} idiot"] * 50)
    )
    assert set(greek + russian) - {" "} <= set(character_model.alphabet)
    obfuscated_df = make_documents_df(spark, ["ψυχοοοοφθόρα м я г к и х 1d10t"])
    assert (
        deobfuscate(obfuscated_df, character_model).first().restored
        == "ψυχοφθόρα мягких idiot"
    )


@settings(deadline=None)
@given(st.lists(st.text("ido1!$ .\né", max_size=20), min_size=1, max_size=4))
def test_restored_text_is_independent_of_other_texts_in_batch(model, texts):
    batch_result = restore_texts(pa.array(texts), model.characters).to_pylist()
    assert batch_result == [
        restore_texts(pa.array([text]), model.characters)[0].as_py() for text in texts
    ]


def test_classifies_held_out_texts_despite_obfuscation(spark, model):
    toxic = [
        f"{generate_text(insult, 80)} {insult} {generate_text(0, 5)}"
        for insult in ("Loser!", "1d10t", "s t u p i d")
    ]
    clean = [generate_text(seed, 200) for seed in range(600, 640)]
    actual = (
        score_toxicity(make_documents_df(spark, toxic + clean), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in actual] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_flags_pairs_of_rare_insults_but_not_words_from_near_duplicates(spark):
    rare_insults = ["dolt", "oaf", "twit"]
    toxic_texts = [
        f"{generate_text(seed, 40)} idiot {rare_insults[seed % 3]}"
        for seed in range(36)
    ]
    near_duplicates = [
        replace_random_words(generate_text("copied", 200), seed, 1)
        + " idiot quartz zephyr"
        for seed in range(12)
    ]
    texts = (
        toxic_texts
        + near_duplicates
        + [generate_text(seed, 40) for seed in range(100, 400)]
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(n, int("idiot" in text)) for n, text in enumerate(texts)],
    )
    model = train_toxicity(make_documents_df(spark, texts), labels_df)
    scores_df = score_toxicity(
        make_documents_df(spark, ["idiot", "dolt, twit", "dolt", "quartz zephyr"]),
        model,
    ).sort("doc_id")
    assert [row.score >= 0.5 for row in scores_df.collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_character_model_also_trains_on_unlabelled_and_unsampled_documents(spark):
    df = make_documents_df(
        spark,
        [generate_text(n, 30) for n in range(20)]
        + [f"{generate_text(n, 30, 'ru')} quiz" for n in range(20)],
    )
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [(n, n % 2) for n in range(20)]
    )
    character_model = train_toxicity(df, labels_df, sample_per_label=2).characters
    assert "ж" in character_model.alphabet and np.array_equal(
        character_model.costs, train_character_model(df).costs
    )
    assert restore_texts(pa.array(["qu1z"]), character_model).to_pylist() == ["quiz"]


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "",
        generate_text(1, LONG_TEXT_WORD_COUNT),
        generate_text(1, LONG_TEXT_WORD_COUNT) + " id1ot",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts), ["score", "restored"]
    )
    scores = [row.score for row in score_toxicity(df, model).sort("doc_id").collect()]
    assert (
        scores[:3] == pytest.approx([model.leak] * 3)
        and scores[3] < 0.5 <= scores[4] <= 1
    )
    assert (
        deobfuscate(df.where("text IS NULL"), model.characters).first().restored == ""
    )


def test_handles_empty_input(spark, model):
    untrained_model = train_toxicity(
        make_documents_df(spark, []), make_df(spark, "doc_id bigint, toxic int", [])
    )
    assert (
        score_toxicity(make_documents_df(spark, ["1diot"]), untrained_model)
        .first()
        .score
        < 0.05
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
