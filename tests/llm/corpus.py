"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = {
    "en": "th he in er an re on at nd st ing ed".split(),
    "de": "sch ch ein ung keit ver ge ü ö ß pf zu".split(),
    "ru": "ст но то на ен ов ни ра во ко ж ы".split(),
}

LONG_TEXT_WORD_COUNT = 150_000


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate seeded random text from words of one to four syllables."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*names, "row", "result", "key", "count", "a.b")
        ),
    )


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
