"""Format-preserving encryption of mixed-radix digit arrays, built from Spark SQL functions.

The cipher is an alternating Feistel network with character-wise addition (Bellare, Rogaway and Spies, "The FFX mode of
operation", 2010). The digits at even and odd positions form its two halves, and its round function is keyed SHA-256.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.llm.frames import bind_once

PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.secret:
            raise ValueError("The secret must not be empty.")

    def __call__(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt an array of digits, each less than its radix. Each tweak selects its own permutation."""
        key = F.lit(hashlib.sha256(self.secret.encode()).hexdigest())
        first_round, last_round, sign = (
            (PASSES - 1, 0, -1) if self.inverse else (0, PASSES - 1, 1)
        )

        def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
            unchanged_half = F.filter(
                state, lambda _, position: position % 2 != round_index % 2
            )
            message = F.concat_ws(
                "|",
                key,
                tweak,
                round_index,
                bases.cast("string"),
                unchanged_half.cast("string"),
                key,
            )

            def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, position), bases[position])
                return F.when(
                    position % 2 == round_index % 2,
                    F.pmod(digit + sign * shift, bases[position]),
                ).otherwise(digit)

            return bind_once(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda d, i: shift_digit(digest, d, i)
                ),
            )

        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        initial_state = digits.cast("array<bigint>")
        return bind_once(
            radices,
            lambda bases: F.aggregate(
                rounds, initial_state, lambda state, n: apply_round(state, n, bases)
            ),
        )
