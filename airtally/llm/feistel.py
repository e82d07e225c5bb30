"""Keyed permutations as Spark expressions: a Feistel network over mixed-radix digits.

The construction is FFX with character-wise addition (Bellare, Rogaway and Spies, 2010). Each round
adds to one half of the digits a keyed SHA-256 function of the other half, so it is a permutation of
exactly the given domain and needs no cycle walking. It is not a certified cipher, and an attacker
who can choose inputs can enumerate the mapping for a small domain.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from airtally.functions.binding import let

ROUNDS = 10


class FeistelCipher:
    """Format-preserving encryption with `key`, or decryption if `inverse` is set."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def digits(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Permute arrays of integers, each below its radix. `tweak` selects the permutation."""
        round_numbers = lit(list(range(ROUNDS))[:: self._direction])
        initial_state = digits.cast("array<long>")
        return let(
            radices,
            lambda bound_radices: aggregate(
                round_numbers, initial_state, self._round(bound_radices, tweak)
            ),
        )

    def characters(self, text: Column, tweak: str) -> Column:
        """Permute an ASCII alphanumeric string, preserving each character's class and case.

        The permutation ignores case, so inputs that differ only in case produce outputs that
        differ only in case.
        """

        def base_code(code: Column) -> Column:
            letter_base = when(code >= ord("a"), ord("a")).when(
                code >= ord("A"), ord("A")
            )
            return letter_base.otherwise(ord("0"))

        def permute(codes: Column) -> Column:
            values = transform(codes, lambda code: code - base_code(code))
            radices = transform(
                codes, lambda code: when(code >= ord("A"), 26).otherwise(10)
            )
            permuted = self.digits(values, radices, tweak)
            chars = zip_with(
                codes, permuted, lambda code, value: F.chr(base_code(code) + value)
            )
            return array_join(chars, "")

        return let(transform(regexp_extract_all(text, lit("."), 0), F.ascii), permute)

    def _round(self, radices: Column, tweak: str) -> Callable[[Column, Column], Column]:
        """Build the round function. Rounds alternate between even- and odd-indexed digits."""

        def apply_round(state: Column, round_number: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, index: index % 2 != round_number % 2
            ).cast("array<string>")
            context = sha2(
                concat_ws(",", lit(tweak), round_number, size(state), fixed_half), 256
            )

            def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
                offset = conv(substring(sha2(concat(seed, index), 256), 1, 15), 16, 10)
                shifted = pmod(
                    digit + offset.cast("long") * self._direction, radices[index]
                )
                return when(index % 2 == round_number % 2, shifted).otherwise(digit)

            keyed_hash = sha2(concat(lit(self._key), context), 256)
            return let(
                keyed_hash,
                lambda seed: transform(state, lambda x, i: shift_digit(x, i, seed)),
            )

        return apply_round
