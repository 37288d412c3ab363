"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    substring,
    transform,
    when,
)

from starcast.llm.columns import let

_PASSES = 10


def permute(
    symbols: Column, radices: Column, secret: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation, or its inverse, to arrays whose i-th symbol is in [0, radices[i]).

    Uses an alternating Feistel network whose halves are the symbols at even and odd indices. Each
    round shifts one half by a SHA-256 keystream derived from the secret, tweak and other half.
    Shifts are modulo each symbol's radix, so every result is in range without cycle walking.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_num: Column) -> Column:
        def shift_symbol(seed: Column, symbol: Column, idx: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws(":", seed, idx), 256), 1, 15), 16, 10
            )
            shifted = pmod(symbol + sign * offset.cast("long"), radices[idx]).cast(
                "int"
            )
            return when(idx % 2 == round_num % 2, shifted).otherwise(symbol)

        fixed_half = F.filter(state, lambda _, idx: idx % 2 != round_num % 2).cast(
            "string"
        )
        round_seed = sha2(
            concat_ws(":", key, tweak, round_num, size(state), fixed_half), 256
        )
        return let(
            round_seed,
            lambda seed: transform(state, lambda s, i: shift_symbol(seed, s, i)),
        )

    return aggregate(
        lit(list(range(_PASSES))[::sign]), symbols.cast("array<int>"), apply_round
    )
