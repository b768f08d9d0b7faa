"""A keyed permutation of 0 .. size - 1 and its inverse, as column expressions.

The domain is padded to the smallest perfect square of at least `size`, and each index is split into two halves
for a Feistel network. Out-of-range results are permuted again until they are in range, known as cycle walking
(Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def permute_index(index: Column, size: int, key: Column) -> Column:
    """Map `index` to its position in the permutation determined by `key`."""
    modulus = _half_modulus(size)

    def encrypt(value: Column) -> Column:
        left = integer_divide(value, modulus)
        right = value % modulus
        for round_index in range(ROUNDS):
            left, right = (
                right,
                (left + _round_function(right, round_index, key, modulus)) % modulus,
            )
        return left * modulus + right

    return _cycle_walk(index, size, encrypt)


def unpermute_index(permuted_index: Column, size: int, key: Column) -> Column:
    """Return the original index that `permute_index` maps to `permuted_index`."""
    modulus = _half_modulus(size)

    def decrypt(value: Column) -> Column:
        left = integer_divide(value, modulus)
        right = value % modulus
        for round_index in reversed(range(ROUNDS)):
            left, right = (
                F.pmod(
                    right - _round_function(left, round_index, key, modulus), modulus
                ),
                left,
            )
        return left * modulus + right

    return _cycle_walk(permuted_index, size, decrypt)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def _half_modulus(size: int) -> int:
    return isqrt(max(size - 1, 0)) + 1


def _round_function(
    half: Column, round_index: int, key: Column, modulus: int
) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(round_index), half), modulus)


def _cycle_walk(
    index: Column, size: int, permute_fn: Callable[[Column], Column]
) -> Column:
    # A walk never revisits an out-of-range value, so the count of those values bounds its length. That count and
    # the number of walks are both below 2 * sqrt(size), which keeps the total work linear.
    steps = F.array_repeat(F.lit(True), _half_modulus(size) ** 2 - size)
    initial_value = permute_fn(index.cast("long"))
    final_value = F.aggregate(
        steps,
        initial_value,
        lambda acc, _: F.when(acc < size, acc).otherwise(permute_fn(acc)),
    )
    return F.when(initial_value < size, initial_value).otherwise(final_value)
