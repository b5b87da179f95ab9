"""Multi-precision arithmetic for exact comparison and division of products that overflow a decimal.

A number is represented as an array of base-10^8 limbs, most significant first. Carries are never
propagated, so limbs may exceed the base or be negative.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    signum,
    to_char,
    transform,
    when,
    zip_with,
)

_PLACES, _DIGITS = 8, 5
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Once the accumulator reaches this magnitude, the remaining limbs cannot change its sign.
_SIGN_SATURATION_LIMIT = Decimal(10**29)
_QUOTIENT_BITS = 62


def _to_limbs(amount: Column) -> Column:
    """Split the absolute value of a decimal, scaled by 10^8, into limbs."""
    formatted = to_char(F.abs(amount), lit("0" * 30 + "." + "0" * _PLACES))
    padded = lpad(replace(formatted, lit(".")), _PLACES * _DIGITS, "0")
    return regexp_extract_all(padded, lit("." * _PLACES), 0).cast("array<bigint>")


def product(left: Column, right: Column) -> Column:
    """Return the absolute value of the product of two decimals as a limb array."""
    zeros = array_repeat(lit(0).cast("bigint"), _DIGITS - 1)

    def shift_and_add(acc: Column, left_limb: Column) -> Column:
        partial_product = transform(
            reverse(_to_limbs(right)), lambda right_limb: right_limb * left_limb
        )
        return zip_with(
            array_prepend(acc, 0), partial_product, lambda a, b: a + coalesce(b, lit(0))
        )

    return reverse(aggregate(_to_limbs(left), zeros, shift_and_add))


def difference(
    left: Column, left_factor: Column | int, right: Column, right_factor: Column | int
) -> Column:
    return zip_with(
        left,
        right,
        lambda a, b: a.cast(_INTEGER_DECIMAL_TYPE) * left_factor
        - b.cast(_INTEGER_DECIMAL_TYPE) * right_factor,
    )


def sign(limbs: Column) -> Column:
    def accumulate_limb(acc: Column, limb: Column) -> Column:
        return (
            greatest(
                least(acc, lit(_SIGN_SATURATION_LIMIT)), lit(-_SIGN_SATURATION_LIMIT)
            )
            * 10**_PLACES
            + limb
        )

    return signum(
        aggregate(limbs, lit(0).cast(_INTEGER_DECIMAL_TYPE), accumulate_limb)
    ).cast("int")


def quotient(numerator: Column, factor: Column, denominator: Column) -> Column:
    """Compute `numerator * factor // denominator` by binary search, for a result in [0, 2^62)."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1).cast("bigint"), bit)
        return when(
            sign(difference(numerator, factor, denominator, candidate)) >= 0, candidate
        ).otherwise(acc)

    return aggregate(
        sequence(lit(_QUOTIENT_BITS - 1), lit(0)), lit(0).cast("bigint"), try_set_bit
    )
