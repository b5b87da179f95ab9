"""Exact arithmetic on prices and volumes.

Results are rounded once, to four decimal places and half away from zero, and are null if they
overflow their type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    signum,
    transform,
    try_multiply,
    when,
)

from tapewire.functions import long_numbers
from tapewire.schemas import PERCENT, PRICE, VOLUME

_HALF_UNIT = Decimal("0.00005")
_HALF_UNITS_PER_ONE = 20_000
# Above every result type's range, and low enough that a count of half units fits in a bigint.
_MAX_QUOTIENT = Decimal(2 * 10**14)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_price(amount: Column | str) -> Column:
    """Cast to the `PRICE` type. A double is rounded from its shortest decimal representation."""
    return _to_column(amount).try_cast(PRICE)


def to_volume(amount: Column | str) -> Column:
    """Cast to the `VOLUME` type, with the same rounding as `to_price`."""
    return _to_column(amount).try_cast(VOLUME)


def divide(
    numerator: Column | str, denominator: Column | str, result_type: str
) -> Column:
    """Return the correctly rounded quotient, or null for a zero denominator.

    Spark's decimal division rounds to six places first, which can cause double-rounding errors.
    Integer division into half units discards only digits that cannot affect the final rounding.
    """
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    in_range = F.abs(numerator) * (1 / _MAX_QUOTIENT) < F.abs(denominator)
    half_units = call_function(
        "div", try_multiply(numerator, lit(_HALF_UNITS_PER_ONE)), denominator
    )
    return when(in_range, (half_units * lit(_HALF_UNIT)).try_cast(result_type))


def vwap(
    notional: Column | str = "notional", volume: Column | str = "volume"
) -> Column:
    """Compute the volume-weighted average price from total notional (price * volume) and volume."""
    return divide(notional, volume, PRICE)


def percent_change(before: Column | str, after: Column | str) -> Column:
    return divide((_to_column(after) - _to_column(before)) * 100, before, PERCENT)


def price_range_pct(
    low: Column | str = "low_price", high: Column | str = "high_price"
) -> Column:
    """Return the high-low range as a percentage of the low, or 0 if the low isn't positive."""
    return when(_to_column(low) > 0, percent_change(low, high)).otherwise(
        lit(0).cast(PERCENT)
    )


def volume_change_pct(before: Column, after: Column) -> Column:
    """Return the percent change in volume, or null if `before` isn't positive or `after` is zero."""
    return when((before > 0) & (after != 0), percent_change(before, after))


def has_positive_vwap(totals: Column) -> Column:
    """Check whether a struct with `notional` and `volume` has a positive VWAP."""
    return signum(totals.notional) * signum(totals.volume) > 0


def _cross_product(notional: Column, volume: Column) -> Column:
    """Multiply notional by volume as scaled integers, returning null beyond 38 digits."""
    integer_type = "decimal(38,0)"
    return try_multiply(
        try_multiply(notional, lit(10**8)).cast(integer_type),
        (volume * 10**4).cast(integer_type),
    )


def _bigint_cross_products(before: Column, after: Column) -> tuple[Column, Column]:
    """Cross-multiply two VWAPs. Slower than `_cross_multiply_vwaps`, but not limited to 38 digits."""
    return (
        long_numbers.product(before.notional, after.volume),
        long_numbers.product(after.notional, before.volume),
    )


def _bigint_change_pct(before: Column, after: Column) -> Column:
    def compute_change_pct(products: Column) -> Column:
        delta = long_numbers.difference(products[1], 1, products[0], 1)
        sign = long_numbers.sign(delta)
        half_units = sign * long_numbers.quotient(
            delta, sign * (100 * _HALF_UNITS_PER_ONE), products[0]
        )
        return (half_units * lit(_HALF_UNIT)).try_cast(PERCENT)

    # Bind the products to a lambda argument so they are evaluated only once.
    return transform(
        array(array(*_bigint_cross_products(before, after))), compute_change_pct
    )[0]


def _cross_multiply_vwaps(before: Column, after: Column) -> tuple[Column, Column]:
    """Cross-multiply two positive VWAPs to get two integers with the same ratio."""
    return (
        F.abs(_cross_product(before.notional, after.volume)),
        F.abs(_cross_product(after.notional, before.volume)),
    )


def vwap_change_pct(before: Column, after: Column) -> Column:
    """Return the exact percent change between two unrounded VWAPs, or null unless both are positive."""
    old, new = _cross_multiply_vwaps(before, after)
    fast_path_pct = divide(try_multiply(new - old, lit(100)), old, PERCENT)
    change_pct = coalesce(fast_path_pct, _bigint_change_pct(before, after))
    return when(has_positive_vwap(before) & has_positive_vwap(after), change_pct)


def vwap_rose(before: Column, after: Column) -> Column:
    """Return whether the unrounded VWAP strictly increased, or null unless both VWAPs are positive."""
    old, new = _cross_multiply_vwaps(before, after)
    old_limbs, new_limbs = _bigint_cross_products(before, after)
    has_increased = coalesce(
        new > old,
        long_numbers.sign(long_numbers.difference(new_limbs, 1, old_limbs, 1)) > 0,
    )
    return when(has_positive_vwap(before) & has_positive_vwap(after), has_increased)
