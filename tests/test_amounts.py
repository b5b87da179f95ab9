"""Test decimal arithmetic against exact fractions."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tapewire.functions import amounts


def round_to_decimal(value: Fraction, precision: int) -> Decimal | None:
    unscaled = math.floor(abs(value) * 10_000 + Fraction(1, 2))
    return (
        None
        if unscaled >= 10**precision
        else Decimal(unscaled if value > 0 else -unscaled).scaleb(-4)
    )


def decimals(
    precision: int, scale: int, min_unscaled: int | None = None
) -> st.SearchStrategy[Decimal]:
    unscaled_values = st.integers(1, precision).flatmap(
        lambda n: st.integers(min_unscaled or -(10**n) + 1, 10**n - 1)
    )
    return unscaled_values.map(lambda unscaled: Decimal(f"{unscaled}e-{scale}"))


def create_sums_df(spark, **columns: list[tuple[Decimal, Decimal]]):
    struct_type = pa.struct(
        {"notional": pa.decimal128(38, 8), "volume": pa.decimal128(28, 4)}
    )
    return spark.createDataFrame(
        pa.table({name: pa.array(rows, struct_type) for name, rows in columns.items()})
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(decimals(36, 8), decimals(24, 4)), min_size=1, max_size=200))
@example(
    [
        (Decimal("20100.01"), Decimal(201)),
        (Decimal("-0.0001"), Decimal(2)),
        (Decimal(1), Decimal(0)),
    ]
)
@example(
    [
        (Decimal("99999999.99995"), Decimal(1)),
        (Decimal("99999999.99994999"), Decimal(1)),
    ]
)
def test_vwap_is_rounded_once_and_null_on_overflow(spark, pairs):
    actual = (
        create_sums_df(spark, at=pairs)
        .select(amounts.vwap("at.notional", "at.volume"))
        .collect()
    )
    expected = [
        round_to_decimal(Fraction(n) / Fraction(v), 12) if v else None for n, v in pairs
    ]
    assert [row[0] for row in actual] == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.tuples(decimals(18, 8, 1), decimals(12, 4, 1))] * 2),
        min_size=1,
        max_size=200,
    )
)
@example([((Decimal(96), Decimal(9)), (Decimal("96.03"), Decimal(9)))])
def test_price_change_uses_unrounded_vwaps(spark, cases):
    df = create_sums_df(
        spark, pre=[pre for pre, _ in cases], post=[post for _, post in cases]
    )
    actual = df.select(amounts.vwap_change_pct(df.pre, df.post)).collect()
    prices = [[Fraction(n) / Fraction(v) for n, v in case] for case in cases]
    assert [row[0] for row in actual] == [
        round_to_decimal((post / pre - 1) * 100, 18) for pre, post in prices
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.tuples(decimals(38, 8, 1), decimals(28, 4, 1))] * 2),
        min_size=1,
        max_size=200,
    )
)
@example(
    [
        (
            (Decimal("2e25"), Decimal("1e23")),
            (Decimal(f"{unscaled + delta}e-8"), Decimal("1e23")),
        )
        for unscaled in (2 * 10**33, 2_000_001 * 10**27, 1_999_999 * 10**27)
        for delta in (-1, 0, 1)
    ]
)
def test_price_change_stays_exact_beyond_38_digits(spark, cases):
    df = create_sums_df(
        spark, pre=[pre for pre, _ in cases], post=[post for _, post in cases]
    )
    change_df = df.select(
        amounts.vwap_change_pct(df.pre, df.post), amounts.vwap_rose(df.pre, df.post)
    )
    prices = [[Fraction(n) / Fraction(v) for n, v in case] for case in cases]
    assert change_df.collect() == [
        (round_to_decimal((post / pre - 1) * 100, 18), post > pre)
        for pre, post in prices
    ]


def test_price_change_avoids_multiplication_overflow(spark):
    df = create_sums_df(
        spark,
        pre=[(Decimal("2e25"), Decimal("1e23"))],
        post=[(Decimal("9.09e25"), Decimal("3e23"))],
    )
    change_df = df.select(
        amounts.vwap_change_pct(df.pre, df.post), amounts.vwap_rose(df.pre, df.post)
    )
    assert tuple(change_df.first()) == (Decimal("51.5"), True)


def test_doubles_round_from_shortest_decimal_representation(spark):
    values = [1.00005, -1.00005, 1.00004999, 99999999.99995, float("nan"), float("inf")]
    actual = (
        spark.range(1)
        .select(*[amounts.to_price(lit(value)) for value in values])
        .first()
    )
    assert list(actual) == [
        Decimal("1.0001"),
        Decimal("-1.0001"),
        Decimal(1),
        None,
        None,
        None,
    ]
