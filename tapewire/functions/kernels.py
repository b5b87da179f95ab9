"""Numeric kernels that run in Python workers. Callers must bound the size of each group."""

from __future__ import annotations

import math
import sys
from decimal import Decimal
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this ratio of variance to mean square, the one-pass formula suffers catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4

CLIP_RESULT_TYPE = pa.struct(
    {
        "low": pa.decimal128(38),
        "high": pa.decimal128(38),
        "passes": pa.int32(),
        "is_final": pa.bool_(),
        "kept": pa.int64(),
        "mean": pa.float64(),
        "deviation": pa.float64(),
    }
)


def clip_outliers(
    count: int,
    total: int,
    sum_squares: int,
    tails: list[tuple[int, int]],
    num_stddevs: int,
) -> dict:
    """Remove outliers by iterative sigma clipping, using exact integer comparisons.

    Takes only summary statistics and `tails`, a sorted list of (value, frequency) pairs with equally
    many of the lowest and highest values. If a pass clips beyond the tails, `is_final` is false and
    the caller must re-aggregate the values from `low` to `high` inclusive.
    """
    (low, _), (high, _), passes = tails[0], tails[-1], 0
    has_interior_values = count > sum(freq for _, freq in tails)
    (inner_low, _), (inner_high, _) = tails[len(tails) // 2 - 1], tails[len(tails) // 2]
    while is_final := not has_interior_values or low <= inner_low <= inner_high <= high:
        scaled_variance = count * sum_squares - total * total
        scaled_threshold = math.isqrt(
            num_stddevs * num_stddevs * count * scaled_variance // max(count - 1, 1)
        )
        low, high = max(low, -((scaled_threshold - total) // count)), min(
            high, (total + scaled_threshold) // count
        )
        outliers = [(value, freq) for value, freq in tails if not low <= value <= high]
        if not outliers:
            break
        tails, passes = [
            (value, freq) for value, freq in tails if low <= value <= high
        ], passes + 1
        for value, freq in outliers:
            count = count - freq
            total = total - freq * value
            sum_squares = sum_squares - freq * value * value
    stddev = math.sqrt(scaled_variance / (count * (count - 1))) if count > 1 else None
    state = {
        "low": Decimal(low),
        "high": Decimal(high),
        "passes": passes,
        "is_final": is_final,
    }
    return state | {"kept": count, "mean": total / count, "deviation": stddev}


def clip_outliers_by_group(
    groups: pa.StructArray, base: int, num_stddevs: int
) -> pa.StructArray:
    """Apply `clip_outliers` to each group.

    The `squares` field encodes the sum of squares as the coefficients of a polynomial in `base`.
    """
    results = []
    for group in (scalar.as_py() for scalar in groups):
        sum_squares = sum(
            int(coefficient) * base**power
            for power, coefficient in enumerate(group["squares"])
        )
        tails = sorted((int(tail["units"]), tail["copies"]) for tail in group["tails"])
        results.append(
            clip_outliers(
                group["count"], int(group["total"]), sum_squares, tails, num_stddevs
            )
        )
    return pa.array(results, CLIP_RESULT_TYPE)


def _to_dense_returns(
    series: pd.DataFrame, symbols: pd.Index, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled symbol-by-slot matrix of returns minus `centre`, and its presence mask."""
    values, mask = np.zeros((2, len(symbols), num_slots))
    for symbol_idx, row in zip(symbols.get_indexer(series.symbol), series.itertuples()):
        if symbol_idx >= 0:
            values[symbol_idx, row.slots], mask[symbol_idx, row.slots] = (
                row.returns - row.centre,
                1.0,
            )
    return values, mask


def _two_pass_pearson(left: pd.Series, right: pd.Series) -> float:
    """Compute Pearson's r over the shared index, centring on the shared observations only."""
    x, y = (
        values.to_numpy() - values.iloc[0] for values in left.align(right, join="inner")
    )
    return np.corrcoef(x, y)[0, 1] if x.any() and y.any() else np.nan


def correlate_tiles(
    tiles: tuple[int, int], series: pd.DataFrame, min_periods: int
) -> pd.DataFrame:
    """Compute pairwise Pearson's r between the symbols of two tiles, over each pair's shared slots."""
    left, right = (
        pd.Index(series.symbol[series.tile == tile].unique()) for tile in tiles
    )
    series = series.assign(
        centre=series.returns.map(np.median).groupby(series.symbol).transform("first")
    )
    sums = np.zeros((6, len(left), len(right)))
    for _, chunk in series.groupby("chunk"):
        num_slots = 1 + max(slots.max() for slots in chunk.slots)
        (a, mask_a), (b, mask_b) = _to_dense_returns(
            chunk, left, num_slots
        ), _to_dense_returns(chunk, right, num_slots)
        sums += [
            mask_a @ mask_b.T,
            a @ mask_b.T,
            mask_a @ b.T,
            a**2 @ mask_b.T,
            mask_a @ b.T**2,
            a @ b.T,
        ]
    has_min_periods = sums[0] >= max(min_periods, 1)
    rows, columns = np.nonzero(
        np.triu(has_min_periods, 1) if tiles[0] == tiles[1] else has_min_periods
    )
    count, x, y, xx, yy, xy = sums[:, rows, columns]
    centred_xx = xx - x * x / count
    centred_yy = yy - y * y / count
    is_well_conditioned = (centred_xx > xx * _ILL_CONDITIONED_THRESHOLD) & (
        centred_yy > yy * _ILL_CONDITIONED_THRESHOLD
    )
    pearson = (xy - x * y / count) / np.sqrt(
        np.where(is_well_conditioned, centred_xx * centred_yy, np.nan)
    )

    @cache
    def get_symbol_returns(symbol: str) -> pd.Series:
        symbol_rows = series[series.symbol == symbol].itertuples()
        return pd.concat(
            [
                pd.Series(row.returns, row.slots + np.int64(row.chunk << 32))
                for row in symbol_rows
            ]
        )

    for pair_idx in np.flatnonzero(~is_well_conditioned & (xx > 0) & (yy > 0)):
        pearson[pair_idx] = _two_pass_pearson(
            get_symbol_returns(left[rows[pair_idx]]),
            get_symbol_returns(right[columns[pair_idx]]),
        )
    return pd.DataFrame(
        {
            "left": left[rows],
            "right": right[columns],
            "intervals": count.astype(np.int64),
            "correlation": np.clip(pearson, -1, 1),
        }
    )


def select_most_correlated_pairs(pairs: pd.DataFrame, decimals: int) -> pd.DataFrame:
    """Select each symbol's top pair by rounded correlation, breaking ties by lowest partner symbol."""
    pairs = pairs.assign(correlation=pairs.correlation.round(decimals))
    symmetric_pairs = pd.concat(
        [pairs, pairs.rename(columns={"left": "right", "right": "left"})]
    )
    top_pairs = symmetric_pairs.sort_values(
        ["correlation", "right"], ascending=[False, True]
    ).drop_duplicates("left")
    return pairs.loc[top_pairs.index.unique()]
