"""Column expressions for text and arrays, using only built-in SQL functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split the text into an array of words, treating null as empty."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of an integer array. Doubling the stride keeps it O(n log n)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2.0, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(numbers: Column) -> Column:
        levels = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(levels, numbers, add_shifted)

    return let(values, scan)


def merge_ranges(
    ranges: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive ranges for which `should_merge(range, next)` is true.

    Ranges are structs in ascending order of both `start` and `stop`. A merged range takes its
    other fields from its first member.
    """

    def merge(sorted_ranges: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return ~coalesce(
                should_merge(get(sorted_ranges, i - 1), get(sorted_ranges, i)),
                lit(False),
            )

        first_ranges = F.filter(sorted_ranges, lambda _, i: is_group_start(i))
        last_ranges = F.filter(sorted_ranges, lambda _, i: is_group_start(i + 1))
        return zip_with(
            first_ranges,
            last_ranges,
            lambda first, last: first.withField("stop", last["stop"]),
        )

    return let(ranges, merge)


def map_range_gaps(
    ranges: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(start, count)` to the gaps before, between and after sorted ranges (1-based `start`)."""
    starts = concat(array(lit(0)), ranges["stop"])
    stops = concat(ranges["start"], array(length))
    return zip_with(
        starts, stops, lambda start, stop: slice_fn(start + 1, stop - start)
    )
