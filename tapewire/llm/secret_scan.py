"""Detect and redact credentials using known patterns and high-entropy string detection.

A candidate is a long run of one character class. A sliding window tracks character counts and
Shannon entropy, updated incrementally as one character enters and another leaves. If any window
reaches the class's entropy threshold, the candidate is a secret, unless it matches the allow
list. The scan uses only row-level built-in SQL expressions, so it requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    char,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from tapewire.llm.columns import (
    map_range_gaps,
    let,
    merge_ranges,
    null_to_empty,
    prefix_sums,
    struct,
)


class SecretPattern(NamedTuple):
    """A match of `regex` is a secret if its capture `group` has at least `shortest` characters."""

    kind: str
    regex: str
    group: int = 0
    shortest: int = 0


class CharacterClass(NamedTuple):
    """A run of `alphabet` characters is a secret if any window reaches `bits` of entropy per character."""

    kind: str
    alphabet: str
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Counts must fit in the one-byte character codes of SQL's `char`.
_MAX_ENTROPY_WINDOW = 255

# Twenty random characters have about 3.4 bits of entropy in hex and 4.0 in base64.
ENTROPY_WINDOW = 20
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^[A-Za-z][a-z]*$|^[A-Z]+$",  # one long word
    r"^[a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+)++[0-9]*$",  # camel-case names
    r"^(?:(?:[a-z]*+(?:[A-Z][a-z]++)*+|[A-Z]++)[0-9]*+(?:[+/_-]++|$))++$",  # slugs, paths, constants
    r"(?i)^(?:.*[/_-])?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|placeholder|dummy|0123456789|abcdefgh",  # placeholders and sequential characters
)


def _find_matches(text: Column, regex: str) -> Column:
    """Return `value`, `start` and `stop` of the leftmost matches, deriving offsets from gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        stops = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            stops,
            lambda value, stop: struct(
                value=value, start=stop - length(value), stop=stop
            ),
        )

    return let(
        regexp_extract_all(text, lit(regex), 0),
        lambda values: when(size(values) > 0, add_offsets(values)).otherwise(array()),
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits, of any `window` consecutive characters of a string over `alphabet`.

    A window's entropy is log2(window) - weight / window, where `weight` is the sum of n * log2(n)
    over its character counts. Counts are stored as the character codes of a string, because SQL can
    update a single position in a string but has to rebuild an array element by element.
    """
    if not 0 < window <= _MAX_ENTROPY_WINDOW:
        raise ValueError(
            f"window must be between 1 and {_MAX_ENTROPY_WINDOW} characters"
        )

    def n_log_n(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = overlay(state["counts"], char(count + delta), symbol, 1)
            weight = state["weight"] + n_log_n(count + delta) - n_log_n(count)
            return struct(counts=counts, weight=weight, least=state["least"])

        count = F.ascii(substring(state["counts"], symbol, 1))
        return when(symbol.isNull(), state).otherwise(let(count, apply_delta))

    def compute_min_weight(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            def update_min_weight(new_state: Column) -> Column:
                full_window_weight = when(index >= window - 1, new_state["weight"])
                return new_state.withField(
                    "least", least(new_state["least"], full_window_weight)
                )

            after_removal = update_count(state, get(symbols, index - window), -1)
            return let(
                let(
                    after_removal, lambda acc: update_count(acc, get(symbols, index), 1)
                ),
                update_min_weight,
            )

        zero_counts = repeat(char(lit(0)), len(alphabet))
        initial_state = struct(
            counts=zero_counts, weight=lit(0.0), least=lit(window * math.log2(window))
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["least"]

    alphabet_positions = transform(
        split(value, ""), lambda character: position(character, lit(alphabet))
    )
    return math.log2(window) - let(alphabet_positions, compute_min_weight) / window


def secret_spans(
    text: Column | str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = ENTROPY_WINDOW,
) -> Column:
    """Return `kind`, `start` and `stop` of every secret in a text, as code point offsets `[start, stop)`.

    Spans cover whole matches, may overlap, and are sorted by start, then by kind in definition order.
    The allow list applies only to high-entropy strings, never to `SECRET_PATTERNS`.
    """
    text = null_to_empty(text)

    def find_pattern_matches(pattern: SecretPattern) -> Column:
        return F.filter(
            _find_matches(text, pattern.regex),
            lambda match: length(
                regexp_extract(match["value"], pattern.regex, pattern.group)
            )
            >= pattern.shortest,
        )

    def find_high_entropy_matches(char_class: CharacterClass) -> Column:
        def is_secret(match: Column) -> Column:
            is_allowed = array_contains(
                array(lit(False), *map(match["value"].rlike, allow_list)), True
            )
            entropy = max_window_entropy(match["value"], char_class.alphabet, window)
            return when(~is_allowed, entropy >= char_class.bits)

        char_regex = f"[{re.escape(char_class.alphabet)}]"
        return F.filter(
            _find_matches(text, f"(?<!{char_regex}){char_regex}{{{window},}}"),
            is_secret,
        )

    def to_ranked_spans(matches: Column, rank: int, kind: str) -> Column:
        label = {"rank": lit(rank), "kind": lit(kind)}
        return transform(
            matches,
            lambda match: struct(start=match["start"], **label, stop=match["stop"]),
        )

    matches_by_kind = {
        pattern.kind: find_pattern_matches(pattern) for pattern in SECRET_PATTERNS
    }
    matches_by_kind |= {
        char_class.kind: find_high_entropy_matches(char_class) for char_class in classes
    }
    sorted_spans = sort_array(
        concat(
            *[
                to_ranked_spans(matches_by_kind[kind], rank, kind)
                for rank, kind in enumerate(matches_by_kind)
            ]
        )
    )
    return transform(
        sorted_spans,
        lambda span: struct(kind=span["kind"], start=span["start"], stop=span["stop"]),
    )


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Add a `secrets` column containing the `secret_spans` of each `text`.

    Null and empty texts have no spans. There is no limit on text length or the number of spans.
    An existing `secrets` column is replaced; all other columns and duplicate rows are preserved.
    """
    return docs.withColumn("secrets", secret_spans("text", **options))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Return the union of spans. Sorting starts and stops separately preserves coverage and removes nesting."""
    stops = sort_array(spans["stop"])
    non_nested_spans = zip_with(
        spans["start"], stops, lambda start, stop: struct(start=start, stop=stop)
    )
    return merge_ranges(
        non_nested_spans, lambda span, next_span: next_span["start"] <= span["stop"]
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", **options
) -> DataFrame:
    """Replace every secret in `text` with `placeholder`, merging overlapping secrets first.

    All rows and columns are preserved. Texts without a secret, including nulls, are unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        def extract_non_secret_parts(characters: Column) -> Column:
            return map_range_gaps(
                _merge_overlapping_spans(spans),
                size(characters),
                lambda start, count: array_join(F.slice(characters, start, count), ""),
            )

        # Slicing a character array is linear in the slice length, whereas substring scans from the start.
        redacted_text = array_join(
            let(split("text", ""), extract_non_secret_parts), placeholder
        )
        return when(size(spans) > 0, redacted_text).otherwise(col("text"))

    return docs.withColumn("text", let(secret_spans("text", **options), redact_spans))
