"""Strict, typed access to JSON through Spark's variant type.

Unlike `from_json`, a variant distinguishes a missing field from a null one and `1` from `"1"`, and
one invalid element doesn't invalidate the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tapewire.session import configure

_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines an ordinary column's expression at every reference in a filter.
    Emitting the columns from a generator blocks that pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def with_parsed_json(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add the variant `output_col`, which is null unless `text_col` is a single valid JSON value."""
    configure(df.sparkSession)
    # Spark's parser stops after the first value and ignores trailing content. Wrapping the text in
    # an array, followed by its checksum, forces the parser to consume all of it.
    checksum = xxhash64(text_col)
    wrapped_json = concat(
        lit("["), text_col, lit(","), checksum.cast("string"), lit("]")
    )
    checksum_matches = try_variant_get("_sealed", "$[1]", "bigint") == checksum
    return (
        with_columns_once(df, _sealed=try_parse_json(wrapped_json))
        .withColumn(
            output_col,
            when(checksum_matches, try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def is_object(text_col: str, parsed_col: str) -> Column:
    """Check whether text parsed by `with_parsed_json` is a JSON object."""
    return col(parsed_col).isNotNull() & col(text_col).rlike(r"^\s*\{")


def field(document: Column | str, name: str, as_type: str = "variant") -> Column:
    """Extract a top-level field. As a variant, it is SQL null only if the field is missing."""
    return try_variant_get(document, f"$.{name}", as_type)


def _field_of_type(document: Column | str, name: str, sql_type: str) -> Column:
    has_type = schema_of_variant(field(document, name)) == sql_type
    return when(has_type, field(document, name, sql_type))


def string_field(document: Column | str, name: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return _field_of_type(document, name, "STRING")


def integer_field(document: Column | str, name: str) -> Column:
    """Return the field if it is a JSON integer of at most 64 bits, otherwise null."""
    return _field_of_type(document, name, "BIGINT")


def number_field(document: Column | str, name: str) -> Column:
    """Return the field as a double if it is a JSON number or numeric string, otherwise null."""
    return regexp_extract(field(document, name, "string"), _NUMBER_PATTERN, 0).try_cast(
        "double"
    )


def field_or_default(
    document: Column | str, name: str, as_type: str, default: Column
) -> Column:
    """Return the field, or `default` if it is missing. An explicit null stays null."""
    return when(field(document, name).isNull(), default).otherwise(
        field(document, name, as_type)
    )


def members(document: Column | str) -> Column:
    """Return a JSON object's fields as a map, or null for any other value."""
    return try_variant_get(document, "$", "map<string,variant>")


def set_json_fields(document: Column | str, values: Mapping[str, Column]) -> Column:
    """Set fields on an object and serialize it to JSON. Non-ASCII text stays unescaped.

    Non-object input is treated as an empty object.
    """
    updates = map_from_arrays(
        lit(list(values)), array(*[value.cast("variant") for value in values.values()])
    )
    unchanged_fields = map_filter(members(document), lambda key, _: ~key.isin(*values))
    return to_json(coalesce(map_concat(unchanged_fields, updates), updates))


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: `string`, `number`, `boolean`, `array`, `object` or `null`."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "ARRAY", "array")
        .when(sql_type == "OBJECT", "object")
        .when(sql_type == "VOID", "null")
        .otherwise("number")
    )
