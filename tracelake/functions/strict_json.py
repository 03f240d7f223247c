"""Strict JSON parsing on top of Spark's VARIANT type.

Spark's parsers stop after the first value and coerce types. Model output and captured responses need stricter rules:
trailing text is an error, the number 42 differs from the string "42", and duplicate keys resolve to the last value.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.session import validate_session_settings

# The input is parsed as [<text>, <sentinel>]. The sentinel is the second element only if the text is exactly one value.
_END_SENTINEL = uuid.uuid4().hex
# VARIANT keeps 38 digits, or 15 and the range of a double if there is an exponent. _UP_TO_LONG_NUMBER skips strings.
_LONG_NUMBER = r"[0-9.]{39}|[0-9.]{16}[eE]|[eE][+-]?[0-9]{3}"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_LONG_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?![-0-9.]*?(?:{_LONG_NUMBER})){_NUMBER})*+)({_NUMBER})(?=\s*+[,\]}}])'


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add the VARIANT column `output_col`, which is null unless `text` is exactly one strict JSON value."""
    validate_session_settings(df.sparkSession)
    return with_optimizer_barrier(
        df, output_col, _parse_with_sentinel(text)
    ).withColumn(output_col, _unwrap_if_complete(col(output_col)))


def with_parsed_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add the VARIANT column `output_col`, which is null unless `text` is exactly one strict JSON object."""
    return with_parsed_json(df, output_col, _null_unless_object(text))


def parse_json_objects(texts: Column) -> Column:
    """Parse each string in an array using the same rules as `with_parsed_json_object`."""
    return transform(
        transform(texts, lambda text: _parse_with_sentinel(_null_unless_object(text))),
        _unwrap_if_complete,
    )


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers that VARIANT would round as sentinel-prefixed strings. `to_lossless_json` restores them."""
    protected = regexp_replace(text, _UP_TO_LONG_NUMBER, f'$1"{_END_SENTINEL}$2"')
    return when(text.rlike(_LONG_NUMBER), protected).otherwise(text)


def is_protected_number(text: Column) -> Column:
    """Return whether a string is a number encoded by `protect_numbers`."""
    return text.startswith(_END_SENTINEL)


def to_lossless_json(value: Column) -> Column:
    """Serialize a VARIANT to JSON, restoring protected numbers to their original literals."""
    return regexp_replace(to_json(value), f'"{_END_SENTINEL}([^"]*)"', "$1")


def get_variant_value(value: Column, path: str) -> Column:
    """Return the VARIANT at `path`, or null if it is missing or JSON null."""
    extracted = try_variant_get(value, path, "variant")
    return when(~is_variant_null(extracted), extracted)


def string_at(value: Column, path: str = "$") -> Column:
    """Return the string at `path`, or null if the value is not a string."""
    is_string = schema_of_variant(try_variant_get(value, path, "variant")) == "STRING"
    return when(is_string, try_variant_get(value, path, "string"))


def integer_at(value: Column, path: str) -> Column:
    """Return the integer at `path`, or null if the value is not an integer that fits in 64 bits."""
    is_integer = schema_of_variant(try_variant_get(value, path, "variant")) == "BIGINT"
    return when(is_integer, try_variant_get(value, path, "bigint"))


def get_variant_array(value: Column, path: str = "$") -> Column:
    """Return the array at `path` with VARIANT elements, or null if the value is not an array."""
    return try_variant_get(value, path, "array<variant>")


def get_variant_object(value: Column, path: str = "$") -> Column:
    """Return the object at `path` as a map with VARIANT values, or null if the value is not an object."""
    return try_variant_get(value, path, "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a VARIANT: string, number, boolean, array, object or null."""
    spark_type = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    type_mapping = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = map_from_arrays(lit(list(type_mapping)), lit(list(type_mapping.values())))
    return coalesce(try_element_at(lookup, spark_type), lit("null"))


def is_integer_literal(value: Column, object_text: Column, key: Column) -> Column:
    """Return whether `value`, found under `key` in `object_text`, is a number with no fraction or exponent.

    VARIANT uses the same type for 1.0 and integers beyond 64 bits, so those cases are checked against the raw JSON.
    """
    entries = map_entries(from_json(object_text, "map<string,string>"))
    raw_literal = try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )["value"]
    return (
        when(schema_of_variant(value) == "BIGINT", True)
        .when(json_type(value) == "number", raw_literal.rlike("^-?[0-9]+$"))
        .otherwise(False)
    )


def _null_unless_object(text: Column) -> Column:
    return when(text.rlike(r"\A[ \t\r\n]*+\{"), text)


def _parse_with_sentinel(text: Column) -> Column:
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def _unwrap_if_complete(marked: Column) -> Column:
    is_complete = try_variant_get(marked, "$[1]", "string") == _END_SENTINEL
    return when(is_complete, try_variant_get(marked, "$[0]", "variant"))
