"""Strict validation and lenient parsing of JSON responses from the reporting services."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRING_ARRAY_TYPE = ArrayType(StringType())

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# U+FDD0 is a noncharacter, which Unicode reserves for internal uses such as this marker.
_NUMBER_MARKER = "\ufdd0number\ufdd0"


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object; never null.

    `from_json` ignores trailing content and returns partial results for malformed input. To detect both, the text is
    wrapped in an array and followed by a sentinel holding its own hash, which the text cannot forge. The sentinel is
    parsed as the second and last element only if the text is a single complete value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed_sentinels = from_json(
        wrapped, "array<struct<_seal: bigint>>", _STRICT_JSON_OPTIONS
    )["_seal"]
    return coalesce(
        text.rlike(r"\A[ \t\r\n]*\{")
        & (F.slice(parsed_sentinels, 2, 2) == array(sentinel)),
        lit(False),
    )


def quote_numbers(text: Column) -> Column:
    """Quote each number in well-formed JSON with a marker prefix, so that parsing cannot round or reformat it."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(text: Column) -> Column:
    """Restore the original number literals in a value parsed from the output of `quote_numbers`."""
    return regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")


def build_record_schema(
    scalars: Iterable[str] = (), arrays: Iterable[str] = ()
) -> StructType:
    """Build the schema for a JSON object with the given fields.

    Scalars and array elements are typed as strings (nested values remain JSON), so that a type mismatch in one
    value cannot null out the others.
    """
    fields = [StructField(name, StringType()) for name in scalars]
    return StructType(
        fields + [StructField(name, STRING_ARRAY_TYPE) for name in arrays]
    )


def parse_json_object(
    text: Column, scalars: Iterable[str] = (), arrays: Iterable[str] = ()
) -> Column:
    """Parse the given fields of a JSON object into a struct."""
    return from_json(text, build_record_schema(scalars, arrays))


def parse_json_array(text: Column, field_name: str) -> Column:
    """Parse an array field of a JSON object as an array of strings; null if there is no such array."""
    return parse_json_object(text, arrays=[field_name])[field_name]


def parse_typed_json_array(
    text: Column, field_name: str, element_type: StructType | ArrayType
) -> Column:
    """Parse an array field like `parse_json_array`, but with an explicit element type.

    A single mismatched element makes Spark return null for the whole array. Only those arrays fall back to
    per-element parsing, so that just the mismatched element is lost.
    """
    typed_array = from_json(
        text, StructType([StructField(field_name, ArrayType(element_type))])
    )[field_name]
    return coalesce(
        typed_array,
        transform(
            parse_json_array(text, field_name),
            lambda item: from_json(item, element_type),
        ),
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object with arbitrary keys into a map of strings."""
    return from_json(text, "map<string,string>")


def to_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation; null for anything else, such as `n/a` or `NaN`."""
    return when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


def to_whole(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer written as `3`, `3.0` or `3E0`; null for fractions, overflows and non-numeric input."""
    number = to_double(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).when(
        number % 1 == 0, number.try_cast(data_type)
    )


def cast_elements(values: Column, data_type: str) -> Column:
    """Cast a string array's elements to `string`, `double`, `int` or `bigint`; unparseable elements become null."""
    if data_type == "string":
        return values
    return transform(
        values,
        to_double if data_type == "double" else lambda text: to_whole(text, data_type),
    )
