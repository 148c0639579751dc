"""Strict, precision-preserving JSON parsing built on Spark's variant type.

`from_json` alone is too permissive for a raw layer: it ignores trailing content, returns null for both mistyped and
missing values, and rounds numbers. This module parses each JSON string once, into one variant per element, so arrays
can be any size. To preserve precision, numbers other than short integers are first stored as strings in wrapper
objects, which the functions below unwrap.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from tillhouse.functions.evaluation import let
from tillhouse.session import materialize, using_settings

OBJECT = "map<string,variant>"
OTHER_KEYS = "_other_keys"

# JSON types accepted for each numeric Spark type.
_ACCEPTED_JSON_TYPES = {LongType(): ("bigint",), DoubleType(): ("bigint", "double")}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_WRAPPER_KEY = "tillhouse_exact_number"
_WRAPPED_NUMBER_PATTERN = rf'\{{"{_NUMBER_WRAPPER_KEY}":"([^"]*)"\}}'
# From the end of the previous match, skip punctuation, strings and short integers, then capture the next number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
# Inputs up to this size cannot exceed the parser's size limit.
_SAFE_BYTES = 8 << 20
_MAX_PLAIN_DIGITS = 40


def with_elements(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into an `elements` array, treating a non-array value as a single element.

    Evaluate the result with `materialize_json`. `elements` is null unless the input is exactly one valid JSON value.
    A single element that is valid but too large for Spark fails the job.
    """
    raw_json = F.col(json_col)
    checksum = F.xxhash64(json_col)
    wrapped_json = F.regexp_replace(
        raw_json, _NEXT_NUMBER_PATTERN, f'$1{{"{_NUMBER_WRAPPER_KEY}":"$2"}}'
    )
    prefix, suffix = (
        F.when(is_array(raw_json), "").otherwise(bracket) for bracket in "[]"
    )
    # The parser stops after one value, so append a checksum: it parses as the second item only if there is no trailing content.
    json_with_checksum = F.concat(
        F.lit("["),
        prefix,
        wrapped_json,
        suffix,
        F.lit(",["),
        checksum.cast("string"),
        F.lit("]]"),
    )
    parsed_arrays = F.col("elements")
    payload = F.get("elements", 0)
    is_fully_parsed = (
        F.get(F.get(parsed_arrays, 1), 0).try_cast("long") == checksum
    ) & (is_array(raw_json) | (F.size(payload) == 1))
    is_valid = F.json_array_length(F.concat(F.lit("["), raw_json, F.lit("]"))) == 1
    is_too_large = (F.octet_length(raw_json) > _SAFE_BYTES) & is_valid
    elements = F.when(is_fully_parsed, payload).when(
        is_too_large, F.raise_error(f"A JSON value in {json_col} is too large to parse")
    )
    parsed_df = df.withColumn(
        "elements",
        F.from_json(json_with_checksum, "array<array<variant>>", _STRICT_JSON_OPTIONS),
    )
    return parsed_df.withColumn("elements", elements)


def materialize_json(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that parses JSON.

    Duplicate keys are valid JSON, so they are allowed during evaluation. The last value for each key is kept.
    """
    with using_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(df)


def is_array(json_str: Column) -> Column:
    return F.ltrim(json_str, F.lit(" \t\r\n")).startswith("[")


def as_object(value: Column) -> Column:
    """Convert a JSON object to a map from key to variant. Return null for any other value."""
    return F.when(_unwrap_number(value).isNull(), F.try_variant_get(value, "$", OBJECT))


def variant_type(value: Column) -> Column:
    """Return a variant's type: 'bigint', 'double' (any other number), 'string', 'boolean', 'nested', or null if null."""
    type_by_prefix = {
        "BIG": "bigint",
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "nested",
        "ARR": "nested",
    }
    type_map = F.create_map(
        *[F.lit(item) for pair in type_by_prefix.items() for item in pair]
    )
    inferred_type = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    number_str = _unwrap_number(value)
    return (
        F.when(number_str.isNull(), inferred_type)
        .when(number_str.try_cast("long").isNotNull(), "bigint")
        .otherwise("double")
    )


def json_text_type(json_str: Column) -> Column:
    """Return the type of a serialized non-null JSON value: 'string', 'boolean', 'nested' or 'number'."""
    first_char = F.substring(json_str, 1, 1)
    non_numeric_type = (
        F.when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isin("[", "{"), "nested")
    )
    return non_numeric_type.when(first_char.isNotNull(), "number")


def json_text(value: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys, preserving the original number formatting."""
    return F.regexp_replace(F.to_json(value), _WRAPPED_NUMBER_PATTERN, "$1")


def canonical_json(value: Column) -> Column:
    """Serialize like `json_text`, but normalize numbers so that 5, 5.0 and 0.5e1 produce the same output."""

    def normalize_numbers(json_str: Column) -> Column:
        numbers = F.transform(
            F.regexp_extract_all(json_str, F.lit(_WRAPPED_NUMBER_PATTERN)),
            _normalize_number,
        )
        segments = F.zip_with(
            F.split(json_str, _WRAPPED_NUMBER_PATTERN),
            numbers,
            lambda prefix, number: F.concat_ws("", prefix, number),
        )
        return F.array_join(segments, "")

    return let(F.to_json(value), normalize_numbers)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`. Casting to string serializes non-null, non-string values as in `json_text`."""
    if data_type == StringType():
        value_str = value.cast("string")
        is_nested = F.substring(value_str, 1, 1).isin("[", "{") & (
            F.schema_of_variant(value) != "STRING"
        )
        return F.when(is_nested, json_text(value)).otherwise(value_str)
    if data_type in _ACCEPTED_JSON_TYPES:
        return F.when(
            _unwrap_number(value).isNull(), value.try_cast(data_type)
        ).otherwise(_unwrap_number(value).try_cast(data_type))
    return F.when(
        ~F.is_variant_null(value), F.parse_json(json_text(value)).try_cast(data_type)
    )


def matches_schema(record: Column, schema: StructType) -> Column:
    """Check that each numeric field of a record is null or matches its type in `schema`."""
    checks = [
        F.coalesce(
            variant_type(record[field.name]).isin(
                *_ACCEPTED_JSON_TYPES[field.dataType]
            ),
            F.lit(True),
        )
        for field in schema
        if field.dataType in _ACCEPTED_JSON_TYPES
    ]
    return reduce(and_, checks, F.lit(True))


def typed_fields(record: Column, schema: StructType) -> list[Column]:
    """Extract the fields in `schema` as typed columns. The record must satisfy `matches_schema`."""
    return [
        cast_variant(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def other_keys(record: Column, declared_keys: Iterable[str]) -> Column:
    """Build the `OTHER_KEYS` column, mapping each undeclared, non-null field to its `canonical_json`."""
    extra_fields = F.map_filter(
        record,
        lambda key, value: ~key.isin(*declared_keys) & variant_type(value).isNotNull(),
    )
    return F.transform_values(
        extra_fields, lambda _, value: canonical_json(value)
    ).alias(OTHER_KEYS)


def _unwrap_number(value: Column) -> Column:
    return F.try_variant_get(value, f"$.{_NUMBER_WRAPPER_KEY}", "string")


def _normalize_number(number: Column) -> Column:
    """Return the shortest lossless form of a number, using an exponent only if plain notation would be very long."""
    sign, integer_part, fractional_part, exponent_str = (
        F.regexp_extract(number, r"(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    significant_digits = F.ltrim(F.concat(integer_part, fractional_part), F.lit("0"))
    exponent = (
        F.when(exponent_str == "", 0)
        .otherwise(exponent_str.try_cast("int"))
        .cast("long")
    )

    def format_number(parts: Column) -> Column:
        digits = parts["digits"]
        decimal_pos = parts["point"]
        num_digits = F.length(parts["digits"])
        unsigned = (
            F.when(
                F.abs(decimal_pos) > _MAX_PLAIN_DIGITS,
                F.concat(digits, F.lit("e"), (decimal_pos - num_digits).cast("string")),
            )
            .when(decimal_pos >= num_digits, F.rpad(digits, decimal_pos, "0"))
            .when(
                decimal_pos > 0,
                F.concat(
                    F.left(digits, decimal_pos),
                    F.lit("."),
                    F.right(digits, num_digits - decimal_pos),
                ),
            )
            .otherwise(
                F.concat(F.lit("0."), F.lpad(digits, num_digits - decimal_pos, "0"))
            )
        )
        return F.when(num_digits == 0, "0").otherwise(
            F.coalesce(F.concat(sign, unsigned), number)
        )

    decimal_pos = F.length(significant_digits) - F.length(fractional_part) + exponent
    return let(
        F.struct(
            F.rtrim(significant_digits, F.lit("0")).alias("digits"),
            decimal_pos.alias("point"),
        ),
        format_number,
    )
