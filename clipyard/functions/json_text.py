"""Strict JSON parsing.

By default, `from_json` ignores trailing content and coerces numbers to strings where the schema expects
a string. External documents need stricter validation, so these helpers require exactly one complete
object and treat fields of the wrong type as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Java regexes for JSON tokens. Possessive quantifiers avoid stack overflows on long inputs.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_list_pattern(opening: str, item_pattern: str, closing: str) -> str:
    """Build an anchored regex that matches comma-separated items between two delimiters."""
    items = f"(?:{item_pattern}{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}{item_pattern}{WHITESPACE_PATTERN})*+)?+"
    return rf"\A{WHITESPACE_PATTERN}{opening}{WHITESPACE_PATTERN}{items}{closing}{WHITESPACE_PATTERN}\z"


def is_json_object(text: Column) -> Column:
    """Check whether the string is exactly one JSON object. Never returns null.

    The input is wrapped in an array, followed by a sentinel element containing its hash. The parser only
    reaches the sentinel if the input is complete and has no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(',{"end of text":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(
        wrapped, "array<struct<`end of text`:bigint>>", _STRICT_JSON_OPTIONS
    )
    is_valid = text.rlike(rf"\A{WHITESPACE_PATTERN}\{{") & (
        F.get(elements, 1)["end of text"] == checksum
    )
    return F.coalesce(is_valid, F.lit(False))


def parse_variant_fields(text: Column, schema: StructType) -> Column:
    """Parse the schema's fields as variants, which keep their JSON type and distinguish null from a missing key."""
    return F.from_json(text, _to_variant_type(schema), _STRICT_JSON_OPTIONS)


def cast_variant_field(field: Column, data_type: DataType) -> Column:
    """Cast a field from `parse_variant_fields` to its declared type. Values of another JSON type become null."""
    if isinstance(data_type, StructType):
        typed_fields = [
            cast_variant_field(field[child.name], child.dataType).alias(child.name)
            for child in data_type
        ]
        return F.when(field.isNotNull(), F.struct(*typed_fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            field, lambda element: _cast_variant(element, data_type.elementType)
        )
    return _cast_variant(field, data_type)


def _to_variant_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_type(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(VariantType()) if isinstance(data_type, ArrayType) else VariantType()
    )


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        typed_fields = [
            _cast_variant(
                F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType
            ).alias(field.name)
            for field in data_type
        ]
        return F.struct(*typed_fields)
    json_type = F.schema_of_variant(value)
    if isinstance(data_type, (StringType, BooleanType)):
        type_matches = json_type == data_type.typeName().upper()
    else:
        type_matches = F.substring_index(json_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    return F.when(type_matches, value.try_cast(data_type))
