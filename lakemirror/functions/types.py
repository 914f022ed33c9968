"""Map declared column types to warehouse and Spark types, and parse strings into those types.

A string is parsed only if it matches its type's format, ignoring surrounding spaces; anything else becomes null.
Spark's built-in casts are more lenient (they accept ``2025`` as a date and ``y`` as true), which would turn
misaligned fields and header rows into plausible data.
"""

from __future__ import annotations

import re

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    concat,
    create_map,
    from_json,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    repeat,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lakemirror.functions.times import to_utc_ntz

# Declared types that have the same name in the warehouse, and aliases that map to a different name.
WAREHOUSE_TYPES = (
    "BOOLEAN TINYINT SMALLINT INT BIGINT FLOAT DOUBLE STRING CHAR VARCHAR DATE TIMESTAMP BINARY DECIMAL"
).split()
TYPE_ALIASES = {"INTEGER": "INT", "DOUBLE PRECISION": "DOUBLE", "NUMERIC": "DECIMAL"}
SIZED_TYPES = ("DECIMAL", "CHAR", "VARCHAR")

INTEGER_BITS = {"TINYINT": 8, "SMALLINT": 16, "INT": 32, "BIGINT": 64}
# The remaining non-decimal types whose values can be malformed.
UNSIZED_TYPES = {
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
}

_INTEGER = r"[+-]?\d+"
_NUMBER = rf"{_INTEGER}(?:\.\d+)?(?:[eE]{_INTEGER})?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = (
    (IntegralType, _INTEGER),
    (FractionalType, _NUMBER),
    (BooleanType, "(?i:true|false)"),
    (DateType, _DATE),
    (TimestampNTZType, rf"{_DATE} \d\d:\d\d:\d\d(?:\.\d{{1,6}})?"),
)

# Type names that Spark doesn't support or interprets differently, rewritten at any nesting level.
_SPARK_TYPE_REWRITES = (
    (r"(?:var)?char(?:\s*\(\s*\d+\s*\))?", "string"),
    (r"double precision", "double"),
    (r"timestamp", "timestamp_ntz"),
)
_READABLE_TYPES = (
    NumericType,
    BooleanType,
    StringType,
    BinaryType,
    DateType,
    TimestampNTZType,
    ArrayType,
    MapType,
    StructType,
)


def warehouse_type(declared_type: Column) -> Column:
    """Map a declared type to its warehouse type name. Nested and unknown types become ``VARIANT``."""
    name = upper(declared_type)
    target_type = when(
        name.isin(*WAREHOUSE_TYPES)
        | name.rlike(rf"\A(?:{'|'.join(SIZED_TYPES)})\([^()]+\)\z"),
        name,
    )
    for alias, canonical in TYPE_ALIASES.items():
        target_type = target_type.when(name == alias, canonical)
    return target_type.otherwise("VARIANT")


def spark_type(declared_type: str) -> DataType:
    """Map a declared type to a Spark type, falling back to variant if Spark has no equivalent."""
    for pattern, replacement in _SPARK_TYPE_REWRITES:
        declared_type = re.sub(
            rf"\b{pattern}(?=\s*(?:[,>]|\Z))",
            replacement,
            declared_type,
            flags=re.IGNORECASE,
        )
    try:
        parsed_type = DataType.fromDDL(f"array<{declared_type}>").elementType
    except (ParseException, PySparkException):
        return VariantType()
    return parsed_type if isinstance(parsed_type, _READABLE_TYPES) else VariantType()


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, MapType, StructType))


def parse_text_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Nested types and variants parse as JSON; variants keep other text as a string."""
    if isinstance(data_type, VariantType):
        return coalesce(try_parse_json(text), text.cast(data_type))
    if is_nested(data_type):
        json_schema = _with_string_keys(data_type)
        return convert(from_json(text, json_schema), json_schema, data_type)
    pattern = next(
        (
            pattern
            for base_type, pattern in _TYPE_PATTERNS
            if isinstance(data_type, base_type)
        ),
        None,
    )
    if pattern is None:
        return text.cast(data_type)
    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        value = _safe_cast_decimal(text, data_type)
    elif isinstance(data_type, FractionalType):
        value = when(F.abs(value) < float("inf"), value)
    return when(_matches_pattern(text, pattern), value)


def convert(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast a stored value to its declared type, or null if it is incompatible. Struct fields are matched by name."""
    if from_type == to_type:
        return value
    match from_type, to_type:
        case StringType(), _:
            return parse_text_as(value, to_type)
        case TimestampType(), _:
            return to_utc_ntz(value).try_cast(to_type)
        case _, VariantType() if is_nested(from_type):
            return to_variant_object(value.cast(_with_string_keys(from_type)))
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda element: convert(
                    element, from_type.elementType, to_type.elementType
                ),
            )
        case MapType(), MapType():
            keys = convert(
                map_keys(value),
                ArrayType(from_type.keyType),
                ArrayType(to_type.keyType),
            )
            values = convert(
                map_values(value),
                ArrayType(from_type.valueType),
                ArrayType(to_type.valueType),
            )
            return when(
                array_distinct(array_compact(keys)) == keys,
                map_from_arrays(keys, values),
            )
        case StructType(), StructType():
            return when(
                value.isNotNull(),
                struct(*(_convert_field(value, from_type, field) for field in to_type)),
            )
    return value.try_cast(to_type)


def _convert_field(value: Column, from_type: StructType, field: StructField) -> Column:
    if field.name not in from_type.names:
        return lit(None).cast(field.dataType).alias(field.name)
    return convert(
        value[field.name], from_type[field.name].dataType, field.dataType
    ).alias(field.name)


def build_type_rule(target_type: Column) -> Column:
    """Build the validation rule that :func:`fits_type` uses for a :func:`warehouse_type`, once per column."""

    def extract_type_param(pattern: str, group: int) -> Column:
        digits = when(
            target_type.endswith(")"), regexp_extract(target_type, pattern, group)
        )
        return when(digits != "", digits.try_cast("int"))

    max_values = create_map(
        *(
            lit(x)
            for name, bits in INTEGER_BITS.items()
            for x in (name, 2 ** (bits - 1) - 1)
        )
    )
    decimal_pattern = r"\ADECIMAL\( *(\d+) *, *(\d+) *\)"
    return struct(
        target_type.alias("target"),
        try_element_at(max_values, target_type).alias("greatest"),
        extract_type_param(r"CHAR\((\d+)\)", 1).alias("length"),
        when(target_type == "DECIMAL", 10)
        .otherwise(extract_type_param(decimal_pattern, 1))
        .alias("precision"),
        coalesce(extract_type_param(decimal_pattern, 2), lit(0)).alias("scale"),
    )


def fits_type(text: Column, rule: Column) -> Column:
    """Check whether text is valid for a type that varies per row, as described by :func:`build_type_rule`."""
    is_valid = (
        when(
            rule["greatest"].isNotNull(), parse_bounded_integer(text, rule).isNotNull()
        )
        .when(rule["length"].isNotNull(), length(text) <= rule["length"])
        .when(
            rule["precision"].isNotNull(),
            _fits_decimal(text, rule["precision"], rule["scale"]),
        )
    )
    for name, data_type in UNSIZED_TYPES.items():
        is_valid = is_valid.when(
            rule["target"] == name, parse_text_as(text, data_type).isNotNull()
        )
    return is_valid.otherwise(True)


def parse_bounded_integer(text: Column, rule: Column) -> Column:
    """Parse text as a bigint, or null if it is malformed or out of range for the integer type in ``rule``."""
    value = text.try_cast("bigint")
    max_value = rule["greatest"]
    bounded_value = when(value.between(-max_value - 1, max_value), value)
    return when(max_value.isNotNull() & _matches_pattern(text, _INTEGER), bounded_value)


def _with_string_keys(data_type: DataType) -> DataType:
    """Recursively replace map key types with strings, as JSON and variants require."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_keys(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_keys(f.dataType)) for f in data_type]
        )
    return data_type


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def _safe_cast_decimal(text: Column, data_type: DecimalType) -> Column:
    """Cast to a decimal, short-circuiting extreme exponents because rescaling by them would take unbounded time."""
    magnitude = F.abs(text.try_cast("double"))
    value = text.try_cast(data_type)
    no_exponent = ~text.contains("e") & ~text.contains("E")
    return (
        when(no_exponent, value)
        .when(magnitude < 1e-39, lit(0).cast(data_type))
        .when(magnitude < 1e39, value)
    )


def _fits_decimal(text: Column, precision: Column, scale: Column) -> Column:
    """Check whether a number fits a per-row decimal type, since a cast can't take its precision from a column.

    Comparing as a double is sufficient except near the overflow limit, where the significant digits are checked
    instead: a value overflows if they start with 1 or 2, or if they are ``precision`` nines followed by a digit
    of 5 or more, which rounds up to the limit.
    """
    ratio_to_limit = F.abs(text.try_cast("double")) / F.pow(10.0, precision - scale)
    digits = regexp_replace(text, r"\A[^1-9]+|[eE].*|\D", "")
    below_limit = (digits >= "4") & (
        digits < concat(repeat(lit("9"), precision), lit("5"))
    )
    return _matches_pattern(text, _NUMBER) & (
        (ratio_to_limit < 0.5) | ((ratio_to_limit < 2) & below_limit)
    )
