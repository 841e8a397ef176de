"""Strictly typed JSON extraction using Spark's VARIANT type.

`from_json` coerces values to the declared type, so it cannot distinguish `4` from `"4"`. These
expressions return null when a value does not have the requested JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    forall,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def with_json_object(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Parse `text_col` into `out_col`, which is null unless the text is exactly one JSON object.

    The parser ignores trailing content after a complete value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = xxhash64(text_col)
    wrapped = try_parse_json(concat(lit("["), text_col, lit(","), sentinel, lit("]")))
    is_valid = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    is_object = col(text_col).rlike(r"\A\s*\{")
    # `explode` prevents the optimizer from repeating the parse in every downstream filter.
    return (
        df.withColumn("_sealed", explode(array(wrapped)))
        .withColumn(
            out_col, when(is_valid & is_object, expr("variant_get(_sealed, '$[0]')"))
        )
        .drop("_sealed")
    )


def get_field(record: Column | str, key: str) -> Column:
    """Extract the top-level field `key` as a VARIANT."""
    return try_variant_get(record, f'$["{key}"]', "variant")


def json_type(value: Column) -> Column:
    """Return `string`, `number`, `boolean`, `array`, `object` or `null`; SQL null if missing."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_int(value: Column) -> Column:
    """Extract a 32-bit integer written in any numeric notation, such as `5`, `5.0` or `5e0`."""
    number = as_number(value)
    # Check the string form too, since a double would round 4.99999999999999999 to an integer.
    has_fraction = value.try_cast("string").rlike(r"\.\d*[1-9]\d*$")
    return when((number % 1 == 0) & ~has_fraction, number.try_cast("int"))


def as_digits(value: Column) -> Column:
    """Extract an integer as a string. Integers beyond 64 bits are parsed as scale-0 decimals."""
    is_integer = schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))")
    return when(is_integer, value.try_cast("string"))


def as_string_array(value: Column) -> Column:
    """Extract an array of strings, or null if any element is not a string."""
    elements = value.try_cast("array<variant>")
    all_strings = forall(
        elements, lambda element: schema_of_variant(element) == "STRING"
    )
    return when(all_strings, value.try_cast("array<string>"))
