"""Strict JSON parsing that distinguishes `"17"` from `17`.

Fields are read as variants, and each accessor returns null on a JSON type mismatch. A field with an
unexpected type therefore never affects the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    regexp_substr,
    schema_of_variant,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

# By default Spark treats strings longer than 20 million characters as malformed JSON.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}
_SENTINEL_FIELD = "_end_of_body"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON. By default Spark discards the entire enclosing field."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(body: Column, schema: str) -> Column:
    """Parse `body` with `schema`, returning null unless it is exactly one complete JSON object.

    Spark stops after the first value and ignores trailing content. To detect this, the body is wrapped
    in a two-element array and accepted only if the parser reaches the sentinel in the second position.
    The sentinel contains the body's hash, so the body cannot forge it.
    """
    body_hash = xxhash64(body)
    wrapped = concat(
        lit("["),
        body,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        body_hash.cast("string"),
        lit("}]"),
    )
    elements = from_json(
        wrapped,
        f"array<struct<{schema}, {_SENTINEL_FIELD} variant>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(parsed: Column) -> Column:
        has_valid_sentinel = (
            get(parsed, 1)[_SENTINEL_FIELD].try_cast("bigint") == body_hash
        )
        return when((size(parsed) == 2) & has_valid_sentinel, get(parsed, 0))

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return transform(array(elements), extract_single_object)[0]


def as_string(field: Column) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.cast("string"))


def as_number(field: Column) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    type_prefix = substring(schema_of_variant(field), 1, 6)
    return when(
        type_prefix.isin("DECIMA", "DOUBLE", "BIGINT"), field.try_cast("double")
    )


def extract_identifier(parsed: Column, field_name: str, body: Column) -> Column:
    """Return `parsed[field_name]` as a string if it is a JSON string or integer, otherwise null.

    Variants cannot distinguish very large integers from decimals, so these rare values are re-parsed
    as strings from the raw JSON in `body`.
    """
    type_prefix = substring(schema_of_variant(parsed[field_name]), 1, 6)
    digits = regexp_substr(
        from_json(body, f"{field_name} string", _STRICT_JSON_OPTIONS)[field_name],
        lit(r"\A-?\d+\z"),
    )
    identifier = when(
        type_prefix.isin("STRING", "BIGINT"), parsed[field_name].cast("string")
    )
    return identifier.when(type_prefix.isin("DECIMA", "DOUBLE"), digits)


def as_strings(field: Column) -> Column:
    """Return only the string elements of a JSON array, in order, or null if the field is not an array."""
    return array_compact(transform(field.try_cast("array<variant>"), as_string))
