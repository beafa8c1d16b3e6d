"""Strict JSON parsing that preserves value types, so ``12`` and ``"12"`` remain distinct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed_json(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``, which is null unless the entire string is valid JSON.

    Spark's parser stops after the first value and would accept ``[1] and more``. To reject trailing
    content, the text is wrapped in an array with its own hash appended as a sentinel, which ends up
    at index 1 only if the text is exactly one JSON value. For duplicate object keys, the last value
    wins. Spark only offers that as a session setting, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    document = F.when(
        F.try_variant_get(output_col, "$[1]", "string") == sentinel,
        value_at(output_col, "$[0]"),
    )
    # Exploding a single-element array stops the optimizer from inlining the parse into every downstream filter.
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, F.explode_outer(F.array(document))
    )


def value_at(document: Column | str, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path doesn't exist."""
    return F.try_variant_get(document, path, "variant")


def array_elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Return null for any other value."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Cast a JSON object to a map of variants. Return null for any other value."""
    return value.try_cast("map<string,variant>")


def _is_json_type(value: Column, *expected_types: str) -> Column:
    actual_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.coalesce(actual_type.isin(*expected_types), F.lit(False))


def is_absent(value: Column) -> Column:
    """Check whether the value is missing or JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return _is_json_type(value, "STRING")


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer written without a fraction or exponent."""
    return _is_json_type(value, "BIGINT")


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number."""
    return _is_json_type(value, "BIGINT", "DECIMAL", "DOUBLE")
