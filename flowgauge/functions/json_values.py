"""Strict JSON parsing and typed accessors, built on Spark's variant type.

``from_json`` and ``get_json_object`` can't distinguish ``1`` from ``"1"``, and they accept invalid JSON.
These helpers return null for malformed documents and for fields of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from flowgauge.functions.columns import with_pushdown_barrier


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless the text is exactly one JSON value.

    Enables ``spark.sql.variant.allowDuplicateKeys`` on the session, so duplicate keys resolve to their last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an array
    # with its hash as a sentinel: the sentinel is the second element only if nothing trails the value.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = try_variant_get(col(name), "$[1]", "bigint") == sentinel
    return with_pushdown_barrier(df, name, wrapped).withColumn(
        name, when(is_valid, value_at(col(name), "$[0]"))
    )


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Like :func:`with_json`, but the column is also null for valid JSON that isn't an object."""
    return with_json(df, name, when(text.rlike(r"^\s*\{"), text))


def value_at(document: Column, path: str) -> Column:
    """Return the variant at ``path``, or SQL null if the path is missing. A JSON null is kept as a value."""
    return document if path == "$" else try_variant_get(document, path, "variant")


def type_at(document: Column, path: str = "$") -> Column:
    """Return the Spark type name at ``path`` without type parameters, e.g. STRING, DECIMAL or OBJECT."""
    schema_ddl = schema_of_variant(value_at(document, path))
    return substring_index(substring_index(schema_ddl, "<", 1), "(", 1)


def string_at(document: Column, path: str = "$") -> Column:
    return when(
        type_at(document, path) == "STRING", try_variant_get(document, path, "string")
    )


def boolean_at(document: Column, path: str = "$") -> Column:
    return when(
        type_at(document, path) == "BOOLEAN", try_variant_get(document, path, "boolean")
    )


def number_at(document: Column, path: str = "$") -> Column:
    is_number = type_at(document, path).isin("BIGINT", "DECIMAL", "DOUBLE")
    return when(is_number, try_variant_get(document, path, "double"))


def integer_at(document: Column, path: str, sql_type: str = "bigint") -> Column:
    """Return the number at ``path`` if it is integral and fits ``sql_type``, otherwise null."""
    int_value = try_variant_get(document, path, sql_type)
    return when(number_at(document, path) == int_value, int_value)


def canonical_at(document: Column, path: str) -> Column:
    """Serialize the value as compact JSON with sorted keys for comparison; null if missing or JSON null."""
    return nullif(to_json(value_at(document, path)), lit("null"))
