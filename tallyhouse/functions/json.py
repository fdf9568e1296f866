"""Strict JSON parsing and typed field extraction.

Text is parsed once into a variant. Unlike ``from_json`` and ``get_json_object``, a variant keeps
each value's JSON type, so the number 7 is never mistaken for the string "7", and a type mismatch
in one field does not affect the others.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.evaluation import evaluate_once


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``; null unless it is a single JSON object.

    Spark's parser stops after the first value and would accept ``{} junk``. To reject trailing
    content, the text is wrapped in an array and followed by a random sentinel. The sentinel is at
    index 1 only if exactly one value precedes it.

    Duplicate keys are valid JSON, and the last value wins. Spark only accepts them with a session
    config that is read at execution time, so this function enables it and does not restore it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = uuid4().hex
    wrapped = try_parse_json(concat(lit("["), col(input_col), lit(f',"{sentinel}"]')))
    is_single_value = try_variant_get("_wrapped", "$[1]", "string") == sentinel
    is_object = col(input_col).rlike(r"^\s*\{")
    return (
        df.withColumn("_wrapped", wrapped)
        .withColumn(
            output_col,
            evaluate_once(
                when(is_single_value & is_object, _value_at("_wrapped", "$[0]"))
            ),
        )
        .drop("_wrapped")
    )


def string_at(document: str, path: str) -> Column:
    """Return the decoded JSON string at ``path``, or null if the value is not a string."""
    return _typed_value_at(document, path, "STRING")


def integer_at(document: str, path: str) -> Column:
    """Return the number at ``path``, or null unless it is an integer literal that fits 64 bits."""
    return _typed_value_at(document, path, "BIGINT")


def array_length_at(document: str, path: str) -> Column:
    """Return the length of the JSON array at ``path``, or null if the value is not an array."""
    return array_size(try_variant_get(document, path, "array<variant>"))


def _value_at(document: str, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def _typed_value_at(document: str, path: str, sql_type: str) -> Column:
    type_matches = schema_of_variant(_value_at(document, path)) == sql_type
    return when(type_matches, try_variant_get(document, path, sql_type))
