"""Expressions for normalizing, formatting and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lower, regexp_replace, split, trim
from pyspark.sql.types import DataType, TimestampNTZType

from tallyhouse.functions.times import time_text


def normalize_term(term: Column) -> Column:
    """Lowercase and trim a search term, and collapse repeated spaces."""
    return trim(regexp_replace(lower(term), " {2,}", " "))


def to_display_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, so columns of different types can share one report column."""
    return (
        time_text(value)
        if isinstance(data_type, TimestampNTZType)
        else value.cast("string")
    )


def tokenize(text: Column | str) -> Column:
    """Lowercase text and split it on spaces, dropping empty tokens."""
    return array_remove(split(lower(text), " "), "")
