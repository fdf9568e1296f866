"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, even if a later filter references it.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Spark cannot do that with the output of a generator.
    """
    return explode(array(expr))
