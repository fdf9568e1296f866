"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return (
        reduce(and_, [col(name).isNotNull() for name in col_names])
        if col_names
        else lit(True)
    )
