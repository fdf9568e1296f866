"""Numeric expressions that return null instead of raising on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

MONEY_TOTAL_TYPE = "decimal(38,2)"


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite, in a form that supports predicate pushdown.

    Spark orders NaN above positive infinity, so two comparisons exclude NaN and both infinities.
    """
    return (col(col_name) > float("-inf")) & (col(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def round_to_hundredths(col_name: str, digits: int) -> Column:
    """Round a double half up to integer hundredths; null if the result exceeds ``digits`` digits.

    Rounding matches a cast to ``decimal(digits, 2)`` for up to 14 digits. That cast converts via a
    string and is slow, so it is only a fallback for the few values that are not exact hundredths.
    """
    value = col(col_name)
    hundredths = rint(value * 100)
    is_exact = (hundredths / 100 == value) & (F.abs(hundredths) < 10**digits)
    rounded = value.try_cast(f"decimal({digits},2)") * 100
    return when(is_exact, hundredths.cast("bigint")).otherwise(rounded.cast("bigint"))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if all of them are null."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer column by ``divisor`` without converting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
