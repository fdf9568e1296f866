"""Least-squares regression with unit fixed effects, computed in two aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def fit_fixed_effects_slopes(
    df: DataFrame, keys: Sequence[str], unit_col: str, x: Column, y: Column
) -> DataFrame:
    """Regress y on x per key and return ``slope``, ``std_error``, ``n_units`` and ``n_rows``.

    Only within-unit variation is used, so units with constant x are excluded. The standard error
    is the classical (non-robust) estimate, and is null with no residual degrees of freedom.
    """
    # Prevent floating-point error in the merged moments from giving a constant y a nonzero slope.
    y_varies = F.min(y) < F.max(y)
    unit_stats = df.groupBy(*keys, unit_col).agg(
        count("*").alias("_n"),
        (F.min(x) < F.max(x)).alias("_is_informative"),
        regr_sxx(y, x).alias("_xx"),
        when(y_varies, regr_sxy(y, x)).otherwise(0).alias("_xy"),
        when(y_varies, regr_syy(y, x)).otherwise(0).alias("_yy"),
    )
    n_units, n_rows, sxx, sxy, syy = count("*"), *map(
        F.sum, ("_n", "_xx", "_xy", "_yy")
    )
    residual_ss = greatest(syy - sxy * sxy / sxx, lit(0))
    variance = try_divide(residual_ss, n_rows - n_units - 1) / sxx
    return (
        unit_stats.where("_is_informative")
        .groupBy(*keys)
        .agg(
            n_units.alias("n_units"),
            n_rows.alias("n_rows"),
            (sxy / sxx).alias("slope"),
            sqrt(variance).alias("std_error"),
        )
    )
