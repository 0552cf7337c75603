"""Outlier detectors: Tukey fences (IQR) and z-scores.

Both keep every input column, append their statistics, and return only the
outlying rows. Statistics come from one aggregate branch of the same lazy
plan: a one-row frame broadcast to every row for whole-table statistics, or
a per-group frame joined on the group keys (NULL keys match; adaptive
execution picks broadcast or a skew-split sort-merge join from runtime
sizes). NULL and NaN values are left out of the statistics and never flagged.
Neither detector sorts; reports decide their own order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.quantiles import join_on_keys, mean_stddev, quartiles


def _value(df: DataFrame, column: str):
    col = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        col = F.when(~F.isnan(col), col)
    return col


def iqr_fences(df: DataFrame, column: str, factor: float = 1.5, by: Sequence[str] = (),
               relative_error: float = 0.0) -> DataFrame:
    """``by..., upper_bound, lower_bound`` from the first and third quartiles."""
    q = quartiles(df, column, by, relative_error)
    q1 = F.col("q1").cast("double")
    q3 = F.col("q3").cast("double")
    iqr = q3 - q1
    return q.select(*by, (q3 + F.lit(factor) * iqr).alias("upper_bound"),
                    (q1 - F.lit(factor) * iqr).alias("lower_bound"))


def iqr_outliers(df: DataFrame, column: str, factor: float = 1.5, by: Sequence[str] = (),
                 relative_error: float = 0.0) -> DataFrame:
    """Rows whose value is on or outside a Tukey fence: ``<= lower`` or ``>= upper``.

    When every value is equal the fences coincide and every non-null row is
    flagged. ``relative_error`` 0 uses exact discrete quartiles; a positive
    value uses a sketch with that rank error.
    """
    fences = iqr_fences(df, column, factor, by, relative_error)
    value = _value(df, column)
    flagged = join_on_keys(df, fences, by)
    return flagged.where((value <= F.col("lower_bound")) | (value >= F.col("upper_bound")))


def z_score_outliers(df: DataFrame, column: str, threshold: float = 3.0,
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows with ``|value - mean| / stddev >= threshold`` (sample deviation).

    Appends ``mean``, ``stddev``, ``<column>_z_score`` and ``abs_z_score``. A
    zero or NULL deviation gives NULL z-scores, so nothing is flagged.
    """
    stats = mean_stddev(df, column, by).drop("n")
    value = _value(df, column)
    z = F.try_divide(value - F.col("mean"), F.col("stddev"))
    return (join_on_keys(df, stats, by)
            .withColumn(f"{column}_z_score", z)
            .withColumn("abs_z_score", F.abs(F.col(f"{column}_z_score")))
            .where(F.col("abs_z_score") >= F.lit(threshold)))
