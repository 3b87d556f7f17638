"""Statistical expressions that stay defined under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of a correlation coefficient, weakest boundaries first.
STRONG_NEGATIVE = "strong_negative"
WEAK_NEGATIVE = "weak_negative"
NEUTRAL = "neutral"
WEAK_POSITIVE = "weak_positive"
STRONG_POSITIVE = "strong_positive"


def pearson(y: Column, x: Column) -> Column:
    """Aggregate: Pearson's r over rows where both are non-NULL.

    NULL when fewer than two pairs or either side has zero variance, instead of
    the division error ``corr`` raises under ANSI mode.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def classify_correlation(r: Column, weak: float = 0.05, strong: float = 0.25) -> Column:
    """Five-way label of a coefficient; NULL and NaN are neutral."""
    return (
        F.when(r.isNull() | F.isnan(r), F.lit(NEUTRAL))
        .when(r <= -strong, F.lit(STRONG_NEGATIVE))
        .when(r < -weak, F.lit(WEAK_NEGATIVE))
        .when(r < weak, F.lit(NEUTRAL))
        .when(r < strong, F.lit(WEAK_POSITIVE))
        .otherwise(F.lit(STRONG_POSITIVE))
    )


def nonzero_count(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` holds, NULL instead of 0 when there are none."""
    n = F.count_if(cond)
    return F.when(n > 0, n)


def as_double(col: str | Column) -> Column:
    """Exact widening to DOUBLE (FLOAT values keep their stored binary value)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def exact_sum(col: str | Column) -> Column:
    """Aggregate: exact integer sum (DECIMAL(38, 0)), immune to overflow and rounding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,0)"))


def scaled_variance(n: Column, sx: Column, sxx: Column) -> Column:
    """n * sum(x^2) - sum(x)^2 for integer data: n(n - 1) times the sample variance, exactly."""
    return n.cast("decimal(38,0)") * sxx - sx * sx
