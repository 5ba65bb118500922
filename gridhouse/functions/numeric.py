"""Numeric helpers with the rounding and division rules of the Gold tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def round_half_even(c, places: int) -> Column:
    """Round half to even after scaling by 10**places (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


_EXACT_BELOW = 1e15


def exact_sum(c, over: WindowSpec | None = None) -> Column:
    """Sum of a numeric column that doesn't depend on the order of its rows.

    Values below 1e15 are added as DECIMAL with ten decimals, and what those leave of a value as DOUBLE; larger
    values, which leave no room for decimals, are added as DOUBLE, so no value makes the sum fail.
    """
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    small = F.abs(c) < _EXACT_BELOW
    ten_decimals = F.when(small, c).cast("decimal(38,10)")
    exact = F.sum(ten_decimals)
    rest = F.sum(F.when(small, c - ten_decimals.cast("double")).otherwise(c))
    if over is not None:
        exact, rest = exact.over(over), rest.over(over)
    return F.when(rest.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + rest)


def exact_mean(c) -> Column:
    """Order-independent mean: the exact sum divided by the count of non-null values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))
