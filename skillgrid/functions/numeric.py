"""Exact decimal metrics shared by the marts.

Shares and premiums are computed in decimal arithmetic and rounded half away
from zero (Spark's ``round`` on decimals), then handed out as doubles, so
3/20000 gives 0.0002 rather than the 0.0001 that binary doubles produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(20,0)"


def share(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """numerator / denominator rounded half away from zero; null when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    ratio = F.try_divide(num.cast(_COUNT), F.nullif(den, F.lit(0)).cast(_COUNT))
    return F.round(ratio, places).cast("double")


def salary_midpoint(salary_from: Column | str = "salary_from", salary_to: Column | str = "salary_to") -> Column:
    """Mean of both bounds rounded to cents, else the one bound present, else null."""
    lo = F.col(salary_from) if isinstance(salary_from, str) else salary_from
    hi = F.col(salary_to) if isinstance(salary_to, str) else salary_to
    both = F.round((lo + hi) / F.lit(2), 2)
    return F.coalesce(both, lo, hi).cast("decimal(12,2)")


def exact_median(values: Column, weights: Column | None = None) -> Column:
    """Interpolated (continuous) median, returned as a decimal(13,3).

    The median of cent amounts has at most three decimals, so casting the
    double that ``percentile`` returns back to decimal(13,3) recovers the exact
    value; premiums derived from it are then exact too.
    """
    if weights is None:
        med = F.percentile(values, F.lit(0.5))
    else:
        med = F.percentile(values, F.lit(0.5), weights)
    return med.cast("decimal(13,3)")


def approx_median(values: Column, accuracy: int = 10000) -> Column:
    """Median from a quantile sketch: an observed value within 1/accuracy of the middle rank."""
    return F.percentile_approx(values, F.lit(0.5), F.lit(accuracy)).cast("decimal(13,3)")


def mean_cents(total: Column, count: Column) -> Column:
    """sum / count in exact decimal, rounded half away from zero to 2 places, as double."""
    return F.round(F.try_divide(total, F.nullif(count, F.lit(0)).cast(_COUNT)), 2).cast("double")


def premium_abs(with_median: Column, without_median: Column) -> Column:
    return F.round(with_median - without_median, 2).cast("double")


def premium_pct(with_median: Column, without_median: Column) -> Column:
    """(with - without) / without rounded to 4 places; null for a zero or null baseline."""
    ratio = F.try_divide(with_median - without_median, F.nullif(without_median, F.lit(0)))
    return F.round(ratio, 4).cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
