"""Exact numeric helpers built from JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_even(part: Column, whole: Column, decimals: int = 2) -> Column:
    """100 * part / whole rounded half to even on the exact decimal quotient.

    Integer arithmetic: q = floor(n / whole) with n = part * 100 * 10^decimals,
    and the remainder decides the rounding, so no binary fraction can push a
    tie the wrong way.  NULL when ``whole`` is 0 or NULL.
    """
    scale = 10 ** decimals
    n = part.cast("long") * F.lit(100 * scale)
    d = whole.cast("long")
    safe_d = F.when(d == 0, F.lit(1).cast("long")).otherwise(d)
    r = F.pmod(n, safe_d)
    q = ((n - r) / safe_d).cast("long")
    twice = r * 2
    rounded = (F.when(twice > d, q + 1)
               .when(twice < d, q)
               .otherwise(q + F.pmod(q, F.lit(2))))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(rounded / F.lit(float(scale)))


def safe_share(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))
