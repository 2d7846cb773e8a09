"""Display formats as string columns, computed on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes for powers of one thousand in SI labels: none, kilo, mega, giga, tera, peta.
SI_SUFFIXES = ("", "k", "M", "G", "T", "P")


def thousands(c: Column) -> Column:
    """Whole number with a comma every three digits: 1234567 -> '1,234,567'."""
    return F.format_number(c, 0)


def percent_label(c: Column) -> Column:
    """Two decimals and a percent sign, correctly rounded from the stored double.

    ``format_number`` with a decimal pattern rounds half to even on the exact
    binary value, so 2.675 (stored just below) gives '2.67%' and 0.125 gives
    '0.12%', the same as Python's ``'{:.2f}%'``.  NULL stays NULL.
    """
    return F.concat(F.call_function("format_number", c.cast("double"), F.lit("0.00")), F.lit("%"))


def si_label(c: Column) -> Column:
    """Three significant digits and an SI suffix: 7 -> '7.00', 2345 -> '2.35k'.

    Works on the exact integer: round half up to three significant digits,
    carry to the next power of a thousand when the rounding reaches 1000
    (999,600 -> '1.00M').  Defined for non-negative whole numbers.
    """
    v = c.cast("long")
    n = F.length(v.cast("string"))
    shift = n - 3
    # Three significant digits as an integer 100..1000 (or 0..99 scaled up).
    pow_down = F.pow(F.lit(10), shift).cast("long")
    half = F.pow(F.lit(10), shift - 1).cast("long") * 5
    sig = F.when(shift > 0, ((v + half) / pow_down).cast("long")).otherwise(
        v * F.pow(F.lit(10), -shift).cast("long"))
    carried = sig >= 1000
    digits = F.when(carried, F.lit(100).cast("long")).otherwise(sig)
    width = F.when(carried, n + 1).otherwise(n)
    int_digits = F.pmod(width - 1, F.lit(3)) + 1
    group = ((width - int_digits) / 3).cast("int")
    text = F.lpad(digits.cast("string"), 3, "0")
    mantissa = F.when(int_digits == 3, text).otherwise(
        F.concat(F.substr(text, F.lit(1), int_digits), F.lit("."), F.substr(text, int_digits + 1, 3 - int_digits)))
    suffix = F.element_at(F.array(*[F.lit(s) for s in SI_SUFFIXES]), group + 1)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.concat(mantissa, suffix))
