"""Number hygiene and the two text renderings of numbers used in reports.

`fixed4` is the console rendering: four decimals, halves away from zero.
`first5` is the dashboard rendering: the first five characters of the number in
fixed notation, which truncates rather than rounds and never shows an exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or the divisor is zero."""
    return F.when(den != F.lit(0.0), num / den)


def _below_midpoint(x: Column, n: Column) -> Column:
    """Whether |x| is strictly below |n| / 1e5, using the exact product
    x * 1e5 = p + e (Dekker's split; 1e5 needs no split), so the comparison
    is made on the exact binary value of x."""
    c = x * F.lit(134217729.0)
    xh = c - (c - x)
    xl = x - xh
    p = x * F.lit(1e5)
    e = (xh * F.lit(1e5) - p) + xl * F.lit(1e5)
    diff = (p - n) + e
    return ((x > 0) & (diff < 0)) | ((x < 0) & (diff > 0))


def fixed4(col: Column | str) -> Column:
    """Four-decimal text, rounded half away from zero from the exact binary
    value: 0.03125 gives '0.0313', 1.234e-05 gives '0.0000'. NULL stays NULL.

    `format_string('%.4f')` rounds the shortest decimal form of the double.
    That differs from the exact binary value only when the shortest form ends
    exactly in 5 at the fifth decimal (0.00015 is 0.000149999... in binary);
    in that case the exact product decides, and a value below the midpoint is
    truncated toward zero instead."""
    c = _c(col)
    d = c.try_cast("decimal(38,18)")
    n5 = d * F.lit(100000)
    is_mid = (n5 == F.floor(n5)) & (F.abs(n5) % 10 == 5)
    below = _below_midpoint(c, n5.cast("double"))
    scaled = d * F.lit(10000)
    toward_zero = F.when(c > 0, F.floor(scaled)).otherwise(F.ceil(scaled)) / F.lit(10000)
    text = F.when(
        is_mid & below, toward_zero.cast("decimal(38,4)").cast("string")
    ).otherwise(F.format_string("%.4f", c))
    return F.when(c.isNotNull(), text)


def first5(col: Column | str) -> Column:
    """The first five characters of the value in twelve-decimal fixed notation:
    0.0199 gives '0.019', -0.01239 '-0.01', 0.5 '0.500'. NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), F.substring(F.format_string("%.12f", c), 1, 5))
