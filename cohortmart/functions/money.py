"""Exact decimal arithmetic and half-away-from-zero rounding.

Spark's round() on decimals rounds halves away from zero. Division of two
decimals keeps at least 16 fractional digits here, so rounding the quotient to
2 or 4 places is exact for any realistic count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(c: Column) -> Column:
    """Round to cents and type as decimal(18,2)."""
    return F.round(c, 2).cast("decimal(18,2)")


def round_share(c: Column) -> Column:
    """Round to 4 places and type as decimal(18,4)."""
    return F.round(c, 4).cast("decimal(18,4)")


def exact_ratio(num: Column, den: Column, places: int, scale_by: int = 1) -> Column:
    """scale_by × num / den, rounded to `places`; NULL when den is 0 or NULL.

    Both sides are decimals with few integer digits, so the quotient carries
    enough fractional digits for a single exact rounding step.
    """
    n = num.cast("decimal(22,4)")
    if scale_by != 1:
        n = (n * F.lit(scale_by).cast("decimal(4,0)")).cast("decimal(22,4)")
    d = den.cast("decimal(22,4)")
    q = F.try_divide(n, F.nullif(d, F.lit(0).cast("decimal(22,4)")))
    return F.round(q, places).cast(f"decimal(18,{places})")
