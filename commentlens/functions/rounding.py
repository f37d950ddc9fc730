"""Two-decimal rounding of the exact binary value of a double.

Reports show figures the way JavaScript's ``toFixed(2)`` prints them: the
double's exact binary value is rounded half away from zero, so 201/200
(stored as 1.00499999...) gives 1.00.  Spark's ``round`` works on the
shortest decimal form and would give 1.01.

The fraction of |x| is scaled by 2^60, which is exact for every double
whose fraction could sit near a rounding boundary, and the cents are formed
in 64-bit integer arithmetic split into 30-bit halves so nothing overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_30 = 1 << 30
_TWO_59 = 1 << 59
_TWO_60 = float(1 << 60)


def cents(x) -> Column:
    """round-half-away-from-zero(100 * exact(x)) as a bigint; null for null."""
    x = F.col(x) if isinstance(x, str) else x
    a = F.abs(x.cast("double"))
    whole = F.floor(a)
    frac_scaled = F.floor((a - whole) * F.lit(_TWO_60))
    hi = F.shiftright(frac_scaled, 30)
    lo = frac_scaled.bitwiseAND(F.lit(_TWO_30 - 1))
    frac_cents = F.shiftright(hi * 100 + F.shiftright(lo * 100 + F.lit(_TWO_59), 30), 30)
    magnitude = whole * 100 + frac_cents
    return F.when(x < 0, -magnitude).otherwise(magnitude)


def to_fixed2(x) -> Column:
    """``x`` rounded to two decimals as ``toFixed(2)`` would, as a double."""
    return cents(x) / F.lit(100.0)


def score_from_mean(mean) -> Column:
    """Map a mean label in [-1, 1] to 0-10 after rounding it to two decimals."""
    return (cents(mean) + 100) * 5 / F.lit(100.0)
