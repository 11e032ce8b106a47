"""Number parsing and exact rounding.

SGPA and CGPA arrive as text.  ``safe_float`` accepts only finite decimal
literals.  Averages and percentages are computed on exact integers and rounded
half to even once at the end, so the engine and any SQL check agree to the
last digit instead of inheriting binary-float ties.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .text import strip_ws

# An optional sign, digits with an optional point and fraction (or a point
# and fraction), and an optional exponent.  No nan, inf, 7.5d or 8,25.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = 1.7976931348623157e308

# Sums use units of 1e-18.  Values at or above 1e9 in magnitude, such as a mistyped 1e99, would
# overflow them, and longer fractions would lose digits; means add these few texts as fractions.
UNIT_SCALE = 18
EXACT_LIMIT = 1e9
_LONG_FRACTION = r"[.][0-9]{19}|[eE]-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_float(c) -> Column:
    """Parse stripped text as a finite double; anything else is NULL."""
    s = strip_ws(_col(c))
    v = F.when(s.rlike(DECIMAL_LITERAL), s.try_cast("double"))
    return F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v)


def exact_units(c) -> Column:
    """The text's value in 1e-18 units as decimal(38,0), NULL unless |v| < 1e9.

    Used to sum readable values exactly; texts with more than eighteen
    fraction digits are rounded to eighteen.
    """
    s = strip_ws(_col(c))
    v = safe_float(c)
    dec = F.when(F.abs(v) < EXACT_LIMIT, s.try_cast(f"decimal(38,{UNIT_SCALE})"))
    return (dec * F.lit(10 ** UNIT_SCALE)).cast("decimal(38,0)")


def rounded_ratio(num, den, places: int = 2, multiplier: int = 1) -> Column:
    """round_half_even(multiplier * num / den, places) as a double, exactly.

    ``num`` and ``den`` must be integral (long or decimal(38,0)).  NULL when
    ``den`` is 0 or NULL.  With n = |num| * multiplier * 10^places and
    d = |den|: q = n div d, r = n mod d; q rises by one if 2r > d, or if
    2r = d and q is odd; the sign is restored and q divided by 10^places.
    """
    n = (_col(num).cast("decimal(38,0)") * F.lit(multiplier * 10 ** places)).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    r = an % ad
    q = ((an - r) / ad).cast("long")
    bump = ((r * 2) > ad) | (((r * 2) == ad) & ((q % 2) == 1))
    q2 = q + F.when(bump, 1).otherwise(0)
    sign = F.when((n < 0) != (d < 0), -1.0).otherwise(1.0)
    return F.when(d != 0, sign * q2.cast("double") / F.lit(float(10 ** places)))


def mean_aggregates(text_col, prefix: str) -> list[Column]:
    """Aggregate columns that together give an exact mean of safe_float(text_col).

    Returns ``[<prefix>_n, <prefix>_units, <prefix>_rest]``: the count of readable values, the
    exact sum in 1e-18 units of those that fit, and the texts of the others.  Finish with
    :func:`exact_mean`.
    """
    v = safe_float(text_col)
    text = strip_ws(_col(text_col))
    units = F.when(~text.rlike(_LONG_FRACTION), exact_units(text_col))
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.sum(units).alias(f"{prefix}_units"),
        F.collect_list(F.when(v.isNotNull() & units.isNull(), text)).alias(f"{prefix}_rest"),
    ]


def _mean_with_texts(n: Column, units: Column, rest: Column) -> Column:
    """The mean of ``n`` values, of which some are summed up in units and the rest are texts."""
    scale = 10 ** UNIT_SCALE

    # Defined here, so that it is sent to the executors whole and they need no copy of this package.
    def means(counts: pd.Series, totals: pd.Series, texts: pd.Series) -> pd.Series:
        found = []
        for count, total, more in zip(counts, totals, texts):
            exact = Fraction(int(total), scale) + sum(Fraction(Decimal(text)) for text in more)
            found.append(float(round(exact / count, 2)) if len(more) else None)
        return pd.Series(found, dtype="float64")

    return F.pandas_udf(means, DoubleType())(n, units, rest)


def exact_mean(prefix: str) -> Column:
    """Mean from :func:`mean_aggregates`, rounded half to even to two places; NULL with no values."""
    n, rest = F.col(f"{prefix}_n"), F.col(f"{prefix}_rest")
    units = F.coalesce(F.col(f"{prefix}_units"), F.lit(0).cast("decimal(38,0)"))
    exact = rounded_ratio(units, n.cast("decimal(38,0)") * F.lit(10 ** UNIT_SCALE))
    return F.when(n > 0, F.when(F.size(rest) == 0, exact).otherwise(_mean_with_texts(n, units, rest)))


def exact_difference(a_text, b_text, places: int = 2) -> Column:
    """round_half_even(safe_float(a) - safe_float(b), places), exact when both are small."""
    ua, ub = exact_units(a_text), exact_units(b_text)
    exact = rounded_ratio(ua - ub, F.lit(10 ** UNIT_SCALE), places)
    approx = F.bround(safe_float(a_text) - safe_float(b_text), places)
    return F.when(ua.isNotNull() & ub.isNotNull(), exact).otherwise(approx)


def percent_text(c) -> Column:
    """A percentage as display text: shortest round-trip decimal with a fraction digit, then '%'."""
    s = _col(c).cast("string")
    s = F.when(s.contains(".") | s.contains("E") | s.contains("e"), s).otherwise(F.concat(s, F.lit(".0")))
    return F.concat(s, F.lit("%"))
