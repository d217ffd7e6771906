"""Numeric coercion of text columns.

``try_cast`` alone is too lenient for the rules here: it accepts ``NaN``,
``Infinity`` and type suffixes such as ``3d``. ``num`` therefore first
requires a plain decimal: optional sign, digits with an optional fraction,
optional exponent. Anything else - including thousands separators - is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope.functions._col import as_col
from folioscope.functions.text import strip

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INF = float("inf")


def num(c) -> Column:
    """Parse text as a finite double, or null."""
    s = strip(as_col(c).cast("string"))
    d = F.when(F.regexp_like(s, F.lit(PLAIN_DECIMAL)), s.try_cast("double"))
    return F.when(F.abs(d) < F.lit(_INF), d)


def to_count(c, default: int = 0) -> Column:
    """Parse text as a whole count: truncated toward zero; ``default`` when
    unparsable or beyond the bigint range."""
    s, v = strip(as_col(c).cast("string")), num(c)
    whole = F.when(F.regexp_like(s, F.lit(r"^[+-]?[0-9]+$")), s.try_cast("bigint"))
    # as a double, the largest bigint is already one too many
    other = F.when((v >= -(2.0**63)) & (v < 2.0**63), v).try_cast("bigint")
    return F.coalesce(whole, other, F.lit(default).cast("bigint"))


def null_outside(c, lo: float, hi: float) -> Column:
    """Parse text with ``num`` and null it outside the inclusive range."""
    v = num(c)
    return F.when(v.between(lo, hi), v)


def r2(c) -> Column:
    """Round to two places, half to even on the scaled value."""
    return F.rint(as_col(c) * 100.0) / 100.0
