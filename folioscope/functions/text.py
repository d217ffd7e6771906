"""Text rules.

Spark's ``trim`` removes only ASCII spaces; source files also carry tabs and
non-breaking spaces, so outer white space is removed with a Unicode-aware
regular expression instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope.functions._col import as_col

_OUTER_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(as_col(c), _OUTER_WS, "")


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    c = as_col(c)
    return c.isNull() | F.regexp_like(c, F.lit(r"(?U)^\s*$"))


def norm_text(c) -> Column:
    """Lowercase, strip, and collapse inner white-space runs to one space."""
    return F.regexp_replace(strip(F.lower(as_col(c))), _INNER_WS, " ")


def alnum_upper(c) -> Column:
    """Uppercase (full Unicode case mapping), then keep only A-Z and 0-9."""
    return F.regexp_replace(F.upper(as_col(c)), "[^A-Z0-9]", "")


def first_author(c) -> Column:
    """Author text before the first '/' or ',' of an author list."""
    return F.regexp_extract(as_col(c), r"^([^/,]*)", 1)
