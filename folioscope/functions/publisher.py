"""Publisher canonicalization and the UK-publisher flag."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions._col import as_col
from folioscope.functions.text import strip


def canonical_publisher(c, rules=settings.PUBLISHER_RULES, unknown: str = settings.UNKNOWN) -> Column:
    """Null gives ``unknown``; else the first rule whose substring occurs in
    the uppercased name; else the stripped name with its case kept, null
    when nothing remains."""
    c = as_col(c)
    upper = F.upper(c)
    expr = F.when(c.isNull(), F.lit(unknown))
    for needles, name in rules:
        hit = reduce(lambda acc, n: acc | upper.contains(n), needles[1:], upper.contains(needles[0]))
        expr = expr.when(hit, F.lit(name))
    return expr.otherwise(F.nullif(strip(c), F.lit("")))


def uk_publisher_flag(canonical, keywords=settings.UK_PUBLISHER_KEYWORDS) -> Column:
    """True when the uppercased canonical name contains any keyword; never null."""
    upper = F.upper(as_col(canonical))
    hit = reduce(lambda acc, k: acc | upper.contains(k), keywords[1:], upper.contains(keywords[0]))
    return F.coalesce(hit, F.lit(False))
