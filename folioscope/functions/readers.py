"""Reader demographics: age groups and countries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions._col import as_col
from folioscope.functions.text import strip


def age_group(age, bands=settings.AGE_BANDS, oldest=settings.OLDEST_AGE_GROUP,
              unknown=settings.UNKNOWN) -> Column:
    """Band a cleaned age; null gives ``unknown``. Ages under the first bound
    (10 to 17 after cleaning) fall in the first band."""
    age = as_col(age)
    expr = F.when(age.isNull(), F.lit(unknown))
    for bound, label in bands:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(oldest))


def extract_country(location, unknown=settings.UNKNOWN) -> Column:
    """Text after the last comma (whole text when there is none), stripped and
    uppercased; '' after a trailing comma; ``unknown`` for a null location."""
    last = F.substring_index(as_col(location), ",", -1)
    return F.coalesce(F.upper(strip(last)), F.lit(unknown))


def uk_country_flag(country, members=settings.UK_COUNTRIES) -> Column:
    """Exact membership of the derived country in the UK list; never null."""
    return F.coalesce(as_col(country).isin(*members), F.lit(False))
