"""Publication-date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope.functions._col import as_col
from folioscope.functions.text import strip

_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def publication_year(c) -> Column:
    """Year of an 'M/D/YYYY' date naming a real calendar day, else null.

    ``try_make_timestamp`` returns null for impossible days such as 2/31,
    so leap years are respected.
    """
    s = strip(as_col(c))
    ok = F.regexp_like(s, F.lit(_MDY))
    m = F.regexp_extract(s, _MDY, 1).try_cast("int")
    d = F.regexp_extract(s, _MDY, 2).try_cast("int")
    y = F.regexp_extract(s, _MDY, 3).try_cast("int")
    day = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok & day.isNotNull(), y.cast("bigint"))
